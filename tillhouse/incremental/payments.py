"""Incremental views of top payments, payment totals and unpaid orders."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillhouse.datasets import (
    BIGINT,
    INT,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillhouse.functions.money import to_amount, to_cents
from tillhouse.functions.times import to_micros, micros_between, time_bucket
from tillhouse.incremental import IncrementalView
from tillhouse.jobs.result_tables import PAYMENT_TOTALS, TOP_PAYMENTS
from tillhouse.operators.cleaning import kept_payments
from tillhouse.operators.narrowing import KeySet
from tillhouse.operators.rules import top_payments_by_type
from tillhouse.operators.skew import join_lookup
from tillhouse.runtime import run_in_parallel, scratch_tables
from tillhouse.sinks.merging import MergingTable, SummingTable
from tillhouse.sources.messages import decode_records


class PaymentRanking(IncrementalView):
    """A view of the top payments per type across all payment rows so far.

    The input is append-only, so a row that drops out of the top N never re-enters it. Each batch is therefore ranked
    against only the stored top N.
    """

    name = TOP_PAYMENTS.spec.name

    def __init__(self, spark: SparkSession, folder: str, depth: int = 10) -> None:
        rank_payments = partial(top_payments_by_type, depth=depth)
        self._ranking = MergingTable(
            spark, folder, TOP_PAYMENTS.spec.schema, rank_payments, fold_every=1
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        unranked = batch.select(
            "order_id",
            "payment_type",
            "payment_value",
            F.lit(None).cast(INT).alias("rank"),
        )
        self._ranking.append(unranked, batch_id)

    def read(self) -> DataFrame:
        return self._ranking.read()


class PaymentTotalsStore(SummingTable):
    """Stores the payment count and total value per payment type."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, build_schema(payment_type=STRING), fold_every=1)

    def exchange(self, before: DataFrame, after: DataFrame, batch_id: int) -> None:
        """Retract the ``before`` payments from the totals and add the ``after`` payments."""
        self.correct(
            *(
                df.withColumn("cents", to_cents("payment_value"))
                for df in (before, after)
            ),
            batch_id,
        )

    def read(self, through: int | None = None) -> DataFrame:
        total = to_amount(F.zeroifnull("cents")).alias("total_value")
        return (
            super()
            .read(through)
            .select("payment_type", F.col("row_count").alias("payment_count"), total)
        )


class PaymentTotals(IncrementalView):
    """A view of the count and total value of deduplicated payments per type.

    When a duplicate with higher precedence arrives, the old row is retracted from its type's totals and the new one
    is added.
    """

    name = PAYMENT_TOTALS.spec.name

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._kept = MergingTable(
            spark,
            f"{folder}/payments",
            PAYMENTS.schema,
            kept_payments,
            lookup_by=["order_id"],
        )
        self._totals = PaymentTotalsStore(spark, f"{folder}/totals")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        existing = KeySet(batch, "order_id").narrow(self._kept.unmerged(batch_id - 1))
        before = kept_payments(existing)
        after = kept_payments(existing.unionByName(batch))
        run_in_parallel(
            self._spark,
            [
                partial(self._kept.append, batch, batch_id),
                partial(self._totals.exchange, before, after, batch_id),
            ],
        )

    def read(self) -> DataFrame:
        return self._totals.read()


class UnpaidOrders(IncrementalView):
    """A view of orders with no payment message within ``deadline`` after purchase (both bounds inclusive).

    Orders and payments may arrive out of order and arbitrarily late; a late-arriving payment retracts the alert.

    Payments are grouped into ``deadline``-wide time buckets, keeping only the first and last per order and bucket.
    A purchase is paid if the last payment in its own bucket, or the first in the next, falls within the
    deadline. Each purchase therefore joins to at most two rows, however many messages its order has.
    """

    name = "unpaid_orders"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline: timedelta = timedelta(hours=24),
    ) -> None:
        self._spark = spark
        self._deadline = to_micros(deadline)
        payment_schema = build_schema(
            order_id=STRING, period=BIGINT, first_paid=TIMESTAMP, last_paid=TIMESTAMP
        )
        purchase_schema = build_schema(
            order_id=STRING, order_purchase_timestamp=TIMESTAMP, paid=BooleanType()
        )
        create_table = partial(MergingTable, spark, lookup_by=["order_id"])
        self._payments = create_table(
            f"{folder}/payments", payment_schema, _aggregate_payment_times
        )
        self._purchases = create_table(
            f"{folder}/purchases", purchase_schema, _aggregate_paid_status
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._purchases.has(batch_id):
            return
        with scratch_tables(self._spark) as materialize:
            incoming = materialize(
                {ORDERS: _extract_purchases(batch), PAYMENTS: self._payments_in(batch)}
            )
            self._payments.append(incoming[PAYMENTS], batch_id, merged=True)
            order_ids = KeySet(
                incoming[ORDERS]
                .select("order_id")
                .union(incoming[PAYMENTS].select("order_id")),
                "order_id",
            )
            unpaid = (
                order_ids.narrow(self._purchases.unmerged())
                .filter(~F.col("paid"))
                .drop("paid")
            )
            paid_status = self._decided(
                incoming[ORDERS].unionByName(unpaid),
                self._payments.read(within=order_ids),
            )
            self._purchases.append(paid_status, batch_id)

    def read(self) -> DataFrame:
        """Return all purchases with no on-time payment so far. The result is final once the input has ended."""
        return self._purchases.read().filter(~F.col("paid")).drop("paid")

    def overdue(self) -> DataFrame:
        """Return the unpaid purchases whose deadline is earlier than the latest payment message across all orders."""
        max_event_time = (
            self._payments.unmerged(self._purchases.last_batch())
            .agg(F.max("last_paid"))
            .scalar()
        )
        return self.read().filter(
            micros_between(PURCHASED_AT, max_event_time) > self._deadline
        )

    def _payments_in(self, batch: DataFrame) -> DataFrame:
        event_time = F.col("msg_timestamp")
        messages = decode_records(batch, PAYMENTS, keep=["msg_timestamp"]).dropna(
            subset="order_id"
        )
        bucket = time_bucket(event_time, self._deadline).alias("period")
        return _aggregate_payment_times(
            messages.select(
                "order_id",
                bucket,
                event_time.alias("first_paid"),
                event_time.alias("last_paid"),
            )
        )

    def _decided(self, purchases: DataFrame, payments: DataFrame) -> DataFrame:
        bucket = time_bucket(PURCHASED_AT, self._deadline)
        purchase_buckets = purchases.withColumn(
            "period", F.explode(F.array(bucket, bucket + 1))
        )
        is_first_on_time = micros_between(PURCHASED_AT, "first_paid").between(
            0, self._deadline
        )
        is_last_on_time = micros_between(PURCHASED_AT, "last_paid").between(
            0, self._deadline
        )
        return join_lookup(
            purchase_buckets, payments, ["order_id", "period"], "left"
        ).select(
            "order_id",
            PURCHASED_AT,
            F.coalesce(is_first_on_time | is_last_on_time, F.lit(False)).alias("paid"),
        )


def _extract_purchases(batch: DataFrame) -> DataFrame:
    return (
        decode_records(batch, ORDERS)
        .select("order_id", PURCHASED_AT)
        .dropna()
        .distinct()
    )


def _aggregate_payment_times(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id", "period").agg(
        F.min("first_paid").alias("first_paid"), F.max("last_paid").alias("last_paid")
    )


def _aggregate_paid_status(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("order_id", PURCHASED_AT).agg(
        F.bool_or("paid").alias("paid")
    )
