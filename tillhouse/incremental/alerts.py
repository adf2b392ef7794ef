"""Incremental views of orders that need manual review: suspected fraud and overdue deliveries."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillhouse.datasets import (
    BIGINT,
    CUSTOMERS,
    DOUBLE,
    ESTIMATED_DELIVERY,
    ORDERS,
    PAYMENTS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillhouse.functions.times import DAY, to_micros, time_bucket, utc_date
from tillhouse.incremental import IncrementalView
from tillhouse.incremental.clock import EventTimeTracker
from tillhouse.incremental.leaders import TopPaymentsByType
from tillhouse.incremental.records import LatestRecords
from tillhouse.incremental.revisions import ShopRecordStore, Tables
from tillhouse.operators import facts, fraud, logistics
from tillhouse.operators.cleaning import has_payment_type
from tillhouse.operators.narrowing import KeySet
from tillhouse.runtime import run_in_parallel, scratch_space
from tillhouse.sinks.merging import UpsertTable, SummingTable
from tillhouse.sources.messages import filter_topics


class FraudAlerts(IncrementalView):
    """A view of ``fraud.fraud_alerts`` over the latest record of every order, payment and customer.

    Each batch re-evaluates the orders it affects, orders that enter or leave the top payments, and orders placed
    shortly after any of those by the same customer, in either the previous or the updated state.
    """

    name = "fraud_alerts"
    DATASETS = (ORDERS, PAYMENTS, CUSTOMERS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        depth: int = 10,
        gap: timedelta = fraud.REPEAT_GAP,
    ) -> None:
        self._spark = spark
        self._gap = gap
        self._records = ShopRecordStore(spark, f"{folder}/records", self.DATASETS)
        self._leaders = TopPaymentsByType(
            spark, f"{folder}/leading_payments", self._records, depth
        )
        purchase_schema = build_schema(
            customer_unique_id=STRING,
            order_purchase_timestamp=TIMESTAMP,
            order_id=STRING,
        )
        self._timelines = SummingTable(
            spark,
            f"{folder}/timelines",
            purchase_schema,
            lookup_by=[CUSTOMER_UNIQUE_ID],
        )
        boolean = BooleanType()
        alert_schema = build_schema(
            order_id=STRING,
            customer_unique_id=STRING,
            paid_value=DOUBLE,
            high_value=boolean,
            rapid_repeat=boolean,
        )
        self._alerts = UpsertTable(spark, f"{folder}/alerts", alert_schema, ORDERS.key)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._alerts.has(batch_id):
            return
        with self._records.revise(batch, batch_id) as revision, scratch_space(
            self._spark
        ) as materialize:
            tasks = [
                partial(materialize, _get_paid_orders(tables))
                for tables in (revision.before, revision.after)
            ]
            before, after, _ = run_in_parallel(
                self._spark, [*tasks, partial(self._leaders.update, revision, batch_id)]
            )
            self._timelines.correct(before.dropna(), after.dropna(), batch_id)

            prev_high_value = self._large_orders(batch_id - 1)
            high_value = self._large_orders(batch_id)
            nearby, affected = after.dropna(), after
            if batch_id:
                reranked = materialize(
                    high_value.subtract(prev_high_value).union(
                        prev_high_value.subtract(high_value)
                    )
                )
                changed = materialize(
                    after.unionByName(
                        _get_paid_orders(self._records.of_orders(reranked, materialize))
                    )
                )
                anchors = changed.unionByName(before).dropna()
                history = self._timelines.read(
                    within=KeySet(anchors, CUSTOMER_UNIQUE_ID)
                ).select(changed.columns)
                nearby = materialize(self._near(history, anchors, periods_back=1))
                affected = changed.union(
                    self._near(nearby, anchors, periods_back=0)
                ).distinct()
            alerts = fraud.build_order_alerts(
                affected, high_value, fraud.find_rapid_repeats(nearby, self._gap)
            )
            replaced_keys = (
                revision.order_ids.union(affected.select("order_id")).distinct()
                if batch_id
                else None
            )
            self._alerts.replace(alerts, batch_id, replaced_keys)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _large_orders(self, batch_id: int) -> DataFrame:
        top_payments = self._leaders.read(batch_id)
        return top_payments.filter(
            has_payment_type() & F.col("payment_value").isNotNull()
        ).select("order_id")

    def _near(
        self, purchases: DataFrame, anchors: DataFrame, periods_back: int
    ) -> DataFrame:
        """Return the purchases close in time to an anchor purchase by the same customer.

        Time buckets are ``gap`` wide. Matches range from ``periods_back`` buckets before the anchor's to one after it.
        """
        bucket = time_bucket(PURCHASED_AT, to_micros(self._gap))
        buckets = anchors.select(
            CUSTOMER_UNIQUE_ID,
            F.explode(F.sequence(bucket - periods_back, bucket + 1)).alias("period"),
        )
        nearby = purchases.withColumn("period", bucket).join(
            buckets.distinct(), [CUSTOMER_UNIQUE_ID, "period"], "left_semi"
        )
        return nearby.select(purchases.columns)


class OverdueOrders(IncrementalView):
    """A view of undelivered orders past their estimated delivery date, as of the date of the latest order message.

    Each batch re-evaluates the orders it contains. When the date advances, it also checks for newly overdue orders.
    """

    name = "overdue_orders"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._orders = LatestRecords(spark, f"{folder}/orders", ORDERS)
        self._clock = EventTimeTracker(spark, f"{folder}/clock", "msg_timestamp")
        schema = build_schema(
            order_id=STRING,
            customer_id=STRING,
            order_status=STRING,
            **{ESTIMATED_DELIVERY: TIMESTAMP},
            stage=STRING,
        )
        self._overdue = UpsertTable(spark, f"{folder}/overdue", schema, ORDERS.key)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._overdue.has(batch_id):
            return
        messages = filter_topics(batch, ORDERS.name)
        tasks = (self._orders.apply, self._clock.advance)
        run_in_parallel(
            self._spark, [partial(task, messages, batch_id) for task in tasks]
        )
        prev_day = self._day_after(batch_id - 1)
        current_day = self._day_after(batch_id)
        is_past_due = F.col(ESTIMATED_DELIVERY) < _start_of_day(current_day)
        affected_ids = self._orders.sent_in(batch_id).select("order_id")
        if prev_day is not None and current_day > prev_day:
            newly_due = self._orders.versions().filter(
                is_past_due & (F.col(ESTIMATED_DELIVERY) >= _start_of_day(prev_day))
            )
            affected_ids = affected_ids.union(
                logistics.open_orders(newly_due).select("order_id")
            ).distinct()
        with scratch_space(self._spark) as materialize:
            order_ids = materialize(affected_ids)
            current_orders = self._orders.current(KeySet(order_ids, "order_id"))
            overdue = logistics.open_orders(current_orders.filter(is_past_due))
            self._overdue.replace(overdue, batch_id, order_ids if batch_id else None)

    def read(self) -> DataFrame:
        """Return overdue orders. ``days_overdue`` is computed on read to avoid rewriting stored rows every day."""
        day_start = _start_of_day(self._day_after(self._overdue.last_batch()))
        days_overdue = F.datediff(
            utc_date(day_start), utc_date(ESTIMATED_DELIVERY)
        ).alias("days_overdue")
        return self._overdue.read().select(
            "order_id",
            "customer_id",
            "order_status",
            ESTIMATED_DELIVERY,
            days_overdue,
            "stage",
        )

    def _day_after(self, batch_id: int) -> int | None:
        max_event_time = self._clock.after(batch_id)
        return None if max_event_time is None else max_event_time // DAY


def _start_of_day(epoch_day: int | None) -> Column:
    return F.timestamp_micros(F.lit(epoch_day).cast(BIGINT) * DAY)


def _get_paid_orders(tables: Tables) -> DataFrame:
    """Return each order's ID, purchase timestamp, unique customer ID and amount paid in ``cents``."""
    orders = tables[ORDERS].select("order_id", "customer_id", PURCHASED_AT)
    return fraud.with_paid_cents(
        facts.with_customer_columns(orders, tables[CUSTOMERS], CUSTOMER_UNIQUE_ID),
        tables[PAYMENTS],
    )
