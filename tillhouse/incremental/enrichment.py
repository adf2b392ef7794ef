"""Views built on stream-static joins. Each batch reads only the matching static rows, and its hot keys are split."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    BIGINT,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillhouse.functions.times import to_micros, time_bucket
from tillhouse.incremental import IncrementalView
from tillhouse.incremental.hourly import HourlyTable
from tillhouse.operators import facts, fraud
from tillhouse.operators.narrowing import KeySet, StaticTables
from tillhouse.runtime import run_in_parallel, scratch_space
from tillhouse.sinks.merging import AppendOnlyTable
from tillhouse.sinks.tables import TableSpec


class StreamStaticJoin(IncrementalView):
    """A view that applies ``rule`` to each batch and its matching static rows, then appends the result."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        rule: Callable[..., DataFrame],
        static_tables: StaticTables,
    ) -> None:
        self.name = spec.name
        self._rule = rule
        self._static = static_tables
        self._rows = AppendOnlyTable(spark, folder, spec.schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self._rows.has(batch_id):
            with self._static.matching(batch) as lookup_tables:
                self._rows.append(self._rule(batch, *lookup_tables), batch_id)

    def read(self) -> DataFrame:
        return self._rows.read()


class HourlyTotals(IncrementalView):
    """A view that joins incoming orders to the static ``order_totals`` and aggregates them by purchase hour."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: TableSpec, order_totals: DataFrame
    ) -> None:
        self.name = spec.name
        self._static = StaticTables(order_id=order_totals)
        self._hours = HourlyTable(spark, folder, spec)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self._hours.has(batch_id):
            with self._static.matching(batch) as (totals,):
                self._hours.add(self._hours.contributions(batch, totals), batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()


class RepeatPurchaseAlerts(IncrementalView):
    """A view with one alert per pair of valid orders placed by the same customer at most ``gap`` apart.

    Each batch reads stored purchases only for its own customers and around its own time range.
    """

    name = "rapid_repeats"

    def __init__(
        self, spark: SparkSession, folder: str, customers: DataFrame, gap: timedelta
    ) -> None:
        self._spark = spark
        self._gap = gap
        self._static = StaticTables(customer_id=facts.customer_identities(customers))
        purchase_schema = build_schema(
            order_id=STRING,
            order_purchase_timestamp=TIMESTAMP,
            customer_unique_id=STRING,
            period=BIGINT,
        )
        alert_schema = build_schema(
            earlier_order_id=STRING,
            later_order_id=STRING,
            customer_unique_id=STRING,
            gap_seconds=BIGINT,
        )
        self._purchases = AppendOnlyTable(
            spark,
            f"{folder}/purchases",
            purchase_schema,
            lookup_by=[CUSTOMER_UNIQUE_ID],
        )
        self._alerts = AppendOnlyTable(spark, f"{folder}/alerts", alert_schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._purchases.has(batch_id) and self._alerts.has(batch_id):
            return
        with self._static.matching(batch) as (customers,), scratch_space(
            self._spark
        ) as materialize:
            bucket = time_bucket(PURCHASED_AT, to_micros(self._gap)).alias("period")
            orders = facts.dated_orders(batch, "customer_id", PURCHASED_AT, bucket)
            incoming = materialize(
                orders.join(customers, "customer_id").drop("customer_id")
            )
            existing = materialize(self._known_around(incoming, batch_id))
            new = materialize(incoming.join(existing, "order_id", "left_anti"))
            inserts = {
                self._purchases: new,
                self._alerts: fraud.find_repeat_pairs(new, existing, self._gap),
            }
            run_in_parallel(
                self._spark,
                [partial(table.append, df, batch_id) for table, df in inserts.items()],
            )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _known_around(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return stored purchases for the customers in ``incoming``, within one bucket of its time range.

        File skipping uses the bucket index because Spark's default timestamp encoding has no Parquet statistics.
        """
        min_bucket, max_bucket = incoming.agg(
            F.min("period") - 1, F.max("period") + 1
        ).first()
        is_in_range = F.col("period").between(F.lit(min_bucket), F.lit(max_bucket))
        return KeySet(incoming, CUSTOMER_UNIQUE_ID).narrow(
            self._purchases.read(batch_id - 1).filter(is_in_range)
        )
