"""Storage for order totals aggregated by purchase hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.datasets import PURCHASED_AT
from tillhouse.functions.money import to_amount
from tillhouse.operators import rules
from tillhouse.sinks.merging import SummingTable
from tillhouse.sinks.tables import TableSpec


class HourlyTable(SummingTable):
    """An aggregate table whose last column is an amount; the others are the grouping key and hourly window."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        *key_fields, self._amount = spec.schema
        super().__init__(spark, folder, StructType(key_fields))

    def read(self, through: int | None = None) -> DataFrame:
        return (
            super()
            .read(through)
            .withColumn(self._amount.name, to_amount("cents"))
            .drop("row_count", "cents")
        )

    @staticmethod
    def contributions(orders: DataFrame, order_totals: DataFrame) -> DataFrame:
        """Return the rows to aggregate: orders joined to their item totals, with hourly window bounds."""
        windowed = rules.join_purchase_windows(
            orders.select("order_id", "customer_id", PURCHASED_AT), order_totals
        )
        return windowed.withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
