"""Daily sales by category, updated for late-arriving items, cancellations and product corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    CATEGORY,
    DATE,
    ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASED_AT,
    STRING,
    build_schema,
)
from tillhouse.functions.money import to_amount, to_cents
from tillhouse.functions.times import utc_date
from tillhouse.incremental import IncrementalView
from tillhouse.incremental.revisions import ShopRecordStore, Tables
from tillhouse.operators.cleaning import has_category
from tillhouse.sinks.merging import COMPACTION_INTERVAL, SummingTable


class DailyCategorySales(IncrementalView):
    """A view of item counts and sales totals for valid orders, by category and UTC purchase date.

    Each batch writes deltas only for the categories and dates whose totals change.
    """

    name = "daily_category_sales"
    DATASETS = (ORDERS, ITEMS, PRODUCTS)

    def __init__(
        self, spark: SparkSession, folder: str, fold_every: int = COMPACTION_INTERVAL
    ) -> None:
        key_schema = build_schema(product_category_name=STRING, purchase_date=DATE)
        self._records = ShopRecordStore(
            spark, f"{folder}/records", self.DATASETS, fold_every
        )
        self._sales = SummingTable(spark, f"{folder}/sales", key_schema, fold_every)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._sales.has(batch_id):
            return
        with self._records.revise(batch, batch_id) as revision:
            self._sales.correct(
                _get_sold_items(revision.before),
                _get_sold_items(revision.after),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._sales.read().select(
            CATEGORY,
            "purchase_date",
            F.col("row_count").alias("item_count"),
            to_amount(F.zeroifnull("cents")).alias("total_selling_value"),
        )


def _get_sold_items(tables: Tables) -> DataFrame:
    return (
        tables[ITEMS]
        .join(tables[ORDERS].filter(F.col(PURCHASED_AT).isNotNull()), "order_id")
        .join(tables[PRODUCTS].filter(has_category()), "product_id")
        .select(
            CATEGORY,
            utc_date(PURCHASED_AT).alias("purchase_date"),
            to_cents("price").alias("cents"),
        )
    )
