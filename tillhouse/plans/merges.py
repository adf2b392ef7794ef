"""Tables materialized by incremental loads of the archived messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import ORDERS, PRODUCTS, Dataset
from tillhouse.incremental import IncrementalView
from tillhouse.incremental.category_sales import DailyCategorySales
from tillhouse.incremental.loads import OffsetLoader
from tillhouse.incremental.records import LatestRecords, ProductCatalog
from tillhouse.plans import sql
from tillhouse.plans.rules import FILLED_PRODUCTS_SQL
from tillhouse.runtime import new_work_folder
from tillhouse.sources.messages import filter_topics
from tillhouse.sources.snapshot import read_message_log

LOADS = 3


def upsert_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order messages and return the latest record for each order."""
    return _backfill(spark, data_dir, [ORDERS], partial(LatestRecords, dataset=ORDERS))


UPSERT_ORDER_STATE_SQL = sql.latest_records(ORDERS, "msg_timestamp AS updated_at")


def merge_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge product updates, keeping the latest non-null value per attribute and defaulting missing dimensions."""
    return _backfill(spark, data_dir, [PRODUCTS], ProductCatalog)


MERGE_PRODUCT_CATALOG_SQL = sql.with_table_overrides(
    FILLED_PRODUCTS_SQL,
    {PRODUCTS: f"""
        SELECT any_value(COLUMNS('^product_') ORDER BY msg_timestamp DESC, partition_no DESC, msg_offset DESC)
        FROM ({sql.decoded_messages(PRODUCTS, "*")}) WHERE product_id IS NOT NULL GROUP BY product_id
        """},
)


def refresh_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily category sales after each load, applying late-arriving items, cancellations and category changes."""
    return _backfill(spark, data_dir, DailyCategorySales.DATASETS, DailyCategorySales)


REFRESH_CATEGORY_SALES_SQL = sql.with_table_overrides(
    f"""
    SELECT product_category_name, order_purchase_timestamp::DATE AS purchase_date, count(*) AS item_count,
           coalesce(sum(price::DECIMAL(18, 2)), 0)::DOUBLE AS total_selling_value
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE {sql.IS_VALID} AND order_purchase_timestamp IS NOT NULL AND product_category_name <> 'NULL'
    GROUP BY ALL
    """,
    {dataset: sql.latest_records(dataset) for dataset in DailyCategorySales.DATASETS},
)


def _backfill(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[Dataset],
    make_view: Callable[[SparkSession, str], IncrementalView],
) -> DataFrame:
    work_dir = new_work_folder(spark, "loads")
    view = make_view(spark, f"{work_dir}/tables")
    message_log = filter_topics(
        read_message_log(spark, data_dir), *(dataset.name for dataset in datasets)
    )
    OffsetLoader(spark, work_dir, view).backfill(message_log, LOADS)
    return view.read()
