"""Tests for how recommendation candidates are partitioned across tasks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tests.events import recorded
from tests.support import at, collect_sorted_rows, session_settings
from tillhouse.datasets import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tillhouse.models.recommendations import product_recommendations
from tillhouse.runtime import ROWS_PER_TASK

CUTOFF = date(2024, 10, 1)


def make_shop_tables(line_items):
    """Build synthetic orders, items and customers from rows of ``basket, person, position, product``."""
    order_id = F.expr("string(basket) AS order_id")
    customer_id = F.expr("string(person) AS customer_id")
    status = F.lit("shipped").alias("order_status")
    purchased_at = F.lit(at("2024-01-01")).alias(PURCHASED_AT)
    items = line_items.select(
        order_id,
        F.expr("int(position) AS order_item_id"),
        F.expr("string(product) AS product_id"),
    )
    customers = line_items.select(
        customer_id, F.col("person").cast("string").alias(CUSTOMER_UNIQUE_ID)
    )
    return (
        line_items.select(order_id, customer_id, status, purchased_at),
        items,
        customers,
    )


def test_task_count_scales_with_customers_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    customer_count = 30_000
    line_items = spark.range(customer_count).selectExpr(
        "id AS basket", "id AS person", "1 AS position", "id % 50 AS product"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}), recorded(
        spark, tmp_path / "events"
    ) as run:
        assert (
            product_recommendations(*make_shop_tables(line_items), CUTOFF).count()
            == 10 * customer_count
        )
    assert run.most_rows_in_a_task() <= ROWS_PER_TASK


def test_skewed_customer_is_split_across_tasks_without_changing_top_k(spark, tmp_path):
    # Each set of 12 products is purchased in full twice. Customer -1 buys the first 10 products of every set.
    line_items = spark.range(3 * 150 * 12).selectExpr(
        "id div 12 AS basket", "id % 12 AS position"
    )
    line_items = line_items.selectExpr(
        "*",
        "basket div 3 * 12 + position AS product",
        "if(basket % 3 = 0, -1, basket) AS person",
    )
    tables = make_shop_tables(line_items.filter("person >= 0 OR position < 10"))
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_settings), recorded(
        spark, tmp_path / "events"
    ) as run:
        split_result = collect_sorted_rows(
            product_recommendations(*tables, CUTOFF, rows_per_task=4_000)
        )
    assert run.most_rows_in_a_task() < 150 * 10 * 11
    assert split_result == collect_sorted_rows(product_recommendations(*tables, CUTOFF))
