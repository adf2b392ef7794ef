"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.awkward_shop import generate_edge_case_tables
from tests.support import collect_sorted_rows, run_sql, write_data_folder
from tillhouse.operators import sketches
from tillhouse.plans import estimates
from tillhouse.plans.sql import CLEAN_TABLES


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def data_dir(request, tmp_path_factory, large_shop):
    if request.param == "realistic":
        return large_shop
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )


def query_grouped_values(data_dir, query) -> dict:
    """Run a two-column query and return the second column's sorted values, grouped by the first."""
    groups = defaultdict(list)
    for key, value in collect_sorted_rows(
        run_sql(data_dir, f"WITH {CLEAN_TABLES} {query}")
    ):
        groups[key].append(value)
    return dict(groups)


def test_active_customers(spark, data_dir):
    customers_by_day = query_grouped_values(
        data_dir, "SELECT purchased::DATE, customer_unique_id FROM purchases"
    )
    result = collect_sorted_rows(estimates.approx_active_customers(spark, data_dir))
    assert [row[:2] for row in result] == [
        (day, len(customers)) for day, customers in customers_by_day.items()
    ]
    for window_end, _, estimate in result:
        exact = len(
            {
                customer
                for day in customers_by_day
                if 0 <= (window_end - day).days < 30
                for customer in customers_by_day[day]
            }
        )
        assert abs(estimate - exact) <= 0.03 * exact


def test_payment_quantiles(spark, data_dir):
    values_by_type = query_grouped_values(
        data_dir,
        "SELECT payment_type, payment_value FROM kept WHERE payment_type <> 'not_defined' AND amount NOTNULL",
    )
    result = collect_sorted_rows(estimates.approx_payment_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (payment_type, p, len(values_by_type[payment_type]))
        for payment_type in values_by_type
        for p in (50, 90, 99)
    ]
    for payment_type, percentile, count, value in result:
        min_rank = bisect_left(values_by_type[payment_type], value) + 1
        max_rank = bisect_right(values_by_type[payment_type], value)
        tolerance = 0.001 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_category_overlap(spark, data_dir):
    customers_by_category = query_grouped_values(
        data_dir,
        """
        SELECT DISTINCT product_category_name, customer_unique_id
        FROM persons_orders JOIN items USING (order_id) JOIN categories USING (product_id)
        """,
    )
    result = collect_sorted_rows(estimates.approx_category_overlap(spark, data_dir))
    assert [row[:2] for row in result] == list(combinations(customers_by_category, 2))
    for category_a, category_b, estimate in result:
        union_counts = Counter(
            customers_by_category[category_a] + customers_by_category[category_b]
        )
        assert abs(estimate - (union_counts.total() - len(union_counts))) <= 0.03 * len(
            union_counts
        )


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    ids = spark.range(150_000).select(
        F.col("id").cast("string").alias("order_id"), "id"
    )
    orders = ids.selectExpr(
        "order_id",
        "order_id AS customer_id",
        "'shipped' AS order_status",
        "timestamp(0) AS order_purchase_timestamp",
    )
    customers = ids.selectExpr(
        "order_id AS customer_id", "order_id AS customer_unique_id"
    )
    basket_expr = "array(if(id < 100000, 'a', NULL), if(id >= 60000, 'b', NULL))"
    items = ids.selectExpr(
        "order_id", f"posexplode({basket_expr}) AS (order_item_id, product_id)"
    )
    products = spark.sql(
        "VALUES ('a', 'A'), ('b', 'B') AS products (product_id, product_category_name)"
    )
    assert sketches.active_customers(
        orders, customers
    ).first().active_persons == pytest.approx(150_000, rel=0.03)
    overlap = (
        sketches.category_overlap(orders, items, customers, products)
        .first()
        .shared_persons
    )
    assert overlap == pytest.approx(40_000, abs=0.02 * 150_000)
