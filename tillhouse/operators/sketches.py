"""Approximate aggregations using mergeable sketches. Each task emits a fixed-size summary regardless of input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import CATEGORY, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tillhouse.functions.times import utc_date
from tillhouse.operators import facts
from tillhouse.operators.cleaning import has_payment_type, kept_payments
from tillhouse.operators.skew import join_lookup, self_join_in_blocks
from tillhouse.runtime import materialized

# Customer sketches have a nominal size of 2**14, for a standard error of 0.8%.
_SKETCH_BITS = 14

_SKETCHES_PER_BLOCK = 16


def active_customers(
    orders: DataFrame, customers: DataFrame, days: int = 30
) -> DataFrame:
    """Return each purchase date's exact order count and approximate distinct customers over the trailing ``days``.

    Orders are aggregated into one HyperLogLog sketch per day. Only the sketches are replicated across rolling windows.
    """
    daily_sketches = (
        facts.purchases(orders, customers)
        .groupBy(utc_date(PURCHASED_AT).alias("day"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg(F.xxhash64(CUSTOMER_UNIQUE_ID), _SKETCH_BITS).alias(
                "persons"
            ),
        )
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("purchase_date"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("orders"))).alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("persons")).alias("active_persons"),
        )
        .filter(F.col("order_count").isNotNull())
    )


def payment_quantiles(
    payments: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of deduplicated payments per valid type, with relative rank error at most ``1 / accuracy``."""
    valid_payments = kept_payments(
        payments.filter(F.col("payment_value").isNotNull())
    ).filter(has_payment_type())
    quantiles = [percentile / 100 for percentile in percentiles]
    stats_by_type = valid_payments.groupBy("payment_type").agg(
        F.count("*").alias("payment_count"),
        F.percentile_approx("payment_value", quantiles, accuracy).alias("values"),
    )
    percentile_values = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "values")
    ).alias("percentile", "payment_value")
    return stats_by_type.select("*", percentile_values).select(
        "payment_type", "percentile", "payment_count", "payment_value"
    )


def category_overlap(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """For every pair of categories with buyers, estimate the number of distinct customers who bought from both.

    Builds one Theta sketch of buyers per category and intersects the sketches. This avoids a self-join on
    customer, so the pairwise cost doesn't grow with sales volume.
    """
    buyers = facts.with_customer_unique_id(
        facts.distinct_orders(orders, "customer_id"), customers
    )
    hashed_buyers = buyers.select(
        "order_id", F.xxhash64(CUSTOMER_UNIQUE_ID).alias("person")
    )
    sketches = materialized(
        join_lookup(
            facts.order_categories(items, products), hashed_buyers, ["order_id"]
        )
        .groupBy(CATEGORY)
        .agg(F.theta_sketch_agg("person", _SKETCH_BITS).alias("persons")),
        "category-buyers",
    )
    sketches_with_count = sketches.withColumn("categories", F.lit(sketches.count()))
    return self_join_in_blocks(
        sketches_with_count, [], CATEGORY, "categories", _SKETCHES_PER_BLOCK
    ).select(
        F.col("low")[CATEGORY].alias("category_a"),
        F.col("high")[CATEGORY].alias("category_b"),
        F.theta_sketch_estimate(
            F.theta_intersection("low.persons", "high.persons")
        ).alias("shared_persons"),
    )
