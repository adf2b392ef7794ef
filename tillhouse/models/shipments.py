"""Shipment features available at purchase time, used by the delivery models."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import DELIVERED_AT, SHIPPED_AT, PURCHASED_AT
from tillhouse.functions.times import DAY, micros_between
from tillhouse.models import before
from tillhouse.operators import facts
from tillhouse.operators.skew import join_lookup
from tillhouse.runtime import materialized

# Feature name -> (duration column to average, grouping keys).
_TARGET_ENCODINGS = {
    "seller_pace": ("handover", ["seller_id"]),
    "lane_pace": ("transit", ["seller_state", "customer_state"]),
}

# Smooth each encoding with this many pseudo-shipments at the global mean, so a few outliers don't dominate it.
_PRIOR_SHIPMENTS = 2

FEATURES = ("log_sellers", "log_kilograms", "within_state", *_TARGET_ENCODINGS)


def build_order_features(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    cutoff: date,
    extra_columns: Mapping[str, Column],
) -> DataFrame:
    """Materialize ``order_id``, ``is_history``, ``FEATURES`` and the ``extra_columns`` evaluated on each order row.

    Includes valid orders purchased and delivered before ``cutoff`` (flagged ``is_history``) and those purchased on or
    after it. The features cover order size and the target encodings of the order's slowest seller and shipping lane.
    """
    is_history = F.coalesce(
        before(PURCHASED_AT, cutoff) & before(DELIVERED_AT, cutoff), F.lit(False)
    )
    eligible_orders = facts.dated_orders(
        orders.filter(is_history | ~before(PURCHASED_AT, cutoff)),
        "customer_id",
        is_history.alias("is_history"),
        F.when(is_history, log_days(PURCHASED_AT, SHIPPED_AT)).alias("handover"),
        F.when(is_history, log_days(SHIPPED_AT, DELIVERED_AT)).alias("transit"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )
    orders_with_state = facts.with_customer_columns(
        eligible_orders, customers, "customer_state"
    )
    encoded = shipments = materialized(
        _build_shipments(orders_with_state, items, sellers, products), "shipments"
    )
    for name, (target, keys) in _TARGET_ENCODINGS.items():
        encoded = _with_target_encoding(encoded, shipments, name, target, keys)
    order_features = encoded.groupBy("order_id", "is_history", *extra_columns).agg(
        F.log(F.max("sellers")).alias("log_sellers"),
        F.log1p(F.greatest(F.max("order_grams"), F.lit(0)) / 1000).alias(
            "log_kilograms"
        ),
        F.bool_and(F.col("seller_state") == F.col("customer_state")).alias(
            "within_state"
        ),
        *(F.max(name).alias(name) for name in _TARGET_ENCODINGS),
    )
    return materialized(order_features, "order-features")


def log_days(start: str, end: str) -> Column:
    """Return ``log1p`` of the days between two timestamps, or null if ``end`` precedes ``start``."""
    days = micros_between(start, end) / DAY
    return F.log1p(F.when(days >= 0, days))


def _build_shipments(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per order and seller. An order without items gets a single row."""
    parcels = (
        facts.distinct_items(items, "seller_id", "product_id")
        .join(
            products.select("product_id", "product_weight_g").distinct(),
            "product_id",
            "left",
        )
        .groupBy("order_id", "seller_id")
        .agg(F.sum("product_weight_g").alias("grams"))
    )
    parcels = materialized(
        parcels.join(facts.seller_states(sellers), "seller_id", "left"), "parcels"
    )
    order_totals = parcels.groupBy("order_id").agg(
        F.count("*").alias("sellers"), F.sum("grams").alias("order_grams")
    )
    orders_with_totals = orders.join(order_totals, "order_id", "left")
    shipments = join_lookup(parcels.drop("grams"), orders_with_totals, ["order_id"])
    return shipments.unionByName(
        orders_with_totals.filter(F.col("sellers").isNull()), allowMissingColumns=True
    )


def _with_target_encoding(
    df: DataFrame, shipments: DataFrame, name: str, target: str, keys: list[str]
) -> DataFrame:
    """Add a smoothed, leave-one-out encoding of the ``target`` duration by ``keys``, centred on the global mean.

    Each row's own duration is excluded to prevent target leakage. Multi-seller orders are down-weighted because their
    duration is set by the slowest seller and says little about each individual one.
    """
    weight = F.when(F.col(target).isNotNull(), F.pow("sellers", -2))
    weighted_target = weight * F.col(target)
    group_stats = materialized(
        shipments.groupBy(keys).agg(
            F.sum(weight).alias("weight"), F.sum(weighted_target).alias("weighted")
        ),
        name,
    )
    global_mean = group_stats.agg(F.sum("weighted") / F.sum("weight")).scalar()
    leave_one_out_weight = F.col("weight") - F.zeroifnull(weight)
    residual_sum = (
        F.col("weighted")
        - F.zeroifnull(weighted_target)
        - leave_one_out_weight * global_mean
    )
    encoding = F.zeroifnull(residual_sum / (leave_one_out_weight + _PRIOR_SHIPMENTS))
    return (
        join_lookup(df, group_stats, keys)
        .withColumn(name, encoding)
        .drop("weight", "weighted")
    )
