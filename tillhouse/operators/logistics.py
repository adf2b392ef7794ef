"""Freight costs and delivery performance by month, seller, route and stage."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    SHIPPED_AT,
    PURCHASED_AT,
)
from tillhouse.functions.money import to_amount, to_cents, total_amount
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.times import DAY, HOUR, MINUTE, days_late, micros_between
from tillhouse.operators import facts
from tillhouse.operators.cleaning import PRODUCT_DEFAULTS, has_valid_status
from tillhouse.operators.skew import exact_quantiles, join_lookup
from tillhouse.runtime import materialized

# Fulfilment stages mapped to their start and end timestamp columns.
STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handover": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
}

_MEDIAN = Fraction(1, 2)


def average_delivery_delay(orders: DataFrame) -> DataFrame:
    """Return the delivery count, mean delay in days and late delivery rate per purchase month."""
    deliveries = facts.dated_orders(
        orders.filter(days_late().isNotNull()),
        facts.purchase_month(),
        days_late().alias("delay"),
    )
    return deliveries.groupBy("purchase_month").agg(
        F.count("*").alias("delivery_count"),
        F.avg("delay").alias("mean_delay_days"),
        _fraction_true(F.col("delay") > 0).alias("late_share"),
    )


def seller_scorecard(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return sales, late handover and late delivery rates, and the exact median handover time per seller."""
    seller_items = facts.distinct_items(
        items.dropna(subset="seller_id"), "seller_id", "shipping_limit_date", "price"
    )
    milestones = facts.distinct_orders(
        orders,
        SHIPPED_AT,
        micros_between(PURCHASED_AT, SHIPPED_AT).alias("handover"),
        (days_late() > 0).alias("late"),
    )
    is_late_handover = F.col(SHIPPED_AT) > F.col("shipping_limit_date")
    shipments = materialized(
        join_lookup(seller_items, milestones, ["order_id"])
        .groupBy("seller_id", "order_id", "handover", "late")
        .agg(
            F.count("*").alias("item_count"),
            F.sum(to_cents("price")).alias("cents"),
            F.count(is_late_handover).alias("timed_items"),
            F.count_if(is_late_handover).alias("late_items"),
        )
        .drop("order_id"),
        "shipments",
    )
    totals = shipments.groupBy("seller_id").agg(
        F.sum("item_count").alias("item_count"),
        F.count("*").alias("order_count"),
        to_amount(sum_or_zero("cents")).alias("total_price"),
        F.try_divide(F.sum("late_items"), F.sum("timed_items")).alias(
            "late_handover_share"
        ),
        _fraction_true(F.col("late")).alias("late_delivery_share"),
    )
    medians = exact_quantiles(
        shipments, ["seller_id"], "handover", {"median": _MEDIAN}, MINUTE
    )
    median_hours = medians.select(
        "seller_id", (F.col("median") / HOUR).alias("median_handover_hours")
    )
    return totals.join(median_hours, "seller_id", "left")


def delivery_lane_performance(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return the exact median and p90 delivery days and the late rate per route (seller state to customer state).

    Each order is counted once per route, regardless of how many of its items ship on that route.
    """
    route_keys = ["seller_state", "customer_state"]
    shipments = items.select("order_id", "seller_id").distinct()
    origins = (
        shipments.join(facts.seller_states(sellers), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    deliveries = facts.dated_orders(
        orders.filter(days_late().isNotNull()),
        "customer_id",
        micros_between(PURCHASED_AT, DELIVERED_AT).alias("duration"),
        (days_late() > 0).alias("late"),
    )
    order_routes = join_lookup(
        origins,
        facts.with_customer_columns(deliveries, customers, "customer_state"),
        ["order_id"],
    )
    route_deliveries = materialized(
        order_routes.dropna(subset=route_keys).drop("order_id"), "trips"
    )
    totals = route_deliveries.groupBy(*route_keys).agg(
        F.count("*").alias("order_count"),
        _fraction_true(F.col("late")).alias("late_share"),
    )
    durations = exact_quantiles(
        route_deliveries,
        route_keys,
        "duration",
        {"median": _MEDIAN, "p90": Fraction(9, 10)},
        MINUTE,
    )
    return totals.join(durations, route_keys).select(
        *route_keys,
        "order_count",
        (F.col("median") / DAY).alias("median_days"),
        (F.col("p90") / DAY).alias("p90_days"),
        "late_share",
    )


def fulfilment_stage_times(orders: DataFrame) -> DataFrame:
    """Return open, negative-duration and completed order counts and mean hours per purchase month and stage."""
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            (F.col(start).isNotNull() & F.col(end).isNull()).alias("is_open"),
            micros_between(start, end).alias("duration"),
        )
        for stage, (start, end) in STAGES.items()
    ]
    duration = F.col("duration")
    return (
        facts.dated_orders(orders, PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
        .select(facts.purchase_month(), F.inline(F.array(stages)))
        .groupBy("purchase_month", "stage")
        .agg(
            F.count_if("is_open").alias("open_count"),
            F.count_if(duration < 0).alias("reversed_count"),
            F.count_if(duration >= 0).alias("completed_count"),
            (F.avg(F.when(duration >= 0, duration)) / HOUR).alias("mean_hours"),
        )
    )


def is_open_order() -> Column:
    """Return a predicate matching valid orders that have neither a delivered status nor a delivery date."""
    return (
        has_valid_status()
        & (F.col("order_status") != "delivered")
        & F.col(DELIVERED_AT).isNull()
    )


def open_orders(orders: DataFrame) -> DataFrame:
    """Return open order rows with their estimated delivery date and current ``stage`` (the last one started)."""
    first_stage, *later_stages = STAGES
    started_stages = [
        F.when(F.col(STAGES[stage][0]).isNotNull(), stage)
        for stage in reversed(later_stages)
    ]
    stage = F.coalesce(*started_stages, F.lit(first_stage)).alias("stage")
    return orders.filter(is_open_order()).select(
        "order_id", "customer_id", "order_status", ESTIMATED_DELIVERY, stage
    )


def status_history(order_messages: DataFrame) -> DataFrame:
    """Return when each order first reported a status (``entered_at``) and moved to ``next_status`` (``left_at``).

    The input is the decoded order topic with ``msg_timestamp``. Unlike the milestone columns, this also timestamps
    cancellations. Duplicate messages have no effect, and statuses that tie on ``entered_at`` sort alphabetically.
    """
    status_entries = (
        order_messages.dropna(subset=["order_id", "order_status"])
        .groupBy("order_id", "order_status")
        .agg(F.min("msg_timestamp").alias("entered_at"))
    )
    order_window = Window.partitionBy("order_id").orderBy("entered_at", "order_status")
    return status_entries.withColumns(
        {
            "left_at": F.lead("entered_at").over(order_window),
            "next_status": F.lead("order_status").over(order_window),
        }
    )


def freight_by_weight(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate freight by product weight rounded up to whole kilograms, grouping defaulted weights separately."""
    grams = F.col("product_weight_g")
    weights = products.select(
        "product_id",
        F.ceil(F.coalesce(grams, F.lit(PRODUCT_DEFAULTS["product_weight_g"])) / 1000)
        .cast("int")
        .alias("weight_kg"),
        grams.isNull().alias("weight_defaulted"),
    ).distinct()
    freight_items = facts.distinct_items(
        items.filter(F.col("freight_value").isNotNull()), "product_id", "freight_value"
    )
    total_freight = total_amount("freight_value")
    return (
        join_lookup(freight_items, facts.distinct_orders(orders), ["order_id"])
        .join(weights, "product_id")
        .groupBy("weight_kg", "weight_defaulted")
        .agg(
            F.count("*").alias("item_count"),
            total_freight.alias("total_freight"),
            (total_freight / F.count("*")).alias("mean_freight"),
        )
    )


def _fraction_true(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows where ``condition`` is true, ignoring nulls."""
    return F.avg(condition.cast("int"))
