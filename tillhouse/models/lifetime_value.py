"""Forecast each existing customer's spend over the coming months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tillhouse.functions.money import to_amount, total_amount
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.times import utc_date
from tillhouse.operators import facts
from tillhouse.runtime import materialized

# Smoothing weight: a customer's average order value includes this many pseudo-orders at the global average.
_PRIOR_ORDERS = 10


def lifetime_value_forecast(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    cutoff: date,
    days: int = 90,
) -> DataFrame:
    """Return ``past_value, predicted_value, actual_value`` for each customer who purchased before ``cutoff``.

    The forecast covers ``days`` days from the cutoff and is the expected order count times the expected order value.
    The count model moves the cutoff back by ``days`` and regresses customers' orders since that date on their orders
    before it. The value shrinks a customer's own average toward the global one, less so the more orders they have.
    """
    day_offset = F.datediff(utc_date(PURCHASED_AT), F.lit(cutoff))
    cents = F.col("order_cents")
    customer_metrics = materialized(
        facts.purchases_with_value(orders, items, customers)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            (-F.min(day_offset)).alias("days_known"),
            F.count_if(day_offset < 0).alias("past_orders"),
            F.count_if(day_offset < -days).alias("early_orders"),
            to_amount(sum_or_zero(F.when(day_offset < 0, cents))).alias("past_value"),
            to_amount(
                sum_or_zero(F.when(day_offset.between(0, days - 1), cents))
            ).alias("actual_value"),
        )
        .filter(F.col("past_orders") > 0),
        "persons",
    )
    intercept, slope = _fit_order_regression(customer_metrics, days)
    global_avg = customer_metrics.agg(
        total_amount("past_value") / F.sum("past_orders")
    ).scalar()
    expected_orders = F.greatest(intercept + slope * F.col("past_orders"), F.lit(0))
    smoothed_avg = (F.col("past_value") + _PRIOR_ORDERS * global_avg) / (
        F.col("past_orders") + _PRIOR_ORDERS
    )
    predicted = expected_orders * F.greatest(smoothed_avg, F.lit(0))
    return customer_metrics.select(
        CUSTOMER_UNIQUE_ID,
        "past_value",
        predicted.alias("predicted_value"),
        "actual_value",
    )


def _fit_order_regression(
    customer_metrics: DataFrame, days: int
) -> tuple[float, float]:
    """Return the intercept and slope that predict a customer's orders in the next ``days`` from their past orders.

    Uses weighted least squares. A count's variance grows with its size, so customers are weighted inversely to their
    order count, which stops one reseller from skewing the fit. If the history is too short to move the cutoff back,
    the past order rate is extrapolated.
    """
    early_orders = F.when(
        F.col("early_orders") > 0, F.col("early_orders").cast("double")
    )
    recent_orders = F.col("past_orders") - early_orders

    def weighted_mean(value: Column) -> Column:
        return F.sum(value / early_orders) / F.sum(1 / early_orders)

    stats = customer_metrics.agg(
        F.max("days_known").alias("history_days"),
        (F.max(early_orders) > F.min(early_orders)).alias("varies"),
        weighted_mean(early_orders).alias("x"),
        weighted_mean(recent_orders).alias("y"),
        weighted_mean(early_orders * early_orders).alias("xx"),
        weighted_mean(early_orders * recent_orders).alias("xy"),
    ).first()
    if stats.x is None:
        return 0.0, days / (stats.history_days or days)
    slope = (
        max((stats.xy - stats.x * stats.y) / (stats.xx - stats.x**2), 0.0)
        if stats.varies
        else 0.0
    )
    # Rescale the slope: past orders cover a longer period than early orders, so each implies a lower order rate.
    return (
        stats.y - slope * stats.x,
        slope * (stats.history_days - days) / stats.history_days,
    )
