"""Daily sales forecast per product category."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import CATEGORY, PURCHASED_AT
from tillhouse.functions.money import total_amount
from tillhouse.functions.times import utc_date
from tillhouse.operators import facts
from tillhouse.operators.skew import join_lookup
from tillhouse.runtime import materialized

TREND_HALF_LIFE = timedelta(weeks=26)
SALE_DAY_FACTOR = 2

# Half-life, in days, of the exponential decay used to compute category shares.
_SHARE_HALF_LIFE = 60


def category_sales_forecast(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
    days: int = 28,
    *,
    half_life: timedelta = TREND_HALF_LIFE,
    sale_day_factor: float | None = SALE_DAY_FACTOR,
) -> DataFrame:
    """Return ``predicted_sales`` and ``actual_sales`` for ``days`` days from ``cutoff``, per previously sold category.

    Daily sales per category are mostly noise, so the forecast is top-down: it projects the overall trend and weekly
    seasonality, then allocates the total by recent category share. The fit uses the full history, with weights that
    halve every ``half_life``. Days above ``sale_day_factor`` times their weekly median are treated as promotional
    spikes and capped at that threshold; pass ``None`` to disable the cap.
    """
    order_days = facts.dated_orders(
        orders, F.datediff(utc_date(PURCHASED_AT), F.lit(cutoff)).alias("day")
    )
    daily_sales = materialized(
        join_lookup(
            facts.distinct_items(items, "product_id", "price"), order_days, ["order_id"]
        )
        .join(facts.product_categories(products), "product_id")
        .groupBy(CATEGORY, "day")
        .agg(total_amount("price").alias("sales")),
        "daily-sales",
    )
    history = daily_sales.filter(F.col("day") < 0).withColumn(
        "sales", F.greatest("sales", F.lit(0))
    )
    weights = history.groupBy(CATEGORY).agg(
        F.sum(F.col("sales") * F.pow(2.0, F.col("day") / _SHARE_HALF_LIFE)).alias(
            "weight"
        )
    )
    share = F.zeroifnull(F.try_divide("weight", weights.agg(F.sum("weight")).scalar()))
    total_forecast = forecast_daily_totals(
        _daily_totals(history), days, half_life, sale_day_factor
    )
    return (
        weights.select(
            CATEGORY,
            share.alias("share"),
            F.posexplode(F.lit(total_forecast)).alias("day", "shop_sales"),
        )
        .join(daily_sales, [CATEGORY, "day"], "left")
        .select(
            CATEGORY,
            F.date_add(F.lit(cutoff), "day").alias("sales_date"),
            (F.col("share") * F.col("shop_sales")).alias("predicted_sales"),
            F.zeroifnull("sales").alias("actual_sales"),
        )
    )


def forecast_daily_totals(
    totals: list[float],
    days: int,
    half_life: timedelta = TREND_HALF_LIFE,
    sale_day_factor: float | None = SALE_DAY_FACTOR,
) -> list[float]:
    """Forecast ``days`` days from whole weeks of daily totals, as a linear trend times a day-of-week factor.

    Weeks before the first sale are ignored. With fewer than four weeks of history, the trend is flat.
    """
    sales_by_week = np.array(totals, dtype=float).reshape(-1, 7)
    sales_by_week = sales_by_week[np.cumsum(sales_by_week.sum(axis=1)) > 0]
    week_offsets = np.arange(-len(sales_by_week), 0)
    weights = 2.0 ** (week_offsets * (timedelta(weeks=1) / half_life))
    if not (weights @ sales_by_week).any():
        return [0.0] * days
    if sale_day_factor is not None:
        medians = np.median(sales_by_week, axis=1, keepdims=True)
        sales_by_week = np.where(
            medians > 0,
            np.minimum(sales_by_week, sale_day_factor * medians),
            sales_by_week,
        )
    trend = np.polyfit(
        week_offsets,
        sales_by_week.mean(axis=1),
        deg=1 if len(sales_by_week) >= 4 else 0,
        w=np.sqrt(weights),
    )
    seasonality = weights @ sales_by_week
    week, weekday = np.divmod(np.arange(days), 7)
    return (
        np.maximum(np.polyval(trend, week), 0)
        * seasonality[weekday]
        / seasonality.mean()
    ).tolist()


def _daily_totals(history: DataFrame) -> list[float]:
    """Collect daily sales totals before the cutoff, zero-padded to whole weeks. The date range bounds the row count."""
    totals = dict(history.groupBy("day").sum("sales").collect())
    return [totals.get(day, 0.0) for day in range(min(totals, default=0) // 7 * 7, 0)]
