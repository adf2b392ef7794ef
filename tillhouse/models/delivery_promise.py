"""Predict each order's delivery time and the number of days to promise the customer."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import DELIVERED_AT, PURCHASED_AT
from tillhouse.functions.times import utc_date
from tillhouse.models import feature_vector
from tillhouse.models.shipments import FEATURES, build_order_features

# Approximate decay time of the censoring bias: of the orders placed just before the cutoff, only fast ones have arrived.
_DECAY_DAYS = 10


def delivery_promise_days(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    cutoff: date,
    reliability: float = 0.9,
) -> DataFrame:
    """Return ``order_id, expected_days, promised_days, actual_days`` for valid orders placed on or after ``cutoff``.

    A linear regression trained on all earlier deliveries predicts log calendar days from the order's size and the
    historical performance of its seller and route. Adding the median residual gives the expected days. Adding the
    ``reliability`` quantile of the residuals gives the days within which that fraction of orders should arrive.
    Both are 0 if there is no training data.
    """
    if not 0.5 <= reliability < 1:
        raise ValueError(
            f"A promise holds for at least half of the orders and not for all, unlike {reliability}."
        )
    extra_cols = {
        "actual_days": F.datediff(utc_date(DELIVERED_AT), utc_date(PURCHASED_AT)),
        "age": F.datediff(F.lit(cutoff), utc_date(PURCHASED_AT)),
    }
    recency = F.when(F.col("is_history"), F.exp(-F.col("age") / _DECAY_DAYS))
    # Handover and transit times are additive, so the slower of the two dominates on a log scale.
    imbalance = (F.zeroifnull("seller_pace") - F.zeroifnull("lane_pace")) ** 2
    examples = build_order_features(
        orders, items, customers, sellers, products, cutoff, extra_cols
    ).withColumns(
        {
            "features": feature_vector(recency, imbalance, *map(F.col, FEATURES)),
            "label": F.log1p(F.greatest("actual_days", F.lit(0))),
        }
    )
    if examples.filter("is_history").agg(F.max("label") > F.min("label")).first()[0]:
        scored = (
            LinearRegression(regParam=0.001, solver="normal")
            .fit(examples.filter("is_history"))
            .transform(examples)
        )
    else:
        scored = examples.withColumn("prediction", F.lit(0.0))

    residual_quantiles = F.percentile_approx(
        F.col("label") - F.col("prediction"), [0.5, reliability]
    )
    margins = scored.filter("is_history").agg(residual_quantiles).first()[0] or [
        0.0,
        0.0,
    ]
    expected, promised = (
        F.expm1(F.greatest(F.col("prediction") + margin, F.lit(0)))
        for margin in margins
    )
    return scored.filter(~F.col("is_history")).select(
        "order_id",
        expected.alias("expected_days"),
        promised.alias("promised_days"),
        "actual_days",
    )
