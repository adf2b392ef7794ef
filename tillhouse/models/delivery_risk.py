"""Predict the probability of late delivery from the data available at purchase time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import ESTIMATED_DELIVERY, PURCHASED_AT
from tillhouse.functions.times import days_late
from tillhouse.models import before, feature_vector
from tillhouse.models.shipments import FEATURES, log_days, build_order_features


def late_delivery_risk(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    cutoff: date,
    *,
    settling_time: timedelta | None = timedelta(days=14),
) -> DataFrame:
    """Return ``order_id, late_probability, was_late`` for valid orders placed on or after ``cutoff``.

    Orders without a delivery estimate are excluded. The model is a logistic regression on the promised delivery time,
    the order's weight, its number of sellers, and the historical performance of its slowest seller and route. It is
    trained on all orders purchased and delivered before the cutoff.

    Orders due within ``settling_time`` of the cutoff are right-censored: most late ones are still in transit, so the
    delivered ones understate the late rate. They stay in the training set, with an indicator feature that absorbs this
    bias and is 0 at prediction time. Pass ``None`` to disable the correction.
    """
    is_unsettled = (
        ~before(ESTIMATED_DELIVERY, cutoff - settling_time)
        if settling_time
        else F.lit(False)
    )
    extra_cols = {
        "was_late": days_late() > 0,
        "promised": log_days(PURCHASED_AT, ESTIMATED_DELIVERY),
        "is_unsettled": is_unsettled,
    }
    order_features = build_order_features(
        orders.dropna(subset=ESTIMATED_DELIVERY),
        items,
        customers,
        sellers,
        products,
        cutoff,
        extra_cols,
    )
    features = feature_vector(
        F.col("promised"),
        F.col("is_history") & F.col("is_unsettled"),
        *map(F.col, FEATURES),
    )
    examples = order_features.withColumn("features", features)

    train_df = examples.filter("is_history").withColumn(
        "label", F.col("was_late").cast("double")
    )
    test_df = examples.filter(~F.col("is_history"))
    train_count, late_count = train_df.agg(F.count("*"), F.count_if("was_late")).first()
    if 0 < late_count < train_count:
        test_df = (
            LogisticRegression(regParam=0.001, tol=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((late_count + 1) / (train_count + 2))
    return test_df.select("order_id", probability.alias("late_probability"), "was_late")
