"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import CUSTOMER_UNIQUE_ID
from tillhouse.functions.money import to_amount
from tillhouse.models import feature_vector
from tillhouse.operators.customers import rfm_measures
from tillhouse.runtime import run_in_parallel

_MEASURES = ("recency_days", "order_count", "total_value")


def customer_clusters(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    num_clusters: int = 5,
    num_runs: int = 3,
) -> DataFrame:
    """Return each customer's three RFM metrics and a ``cluster_id``.

    The metrics are long-tailed, so they are log-transformed and scaled to unit variance before clustering.
    K-means can converge to a poor local optimum, so it runs with ``num_runs`` seeds and the lowest-cost model is kept.
    """
    rfm = rfm_measures(orders, items, customers).withColumn(
        "total_value", to_amount("total_cents")
    )
    customer_metrics = rfm.select(CUSTOMER_UNIQUE_ID, *_MEASURES)
    log_cols = [F.log1p(F.greatest(name, F.lit(0))) for name in _MEASURES]
    stddevs = customer_metrics.agg(*map(F.stddev_pop, log_cols)).first()
    if not any(stddevs):
        return customer_metrics.withColumn("cluster_id", F.lit(0))

    scaled_cols = [
        log_col / (stddev or 1) for log_col, stddev in zip(log_cols, stddevs)
    ]
    features_df = customer_metrics.withColumn("features", feature_vector(*scaled_cols))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
        ).fit(features_df)

    models = run_in_parallel(
        orders.sparkSession, [partial(fit_kmeans, seed) for seed in range(num_runs)]
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
