"""Machine learning queries for segmentation, scoring and forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS
from tillhouse.models import (
    clusters,
    delivery_promise,
    delivery_risk,
    lifetime_value,
    payment_anomalies,
    recommendations,
    sales_forecast,
)
from tillhouse.sources.snapshot import read_tables

# Default train/test split: models train on data before this date and are evaluated on data from this date onward.
CUTOFF = date(2024, 10, 1)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unique customers into five segments by recency, frequency and monetary value."""
    return clusters.customer_clusters(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS)
    )


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the purchase-time late delivery probability and actual outcome for orders on or after the cutoff."""
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS, SELLERS, PRODUCTS)
    return delivery_risk.late_delivery_risk(*tables, cutoff)


def delivery_promise_days(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted, promised and actual delivery days for orders on or after the cutoff."""
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS, SELLERS, PRODUCTS)
    return delivery_promise.delivery_promise_days(*tables, cutoff)


def category_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual daily sales per category for the 28 days starting at the cutoff."""
    return sales_forecast.category_sales_forecast(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS), cutoff
    )


def lifetime_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual spend per existing customer for the 90 days starting at the cutoff."""
    return lifetime_value.lifetime_value_forecast(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products, based on co-purchases, to each unique customer who ordered before the cutoff."""
    return recommendations.product_recommendations(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS), cutoff
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's anomaly score and most anomalous feature."""
    return payment_anomalies.payment_anomaly_scores(
        *read_tables(spark, data_dir, PAYMENTS, ORDERS, ITEMS, CUSTOMERS)
    )
