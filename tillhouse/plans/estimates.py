"""Approximate reports computed in a single pass with a small, bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.operators import sketches
from tillhouse.sources.snapshot import read_table, read_tables


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of unique customers who ordered in each day's trailing 30-day window."""
    return sketches.active_customers(*read_tables(spark, data_dir, ORDERS, CUSTOMERS))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 payment value per payment type, for use as alert thresholds."""
    return sketches.payment_quantiles(read_table(spark, data_dir, PAYMENTS))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of categories."""
    return sketches.category_overlap(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS, PRODUCTS)
    )
