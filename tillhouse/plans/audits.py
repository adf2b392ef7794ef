"""Data quality audits of the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import DATASETS, FOREIGN_KEYS, ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.operators import audits
from tillhouse.plans.sql import CLEAN_TABLES, IS_VALID
from tillhouse.sources.snapshot import read_all_tables, read_table, read_tables


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order rows for each valid status."""
    return audits.order_status_counts(read_table(spark, data_dir, ORDERS))


ORDER_STATUS_COUNTS_SQL = f"SELECT order_status, count(*) AS row_count FROM shop_orders WHERE {IS_VALID} GROUP BY ALL"


def distinct_valid_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct statuses of valid orders."""
    return audits.distinct_valid_statuses(read_table(spark, data_dir, ORDERS))


DISTINCT_VALID_STATUSES_SQL = (
    f"SELECT DISTINCT order_status FROM shop_orders WHERE {IS_VALID}"
)


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment rows by payment type."""
    return audits.payment_type_counts(read_table(spark, data_dir, PAYMENTS))


PAYMENT_TYPE_COUNTS_SQL = (
    "SELECT payment_type, count(*) AS row_count FROM order_payments GROUP BY ALL"
)


def payment_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of payment key and value."""
    return audits.payment_duplicate_audit(read_table(spark, data_dir, PAYMENTS))


PAYMENT_DUPLICATE_AUDIT_SQL = """
SELECT order_id, payment_sequential, payment_value, count(*) AS row_count FROM order_payments GROUP BY ALL
"""


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with duplicate keys, whether resent or corrected."""
    return audits.repeated_payments(read_table(spark, data_dir, PAYMENTS))


REPEATED_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, max(payment_value) AS payment_value, count(*) AS row_count
FROM order_payments GROUP BY ALL HAVING row_count > 1
"""


def products_missing_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product rows with a null weight."""
    return audits.find_products_missing_dimension(
        read_table(spark, data_dir, PRODUCTS), "product_weight_g"
    )


PRODUCTS_MISSING_WEIGHT_SQL = (
    "SELECT * FROM shop_products WHERE product_weight_g IS NULL"
)


def products_missing_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product rows with a null length."""
    return audits.find_products_missing_dimension(
        read_table(spark, data_dir, PRODUCTS), "product_length_cm"
    )


PRODUCTS_MISSING_LENGTH_SQL = (
    "SELECT * FROM shop_products WHERE product_length_cm IS NULL"
)


def filled_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product rows and the remaining nulls in each dimension after filling defaults."""
    return audits.filled_product_counts(read_table(spark, data_dir, PRODUCTS))


FILLED_PRODUCT_COUNTS_SQL = """
SELECT count(*) AS row_count, 0::BIGINT AS null_weight_count, 0::BIGINT AS null_length_count,
       count(*) - count(product_height_cm) AS null_height_count, count(*) - count(product_width_cm) AS null_width_count
FROM shop_products
"""


def required_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of the six tables, and flag required columns that contain any."""
    return audits.required_column_audit(read_all_tables(spark, data_dir))


REQUIRED_COLUMN_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{dataset.table}' AS table_name, '{column}' AS column_name, {dataset != PRODUCTS} AS required,
           count(*) AS row_count, count(*) - count({column}) AS null_count, required AND null_count > 0 AS violated
    FROM {dataset.table}
    """ for dataset in DATASETS for column in dataset.columns)


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count the rows whose value is null, is unmatched or matches multiple parent rows."""
    return audits.foreign_key_audit(read_all_tables(spark, data_dir))


REFERENCE_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{child.table}' AS child_table, '{column}' AS child_column, count(*) AS row_count,
           count(*) - count(id) AS null_count, count(id) FILTER (parents = 0) AS unmatched_count,
           count(*) FILTER (parents > 1) AS multiplied_count
    FROM (SELECT {column} AS id, (SELECT count(*) FROM {parent.table} WHERE {column} = child.{column}) AS parents
          FROM {child.table} AS child)
    """ for child, column, parent in FOREIGN_KEYS)


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates and invalid orders inflate monthly revenue."""
    return audits.cleaning_impact(*read_tables(spark, data_dir, ORDERS, ITEMS))


CLEANING_IMPACT_SQL = f"""
WITH {CLEAN_TABLES},
pairs AS (
    SELECT order_purchase_timestamp, 'raw' AS kind, price::DECIMAL(18, 2) + freight_value::DECIMAL(18, 2) AS worth
    FROM order_items JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT order_purchase_timestamp, if({IS_VALID}, 'clean', 'invalid'), price + freight_value
    FROM items JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)),
months AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           coalesce(sum(worth) FILTER (kind = 'raw'), 0) AS raw,
           coalesce(sum(worth) FILTER (kind = 'invalid'), 0) AS invalid,
           coalesce(sum(worth) FILTER (kind = 'clean'), 0) AS clean
    FROM pairs WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL)
SELECT purchase_month, raw::DOUBLE AS raw_value, (raw - invalid - clean)::DOUBLE AS duplicate_value,
       invalid::DOUBLE AS invalid_value, clean::DOUBLE AS clean_value
FROM months
"""
