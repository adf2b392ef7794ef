"""Data quality checks on raw tables: duplicates, nulls, orphaned foreign keys and their impact on revenue."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import FOREIGN_KEYS, ITEMS, PAYMENTS, PURCHASED_AT, Dataset
from tillhouse.functions.money import item_cents, to_amount
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.cleaning import (
    PRODUCT_DEFAULTS,
    filled_products,
    has_valid_status,
    valid_orders,
)
from tillhouse.operators.facts import purchase_month


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Count the order rows in each valid status."""
    return _count_rows_by(valid_orders(orders), "order_status")


def distinct_valid_statuses(orders: DataFrame) -> DataFrame:
    """Return the distinct statuses of valid orders."""
    return valid_orders(orders).select("order_status").distinct()


def payment_type_counts(payments: DataFrame) -> DataFrame:
    """Count the payment rows of each type, including unknown types."""
    return _count_rows_by(payments, "payment_type")


def payment_duplicate_audit(payments: DataFrame) -> DataFrame:
    """Count rows per payment key and value."""
    return _count_rows_by(payments, *PAYMENTS.key, "payment_value")


def repeated_payments(payments: DataFrame) -> DataFrame:
    """Return duplicated payment keys with their maximum value and row count."""
    payment_counts = payments.groupBy(*PAYMENTS.key).agg(
        F.max("payment_value").alias("payment_value"), F.count("*").alias("row_count")
    )
    return payment_counts.filter(F.col("row_count") > 1)


def find_products_missing_dimension(products: DataFrame, dimension: str) -> DataFrame:
    """Return the product rows where ``dimension`` is null, before defaults are applied."""
    return products.filter(F.col(dimension).isNull())


def products_needing_defaults(products: DataFrame) -> DataFrame:
    """Return the product rows with a null in any dimension that has a default."""
    return products.filter(
        reduce(or_, (F.col(dimension).isNull() for dimension in PRODUCT_DEFAULTS))
    )


def filled_product_counts(products: DataFrame) -> DataFrame:
    """Count the product rows and the remaining nulls per dimension after filling defaults."""
    dimensions = {
        "null_weight_count": "product_weight_g",
        "null_length_count": "product_length_cm",
        "null_height_count": "product_height_cm",
        "null_width_count": "product_width_cm",
    }
    null_counts = [
        F.count_if(F.col(column).isNull()).alias(name)
        for name, column in dimensions.items()
    ]
    return filled_products(products).agg(F.count("*").alias("row_count"), *null_counts)


def required_column_audit(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count nulls per column in one scan per table, and flag required columns that contain nulls."""

    def count_nulls(dataset: Dataset, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(F.col(name).isNull()).alias("null_count"),
            )
            for name in dataset.columns
        ]
        table_stats = df.agg(
            F.count("*").alias("row_count"), F.array(column_stats).alias("columns")
        )
        return table_stats.select("row_count", F.inline("columns")).select(
            F.lit(dataset.table).alias("table_name"),
            "column_name",
            F.lit(dataset.columns_required).alias("required"),
            "row_count",
            "null_count",
        )

    report = reduce(
        DataFrame.unionByName,
        (count_nulls(dataset, df) for dataset, df in tables.items()),
    )
    return report.withColumn("violated", F.col("required") & (F.col("null_count") > 0))


def foreign_key_audit(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """For each foreign key, count the child rows that an inner join would drop or duplicate.

    Both sides are pre-aggregated by join key, so the audit's own join doesn't fan out.
    """

    def check_foreign_key(child: Dataset, column: str, parent: Dataset) -> DataFrame:
        parent_counts = _count_rows_by(tables[parent], column).withColumnRenamed(
            "row_count", "parents"
        )
        checks = {
            "null_count": F.col(column).isNull(),
            "unmatched_count": F.col(column).isNotNull() & F.col("parents").isNull(),
            "multiplied_count": F.col("parents") > 1,
        }
        return (
            _count_rows_by(tables[child], column)
            .join(parent_counts, column, "left")
            .agg(
                F.lit(child.table).alias("child_table"),
                F.lit(column).alias("child_column"),
                sum_or_zero("row_count").alias("row_count"),
                *(
                    sum_or_zero(F.when(condition, F.col("row_count"))).alias(name)
                    for name, condition in checks.items()
                ),
            )
        )

    return reduce(
        DataFrame.unionByName,
        (check_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def cleaning_impact(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Break down raw monthly revenue into duplicate, invalid-order and clean amounts."""
    order_totals = (
        items.groupBy(*ITEMS.key, item_cents().alias("cents"))
        .agg(F.count("*").alias("copies"))
        .groupBy("order_id")
        .agg(
            F.sum(F.col("cents") * F.col("copies")).alias("raw_cents"),
            F.sum("cents").alias("cents"),
        )
    )
    order_row_counts = (
        orders.filter(F.col(PURCHASED_AT).isNotNull())
        .groupBy(
            "order_id",
            purchase_month(),
            F.coalesce(has_valid_status(), F.lit(False)).alias("valid"),
        )
        .agg(F.count("*").alias("copies"))
    )
    raw_cents = sum_or_zero(F.col("raw_cents") * F.col("copies"))
    invalid_cents = sum_or_zero(F.when(~F.col("valid"), F.col("cents")))
    clean_cents = sum_or_zero(F.when(F.col("valid"), F.col("cents")))
    return (
        order_row_counts.join(order_totals, "order_id")
        .groupBy("purchase_month")
        .agg(
            to_amount(raw_cents).alias("raw_value"),
            to_amount(raw_cents - invalid_cents - clean_cents).alias("duplicate_value"),
            to_amount(invalid_cents).alias("invalid_value"),
            to_amount(clean_cents).alias("clean_value"),
        )
    )


def _count_rows_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))
