"""Cleaning rules: order and category validation, payment deduplication and product defaults."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import CATEGORY, PAYMENTS
from tillhouse.functions import column_named

# The statuses of orders that are, or will be, fulfilled.
VALID_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
)

# Defaults for a missing product weight (grams) or length (centimetres).
PRODUCT_DEFAULTS = MappingProxyType({"product_weight_g": 100, "product_length_cm": 20})

# The placeholders that upstream systems write for an unknown category and an unknown payment type.
NO_CATEGORY = "NULL"
NO_PAYMENT_TYPE = "not_defined"


def has_valid_status(statuses: Sequence[str] = VALID_STATUSES) -> Column:
    """Return whether the order status is on the allow-list. Matching is case- and whitespace-sensitive."""
    return F.col("order_status").isin(*statuses)


def has_category() -> Column:
    """Return whether a product row has a known category."""
    return F.col(CATEGORY) != NO_CATEGORY


def has_payment_type() -> Column:
    """Return whether a payment row has a known payment type."""
    return F.col("payment_type") != NO_PAYMENT_TYPE


def valid_orders(
    orders: DataFrame, statuses: Sequence[str] = VALID_STATUSES
) -> DataFrame:
    """Filter out orders with a cancelled, unavailable or unrecognised status. Does not deduplicate."""
    return orders.filter(has_valid_status(statuses))


def hash_other_columns(df: DataFrame, keep_columns: Collection[str]) -> DataFrame:
    """Replace the columns outside ``keep_columns`` with a single 64-bit hash, if there are at least two of them.

    The hash is cheaper to shuffle and still distinguishes exact duplicates from rows that differ only in those columns.
    """
    other_columns = [name for name in df.columns if name not in keep_columns]
    if len(other_columns) < 2:
        return df
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr
        for column in map(column_named, other_columns)
        for expr in (column.isNull(), column)
    ]
    return df.withColumn("_others", F.xxhash64(*hash_inputs)).drop(*other_columns)


def kept_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate payments by key, preferring the highest value, then the lowest type, then the fewest installments.

    Nulls sort last in each comparison. The result doesn't depend on row order or on the number of duplicates.
    """
    value_columns = ["payment_type", "payment_installments", "payment_value"]
    sort_keys = [
        -F.col("payment_value"),
        F.col("payment_type"),
        F.col("payment_installments"),
    ]
    ordering = F.struct(
        [expr for sort_key in sort_keys for expr in (sort_key.isNull(), sort_key)]
    )
    deduplicated = payments.groupBy(*PAYMENTS.key).agg(
        F.min_by(F.struct(value_columns), ordering).alias("kept")
    )
    return deduplicated.select(*PAYMENTS.key, "kept.*")


def payment_values(payments: DataFrame) -> DataFrame:
    """Return the key and value of each deduplicated payment. Unlike ``kept_payments``, this needs no sort."""
    return payments.groupBy(*PAYMENTS.key).agg(
        F.max("payment_value").alias("payment_value")
    )


def filled_products(
    products: DataFrame, defaults: Mapping[str, int] = PRODUCT_DEFAULTS
) -> DataFrame:
    """Fill null dimensions with their defaults. Zeros are left unchanged."""
    return products.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )
