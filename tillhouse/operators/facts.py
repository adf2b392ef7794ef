"""Cleaned, deduplicated facts and dimensions shared by reports.

Ingestion is at-least-once, so every table contains exact duplicates. Each function selects the columns it needs and
then deduplicates, so duplicates are removed before the shuffle. Deduplicate before any join: duplicates compress so
well that adaptive query execution, which detects skew by size in bytes, misses even very large groups of them.

Outputs with one row per order are partitioned by ``order_id`` and can be joined without another shuffle. Join items
or payments to them with ``skew.join_lookup``, since a single order may have very many of either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import CATEGORY, ITEMS, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tillhouse.functions.money import item_cents
from tillhouse.functions.times import utc_hour, utc_month
from tillhouse.operators.cleaning import has_category, valid_orders


def purchase_month() -> Column:
    """Return the first day of the UTC month of purchase as ``purchase_month``."""
    return utc_month(PURCHASED_AT).alias("purchase_month")


def purchase_hour() -> Column:
    """Return the start of the UTC hour of purchase as ``window_start``."""
    return utc_hour(PURCHASED_AT).alias("window_start")


def distinct_orders(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per valid order, with ``order_id`` and the given columns."""
    return (
        valid_orders(orders).select("order_id", *columns).dropDuplicates(["order_id"])
    )


def dated_orders(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per valid order that has a purchase time, with ``order_id`` and the given columns."""
    return distinct_orders(orders.filter(F.col(PURCHASED_AT).isNotNull()), *columns)


def distinct_items(items: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per unit sold, with ``order_id`` and the given columns."""
    return items.select(*ITEMS.key, *columns).distinct().drop("order_item_id")


def distinct_customers(customers: DataFrame, *columns: str) -> DataFrame:
    """Return one row per account, with ``customer_id`` and the given columns."""
    return customers.select("customer_id", *columns).distinct()


def customer_identities(customers: DataFrame) -> DataFrame:
    """One row per account whose person is known: ``customer_id, customer_unique_id``."""
    return distinct_customers(
        customers.filter(F.col(CUSTOMER_UNIQUE_ID).isNotNull()), CUSTOMER_UNIQUE_ID
    )


def seller_states(sellers: DataFrame) -> DataFrame:
    """Return one ``seller_id, seller_state`` row per seller."""
    return sellers.select("seller_id", "seller_state").distinct()


def product_categories(products: DataFrame) -> DataFrame:
    """Return one ``product_id, product_category_name`` row per product with a known category."""
    return products.filter(has_category()).select("product_id", CATEGORY).distinct()


def order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return one ``order_id, product_category_name`` row per order and distinct product with a known category."""
    order_products = items.select("order_id", "product_id").distinct()
    return order_products.join(product_categories(products), "product_id").drop(
        "product_id"
    )


def order_values(items: DataFrame) -> DataFrame:
    """Sum price plus freight as ``order_id, order_cents``, omitting items that lack either and orders left empty."""
    item_values = distinct_items(
        items.filter(item_cents().isNotNull()), item_cents().alias("cents")
    )
    return item_values.groupBy("order_id").agg(F.sum("cents").alias("order_cents"))


def with_order_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``order_cents`` to a table with one row per order, defaulting to 0 if no item has both price and freight."""
    return orders.join(order_values(items), "order_id", "left").fillna(
        {"order_cents": 0}
    )


def with_customer_unique_id(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace ``customer_id`` with ``customer_unique_id``, dropping orders that have no match."""
    return orders.join(customer_identities(customers), "customer_id").drop(
        "customer_id"
    )


def with_customer_columns(
    orders: DataFrame, customers: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join the given customer columns onto ``orders`` and drop the ``customer_id`` join key."""
    return orders.join(
        distinct_customers(customers, *columns), "customer_id", how
    ).drop("customer_id")


def purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``order_id``, purchase time and ``customer_unique_id`` per valid, dated order with a known customer."""
    return with_customer_unique_id(
        dated_orders(orders, "customer_id", PURCHASED_AT), customers
    )


def purchases_with_value(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return ``purchases`` with each order's ``order_cents``."""
    return with_order_value(purchases(orders, customers), items)
