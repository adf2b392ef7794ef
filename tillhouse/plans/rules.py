"""Business rules applied to the raw tables and materialized as sorted result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import ORDERS
from tillhouse.jobs import result_tables
from tillhouse.operators import rules
from tillhouse.plans.sql import DAYS_LATE, IS_VALID
from tillhouse.plans.workspace import materialize_result
from tillhouse.sources.snapshot import read_table


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out orders with a cancelled, unavailable or unrecognized status."""
    return materialize_result(spark, data_dir, result_tables.VALID_ORDERS)


VALID_ORDERS_SQL = f"SELECT * FROM shop_orders WHERE {IS_VALID}"


def enriched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order items with the city and state of their customer and seller."""
    return materialize_result(spark, data_dir, result_tables.ENRICHED_ITEMS)


ENRICHED_ITEMS_SQL = """
SELECT order_id, product_id, price, customer_id, customer_city, customer_state, seller_id, seller_city, seller_state
FROM order_items JOIN shop_orders USING (order_id)
JOIN shop_customers USING (customer_id) JOIN shop_sellers USING (seller_id)
"""


def customer_hourly_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum order value, including freight, per customer and hour."""
    return materialize_result(spark, data_dir, result_tables.CUSTOMER_HOURLY_VALUE)


CUSTOMER_HOURLY_VALUE_SQL = """
SELECT customer_id, date_trunc('hour', order_purchase_timestamp) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       sum(price::DECIMAL(18, 2) + freight_value::DECIMAL(18, 2))::DOUBLE AS total_order_value
FROM order_items JOIN shop_orders USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY customer_id, window_start
"""


def delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with their delay in days (actual minus estimated date) and a late flag."""
    return materialize_result(spark, data_dir, result_tables.DELIVERY_DELAYS)


DELIVERY_DELAY_SQL = f"""
SELECT *, {DAYS_LATE} AS delivery_delay, if(delivery_delay > 0, 'Yes', 'No') AS is_late
FROM shop_orders WHERE delivery_delay IS NOT NULL
"""


def delivery_delay_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay as estimated minus actual date for consumers that rely on that sign. Flags early orders as late."""
    return rules.delivery_delay(
        read_table(spark, data_dir, ORDERS), estimate_minus_actual=True
    )


DELIVERY_DELAY_ORIGINAL_SQL = f"""
SELECT *, -{DAYS_LATE} AS delivery_delay, if(delivery_delay > 0, 'Yes', 'No') AS is_late
FROM shop_orders WHERE delivery_delay IS NOT NULL
"""


def top_payments_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with the ten highest distinct values per payment type, including ties."""
    return materialize_result(spark, data_dir, result_tables.TOP_PAYMENTS)


TOP_PAYMENTS_BY_TYPE_SQL = """
SELECT order_id, payment_type, payment_value,
       dense_rank() OVER (PARTITION BY payment_type ORDER BY payment_value DESC NULLS LAST)::INT AS rank
FROM order_payments WHERE payment_type <> 'not_defined'
QUALIFY rank <= 10
"""


def category_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales per product category and hour."""
    return materialize_result(spark, data_dir, result_tables.CATEGORY_HOURLY_SALES)


CATEGORY_HOURLY_SALES_SQL = """
SELECT product_category_name, date_trunc('hour', order_purchase_timestamp) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, sum(price::DECIMAL(18, 2))::DOUBLE AS total_selling_value
FROM order_items JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL AND product_category_name <> 'NULL'
GROUP BY product_category_name, window_start
"""


def card_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each item to every payment on its order and discount the price by 5% for credit card payments."""
    return materialize_result(spark, data_dir, result_tables.CARD_DISCOUNTS)


CARD_DISCOUNTS_SQL = """
SELECT order_id, price, payment_type,
       if(payment_type = 'credit_card', round(price::DECIMAL(18, 2) * 0.95, 2)::DOUBLE, price) AS discount_price
FROM order_items JOIN order_payments USING (order_id)
"""


def deduplicated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments by order ID and sequence number, keeping the highest value."""
    return materialize_result(spark, data_dir, result_tables.DEDUPLICATED_PAYMENTS)


DEDUPLICATED_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, max(payment_value) AS payment_value, 1::BIGINT AS row_count
FROM order_payments GROUP BY order_id, payment_sequential
"""


def filled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null product weights and lengths with default values."""
    return materialize_result(spark, data_dir, result_tables.FILLED_PRODUCTS)


FILLED_PRODUCTS_SQL = """
SELECT * REPLACE (coalesce(product_weight_g, 100) AS product_weight_g,
                  coalesce(product_length_cm, 20) AS product_length_cm)
FROM shop_products
"""
