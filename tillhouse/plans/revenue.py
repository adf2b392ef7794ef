"""Reports on payments and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from tillhouse.jobs import result_tables
from tillhouse.operators import revenue
from tillhouse.plans.sql import CLEAN_TABLES, DAYS_LATE
from tillhouse.plans.workspace import materialize_result
from tillhouse.sources.snapshot import read_tables


def payment_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum deduplicated payments by payment type."""
    return materialize_result(spark, data_dir, result_tables.PAYMENT_TOTALS)


PAYMENT_TOTALS_BY_TYPE_SQL = f"""
WITH {CLEAN_TABLES}
SELECT payment_type, count(*) AS payment_count, coalesce(sum(amount), 0)::DOUBLE AS total_value FROM kept GROUP BY ALL
"""


def top_payments_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest payments."""
    return materialize_result(spark, data_dir, result_tables.LARGEST_PAYMENTS)


TOP_PAYMENTS_OVERALL_SQL = f"""
WITH {CLEAN_TABLES}
SELECT row_number() OVER (ORDER BY amount DESC, order_id, payment_sequential)::INT AS rank, * EXCLUDE (amount)
FROM kept WHERE amount IS NOT NULL QUALIFY rank <= 10
"""


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized fact table with customer, item, payment and delivery delay columns, one row per order."""
    return revenue.order_facts(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PAYMENTS, CUSTOMERS)
    )


ORDER_FACTS_SQL = f"""
WITH {CLEAN_TABLES}
SELECT order_id, order_status, order_purchase_timestamp, customer_unique_id, customer_state,
       (SELECT count(*) FROM items WHERE order_id = placed.order_id) AS item_count,
       (SELECT count(DISTINCT seller_id) FROM items WHERE order_id = placed.order_id) AS seller_count,
       coalesce(order_value, 0)::DOUBLE AS order_value,
       (SELECT count(*) FROM kept WHERE order_id = placed.order_id) AS payment_count,
       coalesce((SELECT sum(amount) FROM kept WHERE order_id = placed.order_id), 0)::DOUBLE AS paid_value,
       {DAYS_LATE} AS delivery_delay
FROM (SELECT DISTINCT * FROM shop_orders) AS placed
LEFT JOIN accounts USING (customer_id) LEFT JOIN order_values USING (order_id)
"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment total does not match their item total."""
    return revenue.payment_reconciliation(
        *read_tables(spark, data_dir, ITEMS, PAYMENTS)
    )


PAYMENT_RECONCILIATION_SQL = f"""
WITH {CLEAN_TABLES},
ordered AS (SELECT order_id, coalesce(order_value, 0) AS due FROM order_values),
received AS (SELECT order_id, coalesce(sum(amount), 0) AS paid FROM kept GROUP BY ALL)
SELECT order_id, coalesce(due, 0)::DOUBLE AS order_value, coalesce(paid, 0)::DOUBLE AS paid_value,
       (coalesce(paid, 0) - coalesce(due, 0))::DOUBLE AS difference,
       CASE WHEN due IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment'
            WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS issue
FROM ordered FULL JOIN received USING (order_id) WHERE due IS DISTINCT FROM paid
"""


def card_discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly cost of the credit card discount."""
    return revenue.card_discount_cost(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PAYMENTS)
    )


CARD_DISCOUNT_COST_SQL = f"""
WITH {CLEAN_TABLES},
card_orders AS (SELECT DISTINCT order_id, true AS by_card FROM kept WHERE payment_type = 'credit_card'),
sold AS (
    SELECT purchase_month, price, by_card, if(by_card, round(price * 0.95, 2), price) AS net
    FROM items JOIN dated USING (order_id) LEFT JOIN card_orders USING (order_id) WHERE price IS NOT NULL)
SELECT purchase_month, count(*) AS item_count, count(*) FILTER (by_card) AS discounted_count,
       sum(price)::DOUBLE AS gross_sales, sum(net)::DOUBLE AS net_sales, sum(price - net)::DOUBLE AS discount_cost
FROM sold GROUP BY ALL
"""
