"""Sales reports over valid orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    Dataset,
)
from tillhouse.jobs import sales_history
from tillhouse.operators import dashboard, sales
from tillhouse.plans.customers import FRAUD_ALERTS_SQL
from tillhouse.plans.sql import CLEAN_TABLES, LIVE_INPUT_QUERIES, decoded_messages
from tillhouse.plans.workspace import create_target
from tillhouse.sinks.tables import TableSpec
from tillhouse.sources.snapshot import read_message_log, read_table, read_tables


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and average order value per month."""
    return sales.average_order_value(*read_tables(spark, data_dir, ORDERS, ITEMS))


AVERAGE_ORDER_VALUE_SQL = f"""
WITH {CLEAN_TABLES}
SELECT purchase_month, count(*) AS order_count, sum(order_value)::DOUBLE AS total_value,
       total_value / order_count AS mean_order_value
FROM dated JOIN order_values USING (order_id) WHERE order_value IS NOT NULL GROUP BY purchase_month
"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by all-time sales."""
    return sales.top_categories(*read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS))


TOP_CATEGORIES_SQL = f"""
WITH {CLEAN_TABLES}
SELECT product_category_name, count(*) AS item_count, sum(price)::DOUBLE AS total_selling_value,
       dense_rank() OVER (ORDER BY sum(price) DESC)::INT AS rank
FROM items JOIN valid USING (order_id) JOIN categories USING (product_id)
WHERE price IS NOT NULL GROUP BY product_category_name QUALIFY rank <= 10
"""


def top_categories_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by sales for each hour."""
    return sales.top_categories_hourly(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    )


TOP_CATEGORIES_HOURLY_SQL = f"""
WITH {CLEAN_TABLES}
SELECT window_start, product_category_name, sum(price)::DOUBLE AS total_selling_value,
       dense_rank() OVER (PARTITION BY window_start ORDER BY sum(price) DESC)::INT AS rank
FROM items JOIN dated USING (order_id) JOIN categories USING (product_id)
WHERE price IS NOT NULL GROUP BY window_start, product_category_name QUALIFY rank <= 3
"""


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer state and seller state."""
    return sales.regional_sales(
        *read_tables(spark, data_dir, ITEMS, ORDERS, CUSTOMERS, SELLERS)
    )


REGIONAL_SALES_SQL = f"""
WITH {CLEAN_TABLES}
SELECT customer_state, seller_state, count(*) AS item_count, coalesce(sum(price), 0)::DOUBLE AS total_price
FROM items JOIN valid USING (order_id) JOIN accounts USING (customer_id) JOIN sellers USING (seller_id)
GROUP BY ALL
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (customer, hour) pairs by total order value."""
    return sales.top_customers(*read_tables(spark, data_dir, ORDERS, ITEMS))


TOP_CUSTOMERS_SQL = f"""
WITH {CLEAN_TABLES}
SELECT row_number() OVER (ORDER BY sum(order_value) DESC, customer_id, window_start)::INT AS rank,
       customer_id, window_start, sum(order_value)::DOUBLE AS total_order_value
FROM dated JOIN order_values USING (order_id)
WHERE customer_id IS NOT NULL AND order_value IS NOT NULL GROUP BY customer_id, window_start QUALIFY rank <= 10
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, customer state and category, with subtotals at each level for dashboards."""
    return sales.sales_rollup(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS, PRODUCTS)
    )


SALES_ROLLUP_SQL = f"""
WITH {CLEAN_TABLES}
SELECT (3 - bit_count(grouping(purchase_month, customer_state, product_category_name)))::INT AS detail_level,
       purchase_month, customer_state, product_category_name, count(*) AS item_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0)::DOUBLE AS total_price
FROM items JOIN dated USING (order_id) LEFT JOIN accounts USING (customer_id) LEFT JOIN categories USING (product_id)
GROUP BY ROLLUP (purchase_month, customer_state, product_category_name) HAVING item_count > 0
"""


def hourly_order_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly order counts with the same-hour average over the previous 28 days and flag spikes."""
    return sales.order_spikes(
        sales.hourly_order_counts(read_table(spark, data_dir, ORDERS))
    )


HOURLY_ORDER_SPIKES_SQL = f"""
WITH {CLEAN_TABLES},
hours AS (SELECT window_start, count(*) AS order_count FROM dated GROUP BY ALL),
compared AS (
    SELECT *, CASE WHEN window_start - INTERVAL 28 DAY >= (SELECT min(window_start) FROM hours) THEN (
        SELECT coalesce(sum(order_count), 0) FROM hours
        WHERE hour(window_start) = hour(this.window_start)
          AND window_start BETWEEN this.window_start - INTERVAL 28 DAY AND this.window_start - INTERVAL 1 DAY
    ) END AS earlier
    FROM hours AS this)
SELECT window_start, order_count, earlier / 28 AS baseline,
       coalesce(order_count >= 5 AND 28 * order_count > 3 * earlier, false) AS is_spike
FROM compared
"""


def daily_kpis(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Write and return the dashboard's daily KPI table: orders, sales, fraud alerts, new customers and backlog."""
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, PAYMENTS, CUSTOMERS)
    kpis = dashboard.daily_kpis(*tables, first_day, last_day)
    target = create_target(spark)
    spec = TableSpec.for_rows("daily_kpis", kpis)
    target.write(spec, kpis)
    return target.read(spec)


DAILY_KPIS_SQL = f"""
WITH {CLEAN_TABLES},
days AS (SELECT DATE '2024-01-01' + unnest(range(366))::INT AS kpi_date),
firsts AS (SELECT min(purchased)::DATE AS day FROM purchases GROUP BY customer_unique_id),
so_far AS (
    SELECT kpi_date, kpi_date - purchased::DATE AS age, order_value, alerts.order_id AS alert,
           coalesce(order_delivered_customer_date::DATE > kpi_date, order_status <> 'delivered') AS is_open,
           order_estimated_delivery_date::DATE <= kpi_date AS is_due
    FROM dated LEFT JOIN order_values USING (order_id) LEFT JOIN ({FRAUD_ALERTS_SQL}) AS alerts USING (order_id)
    RIGHT JOIN days ON purchased::DATE <= kpi_date)
SELECT kpi_date, count(*) FILTER (age = 0) AS order_count, count(alert) FILTER (age = 0) AS alert_count,
       coalesce(sum(order_value) FILTER (age = 0), 0)::DOUBLE AS total_value,
       coalesce(sum(order_value) FILTER (age < 7), 0)::DOUBLE AS value_7d,
       (SELECT count(*) FROM firsts WHERE day = kpi_date) AS new_persons,
       count(*) FILTER (is_open) AS open_count, count(*) FILTER (is_open AND is_due) AS overdue_count
FROM so_far GROUP BY kpi_date
"""


def sales_as_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sold item to its customer location, seller location and product category as of purchase time."""
    return sales_history.sales_as_of_purchase(
        read_message_log(spark, data_dir), create_target(spark)
    )


def _as_of_purchase_sql(dataset: Dataset) -> str:
    sort_key = "(msg_timestamp, partition_no, msg_offset)"
    return f"""
    SELECT coalesce(max_by(sent, {sort_key}) FILTER (msg_timestamp <= order_purchase_timestamp), min_by(sent, {sort_key}))
    FROM ({decoded_messages(dataset, "msg_timestamp", "partition_no", "msg_offset")}) AS sent
    WHERE sent.{dataset.key[0]} = sold.{dataset.key[0]}
    """


SALES_AS_OF_PURCHASE_SQL = f"""
WITH sold AS (
    SELECT * FROM ({LIVE_INPUT_QUERIES[ITEMS]}) JOIN ({LIVE_INPUT_QUERIES[ORDERS]}) USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL)
SELECT order_id, order_item_id, order_purchase_timestamp, price, buyer.customer_city, buyer.customer_state,
       seller.seller_city, seller.seller_state, product.product_category_name
FROM (SELECT *, ({_as_of_purchase_sql(CUSTOMERS)}) AS buyer, ({_as_of_purchase_sql(SELLERS)}) AS seller, ({_as_of_purchase_sql(PRODUCTS)}) AS product
      FROM sold)
"""
