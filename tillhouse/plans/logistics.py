"""Reports on deliveries and freight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, SELLERS
from tillhouse.operators import logistics
from tillhouse.plans.sql import CLEAN_TABLES, decoded_messages
from tillhouse.sources.messages import decode_records
from tillhouse.sources.snapshot import read_message_log, read_table, read_tables


def average_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delivery delay and late delivery rate per purchase month."""
    return logistics.average_delivery_delay(read_table(spark, data_dir, ORDERS))


AVERAGE_DELIVERY_DELAY_SQL = f"""
WITH {CLEAN_TABLES}
SELECT purchase_month, count(*) AS delivery_count, avg(days_late) AS mean_delay_days,
       avg((days_late > 0)::INT) AS late_share
FROM dated WHERE days_late IS NOT NULL GROUP BY ALL
"""


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, carrier handover time and late delivery rate per seller."""
    return logistics.seller_scorecard(*read_tables(spark, data_dir, ORDERS, ITEMS))


SELLER_SCORECARD_SQL = f"""
WITH {CLEAN_TABLES},
sold AS (SELECT * FROM items JOIN valid USING (order_id)),
by_item AS (
    SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
           coalesce(sum(price), 0)::DOUBLE AS total_price,
           avg((order_delivered_carrier_date > shipping_limit_date)::INT) AS late_handover_share
    FROM sold GROUP BY ALL),
by_order AS (
    SELECT seller_id, avg((days_late > 0)::INT) AS late_delivery_share,
           median((epoch_us(order_delivered_carrier_date) - epoch_us(purchased)) / 3600e6) AS median_handover_hours
    FROM (SELECT DISTINCT seller_id, order_id FROM sold) JOIN valid USING (order_id) GROUP BY ALL)
SELECT * FROM by_item JOIN by_order USING (seller_id)
"""


def delivery_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery time percentiles and late delivery rate per lane (seller state to customer state)."""
    return logistics.delivery_lane_performance(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS, SELLERS)
    )


DELIVERY_LANE_PERFORMANCE_SQL = f"""
WITH {CLEAN_TABLES},
trips AS (
    SELECT DISTINCT seller_state, customer_state, order_id, days_late,
           (epoch_us(order_delivered_customer_date) - epoch_us(purchased)) / 86400e6 AS days
    FROM dated JOIN items USING (order_id) JOIN accounts USING (customer_id) JOIN sellers USING (seller_id)
    WHERE days_late IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL)
SELECT seller_state, customer_state, count(*) AS order_count, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.9) AS p90_days, avg((days_late > 0)::INT) AS late_share
FROM trips GROUP BY ALL
"""


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean approval, handover and transit times per month, with counts of incomplete stages."""
    return logistics.fulfilment_stage_times(read_table(spark, data_dir, ORDERS))


FULFILMENT_STAGE_TIMES_SQL = f"""
WITH {CLEAN_TABLES},
stages AS (
    SELECT purchase_month, 'approval' AS stage, purchased AS began, order_approved_at AS ended FROM dated
    UNION ALL SELECT purchase_month, 'handover', order_approved_at, order_delivered_carrier_date FROM dated
    UNION ALL SELECT purchase_month, 'transit', order_delivered_carrier_date, order_delivered_customer_date FROM dated)
SELECT purchase_month, stage, count(began) FILTER (ended IS NULL) AS open_count,
       count(*) FILTER (ended < began) AS reversed_count, count(*) FILTER (ended >= began) AS completed_count,
       avg(epoch_us(ended) - epoch_us(began)) FILTER (ended >= began) / 3600e6 AS mean_hours
FROM stages GROUP BY ALL
"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's status history from the order topic, with start and end times per status."""
    return logistics.status_history(
        decode_records(
            read_message_log(spark, data_dir), ORDERS, keep=["msg_timestamp"]
        )
    )


ORDER_STATUS_HISTORY_SQL = f"""
SELECT order_id, order_status, min(msg_timestamp) AS entered_at,
       lead(min(msg_timestamp)) OVER statuses AS left_at, lead(order_status) OVER statuses AS next_status
FROM ({decoded_messages(ORDERS, "msg_timestamp")})
WHERE order_id IS NOT NULL AND order_status IS NOT NULL GROUP BY order_id, order_status
WINDOW statuses AS (PARTITION BY order_id ORDER BY min(msg_timestamp), order_status)
"""


def freight_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight charges by product weight, grouping imputed weights separately."""
    return logistics.freight_by_weight(
        *read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    )


FREIGHT_BY_WEIGHT_SQL = f"""
WITH {CLEAN_TABLES}
SELECT ceil(coalesce(product_weight_g, 100) / 1000)::INT AS weight_kg, product_weight_g IS NULL AS weight_defaulted,
       count(*) AS item_count, sum(freight_value)::DOUBLE AS total_freight, total_freight / item_count AS mean_freight
FROM items JOIN valid USING (order_id) JOIN products USING (product_id)
WHERE freight_value IS NOT NULL GROUP BY weight_kg, weight_defaulted
"""
