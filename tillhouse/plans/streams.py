"""Replay the streaming jobs over a data folder's historical data, restarting them between chunks.

Historical data arrives out of order, so by default the jobs run here with unbounded lateness and drop no late data.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    CUSTOMERS,
    DATASETS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
)
from tillhouse.jobs import warehouse
from tillhouse.jobs.result_tables import WAREHOUSE_TABLES
from tillhouse.operators.sales import order_spikes
from tillhouse.plans import rules, sql
from tillhouse.plans.application import RESULT_SUMMARY_SQL, WAREHOUSE_SUMMARY_SQL
from tillhouse.plans.customers import FRAUD_ALERTS_SQL
from tillhouse.plans.revenue import PAYMENT_TOTALS_BY_TYPE_SQL
from tillhouse.plans.sales import HOURLY_ORDER_SPIKES_SQL
from tillhouse.plans.workspace import create_warehouse
from tillhouse.runtime import new_work_folder
from tillhouse.sources.brokers import Broker
from tillhouse.sources.messages import POSITION_COLUMNS
from tillhouse.sources.snapshot import read_message_log, read_table, read_tables
from tillhouse.streaming import table_jobs, topic_jobs
from tillhouse.streaming.replay import (
    publish_log_in_chunks,
    replay_broker,
    replay_log,
    replay_table,
)
from tillhouse.streaming.runs import ViewJob


def stream_topics_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all six topics into typed landing tables, and count each table's rows, distinct IDs and nulls."""
    with replay_broker(spark) as broker:
        jobs = topic_jobs.create_landing_jobs(broker, new_work_folder(spark, "landing"))
        publish_log_in_chunks(
            read_message_log(spark, data_dir), broker, jobs.values(), portions=3
        )
    return topic_jobs.build_landing_report(
        {dataset: job.read() for dataset, job in jobs.items()}
    )


STREAM_TOPICS_TO_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{dataset.name}' AS topic, count(*) AS row_count, count(DISTINCT {dataset.columns[0]}) AS id_count,
           {" + ".join(f"count(*) - count({column})" for column in dataset.columns)} AS null_count
    FROM ({sql.decoded_messages(dataset)})
    """ for dataset in DATASETS)


def stream_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the nine result tables from the latest version of each record, and summarize them."""
    return replay_log(
        read_message_log(spark, data_dir), DATASETS, topic_jobs.result_tables
    )


STREAM_RESULT_TABLES_SQL = sql.with_table_overrides(
    RESULT_SUMMARY_SQL, sql.LIVE_INPUT_QUERIES
)


def stream_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the result tables and payment reports in a catalog after every batch, and return table statistics."""
    target = create_warehouse(spark)

    def create_job(broker: Broker, folder: str) -> ViewJob:
        return topic_jobs.result_tables(broker, folder, WAREHOUSE_TABLES).exporting(
            target
        )

    warehouse.create_tables(target)
    replay_log(read_message_log(spark, data_dir), DATASETS, create_job)
    return warehouse.describe_tables(target).select(
        "table_name", "column_count", "row_count", "control_total"
    )


_COLUMN_COUNTS = {
    result.spec.name: len(result.spec.schema) for result in WAREHOUSE_TABLES
}

STREAM_TO_WAREHOUSE_SQL = f"""
SELECT table_name, (MAP {_COLUMN_COUNTS})[table_name] AS column_count, row_count, control_total
FROM ({sql.with_table_overrides(WAREHOUSE_SUMMARY_SQL, sql.LIVE_INPUT_QUERIES)})
"""


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of orders flagged for fraud review as orders, payments and customers arrive and change."""
    return replay_log(
        read_message_log(spark, data_dir),
        [ORDERS, PAYMENTS, CUSTOMERS],
        topic_jobs.fraud_alerts,
    )


STREAM_FRAUD_ALERTS_SQL = sql.with_table_overrides(
    FRAUD_ALERTS_SQL, sql.LIVE_INPUT_QUERIES
)


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of undelivered orders past their estimated delivery date, with their fulfillment stage."""
    return replay_log(
        read_message_log(spark, data_dir), [ORDERS], topic_jobs.overdue_orders
    )


STREAM_OVERDUE_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, order_estimated_delivery_date,
       ((SELECT max(msg_timestamp)::DATE FROM topic_messages WHERE topic = 'orders')
        - order_estimated_delivery_date::DATE)::INT AS days_overdue,
       CASE WHEN order_delivered_carrier_date IS NOT NULL THEN 'transit'
            WHEN order_approved_at IS NOT NULL THEN 'handover' ELSE 'approval' END AS stage
FROM ({sql.LIVE_INPUT_QUERIES[ORDERS]})
WHERE order_status <> 'delivered' AND order_delivered_customer_date IS NULL AND days_overdue > 0
"""


def stream_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each order message with a valid status to a table as it arrives."""
    return replay_log(
        read_message_log(spark, data_dir), [ORDERS], topic_jobs.valid_orders
    )


STREAM_VALID_ORDERS_SQL = sql.with_table_overrides(
    rules.VALID_ORDERS_SQL, {ORDERS: sql.decoded_messages(ORDERS, *POSITION_COLUMNS)}
)


def stream_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delay of each delivery to a table as its message arrives."""
    return replay_log(
        read_message_log(spark, data_dir), [ORDERS], topic_jobs.delivery_delay
    )


STREAM_DELIVERY_DELAY_SQL = sql.with_table_overrides(
    rules.DELIVERY_DELAY_SQL, {ORDERS: sql.decoded_messages(ORDERS, *POSITION_COLUMNS)}
)


def stream_filled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each product message to a table as it arrives, with defaults for missing dimensions."""
    return replay_log(
        read_message_log(spark, data_dir), [PRODUCTS], topic_jobs.filled_products
    )


STREAM_FILLED_PRODUCTS_SQL = sql.with_table_overrides(
    rules.FILLED_PRODUCTS_SQL,
    {PRODUCTS: sql.decoded_messages(PRODUCTS, *POSITION_COLUMNS)},
)


def stream_deduplicated_payments(
    spark: SparkSession, data_dir: str, memory: timedelta | None = None
) -> DataFrame:
    """Deduplicate the payment stream, appending only the first message for each payment to a table."""
    job_factory = partial(topic_jobs.deduplicated_payments, memory=memory)
    return replay_log(read_message_log(spark, data_dir), [PAYMENTS], job_factory)


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of orders with no payment message within 24 hours after purchase."""
    return replay_log(
        read_message_log(spark, data_dir), [ORDERS, PAYMENTS], topic_jobs.unpaid_orders
    )


STREAM_UNPAID_ORDERS_SQL = f"""
SELECT DISTINCT order_id, order_purchase_timestamp FROM ({sql.decoded_messages(ORDERS)}) AS placed
WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL AND NOT EXISTS (
    SELECT * FROM ({sql.decoded_messages(PAYMENTS, "msg_timestamp")})
    WHERE order_id = placed.order_id
      AND msg_timestamp BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 24 HOUR)
"""


def stream_enriched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each item to a table as it arrives, enriched with customer and seller locations."""
    items, orders, customers, sellers = read_tables(
        spark, data_dir, ITEMS, ORDERS, CUSTOMERS, SELLERS
    )
    return replay_table(
        items,
        partial(
            table_jobs.enriched_items,
            orders=orders,
            customers=customers,
            sellers=sellers,
        ),
    )


STREAM_ENRICHED_ITEMS_SQL = rules.ENRICHED_ITEMS_SQL


def stream_card_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the discounted prices of an order's items to a table as each of its payments arrives."""
    payments, items = read_tables(spark, data_dir, PAYMENTS, ITEMS)
    return replay_table(payments, partial(table_jobs.card_discounts, items=items))


STREAM_CARD_DISCOUNTS_SQL = rules.CARD_DISCOUNTS_SQL


def stream_customer_hourly_value(
    spark: SparkSession, data_dir: str, lateness: timedelta | None = None
) -> DataFrame:
    """Update each customer's hourly order value as orders arrive."""
    orders, items = read_tables(spark, data_dir, ORDERS, ITEMS)
    return replay_table(
        orders,
        partial(table_jobs.customer_hourly_value, items=items, lateness=lateness),
    )


STREAM_CUSTOMER_HOURLY_VALUE_SQL = rules.CUSTOMER_HOURLY_VALUE_SQL


def stream_category_hourly_sales(
    spark: SparkSession, data_dir: str, lateness: timedelta | None = None
) -> DataFrame:
    """Update each category's hourly sales as orders arrive."""
    orders, items, products = read_tables(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    job_factory = partial(
        table_jobs.category_hourly_sales,
        items=items,
        products=products,
        lateness=lateness,
    )
    return replay_table(orders, job_factory)


STREAM_CATEGORY_HOURLY_SALES_SQL = rules.CATEGORY_HOURLY_SALES_SQL


def stream_hourly_order_spikes(
    spark: SparkSession, data_dir: str, lateness: timedelta | None = None
) -> DataFrame:
    """Update hourly order counts as orders arrive, and flag the hours that spike."""
    job_factory = partial(table_jobs.hourly_order_counts, lateness=lateness)
    return order_spikes(replay_table(read_table(spark, data_dir, ORDERS), job_factory))


STREAM_HOURLY_ORDER_SPIKES_SQL = HOURLY_ORDER_SPIKES_SQL


def stream_top_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top ten payment values per payment type as payments arrive."""
    return replay_table(read_table(spark, data_dir, PAYMENTS), table_jobs.top_payments)


STREAM_TOP_PAYMENTS_SQL = rules.TOP_PAYMENTS_BY_TYPE_SQL


def stream_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the totals per payment type as payments arrive, accounting for duplicates and corrections."""
    return replay_table(
        read_table(spark, data_dir, PAYMENTS), table_jobs.payment_totals
    )


STREAM_PAYMENT_TOTALS_SQL = PAYMENT_TOTALS_BY_TYPE_SQL


def stream_rapid_repeat_orders(
    spark: SparkSession, data_dir: str, lateness: timedelta | None = None
) -> DataFrame:
    """Append an alert for each pair of orders by the same unique customer within 24 hours, once both have arrived."""
    orders, customers = read_tables(spark, data_dir, ORDERS, CUSTOMERS)
    return replay_table(
        orders,
        partial(table_jobs.rapid_repeats, customers=customers, lateness=lateness),
    )


STREAM_RAPID_REPEATS_SQL = f"""
WITH {sql.CLEAN_TABLES}
SELECT earlier.order_id AS earlier_order_id, later.order_id AS later_order_id, customer_unique_id,
       (epoch_us(later.purchased) - epoch_us(earlier.purchased)) // 1000000 AS gap_seconds
FROM purchases AS earlier JOIN purchases AS later USING (customer_unique_id)
WHERE (earlier.purchased, earlier.order_id) < (later.purchased, later.order_id)
  AND later.purchased <= earlier.purchased + INTERVAL 24 HOUR
"""
