"""Queries that read, write and validate files, topics and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.datasets import (
    CUSTOMERS,
    DATASETS,
    DATE,
    ITEMS,
    ORDERS,
    PAYMENTS,
    STRING,
    Dataset,
    extend_schema,
)
from tillhouse.jobs import quarantine
from tillhouse.jobs.discovery import load_with_inferred_schema
from tillhouse.operators import facts, topic_health
from tillhouse.plans import sql
from tillhouse.plans.workspace import restore_csv_exports, create_broker, create_target
from tillhouse.runtime import create_database
from tillhouse.sinks.tables import TableSpec
from tillhouse.sources import brokers, messages
from tillhouse.sources.snapshot import read_export_lines, read_message_log, read_table
from tillhouse.sources.text_tables import copy_without_header_rows, declare_text_table

MONTHLY_ORDERS = TableSpec(
    "orders_by_month",
    extend_schema(ORDERS.schema, purchase_month=DATE),
    "order_id",
    partition_by=("purchase_month",),
)


def scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into tables using schema inference and report the inferred column types."""
    paths = {
        dataset.name: path
        for dataset, path in restore_csv_exports(spark, data_dir).items()
    }
    return load_with_inferred_schema(
        spark, paths, create_target(spark), file_format="csv"
    )


SCAN_INFERRED_SQL = f"""
WITH lines AS ({sql.LINES}),
names AS (
    SELECT DISTINCT dataset, unnest(fields) AS column_name, generate_subscripts(fields, 1)::INT AS column_position
    FROM lines WHERE line_no = 1),
cells AS (
    SELECT names.*, CASE WHEN line_no > 1 THEN fields[column_position] END AS cell,
           CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN cell END AS digits
    FROM names JOIN lines USING (dataset))
SELECT dataset, column_name, column_position,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(TRY_CAST(digits AS INT)) THEN 'int'
           WHEN count(TRY_CAST(digits AS BIGINT)) THEN 'bigint'
           WHEN count(TRY_CAST(cell AS DOUBLE)) THEN 'double'
           WHEN count(try_strptime(cell, '%Y-%m-%d %H:%M:%S')) THEN 'timestamp'
           ELSE 'string' END AS inferred_type,
       count(cell) AS value_count
FROM cells GROUP BY ALL
"""


def orders_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the order exports in place through an external table."""
    return spark.table(_create_text_table(spark, data_dir, ORDERS))


ORDERS_TEXT_TABLE_SQL = sql.parsed_lines(ORDERS)


def customers_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the customer exports in place through an external table, including any embedded header rows."""
    return spark.table(_create_text_table(spark, data_dir, CUSTOMERS))


CUSTOMERS_TEXT_TABLE_SQL = sql.parsed_lines(CUSTOMERS)


def customers_text_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the customer exports to a new table, dropping embedded header rows and rows with a null ID."""
    source_table = _create_text_table(spark, data_dir, CUSTOMERS)
    return copy_without_header_rows(spark, source_table, f"{source_table}_cleaned")


CUSTOMERS_TEXT_TO_TABLE_SQL = f"""
SELECT * FROM ({CUSTOMERS_TEXT_TABLE_SQL}) WHERE customer_id NOT IN ('customer_id', '"customer_id"')
"""


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each order row as a JSON message, without publishing it."""
    return messages.encode(read_table(spark, data_dir, ORDERS), keep=["order_id"])


_ORDER_FIELDS = ", ".join(
    (
        f"""'"{field.name}":' || to_json({field.name})::VARCHAR"""
        if field.dataType == STRING
        else f"""'"{field.name}":' || strftime({field.name}, '"%Y-%m-%dT%H:%M:%S.%fZ"')"""
    )
    for field in ORDERS.schema
)

ENCODE_MESSAGES_SQL = f"SELECT order_id, '{{' || concat_ws(',', {_ORDER_FIELDS}) || '}}' AS msg_value FROM shop_orders"


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived payment messages into typed rows, keeping their partition and offset for lineage."""
    return messages.decode_records(
        read_message_log(spark, data_dir), PAYMENTS, keep=messages.POSITION_COLUMNS
    )


DECODE_MESSAGES_SQL = sql.decoded_messages(PAYMENTS, *messages.POSITION_COLUMNS)


def publish_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order items to a new topic and read them back."""
    broker = create_broker(spark)
    broker.publish(read_table(spark, data_dir, ITEMS), ITEMS.name)
    return brokers.read_topic(broker, ITEMS.name, ITEMS.schema)


PUBLISH_TOPIC_SQL = "SELECT * FROM order_items"


def read_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str = ITEMS.name,
    schema: StructType = ITEMS.schema,
) -> DataFrame:
    """Read an archived topic (order items by default) from its earliest offsets into a flat, typed DataFrame."""
    return messages.decode(
        messages.filter_topics(read_message_log(spark, data_dir), topic), schema
    )


READ_TOPIC_SQL = sql.decoded_messages(ITEMS)


def write_sorted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders partitioned by purchase month and sorted by ID within each file, then read them back."""
    target = create_target(spark)
    target.write(
        MONTHLY_ORDERS,
        read_table(spark, data_dir, ORDERS).select("*", facts.purchase_month()),
    )
    return target.read(MONTHLY_ORDERS)


WRITE_SORTED_TABLE_SQL = """
SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month FROM shop_orders
"""


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived messages that pass schema validation and return the rest with a rejection reason."""
    return quarantine.load_messages(
        read_message_log(spark, data_dir), create_target(spark)
    )


def _content_errors_sql(dataset: Dataset, texts: list[str]) -> str:
    failed_casts = [
        f"({text} IS NOT NULL AND {column} IS NULL)"
        for text, column in zip(texts, dataset.columns)
    ]
    null_keys = [f"{column} IS NULL" for column in dataset.key]
    return f"WHEN {' OR '.join(failed_casts)} THEN 'bad_value' WHEN {' OR '.join(null_keys)} THEN 'missing_key'"


def _rejected_messages_sql(dataset: Dataset) -> str:
    texts = [f"json_extract_string(doc, '$.{column}')" for column in dataset.columns]
    return f"""
    SELECT topic, partition_no, msg_offset, msg_value,
           CASE WHEN doc IS NULL THEN 'malformed' {_content_errors_sql(dataset, texts)} END AS reason
    FROM ({sql.decoded_messages(dataset, "*")}) WHERE reason IS NOT NULL
    """


QUARANTINE_MESSAGES_SQL = " UNION ALL ".join(map(_rejected_messages_sql, DATASETS))


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV lines that pass schema validation and return the rest with a rejection reason."""
    return quarantine.load_export_lines(
        read_export_lines(spark, data_dir), create_target(spark)
    )


def _rejected_lines_sql(dataset: Dataset) -> str:
    texts = [f"fields[{position + 1}]" for position in range(len(dataset.columns))]
    return f"""
    SELECT file_name, line_no, dataset, line_text,
           CASE WHEN fields[1] = '{dataset.columns[0]}' THEN 'header'
                WHEN len(fields) <> {len(texts)} THEN 'field_count' {_content_errors_sql(dataset, texts)} END AS reason
    FROM ({sql.parsed_lines(dataset, "*")}) WHERE reason IS NOT NULL
    """


QUARANTINE_EXPORT_LINES_SQL = " UNION ALL ".join(map(_rejected_lines_sql, DATASETS))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's fields and JSON types, when they were seen, and whether the schema declares each field."""
    return topic_health.schema_drift(read_message_log(spark, data_dir))


MESSAGE_SCHEMA_DRIFT_SQL = f"""
WITH fields AS (SELECT topic, msg_timestamp, doc, unnest(json_keys(doc)) AS field_name FROM ({sql.MESSAGES}))
SELECT topic, field_name,
       CASE json_type(doc, '$."' || field_name || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
           WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       known.topic IS NOT NULL AS declared,
       count(*) AS message_count, min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen
FROM fields LEFT JOIN ({sql.DECLARED_COLUMNS}) AS known USING (topic, field_name)
GROUP BY ALL
"""


def topic_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages in each topic partition."""
    return topic_health.measure_lateness(read_message_log(spark, data_dir))


TOPIC_LATENESS_SQL = """
WITH lags AS (
    SELECT *, (max(epoch_us(msg_timestamp)) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset)
               - epoch_us(msg_timestamp)) / 1e6 AS seconds
    FROM topic_messages)
SELECT topic, partition_no, count(*) AS message_count, max(msg_offset) AS last_offset,
       count(*) FILTER (seconds > 3600) AS late_count, count(*) FILTER (seconds > 86400) AS very_late_count,
       max(seconds) AS max_lateness_seconds
FROM lags GROUP BY ALL
"""


def _create_text_table(spark: SparkSession, data_dir: str, dataset: Dataset) -> str:
    table_name = f"{create_database(spark, 'exports')}.{dataset.table}"
    declare_text_table(
        spark,
        table_name,
        restore_csv_exports(spark, data_dir, [dataset])[dataset],
        dataset.schema,
    )
    return table_name
