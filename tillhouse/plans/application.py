"""Queries that run the application end to end or from an individual stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import DATASETS
from tillhouse.jobs import application
from tillhouse.jobs.result_tables import (
    RESULT_TABLES,
    WAREHOUSE_TABLES,
    summarize,
    write_result_tables,
)
from tillhouse.operators.topic_health import field_presence
from tillhouse.plans import revenue, rules, sql
from tillhouse.plans.workspace import restore_csv_exports, create_target
from tillhouse.runtime import new_work_folder
from tillhouse.settings import load_settings, write_folder_settings
from tillhouse.sources.snapshot import read_message_log, read_all_tables

RULE_STATEMENTS = {
    "filtered_orders": rules.VALID_ORDERS_SQL,
    "enriched_orders_items": rules.ENRICHED_ITEMS_SQL,
    "customer_score_data": rules.CUSTOMER_HOURLY_VALUE_SQL,
    "delivery_stat": rules.DELIVERY_DELAY_SQL,
    "high_value_order_stat": rules.TOP_PAYMENTS_BY_TYPE_SQL,
    "top_selling_product_category": rules.CATEGORY_HOURLY_SALES_SQL,
    "credit_card_dscns": rules.CARD_DISCOUNTS_SQL,
    "order_pymnts_dedup": rules.DEDUPLICATED_PAYMENTS_SQL,
    "products_cleaned": rules.FILLED_PRODUCTS_SQL,
    "total_payment_by_type": revenue.PAYMENT_TOTALS_BY_TYPE_SQL,
    "overall_top_transactions": revenue.TOP_PAYMENTS_OVERALL_SQL,
}

_SUMMARIES = {result: f"""
    SELECT '{result.spec.name}' AS table_name, count(*) AS row_count,
           coalesce(sum({result.control_column or 0}::DECIMAL(18, 2)), 0)::DOUBLE AS control_total
    FROM ({RULE_STATEMENTS[result.spec.name]})
    """ for result in WAREHOUSE_TABLES}

RESULT_SUMMARY_SQL = " UNION ALL ".join(_SUMMARIES[result] for result in RESULT_TABLES)
WAREHOUSE_SUMMARY_SQL = " UNION ALL ".join(_SUMMARIES.values())


def files_to_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV exports to their topics, build the nine result tables and return their summary."""
    return application.run(spark, _write_export_settings(spark, data_dir))


FILES_TO_RESULT_TABLES_SQL = sql.with_table_overrides(
    RESULT_SUMMARY_SQL, {dataset: sql.exported_records(dataset) for dataset in DATASETS}
)


def ingest_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV exports to their topics, and count the messages that contain each field."""
    settings = load_settings(spark, _write_export_settings(spark, data_dir))
    return field_presence(application.ingest(spark, settings.inputs, settings.broker))


INGEST_DATASETS_SQL = " UNION ALL ".join(f"""
    SELECT '{dataset.name}' AS topic, unnest({dataset.columns}) AS field_name, count(*) AS message_count,
           unnest([{", ".join(f"count({column})" for column in dataset.columns)}]) AS present_count
    FROM ({sql.exported_records(dataset)})
    """ for dataset in DATASETS)


def topics_to_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result and audit tables from all archived messages, and summarize the nine result tables."""
    return application.transform(
        read_message_log(spark, data_dir), create_target(spark)
    )


TOPICS_TO_RESULT_TABLES_SQL = sql.with_table_overrides(
    RESULT_SUMMARY_SQL, {dataset: sql.decoded_messages(dataset) for dataset in DATASETS}
)


def clean_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and summarize the nine result tables, excluding duplicates and invalid orders."""
    target = create_target(spark)
    write_result_tables(
        spark, read_all_tables(spark, data_dir), target, clean=True, audit=False
    )
    return summarize(target.read)


CLEAN_RESULT_TABLES_SQL = sql.with_table_overrides(
    RESULT_SUMMARY_SQL, sql.CLEANED_INPUT_QUERIES
)


def _write_export_settings(spark: SparkSession, data_dir: str) -> str:
    return write_folder_settings(
        spark,
        new_work_folder(spark, "application"),
        restore_csv_exports(spark, data_dir),
    )
