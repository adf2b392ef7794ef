"""Streaming jobs that read JSON messages from a broker, starting at the earliest offsets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS, ORDERS, PAYMENTS, PRODUCTS, Dataset
from tillhouse.functions.times import to_micros
from tillhouse.incremental.alerts import FraudAlerts, OverdueOrders
from tillhouse.incremental.live_results import LiveResultTables
from tillhouse.incremental.payments import UnpaidOrders
from tillhouse.jobs.result_tables import RESULT_TABLES, ResultTable
from tillhouse.operators import cleaning, rules
from tillhouse.sources.brokers import Broker
from tillhouse.sources.messages import POSITION_COLUMNS, decode
from tillhouse.streaming.runs import AppendJob, StreamJob, ViewJob, deduplicate_stream


def create_landing_jobs(broker: Broker, folder: str) -> dict[Dataset, StreamJob]:
    """Create one job per topic that appends every message, valid or not, as one row of a typed landing table."""
    return {
        dataset: AppendJob(_records(broker, dataset), f"{folder}/{dataset.table}")
        for dataset in DATASETS
    }


def build_landing_report(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return each landing table's row count, distinct ID count (first column) and null count (all columns)."""

    def compute_metrics(dataset: Dataset, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(dataset.name).alias("topic"),
            F.count("*").alias("row_count"),
            F.count_distinct(dataset.columns[0]).alias("id_count"),
            sum(
                F.count_if(F.col(col_name).isNull()) for col_name in dataset.columns
            ).alias("null_count"),
        )

    return reduce(
        DataFrame.unionByName,
        (compute_metrics(dataset, df) for dataset, df in tables.items()),
    )


def valid_orders(broker: Broker, folder: str) -> StreamJob:
    """Append every order message that has a valid status, with its position in the topic."""
    return AppendJob(
        cleaning.valid_orders(_records(broker, ORDERS, *POSITION_COLUMNS)), folder
    )


def delivery_delay(broker: Broker, folder: str) -> StreamJob:
    """Append the delay of every order message that reports a delivery, with its position in the topic."""
    return AppendJob(
        rules.delivery_delay(_records(broker, ORDERS, *POSITION_COLUMNS)), folder
    )


def filled_products(broker: Broker, folder: str) -> StreamJob:
    """Append every product message with its position in the topic, filling missing dimensions with defaults."""
    return AppendJob(
        cleaning.filled_products(_records(broker, PRODUCTS, *POSITION_COLUMNS)), folder
    )


def deduplicated_payments(
    broker: Broker, folder: str, *, memory: timedelta | None
) -> StreamJob:
    """Append the first message for each payment key, dropping later redeliveries and conflicting duplicates.

    ``memory`` is the watermark delay on the message timestamp: keys stay in state for that long, and messages behind
    the watermark are dropped. With ``None``, late messages are kept and state grows unbounded, by one key per payment.
    """
    key_columns = list(PAYMENTS.key)
    payments = _records(broker, PAYMENTS, "msg_timestamp").dropna(subset=key_columns)
    if memory is not None:
        payments = payments.withWatermark(
            "msg_timestamp", f"{to_micros(memory)} microseconds"
        )
    return AppendJob(
        deduplicate_stream(
            payments, key_columns, within_watermark=memory is not None
        ).select(PAYMENTS.columns),
        folder,
    )


def unpaid_orders(
    broker: Broker, folder: str, deadline: timedelta = timedelta(hours=24)
) -> ViewJob:
    """Maintain a table of orders that are not followed by a payment message within ``deadline``."""
    messages = broker.stream(ORDERS.name, PAYMENTS.name)
    return ViewJob(
        messages,
        folder,
        UnpaidOrders(messages.sparkSession, f"{folder}/tables", deadline),
    )


def overdue_orders(broker: Broker, folder: str) -> ViewJob:
    """Maintain a table of open orders that are past their estimated delivery date."""
    messages = broker.stream(ORDERS.name)
    return ViewJob(
        messages, folder, OverdueOrders(messages.sparkSession, f"{folder}/tables")
    )


def fraud_alerts(broker: Broker, folder: str) -> ViewJob:
    """Maintain a table of orders that have a top-ranked payment for its type or are rapid repeat purchases."""
    messages = broker.stream(*(dataset.name for dataset in FraudAlerts.DATASETS))
    return ViewJob(
        messages, folder, FraudAlerts(messages.sparkSession, f"{folder}/tables")
    )


def result_tables(
    broker: Broker, folder: str, results: Sequence[ResultTable] = RESULT_TABLES
) -> ViewJob:
    """Incrementally update the result tables from all six topics."""
    messages = broker.stream(*(dataset.name for dataset in DATASETS))
    return ViewJob(
        messages,
        folder,
        LiveResultTables(messages.sparkSession, f"{folder}/tables", results),
    )


def _records(broker: Broker, dataset: Dataset, *metadata_columns: str) -> DataFrame:
    return decode(broker.stream(dataset.name), dataset.schema, metadata_columns)
