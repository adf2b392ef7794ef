"""Tests for streaming jobs covering restarts, batch retries and late data."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_shop import generate_edge_case_tables
from tests.events import recorded
from tests.support import (
    at,
    make_df,
    make_message,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)
from tillhouse.datasets import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from tillhouse.plans import sql, streams
from tillhouse.sources.brokers import FolderBroker, read_folder_stream
from tillhouse.sources.messages import LOG_SCHEMA
from tillhouse.streaming import table_jobs, topic_jobs
from tillhouse.streaming.runs import AppendJob, catch_up


class OrderInbox:
    """A file-based streaming source for one customer's orders, specified by order ID and purchase time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)

    def stream(self):
        return read_folder_stream(self.spark, self.folder, ORDERS.schema)

    def receive(self, **purchase_times):
        defaults = {"customer_id": "c", "order_status": "shipped"}
        rows = [
            {**defaults, "order_id": order_id, PURCHASED_AT: at(ts)}
            for order_id, ts in purchase_times.items()
        ]
        make_df(self.spark, ORDERS, rows).write.mode("append").parquet(self.folder)


@pytest.fixture
def inbox(spark, tmp_path):
    return OrderInbox(spark, tmp_path / "inbox")


@pytest.fixture
def hourly_value(spark):
    rows = [
        {"order_id": order_id, "price": 10**n, "freight_value": 0}
        for n, order_id in enumerate("abcd")
    ]
    return partial(table_jobs.customer_hourly_value, items=make_df(spark, ITEMS, rows))


@pytest.fixture
def rapid_repeats(spark):
    return partial(
        table_jobs.rapid_repeats,
        customers=make_df(
            spark, CUSTOMERS, [{"customer_id": "c", CUSTOMER_UNIQUE_ID: "u"}] * 2
        ),
    )


def simulate_crash_and_restart(job):
    """Restart a job as if it had crashed after writing the first batch but before committing it."""
    for commit_file in Path(job.folder, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    query = job.start()
    query.awaitTermination()
    assert query.recentProgress[0].batchId == 0


def test_retried_batch_is_appended_once(inbox, tmp_path):
    job = AppendJob(inbox.stream(), str(tmp_path / "job"))
    inbox.receive(a="2024-05-01")
    job.catch_up()
    inbox.receive(b="2024-05-01")
    simulate_crash_and_restart(job)
    assert collect_sorted_rows(job.read(), "order_id") == [("a",), ("b",)]


def test_retried_batch_is_aggregated_once(inbox, tmp_path, hourly_value):
    job = hourly_value(inbox.stream(), str(tmp_path / "job"), lateness=None)
    inbox.receive(a="2024-05-01 10:00")
    job.catch_up()
    inbox.receive(b="2024-05-01 10:30")
    simulate_crash_and_restart(job)
    assert collect_sorted_rows(job.read(), "total_order_value") == [(11,)]


def test_late_orders_are_dropped_only_when_older_than_watermark(
    inbox, tmp_path, hourly_value
):
    job = hourly_value(
        inbox.stream(), str(tmp_path / "job"), lateness=timedelta(days=1)
    )
    inbox.receive(a="2024-05-01 10:00", b="2024-05-05 10:30")
    job.catch_up()
    inbox.receive(c="2024-05-01 10:00", d="2024-05-05 10:00")
    job.catch_up()
    assert collect_sorted_rows(job.read(), "total_order_value") == [(1,), (1010,)]


def test_order_counts_deduplicate_across_batches(inbox, tmp_path):
    job = table_jobs.hourly_order_counts(
        inbox.stream(), str(tmp_path / "job"), lateness=timedelta(days=1)
    )
    inbox.receive(a="2024-05-01 10:00")
    job.catch_up()
    inbox.receive(a="2024-05-01 10:00", b="2024-05-01 10:59")
    job.catch_up()
    assert collect_sorted_rows(job.read()) == [(at("2024-05-01 10:00"), 2)]


def test_rapid_repeats_match_across_batches_without_rescanning_old_purchases(
    spark, inbox, tmp_path, rapid_repeats
):
    # Daylight saving time starts in the session time zone during this 24-hour window.
    job = rapid_repeats(
        inbox.stream(), str(tmp_path / "job"), lateness=timedelta(days=3)
    )
    inbox.receive(b="2024-03-10 12:00", c="2024-03-10 12:00:01")
    job.catch_up()
    inbox.receive(a="2024-03-09 12:00", b="2024-03-10 12:00", d="2024-06-01")
    job.catch_up()
    assert collect_sorted_rows(job.read()) == [
        ("a", "b", "u", 86400),
        ("b", "c", "u", 1),
    ]

    inbox.receive(too_late="2024-03-10 12:00", e="2024-06-01")
    with recorded(spark, tmp_path / "events") as metrics:
        job.catch_up()
    assert collect_sorted_rows(job.read())[2:] == [("d", "e", "u", 0)]
    assert 0 < metrics.rows_scanned("/purchases/") <= 2


@pytest.mark.parametrize(
    ("memory", "values"), [(None, [1, 2]), (timedelta(days=2), [1, 2, 4])]
)
def test_payment_deduplication_keeps_first_record_until_state_expires(
    spark, tmp_path, memory, values
):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    batches = [
        [(1, "a", "2024-05-01"), (2, "b", "2024-06-01")],
        [(3, "b", "2024-06-02"), (4, "a", "2024-06-02")],
    ]
    for batch in batches:
        rows = [
            make_message(
                PAYMENTS,
                n,
                sent_at,
                {"order_id": order_id, "payment_sequential": 1, "payment_value": n},
            )
            for n, order_id, sent_at in batch
        ]
        broker.mirror(make_df(spark, LOG_SCHEMA, rows))
        job = topic_jobs.deduplicated_payments(
            broker, str(tmp_path / "job"), memory=memory
        )
        job.catch_up()
    assert collect_sorted_rows(job.read(), "payment_value") == [
        (value,) for value in values
    ]


def test_payment_deduplication_emits_one_input_record_per_key(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, generate_edge_case_tables(seed=4))
    input_rows = {
        row
        for row in collect_sorted_rows(
            run_sql(data_dir, sql.decoded_messages(PAYMENTS))
        )
        if None not in row[:2]
    }
    output_rows = collect_sorted_rows(
        streams.stream_deduplicated_payments(spark, data_dir)
    )
    assert set(output_rows) <= input_rows
    assert [row[:2] for row in output_rows] == sorted({row[:2] for row in input_rows})


def test_job_overrides_shuffle_partitions_without_changing_session_config(
    spark, inbox, tmp_path
):
    inbox.receive(a="2024-05-01")
    query = table_jobs.hourly_order_counts(
        inbox.stream(), str(tmp_path / "job"), lateness=None
    ).start(partitions=3)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_job_with_trigger_interval_stays_active(inbox, tmp_path):
    job = AppendJob(inbox.stream(), str(tmp_path / "job"))
    query = job.start(interval="100 milliseconds")
    try:
        inbox.receive(a="2024-05-01")
        query.processAllAvailable()
        assert query.isActive and collect_sorted_rows(job.read(), "order_id") == [
            ("a",)
        ]
    finally:
        query.stop()


def test_failed_job_raises_and_leaves_no_active_queries(spark, inbox, tmp_path):
    inbox.receive(a="2024-05-01")
    failing_stream = inbox.stream().selectExpr(
        "string(raise_error('disk full')) AS order_id"
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        catch_up(
            [
                AppendJob(failing_stream, str(tmp_path / "bad")),
                AppendJob(inbox.stream(), str(tmp_path / "good")),
            ]
        )
    assert spark.streams.active == []
