"""Tests for per-batch scan and shuffle volume with a large history or skewed keys, with automatic broadcast joins disabled."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.events import recorded
from tests.support import (
    at,
    make_df,
    make_message,
    collect_sorted_rows,
    session_settings,
)
from tillhouse.datasets import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    CUSTOMER_UNIQUE_ID,
    PRODUCTS,
    PURCHASED_AT,
    SELLERS,
)
from tillhouse.incremental.loads import OffsetLoader
from tillhouse.incremental.payments import PaymentTotals
from tillhouse.incremental.records import LatestRecords
from tillhouse.jobs.result_tables import VALID_ORDERS
from tillhouse.operators import fraud
from tillhouse.operators.facts import purchase_month
from tillhouse.operators.narrowing import KeySet, join_large_table
from tillhouse.plans.feeds import MONTHLY_ORDERS
from tillhouse.sinks.tables import FolderTarget
from tillhouse.sources.brokers import FolderBroker, read_folder_stream
from tillhouse.sources.messages import LOG_SCHEMA, serialize_message
from tillhouse.streaming import table_jobs, topic_jobs

HISTORY_SIZE = 60_000

_VALUES = {
    "order_status": "'shipped'",
    "payment_type": "'voucher'",
    "product_category_name": "'toys'",
    PURCHASED_AT: "timestamp_seconds(1704067200 + 500 * n)",
}


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


def generate_rows(spark, dataset, num_rows, key_expr="id", partitions=1):
    """Generate synthetic rows where order n has its own customer ID, unique customer ID, product, seller, item and payment."""
    columns = [
        F.expr(
            _VALUES.get(
                field.name,
                "md5(string(n))" if field.dataType.typeName() == "string" else "n",
            )
        )
        .cast(field.dataType)
        .alias(field.name)
        for field in dataset.schema
    ]
    return (
        spark.range(0, num_rows, numPartitions=partitions)
        .selectExpr(f"{key_expr} AS n")
        .select(columns)
    )


def to_message_log(df, dataset, first_offset=0, partition=0):
    return df.select(
        F.lit(dataset.name).alias("topic"),
        F.lit(partition).alias("partition_no"),
        (F.monotonically_increasing_id() + first_offset).alias("msg_offset"),
        F.lit(at("2024-01-01")).alias("msg_timestamp"),
        serialize_message(dataset.columns).alias("msg_value"),
    )


@pytest.mark.parametrize(
    "limits", [{}, {"listed_keys": 0}, {"listed_keys": 0, "broadcast_bytes": 0}]
)
def test_each_key_set_strategy_filters_exactly_before_shuffle(spark, tmp_path, limits):
    large_df = spark.range(HISTORY_SIZE).selectExpr(
        "string(nullif(id div 2, 0)) AS key"
    )
    keys_df = spark.range(90).selectExpr("string(nullif(id div 3 * 7, 0)) AS key")
    with recorded(spark, tmp_path / "events") as metrics:
        matched_rows = collect_sorted_rows(
            KeySet(keys_df, "key", **limits).narrow(large_df)
        )
    assert matched_rows == collect_sorted_rows(
        keys_df.distinct().union(keys_df.distinct())
    )
    assert metrics.most_rows_in_a_shuffle() < 300


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_join_large_table_shuffles_only_matching_rows(spark, tmp_path, broadcast_rows):
    small_df = spark.range(6).selectExpr("id div 2 AS key", "id")
    large_df = spark.range(HISTORY_SIZE).selectExpr("id AS key")
    with recorded(spark, tmp_path / "events") as metrics:
        assert collect_sorted_rows(
            join_large_table(small_df, large_df, ["key"], broadcast_rows)
        ) == collect_sorted_rows(small_df)
    assert metrics.most_rows_in_a_shuffle() < 100


def test_live_tables_scan_each_message_once_and_unpersist(spark, tmp_path):
    # Synthetic messages: an order, its duplicate, a record with no key, truncated JSON, and a null value.
    order = {"order_id": "o", "order_status": "shipped"}
    values = [
        order,
        order,
        {"order_status": "shipped"},
        '{"order_id": "p", "order_st',
        None,
    ]
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    broker.mirror(
        make_df(
            spark,
            LOG_SCHEMA,
            [
                make_message(ORDERS, n, "2024-05-01", value)
                for n, value in enumerate(values)
            ],
        )
    )
    job = topic_jobs.result_tables(broker, str(tmp_path / "job"))
    persisted_before = set(spark._jsc.getPersistentRDDs())
    with recorded(spark, tmp_path / "events") as metrics:
        job.catch_up()
    assert collect_sorted_rows(job.view.tables()[VALID_ORDERS.spec], "order_id") == [
        ("o",)
    ]
    assert metrics.rows_scanned("topic=") == len(values)
    assert set(spark._jsc.getPersistentRDDs()) <= persisted_before


def test_payment_update_scans_small_fraction_of_state(spark, tmp_path):
    totals = PaymentTotals(spark, str(tmp_path / "stores"))
    totals.apply(generate_rows(spark, PAYMENTS, HISTORY_SIZE), 0)
    with recorded(spark, tmp_path / "events") as metrics:
        totals.apply(generate_rows(spark, PAYMENTS, 1, "777"), 1)
    assert 0 < metrics.rows_scanned("stores") < HISTORY_SIZE / 5
    assert metrics.most_rows_in_a_shuffle() < 100


@pytest.mark.parametrize(
    ("make_job", "streamed", "static"),
    [
        (table_jobs.card_discounts, PAYMENTS, {"items": ITEMS}),
        (
            table_jobs.enriched_items,
            ITEMS,
            {"orders": ORDERS, "customers": CUSTOMERS, "sellers": SELLERS},
        ),
        (
            partial(table_jobs.customer_hourly_value, lateness=None),
            ORDERS,
            {"items": ITEMS},
        ),
        (
            partial(table_jobs.category_hourly_sales, lateness=None),
            ORDERS,
            {"items": ITEMS, "products": PRODUCTS},
        ),
        (
            partial(table_jobs.rapid_repeats, lateness=None),
            ORDERS,
            {"customers": CUSTOMERS},
        ),
    ],
)
def test_micro_batch_prunes_static_tables_and_handles_key_skew(
    spark, tmp_path, make_job, streamed, static
):
    input_dir = str(tmp_path / "inbox")
    tables = {
        name: generate_rows(spark, dataset, HISTORY_SIZE)
        for name, dataset in static.items()
    }
    job = make_job(
        read_folder_stream(spark, input_dir, streamed.schema),
        str(tmp_path / "job"),
        **tables,
    )
    generate_rows(spark, streamed, 1, "777").write.mode("append").parquet(input_dir)
    with recorded(spark, tmp_path / "one") as metrics:
        job.catch_up()
    assert 0 < metrics.rows_scanned("/static-") < HISTORY_SIZE / 5
    assert metrics.most_rows_in_a_shuffle() < 100

    generate_rows(
        spark, streamed, 180_000, "if(id % 3 = 0, 5, id)", partitions=4
    ).write.mode("append").parquet(input_dir)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf), recorded(
        spark, tmp_path / "hot"
    ) as metrics:
        job.catch_up()
    assert metrics.most_rows_in_a_task() < 60_000


@pytest.mark.parametrize("memory", [None, timedelta(days=1)])
def test_duplicates_of_one_payment_are_distributed_across_tasks(
    spark, tmp_path, memory
):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    broker.publish(
        generate_rows(spark, PAYMENTS, 32_000, "1", partitions=16), PAYMENTS.name
    )
    job = topic_jobs.deduplicated_payments(broker, str(tmp_path / "job"), memory=memory)
    one_file_per_task_conf = {"spark.sql.files.maxPartitionBytes": "1m"}
    with session_settings(spark, one_file_per_task_conf), recorded(
        spark, tmp_path / "events"
    ) as metrics:
        job.catch_up()
    assert job.read().count() == 1
    assert metrics.most_rows_in_a_task() <= 12_000


def test_repeat_pairs_for_one_customer_day_are_distributed_across_tasks(spark):
    same_day_df = generate_rows(spark, ORDERS, 400).select(
        "order_id", F.lit(at("2024-05-01")), F.lit("u")
    )
    purchases_df = same_day_df.toDF("order_id", PURCHASED_AT, CUSTOMER_UNIQUE_ID)
    pairs_df = fraud.find_repeat_pairs(
        purchases_df.filter("order_id < '8'"),
        purchases_df.filter("order_id >= '8'"),
        block_size=40,
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_task = [
            count
            for _, count in collect_sorted_rows(
                pairs_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    existing_count = purchases_df.filter("order_id >= '8'").count()
    assert (
        sum(rows_per_task) == 400 * 399 / 2 - existing_count * (existing_count - 1) / 2
    )
    assert max(rows_per_task) < sum(rows_per_task) / 3


def test_month_partition_of_identical_rows_is_written_by_multiple_tasks(
    spark, tmp_path
):
    orders_df = generate_rows(
        spark, ORDERS, 180_000, "if(id % 3 = 0, 5, id div 3)", partitions=2
    ).select("*", purchase_month())
    target = FolderTarget(spark, str(tmp_path / "tables"))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf), recorded(
        spark, tmp_path / "events"
    ) as metrics:
        target.write(MONTHLY_ORDERS, orders_df)
    assert target.read(MONTHLY_ORDERS).count() == 180_000
    assert metrics.most_rows_in_a_task() < 60_000


def test_load_skips_consumed_messages_when_partition_is_added(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    view = LatestRecords(spark, str(tmp_path / "state"), ORDERS)
    loader = OffsetLoader(spark, str(tmp_path / "loads"), view)
    for partition, first_offset in [(0, 0), (2, 10**9)]:
        broker.mirror(
            to_message_log(
                generate_rows(spark, ORDERS, 5000), ORDERS, first_offset, partition
            )
        )
    loader.load(broker.read(ORDERS.name))
    for partition, first_offset in [(0, 5000), (1, 0)]:
        broker.mirror(
            to_message_log(
                make_df(spark, ORDERS, [{"order_id": str(partition)}]),
                ORDERS,
                first_offset,
                partition,
            )
        )
    with recorded(spark, tmp_path / "events") as metrics:
        loader.load(broker.read(ORDERS.name))
    assert view.read().count() == 5002
    assert metrics.rows_scanned("topic=") == 4


def test_second_publish_skips_old_messages_and_keeps_partition_count(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "topics"), partitions=4)
    broker.publish(generate_rows(spark, SELLERS, 3000, partitions=30), SELLERS.name)
    with recorded(spark, tmp_path / "events") as metrics:
        start_offsets = broker.position(SELLERS.name)
        broker.publish(generate_rows(spark, SELLERS, 3), SELLERS.name)
        assert len(broker.read(SELLERS.name, after=start_offsets).collect()) == 3
    # New messages are scanned twice: once to record the end offsets and once by the reader.
    assert metrics.rows_scanned("topic=") == 2 * 3
    assert len(broker.position(SELLERS.name)) == 4
    assert (
        broker.read(SELLERS.name)
        .select("partition_no", "msg_offset")
        .distinct()
        .count()
        == 3003
    )
