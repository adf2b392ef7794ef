"""Tests for broker topics and offset tracking."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql.types import BinaryType

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_message,
    physical_plan,
    collect_sorted_rows,
    session_settings,
)
from tillhouse.datasets import (
    BIGINT,
    INT,
    ORDERS,
    SELLERS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillhouse.sources.brokers import (
    FolderBroker,
    KafkaBroker,
    TopicMappingBroker,
    kafka_to_log,
    read_topic,
)
from tillhouse.sources.messages import LOG_SCHEMA, POSITION_COLUMNS, decode
from tillhouse.sources.offsets import (
    filter_messages_after,
    filter_messages_between,
    split_offset_ranges,
)
from tillhouse.sources.snapshot import read_message_log


def make_sellers_df(spark, *seller_ids):
    return make_df(
        spark, SELLERS, [{"seller_id": seller_id} for seller_id in seller_ids]
    )


def test_publish_appends_with_increasing_offsets(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path))
    assert broker.position("sellers") == {}
    broker.publish(make_sellers_df(spark, "a", "a", None), "sellers")
    first_end_offsets = broker.position("sellers")
    broker.publish(make_sellers_df(spark, *"bcdef"), "sellers")

    log_df = broker.read("sellers")
    assert log_df.select(*POSITION_COLUMNS).distinct().count() == 8
    assert_same_rows(
        read_topic(broker, "sellers", SELLERS.schema),
        make_sellers_df(spark, None, *"aabcdef"),
    )
    assert_same_rows(
        decode(filter_messages_after(log_df, first_end_offsets), SELLERS.schema),
        make_sellers_df(spark, *"bcdef"),
    )


def test_mirrored_messages_advance_end_offsets(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path))
    broker.publish(make_sellers_df(spark, "a"), "sellers")
    broker.mirror(
        make_df(
            spark,
            LOG_SCHEMA,
            [make_message(SELLERS, 41, "2024-01-01", None, partition=99)],
        )
    )
    assert broker.position("sellers")["sellers", 99] == 41


def test_read_and_publish_errors_propagate(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        FolderBroker(spark, str(tmp_path)).read("absent")
    (tmp_path / "file").write_text("")
    with pytest.raises(Py4JJavaError):
        FolderBroker(spark, str(tmp_path / "file")).publish(
            make_sellers_df(spark, "a"), "sellers"
        )


def test_maps_logical_topics_to_physical_names(spark, tmp_path):
    broker = TopicMappingBroker(
        FolderBroker(spark, str(tmp_path)), {"sellers": "shop.sellers.v2"}
    )
    broker.publish(make_sellers_df(spark, "a"), "sellers")
    assert [path.name for path in tmp_path.iterdir()] == ["topic=shop.sellers.v2"]
    assert collect_sorted_rows(broker.read("sellers"), "topic") == [("sellers",)]
    assert filter_messages_after(
        broker.read("sellers"), broker.position("sellers")
    ).isEmpty()


def test_offset_ranges_cover_each_message_once(spark):
    positions = [(0, 5), (0, 6), (0, 900), (1, 7), (2, 2**40), (2, 2**40 + 1)]
    log_df = make_df(
        spark,
        LOG_SCHEMA,
        [
            make_message(ORDERS, offset, "2024-01-01", None, partition)
            for partition, offset in positions
        ],
    )
    end_offsets = split_offset_ranges(log_df, 4)
    batches = [
        collect_sorted_rows(
            filter_messages_between(log_df, start, end), *POSITION_COLUMNS
        )
        for start, end in zip([{}, *end_offsets], end_offsets)
    ]
    assert sorted(sum(batches, [])) == positions


def test_offset_range_filter_is_pushed_down(spark, small_shop):
    batch_df = filter_messages_between(
        read_message_log(spark, small_shop), {("orders", 0): 3}, {("orders", 0): 9}
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(batch_df)
    assert (
        "GreaterThan(msg_offset,3)" in plan and "LessThanOrEqual(msg_offset,9)" in plan
    )


def test_kafka_subscription_defaults_to_earliest_offsets(spark):
    broker = KafkaBroker(spark, "kafka.example:9092", {"minPartitions": "64"})
    assert broker.subscription("orders", "sellers") == {
        "kafka.bootstrap.servers": "kafka.example:9092",
        "subscribe": "orders,sellers",
        "startingOffsets": "earliest",
        "minPartitions": "64",
    }


def test_kafka_subscription_resumes_after_consumed_offsets(spark):
    consumed_offsets = {("orders", 0): 6, ("orders", 1): -1}
    options = KafkaBroker(spark, "kafka.example:9092").subscription(
        "orders", after=consumed_offsets
    )
    assert options["startingOffsets"] == '{"orders": {"0": 7, "1": 0}}'


def test_converts_kafka_records_to_message_log(spark):
    schema = build_schema(
        key=BinaryType(),
        value=BinaryType(),
        topic=STRING,
        partition=INT,
        offset=BIGINT,
        timestamp=TIMESTAMP,
    )
    record = {
        "value": "é".encode(),
        "topic": "orders",
        "partition": 2,
        "offset": 7,
        "timestamp": at("2024-01-01"),
    }
    expected_df = make_df(
        spark, LOG_SCHEMA, [make_message(ORDERS, 7, "2024-01-01", "é", partition=2)]
    )
    assert_same_rows(kafka_to_log(make_df(spark, schema, [record])), expected_df)
