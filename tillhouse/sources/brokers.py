"""Message brokers backed by Kafka or Parquet folders. Both expose topics as a message log with ``LOG_SCHEMA``."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import reduce
from types import MappingProxyType
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.sources.messages import LOG_SCHEMA, decode, encode
from tillhouse.sources.offsets import (
    Offsets,
    get_end_offsets,
    filter_messages_after,
    read_offsets,
    write_offsets,
)

_STORED_SCHEMA = StructType([column for column in LOG_SCHEMA if column.name != "topic"])

# The lower 33 bits of monotonically_increasing_id() hold the row number within a Spark partition.
_ROW_NUMBER_BITS = 33

_NO_OFFSETS: Offsets = MappingProxyType({})


class Broker(Protocol):
    """A message broker whose topics hold unkeyed messages."""

    def publish(self, df: DataFrame, topic: str) -> None:
        """Publish one message per row to ``topic``, raising on failure."""

    def position(self, topic: str) -> Offsets:
        """Return the latest offset of each partition of ``topic``."""

    def read(self, *topics: str, after: Offsets = _NO_OFFSETS) -> DataFrame:
        """Read ``topics`` as a batch, from the earliest offsets or ``after`` the given ones."""

    def stream(self, *topics: str) -> DataFrame:
        """Read ``topics`` as a stream, starting at the earliest offsets."""


def read_topic(broker: Broker, topic: str, schema: StructType) -> DataFrame:
    """Read a whole topic as a flat, typed table with one row per message."""
    return decode(broker.read(topic), schema)


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``. A backlog is processed ``max_bytes_per_trigger`` at a time."""
    storage.make_folder(spark, folder)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(folder)
    )


@dataclass(frozen=True)
class FolderBroker:
    """Stores topics as Parquet folders ``<root>/topic=<name>``. Each topic supports only one publisher at a time."""

    spark: SparkSession
    root: str
    partitions: int = 16

    def publish(self, df: DataFrame, topic: str) -> None:
        """Publish ``df`` without a shuffle by giving each task its own offset range in one topic partition."""
        start_offsets = self.position(topic)
        last_offset = max(start_offsets.values(), default=-1)
        task_index = F.spark_partition_id()
        task_base_offset = F.shiftleft(
            F.floor(task_index / self.partitions), _ROW_NUMBER_BITS
        )
        row_number = F.monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
        encode(df).select(
            (task_index % self.partitions).alias("partition_no"),
            (last_offset + 1 + task_base_offset + row_number).alias("msg_offset"),
            F.current_timestamp().alias("msg_timestamp"),
            "msg_value",
        ).write.mode("append").parquet(self._folder(topic))
        write_offsets(
            self.spark,
            self._end_note(topic),
            {**start_offsets, **get_end_offsets(self.read(topic, after=start_offsets))},
        )

    def mirror(self, log_df: DataFrame) -> None:
        """Append messages from another log, preserving their topics, offsets and timestamps."""
        log_df.select(LOG_SCHEMA.fieldNames()).write.mode("append").partitionBy(
            "topic"
        ).parquet(self.root)

    def position(self, topic: str) -> Offsets:
        """Return the end offsets saved by the last publisher. Falls back to a scan after a crash or a ``mirror``."""
        if not storage.exists(self.spark, self._folder(topic)):
            return {}
        offsets_path = self._end_note(topic)
        return (
            read_offsets(self.spark, offsets_path)
            if storage.exists(self.spark, offsets_path)
            else get_end_offsets(self.read(topic))
        )

    def read(self, *topics: str, after: Offsets = _NO_OFFSETS) -> DataFrame:
        dfs_by_topic = {
            name: self.spark.read.schema(_STORED_SCHEMA).parquet(self._folder(name))
            for name in topics
        }
        return filter_messages_after(_union_topics(dfs_by_topic), after)

    def stream(self, *topics: str) -> DataFrame:
        return _union_topics(
            {
                name: read_folder_stream(self.spark, self._folder(name), _STORED_SCHEMA)
                for name in topics
            }
        )

    def _folder(self, topic: str) -> str:
        return f"{self.root}/topic={topic}"

    def _end_note(self, topic: str) -> str:
        """Return the path of the end offsets file. It is named after the data file count, so a stale one is never read."""
        file_count = sum(
            name.endswith(".parquet")
            for name in storage.list_folder(self.spark, self._folder(topic))
        )
        return f"{self._folder(topic)}/_ends/{file_count}"


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka-backed broker. Requires Spark's ``spark-sql-kafka`` package, and the topics must already exist.

    ``options`` are passed through to the connector, e.g. security settings, ``minPartitions`` to read a topic with more
    tasks than it has partitions, or ``maxOffsetsPerTrigger`` to limit the micro-batch size.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, df: DataFrame, topic: str) -> None:
        messages_df = encode(df).withColumnRenamed("msg_value", "value")
        messages_df.write.format("kafka").options(
            **self._connection(), topic=topic
        ).save()

    def position(self, topic: str) -> Offsets:
        """Fetch the latest offsets with the Kafka client bundled with the connector, without consuming messages."""
        kafka = self.spark._jvm.org.apache.kafka
        options = self._connection()
        consumer_config = {
            name.removeprefix("kafka."): options[name]
            for name in options
            if name.startswith("kafka.")
        }
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(
                consumer_config, deserializer, deserializer
            )
        ) as consumer:
            partition_ids = [
                partition_info.partition()
                for partition_info in consumer.partitionsFor(topic)
            ]
            end_offsets = consumer.endOffsets(
                [
                    kafka.common.TopicPartition(topic, partition_id)
                    for partition_id in partition_ids
                ]
            )
            return {
                (topic, partition.partition()): end_offsets[partition] - 1
                for partition in end_offsets
            }

    def read(self, *topics: str, after: Offsets = _NO_OFFSETS) -> DataFrame:
        return kafka_to_log(
            self.spark.read.format("kafka")
            .options(**self.subscription(*topics, after=after))
            .load()
        )

    def stream(self, *topics: str) -> DataFrame:
        return kafka_to_log(
            self.spark.readStream.format("kafka")
            .options(**self.subscription(*topics))
            .load()
        )

    def subscription(
        self, *topics: str, after: Offsets = _NO_OFFSETS
    ) -> dict[str, str]:
        """Build the connector options for reading ``topics``. Without ``startingOffsets``, a stream skips existing messages."""
        options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            **self._connection(),
        }
        start_offsets: dict[str, dict[int, int]] = {}
        for (topic, partition), offset in after.items():
            start_offsets.setdefault(topic, {})[partition] = offset + 1
        return (
            {**options, "startingOffsets": json.dumps(start_offsets)}
            if start_offsets
            else options
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class TopicMappingBroker:
    """A broker wrapper that maps the dataset names used by jobs to physical topic names."""

    broker: Broker
    topic_of: Mapping[str, str]

    def publish(self, df: DataFrame, topic: str) -> None:
        self.broker.publish(df, self.topic_of[topic])

    def position(self, topic: str) -> Offsets:
        end_offsets = self.broker.position(self.topic_of[topic])
        return {
            (topic, partition): offset for (_, partition), offset in end_offsets.items()
        }

    def read(self, *topics: str, after: Offsets = _NO_OFFSETS) -> DataFrame:
        def read_mapped_topic(name: str) -> DataFrame:
            physical_topic = self.topic_of[name]
            start_offsets = {
                (physical_topic, partition): offset
                for (topic, partition), offset in after.items()
                if topic == name
            }
            return self.broker.read(physical_topic, after=start_offsets).drop("topic")

        return _union_topics({name: read_mapped_topic(name) for name in topics})

    def stream(self, *topics: str) -> DataFrame:
        return _union_topics(
            {
                name: self.broker.stream(self.topic_of[name]).drop("topic")
                for name in topics
            }
        )


def kafka_to_log(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message log schema."""
    return kafka_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("value").cast("string").alias("msg_value"),
    )


def _union_topics(dfs_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = [
        df.select(F.lit(topic).alias("topic"), "*")
        for topic, df in dfs_by_topic.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
