"""Offset tracking for message logs.

``Offsets`` holds one offset per topic partition, so its size scales with the partition count rather than the number of
messages. Offset ranges are plain filters, which can be pushed down to a Parquet scan for data skipping.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions import any_of

# The last offset of each (topic, partition_no).
Offsets = Mapping[tuple[str, int], int]


def split_offset_ranges(log_df: DataFrame, num_splits: int) -> list[Offsets]:
    """Split every partition's offset range evenly and return each split's end offsets. The last is the end of the log."""
    ranges = (
        log_df.groupBy("topic", "partition_no")
        .agg(F.min("msg_offset"), F.max("msg_offset"))
        .collect()
    )
    return [
        {
            (topic, partition): first - 1 + (last - first + 1) * split // num_splits
            for topic, partition, first, last in ranges
        }
        for split in range(1, num_splits + 1)
    ]


def get_end_offsets(log_df: DataFrame) -> Offsets:
    """Return the offset of the latest message in each partition."""
    return split_offset_ranges(log_df, 1)[0]


def filter_messages_after(log_df: DataFrame, start: Offsets) -> DataFrame:
    """Return the messages after ``start``, including all messages from partitions that it doesn't list."""
    if not start:
        return log_df
    return log_df.filter(
        _in_offset_ranges({key: (offset, None) for key, offset in start.items()})
        | _in_other_partitions(start)
    )


def filter_messages_between(
    log_df: DataFrame, start: Offsets, end: Offsets
) -> DataFrame:
    """Return the messages between ``start`` (exclusive) and ``end`` (inclusive)."""
    return log_df.filter(
        _in_offset_ranges(
            {
                key: (start.get(key), last)
                for key, last in end.items()
                if start.get(key) != last
            }
        )
    )


def write_offsets(spark: SparkSession, path: str, offsets: Offsets) -> None:
    """Write offsets to a new JSON file."""
    storage.write_text(
        spark,
        path,
        json.dumps([[*key, offset] for key, offset in sorted(offsets.items())]),
    )


def read_offsets(spark: SparkSession, path: str) -> Offsets:
    """Read offsets saved by ``write_offsets``."""
    return {
        (topic, partition): offset
        for topic, partition, offset in json.loads(storage.read_text(spark, path))
    }


def _in_offset_ranges(
    ranges: Mapping[tuple[str, int], tuple[int | None, int | None]],
) -> Column:
    """Build a predicate for the offset ranges. Partitions of a topic with the same range share one condition."""
    partitions_by_range = defaultdict(list)
    for (topic, partition), bounds in sorted(ranges.items()):
        partitions_by_range[topic, bounds].append(partition)
    conditions = []
    for (topic, (start_offset, end_offset)), partitions in partitions_by_range.items():
        condition = (F.col("topic") == topic) & F.col("partition_no").isin(partitions)
        if start_offset is not None:
            condition &= F.col("msg_offset") > start_offset
        if end_offset is not None:
            condition &= F.col("msg_offset") <= end_offset
        conditions.append(condition)
    return any_of(conditions)


def _in_other_partitions(offsets: Offsets) -> Column:
    """Match partitions missing from ``offsets``. Uses range predicates because file statistics can't prune on NOT IN."""
    partition_no = F.col("partition_no")
    topics = sorted({topic for topic, _ in offsets})
    conditions = [~F.col("topic").isin(topics)]
    for topic in topics:
        known_ids = sorted(partition for name, partition in offsets if name == topic)
        gaps = [
            partition_no.between(low + 1, high - 1)
            for low, high in pairwise(known_ids)
            if high - low > 1
        ]
        conditions.append(
            (F.col("topic") == topic)
            & any_of([partition_no < known_ids[0], *gaps, partition_no > known_ids[-1]])
        )
    return any_of(conditions)
