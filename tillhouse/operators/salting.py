"""Salting for inner joins that must preserve duplicate rows, and so can't remove skew by pre-aggregating.

Adaptive query execution (AQE) detects skew by compressed size, so it misses a hot key whose rows are exact duplicates.
This module detects hot keys by row count instead.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.runtime import can_broadcast, get_partition_count

# Fraction of rows sampled to detect hot keys. It affects a join's partitioning, never its result.
_SAMPLE_FRACTION = 0.001

# A key is hot if its estimated row count exceeds the average per shuffle partition and reaches this minimum.
_HOT_KEY_MIN_ROWS = 20_000

# Salts per average partition's worth of rows. Salts hash to arbitrary partitions and can collide, so each is kept small.
_SALTS_PER_SHARE = 4


class HotKeys(dict):
    """Mapping of a table's hot keys to their salt counts. ``row_count`` estimates the rows with a non-null key."""

    row_count = 0


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    origins: tuple[DataFrame, DataFrame] | None = None,
    plain_keys: Collection[str] = (),
) -> DataFrame:
    """Inner join on ``key``, salting each side's hot keys and replicating the matching rows on the other side.

    If the inputs are expensive to compute, pass their keys' source tables as ``origins`` to sample those instead.
    Sampling is skipped if one side is small enough to broadcast, or if ``key`` is in ``plain_keys``, the join keys
    known not to need salting. Streaming DataFrames can't be sampled and so aren't salted; the streaming jobs call
    this for each micro-batch.
    """
    if (
        key in plain_keys
        or left.isStreaming
        or right.isStreaming
        or can_broadcast(right)
        or can_broadcast(left)
    ):
        return left.join(right, key)
    left_hot_keys, right_hot_keys = detect_hot_keys(origins or (left, right), key)
    salt_cols = []
    if left_hot_keys:
        left, right = _salt_join_sides(left, right, key, left_hot_keys, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot_keys:
        right, left = _salt_join_sides(right, left, key, right_hot_keys, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, [key, *salt_cols]).drop(*salt_cols)


def rebalance(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance partitions by ``columns``, salting hot keys in proportion to their row counts."""
    keyed = df.withColumn("_group", F.xxhash64(*columns))
    (hot_keys,) = detect_hot_keys([keyed], "_group")
    if not hot_keys:
        return df.hint("rebalance", *columns)
    return (
        _assign_salts(keyed, "_group", hot_keys, "_salt")
        .hint("rebalance", "_group", "_salt")
        .drop("_group", "_salt")
    )


def copartition(tables: Sequence[DataFrame], keys: Sequence[str]) -> list[DataFrame]:
    """Repartition each table by its key, so that aggregations and joins on that key need no further shuffle.

    The largest table determines the shared partition count. A table with a hot key, including a hot null key, is
    returned unchanged, leaving each downstream step to handle the skew.
    """
    if not tables:
        return []
    key_stats = detect_hot_keys(
        [df.select(F.xxhash64(key).alias("_group")) for df, key in zip(tables, keys)],
        "_group",
    )
    num_partitions = get_partition_count(
        tables[0].sparkSession, max(hot_keys.row_count for hot_keys in key_stats)
    )
    return [
        df if hot_keys else df.repartition(num_partitions, key)
        for df, key, hot_keys in zip(tables, keys, key_stats)
    ]


def detect_hot_keys(tables: Sequence[DataFrame], key: str) -> list[HotKeys]:
    """Return the hot values of ``key`` for each table.

    A table can't have more hot keys than there are shuffle partitions. One query samples all tables, scanning each once.
    """
    key_dfs = [
        df.select(F.lit(i).alias("table"), key).filter(F.col(key).isNotNull())
        for i, df in enumerate(tables)
    ]
    sampled = reduce(
        DataFrame.union, [df.sample(_SAMPLE_FRACTION, seed=0) for df in key_dfs]
    )
    counts = sampled.groupingSets([["table", key], ["table"]], "table", key).count()
    is_total = F.col(key).isNull()
    candidates = counts.filter(
        is_total | (F.col("count") >= _HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION)
    )
    num_partitions = int(sampled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_shares = candidates.withColumn(
        "shares",
        F.col("count")
        * num_partitions
        / F.max("count").over(Window.partitionBy("table")),
    )
    key_stats = [HotKeys() for _ in tables]
    for table_index, value, count, shares in key_shares.filter(
        is_total | (F.col("shares") > 1)
    ).collect():
        if value is None:
            key_stats[table_index].row_count = round(count / _SAMPLE_FRACTION)
        else:
            key_stats[table_index][value] = math.ceil(shares * _SALTS_PER_SHARE)
    return key_stats


def estimate_size_and_large_keys(
    df: DataFrame, key: str, threshold: int
) -> tuple[int, list]:
    """Estimate the row count of ``df`` and which values of ``key`` have more than ``threshold`` rows."""
    counts = df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    large_key = F.when(F.col("count") > threshold * _SAMPLE_FRACTION, F.col(key))
    sample_counts = dict(counts.groupBy(large_key).agg(F.sum("count")).collect())
    return round(sum(sample_counts.values()) / _SAMPLE_FRACTION), [
        value for value in sample_counts if value is not None
    ]


def _salt_join_sides(
    skewed: DataFrame, other: DataFrame, key: str, hot_keys: dict, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    all_salts = F.explode(F.sequence(F.lit(0), _salt_count(key, hot_keys) - 1))
    return _assign_salts(skewed, key, hot_keys, salt_col), other.withColumn(
        salt_col, all_salts
    )


def _assign_salts(df: DataFrame, key: str, hot_keys: dict, salt_col: str) -> DataFrame:
    """Salt rows by position to distribute exact duplicates. Sorting first keeps salts deterministic on task retries."""
    sorted_df = df.sortWithinPartitions(df.columns)
    return sorted_df.withColumn(
        salt_col, F.monotonically_increasing_id() % _salt_count(key, hot_keys)
    )


def _salt_count(key: str, hot_keys: dict) -> Column:
    salt_counts = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    return F.when(F.col(key).isin(list(hot_keys)), salt_counts[F.col(key)]).otherwise(1)
