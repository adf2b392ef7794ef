"""Exact joins, rankings, running totals and quantiles that stay distributed under heavy key skew.

A window partitioned by a key, or Spark's exact ``percentile``, sends all of a key's rows to one task. These functions
split each key into slices and combine only one partial aggregate per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import floor_div
from tillhouse.runtime import materialized


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and no
    later step relies on the join's partitioning. An aggregation on the same keys, before or after, prevents that.
    Null-safe equality gives the join its own partitioning, so it can always be split.
    """
    lookup_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        F.col(fact_key).eqNullSafe(F.col(lookup_key))
        for fact_key, lookup_key in lookup_keys.items()
    ]
    return facts.join(lookup.withColumnsRenamed(lookup_keys), conditions, how).drop(
        *lookup_keys.values()
    )


def with_group_size(rows: DataFrame, keys: Sequence[str], size_col: str) -> DataFrame:
    """Add each key's row count. Counts are materialized first, so a few huge groups don't force a shuffle of the rows."""
    materialized_rows = materialized(rows, "members")
    return join_lookup(
        materialized_rows,
        materialized(
            materialized_rows.groupBy(*keys).agg(F.count("*").alias(size_col)), "sizes"
        ),
        keys,
    )


def top_n_rows(
    rows: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of a total order, with ``rank`` prepended. Each task emits only its local top N."""
    top_rows = rows.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_n_by_dense_rank(
    rows: DataFrame, key: str, value_col: str, depth: int
) -> DataFrame:
    """Return the rows with the top ``depth`` distinct values per key, along with their dense ``rank``.

    Any number of rows can tie, so only distinct values are ranked and the rows are joined back. A row in its key's
    global top N must also be in the top N within its partition, so all other rows are filtered out before the join.
    """
    descending = F.col(value_col).desc_nulls_last()
    ranks = (
        rows.select(key, value_col)
        .distinct()
        .withColumn(
            "rank", F.dense_rank().over(Window.partitionBy(key).orderBy(descending))
        )
        .filter(F.col("rank") <= depth)
    )
    candidates = (
        rows.withColumn("_task", F.spark_partition_id())
        .withColumn(
            "_rank",
            F.dense_rank().over(Window.partitionBy(key, "_task").orderBy(descending)),
        )
        .filter(F.col("_rank") <= depth)
        .drop("_task", "_rank")
    )
    return join_lookup(candidates, ranks, [key, value_col])


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    slice_width: int,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    tie_breaker: str | None = None,
) -> DataFrame:
    """Add the named running ``sums`` and ``maxima`` per key, excluding the current row.

    ``position`` is an integer that orders a key's rows; neither it nor the keys may be null. Rows at the same
    position exclude each other unless ``tie_breaker`` orders them. With no preceding rows, sums are 0 and maxima
    are null. Each window partition holds either one slice of ``slice_width`` positions or a key's per-slice aggregates.
    """
    measures = [
        (name, value, F.sum, _null_safe_add) for name, value in (sums or {}).items()
    ]
    measures += [
        (name, value, F.max, F.greatest) for name, value in (maxima or {}).items()
    ]
    sliced = rows.withColumn("_position", position).withColumn(
        "_slice", floor_div("_position", slice_width)
    )

    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_aggs = sliced.groupBy(*keys, "_slice").agg(
        *(agg_fn(value).alias(name) for name, value, agg_fn, _ in measures)
    )
    prefix_aggs = slice_aggs.select(
        *keys,
        "_slice",
        F.struct(
            [
                agg_fn(name).over(preceding_slices).alias(name)
                for name, _, agg_fn, _ in measures
            ]
        ).alias("_carried"),
    )

    slice_window = Window.partitionBy(*keys, "_slice")
    if tie_breaker:
        preceding_rows = slice_window.orderBy("_position", tie_breaker).rowsBetween(
            Window.unboundedPreceding, -1
        )
    else:
        preceding_rows = slice_window.orderBy("_position").rangeBetween(
            Window.unboundedPreceding, -1
        )
    running_aggs = {
        name: merge_fn(F.col("_carried")[name], agg_fn(value).over(preceding_rows))
        for name, value, agg_fn, merge_fn in measures
    }
    return (
        sliced.join(prefix_aggs, [*keys, "_slice"])
        .withColumns(running_aggs)
        .select(*rows.columns, *running_aggs)
    )


def order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions_fn: Callable[[Column], Sequence[Column]],
    slice_width: int,
) -> DataFrame:
    """Return one row per key with its ``size`` and ``picks``, the values at the given positions in ascending order.

    ``value_col`` is an integer column whose nulls are ignored, and ``positions_fn`` maps a key's size to zero-based
    positions. The input is scanned twice: a histogram with bins of ``slice_width`` locates the bins containing these
    positions, and then only the distinct values in those bins are sorted.
    """
    sliced = rows.filter(F.col(value_col).isNotNull()).select(
        *keys, value_col, floor_div(value_col, slice_width).alias("_slice")
    )
    key_window = Window.partitionBy(*keys)
    histogram = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_in_slice"))
        .withColumn(
            "_below",
            F.sum("_in_slice").over(key_window.orderBy("_slice")) - F.col("_in_slice"),
        )
        .withColumn("size", F.sum("_in_slice").over(key_window))
    )
    target_positions = list(positions_fn(F.col("size")))
    target_slices = (
        histogram.select(
            "*", F.posexplode(F.array(target_positions)).alias("_pick", "_position")
        )
        .withColumn("_offset", F.col("_position") - F.col("_below"))
        .filter((F.col("_offset") >= 0) & (F.col("_offset") < F.col("_in_slice")))
        .select(*keys, "_slice", "size", "_pick", "_offset")
    )
    reached_offset = F.sum("count").over(
        Window.partitionBy(*keys, "_pick").orderBy(value_col)
    ) > F.col("_offset")
    target_values = [
        F.min(F.when(F.col("_pick") == index, F.col(value_col)))
        for index in range(len(target_positions))
    ]
    return (
        join_lookup(
            sliced, materialized(target_slices, "wanted-slices"), [*keys, "_slice"]
        )
        .groupBy(*keys, "size", "_pick", "_offset", value_col)
        .count()
        .withColumn("_reached", reached_offset)
        .filter("_reached")
        .groupBy(*keys, "size")
        .agg(F.array(target_values).alias("picks"))
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    slice_width: int,
) -> DataFrame:
    """Return one row per key with the named quantiles of an integer column, using linear interpolation."""

    def get_bounding_positions(size: Column) -> list[Column]:
        lower_positions = [
            floor_div((size - 1) * q.numerator, q.denominator)
            for q in quantiles.values()
        ]
        return [
            position
            for lower in lower_positions
            for position in (lower, F.least(lower + 1, size - 1))
        ]

    def interpolate(index: int, q: Fraction) -> Column:
        low = F.col("picks")[2 * index]
        high = F.col("picks")[2 * index + 1]
        weight = (
            F.pmod((F.col("size") - 1) * q.numerator, F.lit(q.denominator))
            / q.denominator
        )
        return low + weight * (high - low)

    return order_statistics(
        rows, keys, value_col, get_bounding_positions, slice_width
    ).select(
        *keys,
        *(
            interpolate(index, q).alias(name)
            for index, (name, q) in enumerate(quantiles.items())
        ),
    )


def self_join_in_blocks(
    rows: DataFrame, keys: Sequence[str], id_col: str, size_col: str, block_size: int
) -> DataFrame:
    """Self-join each key's rows into pairs of structs ``low`` and ``high``, for results that must list every pair.

    ``size_col`` holds the key's row count. Rows are hashed into blocks of about ``block_size``, and each pair of
    blocks is a separate join key, so the work is evenly distributed regardless of group size.
    """
    num_blocks = F.ceil(F.col(size_col) / block_size)
    replicated = rows.select(
        *keys,
        F.struct("*"),
        F.pmod(F.xxhash64(id_col), num_blocks),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)),
    )
    low = replicated.toDF(*keys, "low", "_low_block", "_high_block")
    high = replicated.toDF(*keys, "high", "_high_block", "_low_block")
    pairs = low.join(high, [*keys, "_low_block", "_high_block"])
    return pairs.filter(F.col("low")[id_col] < F.col("high")[id_col]).select(
        *keys, "low", "high"
    )


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Join ``left`` and ``right`` in blocks, like ``self_join_in_blocks``. Rows on each side must be distinct."""

    def count_blocks(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.ceil(F.count("*") / block_size).alias(f"_{side}_blocks")
        )

    block_counts = count_blocks(left, "left").join(
        count_blocks(right, "right"), list(keys)
    )

    def assign_blocks(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return join_lookup(
            rows.select(*keys, F.struct("*").alias(side)), block_counts, keys
        ).select(
            *keys,
            side,
            F.pmod(F.xxhash64(side), f"_{side}_blocks").alias(f"_{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_blocks") - 1)).alias(
                f"_{other_side}_block"
            ),
        )

    pairs = assign_blocks(left, "left", "right").join(
        assign_blocks(right, "right", "left"), [*keys, "_left_block", "_right_block"]
    )
    return pairs.select(*keys, "left", "right")


def _null_safe_add(first: Column, second: Column) -> Column:
    return F.zeroifnull(first) + F.zeroifnull(second)
