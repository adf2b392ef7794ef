"""Tests for the skew-handling operators against brute-force results."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_df, physical_plan, collect_sorted_rows, session_settings
from tillhouse.datasets import BIGINT, STRING, build_schema
from tillhouse.operators import salting, skew
from tillhouse.runtime import ROWS_PER_TASK

# Disable broadcast joins and lower the AQE thresholds so a partition of a few hundred kilobytes counts as skewed.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def points():
    """Return ``(id, key, value)`` tuples with one hot key, one single-row key, negative values and many ties."""
    rng = Random(7)
    return [(n, rng.choice("hhhab"), rng.randrange(-40, 40)) for n in range(300)] + [
        (300, "lonely", 5)
    ]


@pytest.fixture(scope="module")
def table(spark, points):
    schema = build_schema(id=BIGINT, key=STRING, value=BIGINT)
    return make_df(spark, schema, [dict(zip(schema.names, point)) for point in points])


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    ids = spark.range(0, 90_000, numPartitions=12)
    facts = ids.selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "md5(string(id)) AS text"
    )
    with session_settings(spark, SMALL_CLUSTER_CONF):
        result = (
            skew.join_lookup(facts, facts.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.max("text"))
        )
        assert len(result.collect()) == 667
        assert "skew=true" in physical_plan(result)


def test_salted_join_distributes_hot_keys_on_both_sides_without_losing_rows(spark):
    def make_skewed_df(hot_key, value_column):
        """Build a DataFrame whose hot-key duplicates are all in the first partition."""
        key_expr = f"CASE WHEN id < 100000 THEN {hot_key} WHEN id < 200000 THEN id END"
        return spark.range(0, 300_000, numPartitions=3).selectExpr(
            f"{key_expr} AS key", f"{key_expr} + 1 AS {value_column}"
        )

    left = make_skewed_df(100_001, "ours")
    right = make_skewed_df(100_002, "theirs")
    assert [
        list(hot_keys) for hot_keys in salting.detect_hot_keys([left, right], "key")
    ] == [[100_001], [100_002]]
    with session_settings(
        spark, {**SMALL_CLUSTER_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        salted = salting.salted_join(left, right, "key").withColumn(
            "task", F.spark_partition_id()
        )
        joined = salted.toArrow()
    assert collect_sorted_rows(joined.drop_columns("task")) == collect_sorted_rows(
        left.join(right, "key")
    )
    assert max(Counter(collect_sorted_rows(joined, "key", "task")).values()) < 40_000
    assert re.search(r"Sort \[key#\w+ ASC NULLS FIRST, ours#", physical_plan(salted))


def test_every_hot_key_is_salted_in_proportion_to_its_row_count(spark):
    df = spark.range(24_000_000).selectExpr("if(id % 3 = 0, -1, id div 3 % 150) AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        (salt_counts,) = salting.detect_hot_keys([df], "key")
    assert len(salt_counts) == 151
    assert salt_counts.pop(-1) > 40 * max(salt_counts.values())


def test_copartition_derives_partition_count_from_largest_table(spark):
    expected_partitions = 3 * spark.sparkContext.defaultParallelism
    large_df = spark.range(expected_partitions * ROWS_PER_TASK)
    small_df = spark.range(5).toDF("key")
    partition_counts = [
        df.rdd.getNumPartitions()
        for df in salting.copartition([small_df, large_df], ["key", "id"])
    ]
    assert (
        partition_counts[0]
        == partition_counts[1]
        == pytest.approx(expected_partitions, rel=0.05, abs=1)
    )


def test_copartition_preserves_duplicates_null_keys_and_empty_tables_and_skips_skewed_tables(
    spark,
):
    hot_key_df, null_skewed_df = (
        spark.range(120_000).selectExpr(f"if(id % 2 = 0, {key}, id) AS key")
        for key in (7, "null")
    )
    edge_case_df = spark.range(6).selectExpr("nullif(id div 2, 0) AS key")
    partitioned = salting.copartition(
        [hot_key_df, null_skewed_df, edge_case_df, edge_case_df.filter("false")],
        4 * ["key"],
    )
    assert partitioned[0] is hot_key_df and partitioned[1] is null_skewed_df
    assert "hashpartitioning(key" in physical_plan(partitioned[2])
    assert [collect_sorted_rows(df) for df in partitioned[2:]] == [
        collect_sorted_rows(edge_case_df),
        [],
    ]
    assert salting.detect_hot_keys(
        [null_skewed_df, edge_case_df.filter("false")], "key"
    ) == [{}, {}]


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
@pytest.mark.parametrize("tie_breaker", [None, "id"])
def test_preceding_aggregates_span_slices(points, table, slice_width, tie_breaker):
    def expected_row(row_id, key, value):
        sort_key = (value, row_id if tie_breaker else -1)
        preceding_ids = [n for n, k, v in points if k == key and (v, n) < sort_key]
        return row_id, sum(preceding_ids), max(preceding_ids, default=None)

    aggregates = {"sums": {"total": F.col("id")}, "maxima": {"highest": F.col("id")}}
    result = skew.with_preceding_aggregates(
        table,
        ["key"],
        F.col("value"),
        slice_width,
        tie_breaker=tie_breaker,
        **aggregates,
    )
    assert collect_sorted_rows(result, "id", "total", "highest") == [
        expected_row(*point) for point in points
    ]


@pytest.mark.parametrize("slice_width", [1, 7, 1000])
def test_exact_quantiles_match_numpy(points, table, slice_width):
    probabilities = {
        "low": Fraction(0),
        "median": Fraction(1, 2),
        "p90": Fraction(9, 10),
        "high": Fraction(1),
    }
    result = collect_sorted_rows(
        skew.exact_quantiles(table, ["key"], "value", probabilities, slice_width)
    )
    assert [row[0] for row in result] == ["a", "b", "h", "lonely"]
    for key, *quantiles in result:
        assert quantiles == pytest.approx(
            np.quantile([v for _, k, v in points if k == key], [0, 0.5, 0.9, 1])
        )


def test_top_n_keeps_ties_across_partitions(points, table):
    def dense_rank(key, value):
        return 1 + len({v for _, k, v in points if k == key and v > value})

    result = skew.top_n_by_dense_rank(table.repartition(5), "key", "value", depth=3)
    assert collect_sorted_rows(result, "id", "rank") == [
        (n, dense_rank(k, v)) for n, k, v in points if dense_rank(k, v) <= 3
    ]
    assert "WindowGroupLimit" in physical_plan(result)


@pytest.mark.parametrize("block_size", [3, 100])
def test_block_self_join_yields_each_pair_once(points, table, block_size):
    subset = table.filter("id < 40")
    pairs = skew.self_join_in_blocks(
        subset.join(subset.groupBy("key").count(), "key"),
        ["key"],
        "id",
        "count",
        block_size,
    )
    expected = [
        (left[0], right[0])
        for left, right in combinations(points[:40], 2)
        if left[1] == right[1]
    ]
    assert (
        collect_sorted_rows(pairs.selectExpr("low.id AS low", "high.id AS high"))
        == expected
    )
