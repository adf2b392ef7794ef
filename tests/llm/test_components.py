"""Tests for connected components and tiled pairwise comparison within groups."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import expected_component_ids, table
from tillhouse.llm.components import connected_components
from tillhouse.llm.tiles import find_similarity_components
from tillhouse.runtime import scratch_steps


def partition(labels: dict) -> set[frozenset]:
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_finds_components_in_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(300, n) for n in range(301, 450)]
        + [(460, 460)]
    )
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(150)]
    expected = expected_component_ids(range(800), edges)
    with scratch_steps(spark) as checkpoint:
        roots = dict(
            connected_components(
                checkpoint(table(spark, "a long, b long", edges)),
                checkpoint,
                links_per_task,
            ).collect()
        )
    assert partition(roots) == partition(
        {node: expected[node] for edge in edges for node in edge}
    )


def test_large_similar_group_has_bounded_task_size_and_linear_comparisons(spark):
    members_df = spark.range(3000).select(
        F.lit(7).alias("group"), F.col("id").alias("node"), F.lit(1).alias("weight")
    )
    comparison_count = spark.sparkContext.accumulator(0)

    def match_all_except_last_node(tile, left, right):
        assert len(tile) < 300
        comparison_count.add(len(left) * len(right))
        is_similar = tile["node"].to_numpy() < 2999
        return np.outer(is_similar[left], is_similar[right])

    with scratch_steps(spark) as checkpoint:
        roots = dict(
            find_similarity_components(
                members_df,
                members_df.select("node"),
                match_all_except_last_node,
                100,
                checkpoint,
            ).collect()
        )
    assert partition(roots) == {frozenset(range(2999))}
    assert comparison_count.value < 3000 * 300
