"""Tests for splitting clusters into groups for tiled comparison."""

from __future__ import annotations

from collections import defaultdict

from tests.llm.support import table
from tillhouse.llm.tiles import choose_comparison_groups
from tillhouse.runtime import scratch_space


def test_splits_chain_into_posting_lists_and_keeps_dense_and_small_clusters_intact(
    spark,
):
    chain = range(100)
    dense = range(100, 200)
    small = range(200, 203)
    members = [(nodes[0], node, 1) for nodes in (chain, dense, small) for node in nodes]
    clusters = table(spark, "root long, node long, weight long", members)
    neighbours = [(node, node + 1) for node in chain[:-1]]
    posting_lists = [*neighbours, dense[:90], dense[10:], small[:2], small[1:]]
    postings = table(
        spark,
        "group long, node long",
        [(n, node) for n, nodes in enumerate(posting_lists) for node in nodes],
    )

    groups = defaultdict(list)
    with scratch_space(spark) as store:
        for group, node, _ in choose_comparison_groups(
            clusters, postings, 4, store
        ).collect():
            groups[group].append(node)
    assert sorted(map(sorted, groups.values())) == list(
        map(list, [*neighbours, dense, small])
    )
