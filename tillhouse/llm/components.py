"""Connected components for similarity graphs, which typically have many small dense clusters and a few huge ones."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import combine_hashes, factorize
from tillhouse.llm.tasks import map_groups
from tillhouse.operators.skew import join_lookup

Store = Callable[[DataFrame], DataFrame]

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, store: Store, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, root`` for materialized ``edges`` (integer columns ``a, b``). Connected nodes share a root.

    Each iteration hash-partitions the edges by their endpoints into partitions of bounded size. Each task computes
    local components and emits a candidate root per node. Every node takes its lowest-ranked candidate, and the edges
    are contracted. Ranks are rehashed in each iteration, so a constant fraction of nodes merges for any graph topology.
    """
    root_mappings: list[DataFrame] = []
    while True:
        num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        partitioned = edges.select(
            "a", "b", F.pmod(F.xxhash64("a", "b"), F.lit(num_partitions)).alias("part")
        )
        candidates = map_groups(
            partitioned,
            ["part"],
            partial(_find_local_roots, len(root_mappings)),
            "node long, root long, rank long",
        )
        root_mappings.append(
            store(
                candidates.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
            )
        )
        if num_partitions == 1:
            break
        edges = store(_contract_edges(edges, root_mappings[-1]))

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined = join_lookup(mapping, roots.toDF("root", "final"), ["root"], "left")
        roots = store(joined.select("node", F.coalesce("final", "root").alias("root")))
    return roots


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``. An isolated node is its own root."""
    return join_lookup(df, roots, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node, given undirected edges ``(a[i], b[i])``."""
    labels = np.arange(num_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_unmerged = labels[a] != labels[b]
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
    return labels


def _find_local_roots(seed: int, part: pa.RecordBatch) -> list[np.ndarray]:
    nodes, endpoints = factorize(np.concatenate([part["a"], part["b"]]))
    ranks = combine_hashes(nodes.view(np.uint64), np.uint64(seed)).view(np.int64)
    order = np.argsort(ranks)
    root_idx = order[
        min_reachable_nodes(*np.argsort(order)[endpoints].reshape(2, -1), len(nodes))
    ]
    return [nodes[order], nodes[root_idx], ranks[root_idx]]


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    edge_roots = join_lookup(
        join_lookup(edges, roots.toDF("a", "root_a"), ["a"]),
        roots.toDF("b", "root_b"),
        ["b"],
    )
    return (
        edge_roots.filter(F.col("root_a") != F.col("root_b"))
        .select(
            F.least("root_a", "root_b").alias("a"),
            F.greatest("root_a", "root_b").alias("b"),
        )
        .distinct()
    )
