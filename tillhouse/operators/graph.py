"""Iterative algorithms on undirected graphs, built from joins and aggregations with periodic lineage truncation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import join_lookup
from tillhouse.runtime import materialized, scratch_passes

_STEPS_PER_CHECK = 5


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for a two-column DataFrame of edge endpoints.

    Each component is labelled with its minimum node ID. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): every node merges toward its neighbour with the lowest hash. Each iteration removes a constant
    fraction of the nodes regardless of topology, so a chain of n nodes takes about log n iterations rather than n.
    """
    parent_maps = []
    with scratch_passes(edge_list.sparkSession) as checkpoint:
        edges = checkpoint(edge_list.toDF("a", "b"))
        while not parent_maps or not edges.isEmpty():
            parent_maps.append(
                materialized(_assign_parents(edges, seed=len(parent_maps)), "parents")
            )
            edges = checkpoint(_contract_edges(edges, parent_maps[-1]))

    roots = parent_maps.pop()
    for parents in reversed(parent_maps):
        with_roots = parents.join(roots.toDF("parent", "root"), "parent", "left")
        roots = with_roots.select("node", F.coalesce("root", "parent").alias("parent"))
    components = roots.groupBy("parent").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(roots, components, ["parent"]).drop("parent")


def page_rank(
    edge_list: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.005,
    max_steps: int = 200,
    arcs_per_task: int = 1_000_000,
) -> DataFrame:
    """Return PageRank ``node, degree, score`` for an edge list with two endpoint columns and a positive weight.

    A node's score is ``1 - damping`` plus ``damping`` times its neighbours' contributions, where each neighbour
    distributes its score by edge weight. Iteration stops when no residual exceeds ``tolerance * (1 - damping)``,
    which guarantees that every score has a relative error of at most ``tolerance``.

    The arcs (directed edges) are shuffled and sorted once; after that, only scores are shuffled. Nodes with more
    than ``arcs_per_task`` arcs are salted, and their score is replicated for each salt value.
    """
    edges = materialized(edge_list.toDF("a", "b", "weight"), "edges")
    node_stats = (
        edges.select(F.explode(F.array("a", "b")).alias("name"), "weight")
        .groupBy("name")
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("strength"))
    )
    partitioning_columns = {
        "node": F.monotonically_increasing_id(),
        "parts": F.ceil(F.col("degree") / arcs_per_task),
    }
    nodes = materialized(node_stats.withColumns(partitioning_columns), "nodes")
    arcs = materialized(_build_directed_edges(edges, nodes), "arcs")

    initial_score = (
        1
        - damping
        + damping * F.col("strength") / nodes.agg(F.avg("strength")).scalar()
    )
    scores = nodes.select("node", "parts", initial_score.alias("score")).withColumn(
        "previous", F.col("score")
    )
    step_weights = _chebyshev_weights(damping)
    with _cache_edges_by_source(arcs, arcs_per_task) as cached_arcs, scratch_passes(
        edge_list.sparkSession
    ) as checkpoint:
        for _ in range(0, max_steps, _STEPS_PER_CHECK):
            for step_weight in islice(step_weights, _STEPS_PER_CHECK):
                scores = _rank_step(cached_arcs, scores, damping, step_weight)
            scores = checkpoint(scores)
            if scores.filter(
                F.col("previous_miss") > tolerance * (1 - damping)
            ).isEmpty():
                converged_scores = nodes.join(scores, "node").select(
                    "name", "degree", "previous"
                )
                return materialized(
                    converged_scores.toDF("node", "degree", "score"), "scores"
                )
    raise RuntimeError(f"Scores didn't settle within {max_steps} steps.")


def _assign_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, parent`` by following the lowest-hash neighbour (including the node itself) for two hops."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("node"))
        for name in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    first_hop = candidates.groupBy("node").agg(F.min("offer")["node"].alias("via"))
    return join_lookup(first_hop, first_hop.toDF("via", "parent"), ["via"]).drop("via")


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    return (
        edges.join(parents.toDF("a", "parent_a"), "a")
        .join(parents.toDF("b", "parent_b"), "b")
        .filter(F.col("parent_a") != F.col("parent_b"))
        .select(
            F.least("parent_a", "parent_b").alias("a"),
            F.greatest("parent_a", "parent_b").alias("b"),
        )
        .distinct()
    )


def _build_directed_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node, part, target, share`` for both directions of each edge, using numeric IDs for cheaper shuffles.

    Each node also gets a self-loop with a null ``share``. It propagates the node's current and previous scores,
    so each iteration reads the scores only once.
    """

    def build_arc_columns(source: Column, target: Column) -> list[Column]:
        salt = F.pmod(F.xxhash64(target["node"]), source["parts"])
        return [
            source["node"],
            salt,
            target["node"],
            F.col("weight") / source["strength"],
        ]

    node_lookup = nodes.select("name", F.struct("node", "parts", "strength"))
    indexed_edges = edges.join(node_lookup.toDF("a", "one"), "a").join(
        node_lookup.toDF("b", "other"), "b"
    )
    both_directions = F.stack(
        F.lit(2),
        *build_arc_columns(F.col("one"), F.col("other")),
        *build_arc_columns(F.col("other"), F.col("one")),
    )
    self_loops = nodes.select("node", F.lit(0), "node", F.lit(None))
    return (
        indexed_edges.select(both_directions)
        .union(self_loops)
        .toDF("node", "part", "target", "share")
    )


@contextmanager
def _cache_edges_by_source(arcs: DataFrame, arcs_per_task: int) -> Iterator[DataFrame]:
    """Cache the materialized arcs, partitioned and sorted by join key. Lost partitions are reloaded from storage."""
    num_partitions = max(math.ceil(arcs.count() / arcs_per_task), 1)
    cached_arcs = (
        arcs.repartition(num_partitions, "node", "part")
        .sortWithinPartitions("node", "part")
        .persist()
    )
    try:
        # The planner only uses a cache's partitioning and sort order once the cache is populated.
        cached_arcs.count()
        yield cached_arcs
    finally:
        cached_arcs.unpersist()


def _rank_step(
    arcs: DataFrame, scores: DataFrame, damping: float, step_weight: float
) -> DataFrame:
    is_self_loop = F.col("share").isNull()
    raw_score = 1 - damping + damping * F.sum(F.col("share") * F.col("score"))
    num_salts, current, previous = (
        F.max(F.when(is_self_loop, F.col(name)))
        for name in ("parts", "score", "previous")
    )
    replicated_scores = scores.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return (
        arcs.join(replicated_scores.hint("merge"), ["node", "part"])
        .groupBy(F.col("target").alias("node"))
        .agg(
            num_salts.alias("parts"),
            (previous + step_weight * (raw_score - previous)).alias("score"),
            current.alias("previous"),
            F.abs(raw_score - current).alias("previous_miss"),
        )
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev semi-iteration weights (Golub and Varga, 1961), valid because the graph is undirected.

    With a damping of 0.85, the error shrinks by a factor of 0.56 per iteration, versus 0.85 for power iteration.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
