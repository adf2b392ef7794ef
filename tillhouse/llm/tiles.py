"""Run pairwise comparisons within groups of any size without materializing the pairs as rows.

Each group is split into *blocks* of bounded size. A *tile* is a pair of blocks, which one task compares as a matrix.
The task emits only results derived from that matrix: about one row per member, never one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import (
    Store,
    connected_components,
    min_reachable_nodes,
    with_roots,
)
from tillhouse.llm.tasks import map_groups
from tillhouse.operators.narrowing import join_large_table
from tillhouse.operators.skew import join_lookup

TILE_KEYS = ["low", "high"]

# Takes a tile and its left and right row indices, and returns a boolean matrix marking the similar pairs.
Comparison = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

# One in this many members is replicated to a second block, to connect the blocks of a group of near-duplicates.
_REPRESENTATIVE_RATE = 16


def find_candidate_lists(postings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``postings`` (``keys`` and ``node``) to posting lists with multiple members, adding each list's ``size``.

    Near-duplicates share many lists, so lists with identical members are deduplicated, keeping the lowest keys.
    """
    signature_aggs = {
        "size": F.count("*"),
        "_first": F.min("node"),
        "_all": F.bit_xor(F.xxhash64("node")),
    }
    posting_lists = (
        postings.groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in signature_aggs.items()))
        .filter(F.col("size") > 1)
        .groupBy(*signature_aggs)
        .agg(F.min(F.struct(*keys)).alias("_list"))
    )
    return join_lookup(postings, posting_lists.select("_list.*", "size"), keys)


def choose_comparison_groups(
    clusters: DataFrame, postings: DataFrame, block_weight: int, store: Store
) -> DataFrame:
    """Return ``group, node, weight`` so that any two nodes sharing both a cluster and a posting list share a group.

    ``clusters`` has ``root, node, weight`` and ``postings`` has ``group, node``. A dense cluster stays one group, to
    avoid comparing the same members in many lists. A sparse cluster connected only by many short lists is split by
    list, since its tile count would be quadratic in its size. Each cluster uses the option with the lower tile weight.
    """
    by_cluster = clusters.select("root", F.col("root").alias("group"), "node", "weight")
    total_weight = F.sum("weight").cast("double")
    tile_weight = total_weight * F.ceil(total_weight / block_weight)
    # Splitting costs at least a node's weight per list. Skip per-list costing if that lower bound is already too high.
    large_clusters = store(
        clusters.join(postings.groupBy("node").count(), "node", "left")
        .groupBy("root")
        .agg(
            tile_weight.alias("as_one"),
            F.sum(F.col("weight") * F.col("count")).alias("least_as_lists"),
        )
        .filter(F.col("as_one") > F.greatest("least_as_lists", F.lit(block_weight)))
        .drop("least_as_lists")
    )
    if large_clusters.isEmpty():
        return by_cluster.drop("root")
    by_list = (
        join_lookup(clusters, large_clusters, ["root"])
        .join(postings, "node")
        .withColumn("group", F.xxhash64("root", "group"))
    )
    sparse_clusters = store(
        by_list.groupBy("root", "as_one", "group")
        .agg(tile_weight.alias("of_list"))
        .groupBy("root", "as_one")
        .agg(F.sum("of_list").alias("as_lists"))
        .filter(F.col("as_lists") < F.col("as_one"))
        .select("root")
    )
    split_groups = join_lookup(
        by_list.select(by_cluster.columns), sparse_clusters, ["root"], "left_semi"
    )
    return (
        join_lookup(by_cluster, sparse_clusters, ["root"], "left_anti")
        .union(split_groups)
        .drop("root")
    )


def replicate_to_tiles(
    df: DataFrame, block: Column, paired_blocks: Column
) -> DataFrame:
    """Replicate each row to every tile (``low, high``) pairing its ``block`` with one in the ``paired_blocks`` array."""
    return (
        df.withColumn("block", block)
        .withColumn("_partner", F.explode(paired_blocks))
        .withColumns(
            {
                "low": F.least("block", "_partner"),
                "high": F.greatest("block", "_partner"),
            }
        )
        .drop("_partner")
    )


def assign_block(block_count: Column, seed: int = 0) -> Column:
    """Assign each ``node`` to a block by deterministic hash."""
    return F.pmod(F.xxhash64("node", F.lit(seed)), block_count)


def all_blocks(block_count: Column) -> Column:
    """Return an array of all block indices in a group."""
    return F.sequence(F.lit(0), block_count - 1)


def split_tile_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks. They are identical if the tile pairs a block with itself."""
    block = tile["block"].to_numpy()
    return np.flatnonzero(block == tile["low"][0].as_py()), np.flatnonzero(
        block == tile["high"][0].as_py()
    )


def find_similarity_components(
    members: DataFrame,
    features: DataFrame,
    alike: Comparison,
    block_weight: int,
    store: Store,
) -> DataFrame:
    """Return connected components as ``node, root``, linking nodes that share a group and match under ``alike``.

    ``members`` has ``group, node, weight``, and ``block_weight`` is the target weight per block. ``features`` has one
    row per ``node``, with the columns that ``alike`` reads.

    The first pass compares each block with itself and a few representatives from other blocks. This resolves small
    groups and merges most of a huge group of near-duplicates into one *core* component in linear time. The second pass
    compares the rest of each large group with itself and with the core. Only pairs within the core are skipped, as
    they are already connected.
    """

    def find_edges(tiled_members: DataFrame) -> DataFrame:
        tile_features = join_large_table(
            tiled_members.select("group", *TILE_KEYS, "block", "node"),
            features,
            ["node"],
        )
        edges = map_groups(
            tile_features,
            ["group", *TILE_KEYS],
            partial(_find_spanning_edges, alike),
            "a long, b long",
            order=["node"],
        )
        return store(edges.distinct())

    groups = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
        F.min("node").alias("leader"),
    )
    members = store(join_lookup(members, groups, ["group"]))
    edges = find_edges(_build_representative_tiles(members))
    roots = connected_components(edges, store)
    large_groups = members.filter(F.col("blocks") > 1)
    if large_groups.isEmpty():
        return roots
    tiles = store(_build_core_tiles(with_roots(large_groups, roots), block_weight))
    return (
        roots
        if tiles.isEmpty()
        else connected_components(edges.union(find_edges(tiles)), store)
    )


def _build_representative_tiles(members: DataFrame) -> DataFrame:
    block_count = F.col("blocks")
    is_representative = assign_block(F.lit(_REPRESENTATIVE_RATE), seed=1) == 0
    assigned_blocks = (
        F.when(F.col("node") == F.col("leader"), all_blocks(block_count))
        .when(
            is_representative,
            F.array_distinct(
                F.array(assign_block(block_count), assign_block(block_count, seed=2))
            ),
        )
        .otherwise(F.array(assign_block(block_count)))
    )
    return replicate_to_tiles(members, F.explode(assigned_blocks), F.array("block"))


def _build_core_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    largest_component = F.max(F.struct("weight", "root"))
    groups = (
        members.groupBy("group", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            largest_component["root"].alias("core"),
            F.ceil(largest_component["weight"] / block_weight).alias("core_blocks"),
            F.ceil(
                (F.sum("weight") - largest_component["weight"]) / block_weight
            ).alias("rest_blocks"),
        )
        .filter(F.col("rest_blocks") > 0)
    )
    in_core = F.col("root") == F.col("core")
    core_blocks = F.col("core_blocks")
    rest_blocks = F.col("rest_blocks")
    return replicate_to_tiles(
        join_lookup(members, groups, ["group"]),
        F.when(in_core, rest_blocks + assign_block(core_blocks)).otherwise(
            assign_block(rest_blocks)
        ),
        all_blocks(F.when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks)),
    )


def _find_spanning_edges(alike: Comparison, tile: pa.RecordBatch) -> list[np.ndarray]:
    nodes = tile["node"].to_numpy()
    left, right = split_tile_indices(tile)
    left_matches, right_matches = np.nonzero(alike(tile, left, right))
    roots = nodes[
        min_reachable_nodes(left[left_matches], right[right_matches], len(nodes))
    ]
    return [nodes[roots != nodes], roots[roots != nodes]]
