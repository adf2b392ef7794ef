"""Find near-duplicate embeddings with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine similarity of at least t means a distance of at most sqrt(2 - 2t). Each hash table projects
vectors onto several Gaussian directions and quantises the results, so nearby vectors tend to share a bucket. Buckets
are compared tile by tile using exact cosine similarity. A pair is counted once, in the first table where it collides.

Many models produce embeddings concentrated in a narrow cone, which a hash tuned for orthogonal vectors would map to
only a few buckets. The bucket width and number of projections are therefore tuned to the observed cosine distribution.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import (
    connected_components,
    min_reachable_nodes,
    with_roots,
)
from tillhouse.llm.tasks import map_groups, map_slices
from tillhouse.llm.tiles import (
    TILE_KEYS,
    all_blocks,
    assign_block,
    find_candidate_lists,
    replicate_to_tiles,
    split_tile_indices,
)
from tillhouse.operators.skew import join_lookup
from tillhouse.runtime import materialized, scratch_steps

# ``space`` is a hash of the label and the embedding dimension.
_BUCKET_KEY = ["table", "space", "bucket"]

# Parameter grid: bucket widths, as multiples of the search radius, and projections per table.
_BUCKET_WIDTH_FACTORS = (3, 4, 6, 8, 10)
_PROJECTION_COUNTS = range(1, 129)

# Costs, relative to one posting, of shuffling a vector to a shared bucket and of one pairwise comparison.
_VISIT_COST = 8
_COMPARISON_COST = 1 / 8

# Vectors and directions are rounded to multiples of this before multiplication. Their dot products are then exact,
# so bucket assignment is deterministic across tasks and processors.
_GRID_STEP = 2.0**-20


@dataclass(frozen=True)
class HashFamily:
    """An LSH family of ``tables`` hash functions, each with ``projections`` projections and bucket width ``width``."""

    width: float
    projections: int
    tables: int
    seed: int = 0

    @classmethod
    def for_search(
        cls,
        threshold: float,
        num_vectors: float,
        miss_chance: float,
        cosine_histogram: Mapping[float, int] | None = None,
    ) -> HashFamily:
        """Return the cheapest family to search ``num_vectors`` vectors with a false negative rate <= ``miss_chance``.

        ``cosine_histogram`` counts the similarities of random pairs and affects only the cost estimate. Without it,
        pairs are assumed orthogonal. The estimate excludes pairs near the threshold, which no family separates cheaply.
        """
        radius, cosine_histogram = max(
            _cosine_to_distance(threshold), 1e-3
        ), cosine_histogram or {0.0: 1}
        pair_weight = num_vectors / sum(cosine_histogram.values())
        min_distance = min(2 * radius, (radius + _cosine_to_distance(0)) / 2)
        distant_pairs = {
            _cosine_to_distance(cosine): num_pairs
            for cosine, num_pairs in cosine_histogram.items()
            if _cosine_to_distance(cosine) >= min_distance
        }

        def build_family(width: float, projections: int) -> HashFamily:
            table_collision_prob = _collision_probability(radius, width) ** projections
            return cls(
                width,
                projections,
                math.ceil(math.log(miss_chance) / math.log1p(-table_collision_prob)),
            )

        def estimate_cost(candidate: HashFamily) -> float:
            expected_collisions = pair_weight * sum(
                num_pairs
                * _collision_probability(distance, candidate.width)
                ** candidate.projections
                for distance, num_pairs in distant_pairs.items()
            )
            return candidate.tables * (
                1
                + _VISIT_COST * min(expected_collisions, 1)
                + _COMPARISON_COST * expected_collisions
            )

        return min(
            (
                build_family(factor * radius, count)
                for factor in _BUCKET_WIDTH_FACTORS
                for count in _PROJECTION_COUNTS
            ),
            key=estimate_cost,
        )

    def buckets(self, unit_vectors: np.ndarray, num_tables: int) -> np.ndarray:
        """Return each vector's bucket in each of the first ``num_tables`` hash tables."""
        directions, shifts, multipliers = _generate_hash_parameters(
            self, unit_vectors.shape[1]
        )
        total_projections = num_tables * self.projections
        cells = np.floor(
            _round_to_grid(unit_vectors) @ directions[:total_projections].T / self.width
            + shifts[:total_projections]
        ).astype(np.int64)
        return cells.reshape(len(cells), num_tables, self.projections) @ multipliers


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_chance: float = 1e-4,
    block_size: int = 256,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every input row (``vec_id, embedding, label``).

    Two vectors are linked if they have the same label and dimension and their double-precision cosine similarity is at
    least ``threshold``. The false negative rate is at most ``miss_chance`` at the threshold and far lower for closer
    pairs. ``component_id`` is the smallest id in the connected component; ``kept`` is true where it equals ``vec_id``.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or has a null or non-finite
    element. Each row counts as a separate vector, so duplicate rows link to each other. Other columns are ignored.
    Exact duplicates are searched once; n distinct near-duplicates need O(n^2) comparisons, distributed across tiles.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    vector = F.col("embedding")
    space = F.xxhash64("label", F.size("embedding"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
    ).eqNullSafe(True)
    digest = F.struct(
        *(
            F.xxhash64(F.lit(seed), space, vector).alias(f"part_{seed}")
            for seed in range(2)
        )
    )
    vec_id = F.col("vec_id").cast("long")
    valid_rows = embeddings.filter(is_valid).select(
        vec_id, digest.alias("digest"), space.alias("space"), vector
    )

    with scratch_steps(embeddings.sparkSession) as store:
        vectors = store(
            valid_rows.groupBy("digest", "space", "embedding")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        family = HashFamily.for_search(
            threshold,
            _mean_space_size(vectors),
            miss_chance,
            _cosine_histogram(vectors),
        )
        schema = "table int, space long, bucket long, node long"
        postings = store(
            map_slices(
                vectors.select("embedding", "space", "node"),
                partial(_build_postings, family),
                schema,
            )
        )
        matches = store(
            _compare_candidates(
                find_candidate_lists(postings, _BUCKET_KEY),
                vectors,
                family,
                threshold,
                block_size,
            )
        )

        roots = connected_components(
            store(matches.filter("a != b").select("a", "b")), store
        )
        degrees = matches.groupBy(F.col("a").alias("node")).agg(
            F.sum("n_links").alias("others")
        )
        nodes = store(
            join_lookup(
                with_roots(vectors.drop("embedding"), roots), degrees, ["node"], "left"
            )
        )
        node_components = join_lookup(
            nodes,
            nodes.groupBy("root").agg(F.min("first_id").alias("component_id")),
            ["root"],
        )
        n_links = (F.col("copies") - 1 + F.zeroifnull("others")).alias("n_links")
        results = materialized(
            node_components.select("digest", n_links, "component_id"), "near-vectors"
        )

    invalid_rows = embeddings.filter(~is_valid).select(
        vec_id, F.lit(0).alias("n_links"), vec_id.alias("component_id")
    )
    return (
        join_lookup(valid_rows, results, ["digest"])
        .select(invalid_rows.columns)
        .union(invalid_rows)
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))
    )


def _mean_space_size(vectors: DataFrame) -> float:
    """Return the size of a vector's search space (same label and dimension), averaged over all vectors."""
    size = F.col("count").cast("double")
    return (
        vectors.groupBy("space")
        .count()
        .agg(F.sum(size * size) / F.sum(size))
        .first()[0]
        or 1.0
    )


def _cosine_histogram(vectors: DataFrame) -> dict[float, int]:
    """Return a histogram of cosine similarities, rounded to two decimals, for pairs sampled within each space."""
    df = vectors.select("embedding", "space", "digest.part_0")
    counts = (
        map_slices(df, _count_cosines, "percent int, pairs long")
        .groupBy("percent")
        .sum("pairs")
    )
    return {percent / 100: num_pairs for percent, num_pairs in sorted(counts.collect())}


def _count_cosines(
    embeddings: pa.Array, spaces: pa.Array, digests: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    lengths = embeddings.value_lengths().to_numpy()
    space_ids = spaces.to_numpy()
    cosines = []
    hash_order = np.lexsort([digests.to_numpy(), space_ids])
    for length in np.unique(lengths):
        rows = hash_order[lengths[hash_order] == length]
        vectors = _normalize_embeddings(embeddings.take(rows))
        cosines.append(
            (vectors[1:] * vectors[:-1]).sum(axis=1)[
                space_ids[rows[1:]] == space_ids[rows[:-1]]
            ]
        )
    return np.unique(
        np.rint(100 * np.concatenate(cosines)).astype(np.int32), return_counts=True
    )


def _compare_candidates(
    postings: DataFrame,
    vectors: DataFrame,
    family: HashFamily,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Return ``a, b, n_links``: edges spanning each component, with partial counts that sum to the degree of ``a``."""
    num_blocks = F.ceil(F.col("size") / block_size)
    tiled = replicate_to_tiles(
        postings, assign_block(num_blocks), all_blocks(num_blocks)
    )
    tiled_vectors = join_lookup(
        tiled.drop("size"), vectors.select("node", "embedding", "copies"), ["node"]
    )
    compare = partial(_compare_tile, family, threshold)
    matches = map_groups(
        tiled_vectors,
        [*_BUCKET_KEY, *TILE_KEYS],
        compare,
        "a long, b long, n_links long",
        order=["node"],
    )
    return matches.groupBy("a", "b").agg(F.sum("n_links").alias("n_links"))


def _build_postings(
    family: HashFamily, embeddings: pa.Array, spaces: pa.Array, nodes: pa.Array
) -> list[np.ndarray]:
    lengths = embeddings.value_lengths().to_numpy()
    buckets = np.empty((len(nodes), family.tables), np.int64)
    for length in np.unique(lengths):
        buckets[lengths == length] = family.buckets(
            _normalize_embeddings(embeddings.filter(lengths == length)), family.tables
        )
    row_idx, table_idx = np.indices(buckets.shape).reshape(2, -1)
    return [table_idx, spaces.take(row_idx), buckets.ravel(), nodes.take(row_idx)]


def _compare_tile(
    family: HashFamily, threshold: float, tile: pa.RecordBatch
) -> list[np.ndarray]:
    nodes = tile["node"].to_numpy()
    vectors = _normalize_embeddings(tile["embedding"])
    left, right = split_tile_indices(tile)
    is_match = vectors[left] @ vectors[right].T >= threshold
    left_idx, right_idx = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(left, right) else is_match
    )
    a, b = left[left_idx], right[right_idx]
    if len(a):
        for earlier_buckets in family.buckets(vectors, tile["table"][0].as_py()).T:
            is_new = earlier_buckets[a] != earlier_buckets[b]
            a, b = a[is_new], b[is_new]
            if not len(a):
                break
    copies = tile["copies"].to_numpy()
    n_links = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    has_links = n_links > 0
    return [
        nodes[has_links],
        nodes[min_reachable_nodes(a, b, len(nodes))][has_links],
        n_links[has_links],
    ]


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def _cosine_to_distance(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points at this distance collide under one quantised Gaussian projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


@lru_cache(maxsize=8)
def _generate_hash_parameters(
    family: HashFamily, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng([family.seed, dimensions])
    total_projections = family.tables * family.projections
    multipliers = rng.integers(1 << 62, size=family.projections) * 2 + 1
    return (
        _round_to_grid(rng.standard_normal((total_projections, dimensions))),
        rng.random(total_projections),
        multipliers,
    )


def _round_to_grid(values: np.ndarray) -> np.ndarray:
    return np.round(values / _GRID_STEP) * _GRID_STEP
