"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    sort_rows,
    expected_component_ids,
    read_corpus_rows,
    table,
    with_clashing_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.embedding_dedup import HashFamily, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(
        np.triu((vectors @ vectors.T >= 0.98) & (labels[:, None] == labels), 1)
    ).tolist()
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = expected_component_ids(ids.tolist(), edges)
    return [
        (vec_id, degrees[i], component_ids[i], vec_id == component_ids[i])
        for i, vec_id in enumerate(ids.tolist())
    ]


@pytest.mark.parametrize("block_size", [40, 1024])
def test_clusters_near_threshold_match_brute_force(spark, block_size):
    rng = np.random.default_rng(1)
    sizes = [200, 30, 5, *[2] * 40, *[1] * 200]
    clusters = [
        rng.normal(size=32) + rng.normal(size=(size, 32)) * 0.15 for size in sizes
    ]
    vectors = np.concatenate([*clusters, clusters[0][:5], clusters[0][:5]])
    rows = [
        (int(vec_id), vector.tolist(), int(rng.random() < 0.1))
        for vec_id, vector in zip(rng.permutation(999), vectors)
    ]
    result = near_duplicate_vectors(
        table(spark, SCHEMA, rows), miss_chance=1e-7, block_size=block_size
    ).collect()
    assert sort_rows(result) == sort_rows(brute_force(rows))
    assert sum(row.n_links for row in result) > 1000


def test_lsh_has_high_recall_at_threshold_and_few_orthogonal_collisions():
    rng = np.random.default_rng(2)
    pairs = np.linalg.qr(rng.normal(size=(5000, 64, 2)))[0]
    vectors, orthogonal = pairs[..., 0], pairs[..., 1]
    family = HashFamily.for_search(0.98, 10**6, miss_chance=0.01)

    def collision_rate(other_vectors):
        return (
            (
                family.buckets(vectors, family.tables)
                == family.buckets(other_vectors, family.tables)
            )
            .any(axis=1)
            .mean()
        )

    assert collision_rate(0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal) > 0.985
    assert collision_rate(orthogonal) < 0.002


def test_lsh_tuned_for_anisotropic_vectors_is_more_selective_with_same_recall():
    rng = np.random.default_rng(3)
    pairs = np.linalg.qr(rng.normal(size=(5000, 64, 2)))[0]

    def collision_rate(family, cosine):
        other_vectors = pairs @ [cosine, math.sqrt(1 - cosine**2)]
        collisions = family.buckets(pairs[..., 0], family.tables) == family.buckets(
            other_vectors, family.tables
        )
        return collisions.any(axis=1).mean()

    default_family, tuned_family = (
        HashFamily.for_search(0.98, 10**6, 0.01, cosines)
        for cosines in (None, {0.7: 1})
    )
    assert collision_rate(tuned_family, 0.98) > 0.985
    assert collision_rate(tuned_family, 0.7) < collision_rate(default_family, 0.7) / 5


def test_finds_near_duplicates_among_anisotropic_vectors(spark):
    rng = np.random.default_rng(4)
    base_vectors = 2 * rng.normal(size=48) + rng.normal(size=(1500, 48))
    vectors = np.concatenate(
        [base_vectors, base_vectors[:200] + 0.4 * rng.normal(size=(200, 48))]
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    result = near_duplicate_vectors(
        table(spark, SCHEMA, rows), miss_chance=1e-7
    ).collect()
    assert sort_rows(result) == sort_rows(brute_force(rows))
    assert sum(not row.kept for row in result) > 100


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (None, [1.0, 0.0], 0),
        (22, [1.0, 0.0], 1),
    ]
    rows += [(23, [1.0, 0.0, 0.0], 0)]
    near_duplicates = [
        (30, [1e300, 0.0], 0),
        (31, [1e-310, 0.0], 0),
        (32, [3.0, 0.1], 0),
        (32, [3.0, 0.1], 0),
    ]
    result_df = near_duplicate_vectors(
        with_clashing_columns(
            table(spark, SCHEMA, rows + near_duplicates), "n_links", "space"
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in near_duplicates
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(table(spark, SCHEMA, [])).count() == 0


def test_corpus_matches_brute_force(spark, corpus):
    expected = brute_force(
        read_corpus_rows(corpus, "embeddings", "vec_id", "embedding", "label")
    )
    assert sort_rows(
        queries.near_duplicate_embeddings(spark, corpus).collect()
    ) == sort_rows(expected)
