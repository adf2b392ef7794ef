"""Tests for MinHash deduplication against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
from itertools import accumulate, combinations

import pytest

from tests.events import recorded
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_words,
    expected_component_ids,
    read_corpus_rows,
    with_clashing_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {b" ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows, threshold_pct):
    shingle_sets = [shingles(text) for _, text in rows]
    valid_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(valid_indices, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return [
        (doc_id, len(shingle_set), component_id, doc_id == component_id)
        for doc_id, shingle_set, component_id in zip(
            ids, shingle_sets, expected_component_ids(ids, edges)
        )
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for word in random_words(rng, num_edits):
        words[rng.randrange(len(words))] = word
    return words


@pytest.mark.parametrize("block_size", [16, 1024])
def test_groups_chains_and_boilerplate_near_threshold_match_brute_force(
    spark, block_size
):
    rng, texts = random.Random(1), []
    for length, num_copies in [(12, 10), (40, 20), (150, 200), (600, 30), (3000, 5)]:
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + length // 40))
            for _ in range(num_copies)
        ]
    chain = random_words(rng, 700)
    boilerplate = random_words(rng, 80)
    texts += [chain[start : start + 200] for start in range(0, 500, 10)]
    texts += [boilerplate + random_words(rng, rng.randrange(2, 60)) for _ in range(150)]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    result = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(0.85, block_size=block_size)
    ).collect()
    assert sort_rows(result) == sort_rows(brute_force(rows, 85))
    assert 100 < sum(row.kept for row in result) < 400


def test_long_revision_chain_avoids_all_pairs_comparison(spark, tmp_path):
    rng = random.Random(4)
    words = random_words(rng, 30_000)
    starts = accumulate(rng.choices([6, 14], k=2400))
    rows = [
        (doc_id, " ".join(words[start : start + 100]))
        for doc_id, start in enumerate(starts)
    ]
    with recorded(spark, tmp_path / "events") as recording:
        result = near_duplicate_groups(
            documents(spark, rows), SimilarityConfig(0.85, block_size=16)
        ).collect()
    assert sort_rows(result) == sort_rows(brute_force(rows, 85))
    assert recording.most_rows_in_a_shuffle() < len(rows) ** 2 / 16 / 2


def test_similarity_threshold_is_inclusive(spark):
    rng = random.Random(2)
    first = random_words(rng, 104)
    second = random_words(rng, 104)
    rows = [(1, first), (2, first[:89]), (3, second), (4, second[:88])]
    result_df = near_duplicate_groups(
        documents(spark, [(n, " ".join(words)) for n, words in rows]),
        SimilarityConfig(0.85),
    )
    assert sorted(result_df.collect()) == [
        (1, 100, 1, True),
        (2, 85, 1, False),
        (3, 100, 3, True),
        (4, 84, 4, True),
    ]


@pytest.fixture(scope="module")
def odd_rows():
    long_text = " ".join(random_words(random.Random(3), 300_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, "one"),
        (None, "one"),
    ]
    rows += [(20, "ONE"), (21, "É"), (22, "é")]
    return [
        *rows,
        (30, "a b"),
        (30, "a b"),
        (30, "c d"),
        (31, "A\nb"),
        (40, long_text),
        (41, f"{long_text} more"),
    ]


def test_handles_edge_case_rows(spark, odd_rows):
    result_df = near_duplicate_groups(
        with_clashing_columns(documents(spark, odd_rows), "kept", "sketch")
    )
    assert sort_rows(result_df.collect()) == sort_rows(brute_force(odd_rows, 80))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, odd_rows):
    input_df = with_clashing_columns(documents(spark, odd_rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    retained_rows = {
        row
        for row, (*_, is_kept) in zip(odd_rows, brute_force(odd_rows, 80))
        if is_kept
    }
    expected = [
        (*row, *["mine"] * len(CLASHING_NAMES))
        for row in [*retained_rows, (None, "one")]
    ]
    assert sort_rows(deduplicated_df.collect()) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_corpus_matches_brute_force(spark, corpus):
    expected = brute_force(read_corpus_rows(corpus, "documents", "doc_id", "text"), 85)
    assert sort_rows(
        queries.near_duplicate_documents(spark, corpus).collect()
    ) == sort_rows(expected)
