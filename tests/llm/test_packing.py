"""Tests for best-two-fit packing: each token is placed exactly once, with little unused capacity."""

from __future__ import annotations

import math
import random
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    crc32,
    documents,
    sort_rows,
    random_words,
    read_corpus_rows,
    with_clashing_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    assemble_sequences,
    best_two_fit,
    chunk_documents,
    pack_chunks,
)


def packed_lengths(lengths, capacity):
    return [
        [lengths[item] for item in items]
        for items in best_two_fit(np.array(lengths, int), capacity)
    ]


def brute_force(lengths, capacity):
    remaining = list(lengths)
    while remaining:
        packed = []
        for length in sorted(remaining, reverse=True):
            if sum(packed) + length <= capacity:
                packed.append(length)
                remaining.remove(length)
        space = capacity - sum(packed[:-1])
        pairs = [
            (a + b, b, a)
            for a, b in combinations(sorted(remaining, reverse=True), 2)
            if packed[-1] < a + b <= space
        ]
        if pairs and len(packed) > 1:
            _, shorter, longer = max(pairs)
            remaining.remove(shorter)
            remaining.remove(longer)
            remaining.append(packed.pop())
            packed += [longer, shorter]
        yield packed


def expected_pieces(rows, plain_ids, capacity):
    for doc_id, text in rows:
        ids = plain_ids(text)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, ids[start : start + capacity]


def sequence_lengths(packed_rows):
    lengths = []
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    for _, chunks in groupby(sorted_rows, lambda row: row.sequence_id):
        lengths.append(0)
        for chunk in chunks:
            assert chunk.offset == lengths[-1]
            lengths[-1] += chunk.length
    return lengths


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert packed_lengths([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(5, 13), max_size=30))
def test_packing_matches_brute_force(lengths):
    assert packed_lengths(lengths, 30) == list(brute_force(lengths, 30))


def test_rejects_item_larger_than_capacity():
    with pytest.raises(ValueError, match="between 1 and 10"):
        packed_lengths([11], 10)


def test_packs_edge_case_rows_across_shards(spark, word_vocabulary, plain_ids):
    rng = random.Random(1)
    rows = [
        (n, " ".join(random_words(rng, rng.randrange(12), 100)))
        for n in range(20, 1500)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(8, "again")] * 300,
        (9, "a " * 63),
        (10, "a " * 64),
    ]
    chunks_df = chunk_documents(
        with_clashing_columns(documents(spark, rows), "piece"), word_vocabulary, 1, 64
    )
    packed_df = pack_chunks(
        with_clashing_columns(chunks_df, "offset", "shard"), 64, shard_pieces=400
    )
    packed_rows = packed_df.collect()
    actual = [
        (row.doc_id, row.piece, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in packed_rows
    ]
    assert sort_rows(actual) == sort_rows(expected_pieces(rows, plain_ids, 64))
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) == 64
    assert len(lengths) <= sum(lengths) / 64 + 8

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_empty_input(spark, word_vocabulary):
    assert (
        pack_chunks(
            chunk_documents(documents(spark, []), word_vocabulary, 1, 64), 64
        ).count()
        == 0
    )


def test_corpus_query_matches_reference(spark, corpus, plain_ids):
    packed_rows = queries.packed_pieces(spark, corpus).collect()
    expected = expected_pieces(
        read_corpus_rows(corpus, "documents", "doc_id", "text"), plain_ids, 4096
    )
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*row, len(ids), crc32(ids)) for *row, ids in expected
    )
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) == 4096
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
