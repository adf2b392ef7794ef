"""Tests for benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_words,
    sha256,
    read_corpus_rows,
    table,
    with_clashing_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.decontamination import decontaminate

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(rows, items):
    """Yield ``doc_id, n_words, n_hit``, the matched item ids and the remaining words for each document."""
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        remaining_words = [
            word for i, word in enumerate(words) if i not in hit_positions
        ]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), remaining_words


def assert_matches_brute_force(result, rows, items):
    actual = [
        (row.doc_id, row.n_words, row.n_hit, row.item_ids, split_words(row.text))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, items))


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 600}])
def test_overlapping_ngrams_match_brute_force(spark, sizes):
    rng = random.Random(1)
    rows = [(n, " ".join(random_words(rng, rng.randrange(80), 2))) for n in range(150)]
    items = [
        (n, ", ".join(random_words(rng, rng.randrange(7, 14), 2))) for n in range(40)
    ]
    assert_matches_brute_force(
        decontaminate(
            documents(spark, rows), table(spark, ITEM_SCHEMA, items), **sizes
        ).collect(),
        rows,
        items,
    )


def test_removes_passages_ignoring_case_and_punctuation(spark):
    # Synthetic benchmark question.
    items = table(
        spark,
        ITEM_SCHEMA,
        [(7, "Which of the two trains is the first to reach the bridge?")],
    )
    rows = [
        (
            1,
            "Quiz:\nWHICH of the two trains -- is the first to reach... the bridge! Good luck.",
        ),
        (2, "Which of"),
    ]
    rows += [(3, "the two trains is the first to reach the"), (4, "bridge")]
    result = {
        row.doc_id: row
        for row in decontaminate(
            documents(spark, rows, 1).sort("doc_id"), items
        ).collect()
    }
    assert (result[1].text, result[1].hit_spans, result[1].item_ids) == (
        "Quiz:\nGood luck.",
        [(1, 13)],
        ["7"],
    )
    assert all(
        (result[doc_id].n_hit, result[doc_id].text) == (0, text)
        for doc_id, text in rows[1:]
    )


@pytest.mark.parametrize("window", [1, 2, 3, 10, 13])
def test_matches_full_windows_at_any_offset_but_not_partial_windows(spark, window):
    rng = random.Random(window)
    items = [random_words(rng, length) for length in range(window, 3 * window + 2)]
    ngrams = [
        words[start : start + window]
        for words in items
        for start in range(len(words) - window + 1)
    ]
    phrases = [phrase for ngram in ngrams for phrase in (ngram, ngram[1:], ngram[:-1])]
    rows = [(len(phrase), " ".join(["before", *phrase, "after"])) for phrase in phrases]
    benchmark_df = table(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    result = decontaminate(
        documents(spark, rows), benchmark_df, window, shard_bytes=2000
    ).collect()
    assert {(row.doc_id, row.n_hit, len(row.item_ids)) for row in result} == {
        (window, window, 1),
        (window - 1, 0, 0),
    }


def test_handles_prefix_shared_by_all_items(spark):
    rng = random.Random(3)
    prefix = " ".join(random_words(rng, 14))
    items = [(item_id, f"{prefix} question {item_id}") for item_id in range(3000)]
    rows = [
        (1, f"{prefix} and " * 20_000),
        (2, f"{prefix} question 7"),
        (3, "question 7"),
    ]
    assert_matches_brute_force(
        decontaminate(
            documents(spark, rows[1:]), table(spark, ITEM_SCHEMA, items)
        ).collect(),
        rows[1:],
        items,
    )
    (cleaned_row,) = decontaminate(
        documents(spark, rows[:1]), table(spark, ITEM_SCHEMA, items)
    ).collect()
    assert (cleaned_row.text, len(cleaned_row.item_ids)) == (
        "and " * 20_000,
        len(items),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "One!"),
        (9, "one two"),
        (9, "one two"),
        (9, "É é"),
    ]
    rows += [(10, "la " * 900_000 + "é")]
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (10, "ONE"),
        (9, "one"),
        (9, "one"),
        (9, "é"),
    ]
    items += [(None, "two"), (4, "byte unit")]
    input_df = with_clashing_columns(
        documents(spark, rows), "item_ids", "hit_spans", "N_HIT"
    )
    result = decontaminate(
        input_df, with_clashing_columns(table(spark, ITEM_SCHEMA, items))
    ).collect()
    assert_matches_brute_force(result, rows, items)
    assert {(row.doc_id, row.text) for row in result if not row.n_hit} <= set(rows)
    assert {row[name] for row in result for name in CLASHING_NAMES} == {"mine"}


def test_handles_empty_inputs(spark):
    rows = [(1, "some text"), (2, None)]
    assert_matches_brute_force(
        decontaminate(documents(spark, rows), table(spark, ITEM_SCHEMA, [])).collect(),
        rows,
        [],
    )
    assert (
        decontaminate(documents(spark, []), table(spark, ITEM_SCHEMA, rows)).count()
        == 0
    )


def test_corpus_matches_brute_force(spark, corpus):
    rows = read_corpus_rows(corpus, "documents", "doc_id", "text")
    items = read_corpus_rows(corpus, "benchmark", "item_id", "text")
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids, _ in brute_force(rows, items)
    ]
    assert sort_rows(
        queries.benchmark_contamination(spark, corpus).collect()
    ) == sort_rows(expected)
    assert any(row[-1] for row in expected)
