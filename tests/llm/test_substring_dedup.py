"""Tests for substring deduplication, checked against a brute-force search of all windows."""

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
    with_clashing_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window):
    """Yield ``(doc_id, n_words, n_removed, remaining_words)`` for each row."""

    def get_ngrams(doc_id, words):
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        return [(start, tuple(words[start : start + window])) for start in starts]

    min_doc_id = {}
    for doc_id, text in rows:
        for _, words in get_ngrams(doc_id, split_words(text)):
            min_doc_id[words] = min(min_doc_id.get(words, doc_id), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        removed = {
            start + n
            for start, ngram in get_ngrams(doc_id, words)
            if min_doc_id[ngram] < doc_id
            for n in range(window)
        }
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(result, rows, window):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))
    assert all(
        sum(end - start for start, end in row.removed_spans) == row.n_removed
        for row in result
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_removes_50_word_but_not_49_word_duplicates_at_every_alignment(spark):
    rng, rows = random.Random(1), []
    for original_offset in range(31):
        for duplicate_offset in range(31):
            for length in (49, 50):
                passage = random_words(rng, length)
                for offset in (original_offset, duplicate_offset):
                    words = (
                        random_words(rng, offset)
                        + passage
                        + random_words(rng, rng.randrange(3))
                    )
                    rows.append((len(rows), " ".join(words)))
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert_matches_brute_force(result, rows, 50)
    assert sum(row.n_removed for row in result) == 31 * 31 * 50


@pytest.mark.parametrize("window", [1, 5, 12])
def test_overlapping_matches_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(-40, 40), " ".join(random_words(rng, rng.randrange(70), 2)))
        for _ in range(120)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(documents(spark, rows), window).collect(), rows, window
    )


def test_edge_case_rows(spark):
    rng = random.Random(2)
    passage, other = (" ".join(random_words(rng, 60)) for _ in range(2))
    long_text = " ".join(random_words(rng, 300_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (20, f"{passage} and {passage}"),
        (21, other),
        (21, other),
    ]
    rows += [
        (22, f"Intro:\n{passage.replace(' ', chr(9))}  end"),
        (22, "same id"),
        (23, passage.upper()),
    ]
    rows += [(24, f"{long_text} {other}"), *[(25, other)] * 50]
    rows += [
        (doc_id, "again and " * 40 + f"{doc_id} " + "again and " * doc_id)
        for doc_id in range(30, 36)
    ]
    result = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows), "N_WORDS")
    ).collect()
    assert_matches_brute_force(result, rows, 50)
    assert {row.text for row in result if row.doc_id == 22} == {
        "Intro:\nend",
        "same id",
    }
    assert {(row.doc_id, row.text) for row in result if not row.n_removed} <= set(rows)
    assert {row[name] for row in result for name in CLASHING_NAMES} == {"mine"}


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_corpus_query_matches_reference(spark, corpus):
    rows = read_corpus_rows(corpus, "documents", "doc_id", "text")
    expected = [
        (*row, sha256(" ".join(remaining_words)))
        for *row, remaining_words in brute_force(rows, 50)
    ]
    assert sort_rows(queries.repeated_passages(spark, corpus).collect()) == sort_rows(
        expected
    )
    assert sum(n_removed > 0 for _, _, n_removed, _ in expected) > 50
