"""Tests for language identification, including held-out accuracy. The sentences defined here are synthetic."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    read_corpus_rows,
    table,
    with_clashing_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.language import identify_languages, train_language_profiles

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (
        "the weather is nice and the children are playing with their friends in the garden",
        "en",
    ),
    (
        "das wetter ist schön und die kinder spielen mit ihren freunden in dem garten",
        "de",
    ),
    ("погода хорошая и дети играют со своими друзьями в саду", "ru"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_examples = [(None, "xx"), ("", "xx"), ("1 2 3", "xx"), ("no label", None)]
    return train_language_profiles(
        with_clashing_columns(
            table(spark, LABELLED_SCHEMA, EXAMPLES + invalid_examples), "count"
        )
    )


def test_scores_approximate_trigram_cosine_similarity(spark, profiles):
    def trigram_weights(text):
        counts = Counter(
            f" {word} "[i : i + 3] for word in text.split() for i in range(len(word))
        )
        return {
            trigram: math.sqrt(count / counts.total())
            for trigram, count in counts.items()
        }

    text = "their garden is nice in the winter"
    exact_score = sum(
        weight * trigram_weights(EXAMPLES[0][0]).get(trigram, 0)
        for trigram, weight in trigram_weights(text).items()
    )
    original_row, reversed_row = sorted(
        identify_languages(
            documents(spark, enumerate([text, text[::-1]])), profiles
        ).collect()
    )
    assert (original_row.lang_pred, original_row.score) == (
        "en",
        pytest.approx(exact_score, abs=0.05),
    )
    assert reversed_row.score < 0.2


def test_handles_edge_case_rows(spark, profiles):
    expected = {
        None: "und",
        "": "und",
        "12 ½ _!? 🙂": "und",
        "DIE KINDER": "de",
        "Дети в саду!": "ru",
    }
    expected["the garden " * 100 + "die kinder spielen " * 200_000] = "de"
    rows = [(1, text) for text in expected] * 2 + [(None, "漢字だけの文章です")]
    result = identify_languages(
        with_clashing_columns(documents(spark, rows), "SCORE"), profiles
    ).collect()
    assert profiles.names == ("de", "en", "ru")
    assert len(result) == len(rows)
    for row in result:
        assert (
            row.lang_pred == expected[row.text]
            if row.doc_id
            else row.lang_pred in profiles.names
        )
        assert (row.score > profiles.chance_score) == (
            row.lang_pred != "und" and row.doc_id is not None
        )
        assert 0 <= row.score <= 1
        assert {row[name] for name in CLASHING_NAMES} == {"mine"}


def test_ties_break_alphabetically_and_training_is_independent_of_partitioning(spark):
    rows = [(text, lang) for text, _ in EXAMPLES for lang in ("b", "a")]
    single_partition, multi_partition = (
        train_language_profiles(table(spark, LABELLED_SCHEMA, rows, num_partitions))
        for num_partitions in (1, 6)
    )
    assert np.array_equal(single_partition.prototypes, multi_partition.prototypes)
    assert (
        identify_languages(documents(spark, [(1, "the garden")]), multi_partition)
        .first()
        .lang_pred
        == "a"
    )


def test_handles_empty_inputs(spark, profiles):
    empty_profiles = train_language_profiles(table(spark, LABELLED_SCHEMA, []))
    assert identify_languages(
        documents(spark, [(1, "text")]), empty_profiles
    ).collect() == [(1, "text", "und", 0)]
    assert identify_languages(documents(spark, []), profiles).count() == 0


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_profiles(
            table(spark, LABELLED_SCHEMA, EXAMPLES), max_languages=2
        )


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    true_labels = dict(read_corpus_rows(corpus, "documents", "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    masked_label = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    relabelled_df = queries.read_corpus_table(spark, corpus, "documents").withColumn(
        "lang", masked_label
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = [
        row
        for row in queries.document_languages(spark, str(tmp_path)).collect()
        if row.held_out
    ]
    assert sorted(row.doc_id for row in result) == sorted(held_out_ids)
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in result]) > 0.97
