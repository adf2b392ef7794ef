"""Tests for the corpus pipeline, using synthetic cases that target each stage."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import CLASHING_NAMES, sort_rows, table, with_clashing_columns
from tillhouse.runtime import materialized

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "the an ing er on re at en tion ble".split()


def random_text(rng, n_words):
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words))


def write_corpus_folder(spark, folder, texts, items):
    rows = [
        (doc_id, text, "en" if (text or "").isascii() else None, "web", len(text or ""))
        for doc_id, text in texts
    ]
    docs = with_clashing_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "score", "n_words", "item_ids"
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    table(spark, "item_id long, text string", enumerate(items)).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a synthetic corpus folder and the expected texts after each cleaning stage."""
    rng = random.Random(1)
    clean = {
        doc_id: f"{random_text(rng, 100)}\n{random_text(rng, 100)}"
        for doc_id in range(30)
    }
    passage = clean[2].split("\n")[1]
    question = random_text(rng, 20)
    prefix = random_text(rng, 90)
    suffix = random_text(rng, 90)
    duplicates = {40: clean[0], 41: f"{clean[1]} anoner"}
    repeated = {50: f"{prefix} {passage}", 51: passage}
    contaminated = {60: f"{question.upper()}! {suffix}", 61: question}
    invalid = {70: None, 71: "", 72: "12345 !!!", 73: "漢字だけの文章です"}
    texts = [
        *(clean | duplicates | repeated | contaminated | invalid).items(),
        (3, clean[3]),
    ]
    expected = [
        clean | duplicates | repeated | contaminated,
        clean | repeated | contaminated,
        clean | {50: f"{prefix} "} | contaminated,
    ]
    expected.append(clean | {50: f"{prefix} ", 60: suffix})
    return (
        write_corpus_folder(
            spark, tmp_path_factory.mktemp("planted"), texts, [question]
        ),
        expected,
    )


def test_each_stage_removes_only_its_target_cases(spark, planted):
    folder, expected_by_stage = planted
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes = docs.dtypes
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialized(stage(spark, docs, folder), name)
        rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert {row.doc_id: row.text for row in rows} == expected, name
        assert len(rows) == len(expected) + (name == "language_id")
        assert all(row.n_chars == len(row.text) for row in rows)
        assert {
            row[column]
            for row in rows
            for column in [*CLASHING_NAMES, "score", "n_words", "item_ids"]
        } == {"mine"}


def test_full_pipeline_packs_cleaned_documents(spark, planted, plain_ids):
    folder, expected_by_stage = planted
    chunks = corpus_pipeline.run(spark, folder).collect()
    packed = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in chunks]
    assert sorted(packed) == [
        (doc_id, plain_ids(text)) for doc_id, text in expected_by_stage[-1].items()
    ]


def test_language_filter_keeps_valid_text_in_unlabelled_corpus(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [(1, "some words"), (2, "123"), (3, None)])
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [1]


def test_downstream_stages_preserve_null_and_blank_rows(spark, planted):
    folder, _ = planted
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(1, None), (2, ""), (3, " \n"), (None, None), (None, "no id")],
    )
    *cleaning_stages, packing_stage = (stage for _, stage in corpus_pipeline.STAGES[1:])
    for stage in cleaning_stages:
        assert sort_rows(stage(spark, docs, folder).collect()) == sort_rows(
            docs.collect()
        )
    assert sorted(
        row.length for row in packing_stage(spark, docs, folder).collect()
    ) == [1, 1, 1, 1, 3]


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_folder(spark, tmp_path, [], [])).count()
        == 0
    )
