"""Tests for toxicity scoring, including held-out accuracy. All insults, plain or obfuscated, are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    read_corpus_rows,
    table,
    with_clashing_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.string_kernel import LandmarkKernel
from tillhouse.llm.toxicity import score_toxicity, train_toxicity

HARMLESS = "you are a the such really this what kind person idea student morning world less garden friend".split()
INSULTS = ["idiot", "stupid", "worthless", "moron"]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    rows = [(None, 1), ("", 1), ("stupid", None)]
    for i in range(400):
        words = rng.choices(HARMLESS, k=rng.randrange(2, 9)) + rng.choices(
            INSULTS, k=i % 2
        )
        rows.append((" ".join(rng.sample(words, len(words))) + ".", i % 2))
    return rows + rows[-5:]


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_model(spark, examples)


def train_model(spark, examples, n_partitions=3, **options):
    """Train a model on the examples, duplicating every row and adding one with a null ID."""
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)] * 2 + [
        (None, "the garden", 1)
    ]
    labelled_df = with_clashing_columns(
        table(spark, "doc_id long, text string, toxic int", rows, n_partitions), "draw"
    )
    return train_toxicity(labelled_df, labelled_df, **options)


def scores(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    ]


def test_kernel_matches_sum_over_common_gapped_subsequences():
    def extract_features(word):
        weights, padded = Counter(), f" {word} "
        for first, middle, last in combinations(range(len(padded)), 3):
            if last - first <= 5:
                weights[padded[first] + padded[middle] + padded[last]] += 0.7 ** (
                    last - first - 2
                )
        return Counter(
            {
                key: weight / math.hypot(*weights.values())
                for key, weight in weights.items()
            }
        )

    landmarks = ["idiot", "banana", "a", "größe"]
    words = ["idiot", "iddiot", "ananas", "", "a", "xyz", "grösse"]
    exact = [
        [
            sum(
                weight * extract_features(b)[key]
                for key, weight in extract_features(a).items()
            )
            for b in landmarks
        ]
        for a in words
    ]
    kernel = LandmarkKernel(landmarks)
    assert np.concatenate(list(kernel.similarities(words))) == pytest.approx(
        np.array(exact) ** 2, abs=1e-6
    )
    projected = kernel.project(landmarks, kernel.nystroem_map())
    assert projected @ projected.T == pytest.approx(
        next(kernel.similarities(landmarks)), abs=1e-5
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "You IDIOT!",
        "such a s.t.u.p.i.d idea",
        "what a m o r o n",
        "you are worthhless",
        "really stuupid",
    ]
    obfuscated += ["you id1iot", "a mor*on", "this worth-less person", "really stupxid"]
    harmless = [
        "What a kind student.",
        "The morning idea is less really",
        "some words never seen before",
    ]
    assert (
        min(scores(spark, model, obfuscated))
        > 0.5
        > max(scores(spark, model, harmless))
    )


def test_edge_case_rows(spark, model):
    filler = "the kind student " * 200_000
    rows = [(1, text) for text in [*EDGE_CASE_TEXTS, filler] * 2] + [
        (None, f"{filler} idiot")
    ]
    result = score_toxicity(
        with_clashing_columns(documents(spark, rows), "score"), model
    ).collect()
    assert len(result) == len(rows)
    assert all(
        0 <= row.score < 0.5 if row.doc_id else 0.5 < row.score <= 1 for row in result
    )
    assert {row[name] for row in result for name in CLASHING_NAMES} == {"mine"}


def test_bounded_sample_is_independent_of_partitioning(spark, examples):
    baseline, repartitioned = (
        train_model(spark, examples, n, sample_rows=200, sample_bytes=3000)
        for n in (1, 7)
    )
    assert (baseline.landmarks, baseline.weights.tolist(), baseline.bias) == (
        repartitioned.landmarks,
        repartitioned.weights.tolist(),
        repartitioned.bias,
    )


def test_empty_input_and_single_class_training_data(spark, model):
    assert score_toxicity(documents(spark, []), model).count() == 0
    for rows, prior in [([], 1 / 3), ([("fine", 0)], 1 / 4)]:
        fallback_model = train_model(spark, rows)
        assert scores(spark, fallback_model, ["idiot", None]) == pytest.approx(
            [prior] * 2
        )


def test_held_out_recall_and_precision(spark, large_corpus):
    labels = dict(read_corpus_rows(large_corpus, "labels", "doc_id", "toxic"))
    result = [
        row
        for row in queries.document_toxicity(spark, large_corpus).collect()
        if row.held_out
    ]
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in result if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
