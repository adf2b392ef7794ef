"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. A trigram *binds* its letters: their vectors are rotated by two,
one and zero positions and multiplied. A text or a language *bundles* its trigrams: their vectors are summed, weighted
here by the square root of their counts so that frequent words don't dominate. The language with the highest cosine
similarity is predicted.
"""

from __future__ import annotations

import hashlib
import sys
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import factorize, offsets_of, parent_indices
from tillhouse.llm.documents import text_column
from tillhouse.llm.tasks import map_slices, with_computed_columns
from tillhouse.runtime import scratch_steps

UNDETERMINED = "und"

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_TRIGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Language names in ascending order, each with an L2-normalized prototype vector."""

    names: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity of random vectors. Text in unseen scripts scores lower."""
        return 3 / self.prototypes.shape[1] ** 0.5


def train_language_profiles(
    training_data: DataFrame, dimensions: int = 2048, max_languages: int = 1024
) -> LanguageProfiles:
    """Train one prototype per language by bundling the trigrams of all rows (``text, lang``).

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Trigram counts are
    pre-aggregated before the shuffle, so a dominant language does not become a hot key. Only the prototypes are
    collected to the driver. Raises ``ValueError`` if there are more than ``max_languages`` of them.
    """
    texts = training_data.select(text_column(), F.col("lang").cast("string")).dropna()
    counts = map_slices(
        texts, _count_by_language, "lang string, trigram long, count long"
    )
    totals = (
        counts.groupBy("lang", "trigram")
        .agg(F.sum("count"))
        .sortWithinPartitions("lang")
    )
    bundles = map_slices(
        totals,
        partial(_bundle_languages, dimensions),
        "lang string, dimension int, value long",
    )
    with scratch_steps(training_data.sparkSession) as store:
        sums = store(
            bundles.groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
        )
        if sums.count() > max_languages * dimensions:
            raise ValueError(f"The column lang has more than {max_languages} values.")
        table = sums.toArrow().sort_by(
            [("lang", "ascending"), ("dimension", "ascending")]
        )
    prototypes = table["value"].to_numpy().reshape(-1, dimensions)
    return LanguageProfiles(
        tuple(table["lang"][::dimensions].to_pylist()), _l2_normalize(prototypes)
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, the prediction's cosine similarity clipped to [0, 1].

    Each row is classified independently, using only its full text. Null texts and texts without letters get ``und``
    with a score of 0, as do all texts if ``profiles`` is empty. Ties go to the language name that sorts first.
    """
    predict = partial(
        _predict_languages, documents.sparkSession.sparkContext.broadcast(profiles)
    )
    return with_computed_columns(
        documents, [text_column()], predict, "lang_pred string, score double"
    )


def _count_by_language(texts: pa.Array, languages: pa.Array) -> list:
    labels = languages.dictionary_encode()
    offsets, trigrams = _extract_trigrams(texts)
    language_idx = np.repeat(labels.indices.to_numpy(), np.diff(offsets))
    unique_trigrams, trigram_idx, language_idx, counts = _count_trigrams(
        trigrams, language_idx, len(labels.dictionary)
    )
    return [labels.dictionary.take(language_idx), unique_trigrams[trigram_idx], counts]


def _bundle_languages(
    dimensions: int, languages: pa.Array, trigrams: pa.Array, counts: pa.Array
) -> list:
    labels = languages.dictionary_encode()
    # Integer weights keep the sums exact, so the result does not depend on partitioning.
    weights = np.round(16 * np.sqrt(counts.to_numpy()))
    shape = (len(labels.dictionary), dimensions)
    bundles = _bundle_trigram_vectors(
        trigrams.to_numpy(),
        np.arange(len(weights)),
        labels.indices.to_numpy(),
        weights,
        shape,
    )
    language_idx, dimension_idx = np.indices(shape).reshape(2, -1)
    return [
        labels.dictionary.take(language_idx),
        dimension_idx,
        bundles.ravel().astype(np.int64),
    ]


def _predict_languages(model: Broadcast, texts: pa.Array) -> list:
    profiles: LanguageProfiles = model.value
    if not profiles.names:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
    offsets, trigrams = _extract_trigrams(texts)
    unique_trigrams, trigram_idx, doc_idx, counts = _count_trigrams(
        trigrams, parent_indices(offsets), len(texts)
    )
    weights = np.round(4 * np.sqrt(counts, dtype=np.float32))
    bundles = _bundle_trigram_vectors(
        unique_trigrams,
        trigram_idx,
        doc_idx,
        weights,
        (len(texts), profiles.prototypes.shape[1]),
    )
    cosines = _l2_normalize(bundles) @ profiles.prototypes.T
    predicted_idx = np.where(
        np.diff(offsets) > 0, cosines.argmax(axis=1), len(profiles.names)
    )
    return [
        pa.array([*profiles.names, UNDETERMINED]).take(predicted_idx),
        cosines.max(axis=1).clip(0, 1).round(9),
    ]


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and a bit-packed lowercase trigram centred on each letter. Non-letters become spaces."""
    strings = texts.fill_null("").to_pylist()
    letters = _letter_table().take(
        np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    )
    code_points = letters.astype(np.int64)
    packed = (
        code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]
    ) << _CODE_POINT_BITS | code_points[2:]
    centres = np.flatnonzero(letters[1:-1] != _SPACE)
    return (
        np.searchsorted(centres, offsets_of([len(text) + 1 for text in strings])),
        packed[centres],
    )


def _count_trigrams(
    trigrams: np.ndarray, group_idx: np.ndarray, num_groups: int
) -> tuple[np.ndarray, ...]:
    """Return the unique trigrams, then the indices and count of each (trigram, group) pair, sorted by trigram index."""
    unique_trigrams, trigram_idx = factorize(trigrams)
    pairs, counts = np.unique(
        trigram_idx.astype(np.int64) * num_groups + group_idx, return_counts=True
    )
    return unique_trigrams, *np.divmod(pairs, num_groups), counts


def _bundle_trigram_vectors(
    trigrams: np.ndarray,
    trigram_idx: np.ndarray,
    group_idx: np.ndarray,
    weights: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Return each group's weighted sum of the vectors of ``trigrams[trigram_idx]``. ``trigram_idx`` must be sorted."""
    bundles = np.zeros(shape, weights.dtype)
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch = trigrams[start : start + _TRIGRAM_BATCH_SIZE]
        pair_slice = slice(*np.searchsorted(trigram_idx, [start, start + len(batch)]))
        groups, row_idx = factorize(group_idx[pair_slice])
        weight_matrix = np.zeros((len(groups), len(batch)), weights.dtype)
        weight_matrix[row_idx, trigram_idx[pair_slice] - start] = weights[pair_slice]
        bundles[groups] += weight_matrix @ _encode_trigrams(batch, shape[1]).astype(
            weights.dtype
        )
    return bundles


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    reversed_code_points = [
        trigrams >> shift * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
        for shift in range(3)
    ]
    letters, letter_idx = factorize(np.concatenate(reversed_code_points))
    vectors = np.stack(
        [_letter_vector(letter, dimensions) for letter in letters.tolist()]
    )
    last, middle, first = (
        np.roll(vectors, shift, axis=1)[rows]
        for shift, rows in enumerate(letter_idx.reshape(3, -1))
    )
    return first * middle * last


def _letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    digest = hashlib.shake_128(code_point.to_bytes(4, "little")).digest(
        -(-dimensions // 8)
    )
    return (
        np.unpackbits(np.frombuffer(digest, np.uint8), count=dimensions).astype(np.int8)
        * 2
        - 1
    )


@cache
def _letter_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else _SPACE for c in characters), np.uint32
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    float_vectors = vectors.astype(np.float64)
    return float_vectors / np.maximum(
        np.linalg.norm(float_vectors, axis=1, keepdims=True), 1
    )
