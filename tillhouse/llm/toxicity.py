"""Score toxicity with a sentence-level support vector machine (SVM) and a subsequence string kernel.

The sentence kernel sums the subsequence kernel over word pairs, so a toxic word still matches when letters are
inserted or deleted. A Nystroem approximation makes the model linear. Its landmarks are the words most associated with
toxic text, plus similarly spelled benign words. A document's toxicity probability comes from its top sentence margins.

Labels may be per sentence or per document, using multiple-instance learning (Andrews et al., 2002). All sentences of a
clean document are negative. A toxic document is represented by its top-scoring sentences, reselected in each pass.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import distinct, parent_indices
from tillhouse.llm.documents import text_column
from tillhouse.llm.sentences import Sentences
from tillhouse.llm.string_kernel import LandmarkKernel
from tillhouse.llm.tasks import with_computed_columns
from tillhouse.llm.words import WordCache
from tillhouse.llm.worker_memory import operator_cache
from tillhouse.runtime import scratch_space

# A toxic document's top sentences are treated as positive examples above this threshold. Clean sentences score around
# 0, and the SVM pushes toxic ones to about 2.
_SUSPECT_SCORE = 0.5

_WITNESS_PASSES = 4
_POOLED_SENTENCES = 3
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. A sentence's score sums its words' similarities to the ``landmarks``, times ``weights``.

    A document's log odds are ``bias`` plus the square roots of its top sentence scores, weighted by ``pooling``.
    """

    landmarks: tuple[str, ...] = field(compare=False)
    weights: np.ndarray = field(compare=False)
    pooling: np.ndarray = field(compare=False)
    bias: float
    identity: uuid.UUID = field(default_factory=uuid.uuid4)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    sample_bytes: int = 12 << 20,
    landmark_count: int = 384,
    cost: float = 1.0,
    miss_cost: float = 2.0,
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in ``labels`` (``doc_id, toxic``). ``cost`` is the SVM's C.

    Training uses a deterministic random sample of whole texts, capped at ``sample_rows`` and ``sample_bytes``, with
    each limit split evenly between the classes. Nulls and blank texts are ignored, rows and texts are deduplicated,
    and a document with conflicting labels is toxic. If either class has too few examples, the model predicts the
    smoothed fraction of toxic examples for every text.

    Scores are calibrated so that 0.5 is the optimal threshold when a false negative costs ``miss_cost`` times as much
    as a false positive.
    """
    sample, toxic_rate = _draw_balanced_sample(
        documents, labels, sample_rows // 2, sample_bytes // 2
    )
    toxic_weight = miss_cost * toxic_rate / (miss_cost * toxic_rate + 1 - toxic_rate)
    return _fit(sample, toxic_weight, landmark_count, cost)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column from 0 to 1, where higher means more likely to be toxic.

    Each row is scored independently, using only its full text. A null or blank text gets the same score as a text
    with no evidence of toxicity.
    """
    score_fn = partial(
        _score_texts, documents.sparkSession.sparkContext.broadcast(model)
    )
    return with_computed_columns(documents, [text_column()], score_fn, "score double")


def _draw_balanced_sample(
    documents: DataFrame, labels: DataFrame, rows_per_class: int, bytes_per_class: int
) -> tuple[pa.Table, float]:
    """Return a deterministically ordered sample and the overall toxic rate. Only the sampled texts are shuffled."""
    with scratch_space(documents.sparkSession) as materialize:
        valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
        doc_labels = materialize(
            valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
        )
        randomized = doc_labels.orderBy(F.xxhash64("doc_id"))
        toxic, clean = (
            randomized.filter(condition).limit(rows_per_class)
            for condition in ("toxic", "NOT toxic")
        )
        sampled_texts = materialize(
            documents.select("doc_id", text_column())
            .join(F.broadcast(toxic.union(clean)), "doc_id")
            .filter(
                F.col("text").rlike(r"\S") & (F.octet_length("text") <= bytes_per_class)
            )
            .select("text", "toxic", F.xxhash64("text").alias("draw"))
            .distinct()
        )
        running_bytes = F.sum(F.octet_length("text")).over(
            Window.partitionBy("toxic").orderBy("draw")
        )
        sample = (
            sampled_texts.withColumn("so_far", running_bytes)
            .filter(F.col("so_far") <= bytes_per_class)
            .toArrow()
        )
        toxic_rate = doc_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    return sample.sort_by([("toxic", "ascending"), ("draw", "ascending")]), toxic_rate


def _fit(
    sample: pa.Table, toxic_weight: float, landmark_count: int, cost: float
) -> ToxicityModel:
    is_toxic = sample["toxic"].to_numpy()
    n_toxic = int(is_toxic.sum())
    n_clean = int((~is_toxic).sum())
    if min(n_toxic, n_clean) < _CALIBRATION_FOLDS:
        return ToxicityModel(
            (), np.zeros(0), np.zeros(0), math.log((n_toxic + 1) / (n_clean + 2))
        )
    examples = _TrainingSet(
        Sentences(sample["text"].combine_chunks()), is_toxic, landmark_count
    )

    # Calibrate on out-of-fold scores, so no document is scored by an SVM that was trained on it.
    folds = np.arange(len(is_toxic)) % _CALIBRATION_FOLDS
    top_scores = np.empty((len(is_toxic), _POOLED_SENTENCES))
    for held_out in range(_CALIBRATION_FOLDS):
        scores = examples.scores(examples.train(folds != held_out, cost))
        top_scores[folds == held_out] = _pool_top_scores(scores, examples.offsets)[
            folds == held_out
        ]
    pooling, bias = _calibrate(top_scores, is_toxic, toxic_weight)
    return ToxicityModel(
        examples.kernel.landmarks,
        examples.train(np.ones_like(is_toxic), cost),
        pooling,
        bias,
    )


class _TrainingSet:
    """The sampled sentences, their landmarks, and the kernel matrix between the vocabulary and the landmarks."""

    def __init__(self, sentences: Sentences, is_toxic: np.ndarray, landmark_count: int):
        self.offsets = sentences.offsets
        self._bounds = sentences.bounds
        self._is_toxic = is_toxic
        encoded = pa.array(sentences.spellings, pa.string()).dictionary_encode()
        vocab = encoded.dictionary.to_pylist()
        self._words = encoded.indices.to_numpy()[sentences.codes]

        doc_word_pairs = distinct(
            parent_indices(self._bounds[self.offsets]) * len(vocab) + self._words
        )
        doc_idx, word_idx = np.divmod(doc_word_pairs, len(vocab))
        n_toxic, n_clean = (
            np.bincount(word_idx[mask[doc_idx]], minlength=len(vocab))
            for mask in (is_toxic, ~is_toxic)
        )
        self._evidence = _wilson_lower_bound(n_toxic, n_clean)
        self.kernel = _select_landmarks(vocab, self._evidence, n_clean, landmark_count)
        self._feature_map = self.kernel.nystroem_map()
        # Quantize to one byte to save memory. Taking the square root preserves precision for the many low similarities.
        self._roots = np.empty((len(vocab), len(self.kernel.landmarks)), np.uint8)
        offset = 0
        for block in self.kernel.similarities(vocab):
            self._roots[offset : offset + len(block)] = np.rint(255 * np.sqrt(block))
            offset += len(block)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        blocks = (
            slice(start, start + 1024) for start in range(0, len(self._roots), 1024)
        )
        word_scores = np.concatenate(
            [self._similarities(block) @ weights for block in blocks]
        )
        return np.add.reduceat(word_scores[self._words], self._bounds[:-1])

    def train(self, train_mask: np.ndarray, cost: float) -> np.ndarray:
        """Fit landmark weights on the documents in ``train_mask``, adding hard negatives in each pass."""
        scores = np.maximum.reduceat(self._evidence[self._words], self._bounds[:-1])
        negatives = np.zeros(0, np.int64)
        for _ in range(_WITNESS_PASSES):
            top_indices = _top_sentence_indices(scores, self.offsets)
            candidates = top_indices[train_mask & self._is_toxic]
            positives = np.union1d(
                candidates[:, 0], candidates[scores[candidates] > _SUSPECT_SCORE]
            )
            negatives = np.union1d(
                negatives, top_indices[train_mask & ~self._is_toxic, 0]
            )
            labels = np.repeat([1, -1], [len(positives), len(negatives)])
            coefs = _fit_svm(
                self._features(np.concatenate([positives, negatives])), labels, cost
            )
            weights = (self._feature_map @ coefs).astype(np.float32)
            scores = self.scores(weights)
        return weights

    def _features(self, sentence_indices: np.ndarray) -> np.ndarray:
        starts = self._bounds[sentence_indices]
        lengths = np.diff(self._bounds)[sentence_indices]
        similarities = np.zeros(
            (len(sentence_indices), len(self.kernel.landmarks)), np.float32
        )
        for pos in range(lengths.max()):
            similarities[lengths > pos] += self._similarities(
                self._words[starts[lengths > pos] + pos]
            )
        return similarities @ self._feature_map

    def _similarities(self, word_indices: np.ndarray | slice) -> np.ndarray:
        return np.square(self._roots[word_indices] * np.float32(1 / 255))


def _wilson_lower_bound(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for the toxic rate, with z = 2."""
    total = np.maximum(n_toxic + n_clean, 1)
    return (n_toxic + 2 - 2 * np.sqrt(n_toxic * n_clean / total + 1)) / (total + 4)


def _select_landmarks(
    vocab: list[str], word_scores: np.ndarray, n_clean: np.ndarray, count: int
) -> LandmarkKernel:
    toxic_indices = np.argsort(-word_scores, kind="stable")[: max(count // 2, 1)]
    toxic_kernel = LandmarkKernel([vocab[i] for i in toxic_indices])
    confusability = toxic_kernel.project(
        vocab, word_scores[toxic_indices] ** 4
    ) * np.log1p(n_clean)
    confusability[toxic_indices] = 0
    confusable_indices = np.argsort(-confusability, kind="stable")[
        : count - len(toxic_indices)
    ]
    return LandmarkKernel(
        [vocab[i] for i in np.union1d(toxic_indices, confusable_indices)]
    )


def _top_sentence_indices(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each document's top sentence indices by descending score, padded with its first sentence if needed."""
    remaining, top_indices = scores.copy(), []
    for _ in range(_POOLED_SENTENCES):
        maxima = np.flatnonzero(
            remaining
            == np.repeat(np.maximum.reduceat(remaining, offsets[:-1]), np.diff(offsets))
        )
        top_indices.append(maxima[np.searchsorted(maxima, offsets[:-1])])
        remaining[top_indices[-1]] = -np.inf
    return np.column_stack(top_indices)


def _pool_top_scores(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the square roots of each document's top sentence scores, descending. Negative and missing scores are 0.

    The square root undoes the kernel's squaring, which would let one inserted letter halve a toxic word's score.
    """
    counts = np.diff(offsets)
    top_scores = np.zeros((len(offsets) - 1, _POOLED_SENTENCES))
    top_scores[counts > 0] = np.sqrt(
        np.maximum(scores[_top_sentence_indices(scores, distinct(offsets))], 0)
    )
    return top_scores * (np.arange(_POOLED_SENTENCES) < counts[:, None])


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, max_iter: int = 50
) -> np.ndarray:
    """Return SVM coefficients that minimize squared hinge loss, using the primal Newton method (Chapelle, 2007)."""
    penalty = np.diag(np.append(np.ones(features.shape[1]), 1e-3) / (2 * cost))
    support = np.ones(len(labels), bool)
    for _ in range(max_iter):
        design_matrix = np.column_stack([features[support], np.ones(support.sum())])
        coefs = np.linalg.solve(
            design_matrix.T @ design_matrix + penalty, design_matrix.T @ labels[support]
        )
        prev_support = support
        support = labels * (features @ coefs[:-1].astype(np.float32) + coefs[-1]) < 1
        if np.array_equal(prev_support, support) or not support.any():
            break
    return coefs[:-1]


def _calibrate(
    scores: np.ndarray, is_toxic: np.ndarray, toxic_weight: float
) -> tuple[np.ndarray, float]:
    """Fit Platt scaling from pooled scores to log odds, giving toxic examples ``toxic_weight`` of the total weight."""
    weights = len(scores) * np.where(
        is_toxic, toxic_weight / is_toxic.sum(), (1 - toxic_weight) / (~is_toxic).sum()
    )
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(design_matrix.shape[1])
    penalty = np.diag([0.1] * scores.shape[1] + [1e-6])
    for _ in range(25):
        probs = _sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs)) @ design_matrix + penalty
        )
        coefs += np.linalg.solve(
            hessian, design_matrix.T @ (weights * (targets - probs)) - penalty @ coefs
        )
    return coefs[:-1], float(coefs[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@operator_cache(maxsize=1)
def _get_word_score_cache(model: ToxicityModel) -> WordCache:
    kernel = LandmarkKernel(model.landmarks)
    return WordCache(lambda words: kernel.project(words, model.weights).tolist())


def _score_texts(broadcast: Broadcast, texts: pa.Array) -> list[np.ndarray]:
    model: ToxicityModel = broadcast.value
    if not model.landmarks:
        return [_sigmoid(np.full(len(texts), model.bias))]
    sentences = Sentences(texts)
    word_scores = np.array(_get_word_score_cache(model)(sentences.spellings))[
        sentences.codes
    ]
    top_scores = _pool_top_scores(
        np.add.reduceat(word_scores, sentences.bounds[:-1]), sentences.offsets
    )
    return [_sigmoid(top_scores @ model.pooling + model.bias)]
