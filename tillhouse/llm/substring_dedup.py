"""Deduplicate passages across documents, using difference-cover anchors to find candidate matches.

A difference cover is a set of residues modulo a period such that, for any two positions, some shift smaller than the
period moves both into the set (Burkhardt and Kärkkäinen, 2003). Two copies of a long window therefore always share an
*anchor*, a shorter window that starts at a cover position in both documents. Only anchors are hashed and shuffled for
the whole corpus: 6 positions in 31 by default. Shared anchors are then extended to the full windows around them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    combine_hashes,
    flatten_lists,
    parent_indices_at,
    parent_indices,
    concat_ranges,
    run_starts,
    rolling_hashes,
)
from tillhouse.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    text_column,
    join_results,
)
from tillhouse.llm.tasks import map_slices, unused_column_name, with_computed_columns
from tillhouse.llm.words import SPANS_TYPE, Words
from tillhouse.runtime import materialized, scratch_steps

# Perfect difference sets, keyed by period. Every non-zero residue is the difference of exactly one pair of members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# ``settled`` is 0 for a single candidate position. Otherwise it is the length of a run of confirmed matches.
_OCCURRENCE_SCHEMA = "doc_id long, version int, position int, settled int"


@dataclass(frozen=True)
class _WindowConfig:
    window: int
    period: int

    @property
    def anchor(self) -> int:
        """The maximum anchor length that fits inside a window for any shift smaller than the period."""
        return self.window - self.period + 1


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and matched exactly, using 128-bit fingerprints of whole windows. Matching runs
    on the original input, so the first copy is always kept, as are passages that repeat only within one document.

    Returns every input row with ``text`` deduplicated. Adds ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (in words), replacing any existing columns with those names. Null and empty texts are unchanged.
    Rows that share an id are not deduplicated against each other. Rows with a null id are excluded from matching.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    # Keep anchors at least a third of the window long, since much shorter ones would match by chance.
    geometry = _WindowConfig(
        window,
        max(
            period for period in DIFFERENCE_COVERS if period <= max(1, 2 * window // 3)
        ),
    )
    texts = select_keyed_texts(documents).dropna()
    with scratch_steps(documents.sparkSession) as store:
        anchors = store(_find_shared_anchors(texts, geometry))
        duplicates = materialized(
            _find_duplicate_windows(texts.join(anchors, ROW_KEY), geometry), "repeats"
        )
    matches_col = unused_column_name(documents)
    return with_computed_columns(
        join_results(documents, duplicates, matches_col),
        [text_column(), F.col(matches_col)["runs"]],
        partial(_remove_duplicate_spans, window),
        f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}",
    ).drop(matches_col)


def _find_shared_anchors(texts: DataFrame, geometry: _WindowConfig) -> DataFrame:
    anchors = map_slices(
        texts,
        partial(_fingerprint_anchors, geometry),
        f"hash long, {_OCCURRENCE_SCHEMA}",
    )
    hash_window = Window.partitionBy("hash")
    return _collect_match_runs(
        anchors, F.min("doc_id").over(hash_window) < F.max("doc_id").over(hash_window)
    )


def _find_duplicate_windows(
    anchored_texts: DataFrame, geometry: _WindowConfig
) -> DataFrame:
    extend = partial(_extend_anchors, geometry)
    windows = map_slices(
        anchored_texts.select("text", *ROW_KEY, "runs"),
        extend,
        f"high long, low long, {_OCCURRENCE_SCHEMA}",
    )
    return _collect_match_runs(
        windows,
        F.min("doc_id").over(Window.partitionBy("high", "low")) < F.col("doc_id"),
    )


def _collect_match_runs(occurrences: DataFrame, is_match: Column) -> DataFrame:
    """Collect each document's ``runs`` of matched positions, packed as start (high 32 bits) and length (low 32)."""
    packed_run = F.shiftleft(F.col("position").cast("long"), 32) + F.greatest(
        "settled", F.lit(1)
    )
    return (
        occurrences.withColumn("found", is_match | (F.col("settled") > 0))
        .filter("found")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(packed_run).alias("runs"))
    )


def _expand_match_positions(words: Words, runs: pa.Array, width: int) -> np.ndarray:
    """Expand ``runs`` to batch positions, including other occurrences of the same ``width`` words in the same text."""
    offsets, packed_runs = flatten_lists(runs)
    positions, lengths = np.divmod(packed_runs.to_numpy(), 1 << 32)
    match_positions = concat_ranges(
        words.offsets[parent_indices(offsets)] + positions, lengths
    )
    per_text_hashes = rolling_hashes(
        combine_hashes(parent_indices(words.offsets).astype(np.uint64), words.hashes()),
        width,
    )
    starts = words.window_starts(width)
    return starts[
        pc.is_in(
            per_text_hashes[starts], pa.array(per_text_hashes[match_positions])
        ).to_numpy(zero_copy_only=False)
    ]


def _fingerprint_anchors(
    geometry: _WindowConfig, *columns: pa.Array
) -> list[np.ndarray]:
    batch = _Batch(*_deduplicate_rows(columns))
    words = batch.words
    starts = words.window_starts(geometry.anchor)
    row_indices = parent_indices(words.offsets)[starts]
    in_cover = np.isin(np.arange(geometry.period), DIFFERENCE_COVERS[geometry.period])
    is_anchor = (
        in_cover[(starts - words.offsets[row_indices]) % geometry.period]
        & (words.counts >= geometry.window)[row_indices]
    )
    starts = starts[is_anchor]
    doc_ids = batch.doc_ids[row_indices[is_anchor]]
    keys = [rolling_hashes(words.hashes(), geometry.anchor)[starts]]
    min_doc_ids, max_doc_ids, is_representative = _summarize_fingerprints(
        keys, doc_ids, row_indices[is_anchor]
    )
    return batch.occurrences(
        keys, starts, asked=is_representative, settled=min_doc_ids < max_doc_ids
    )


def _extend_anchors(geometry: _WindowConfig, *columns: pa.Array) -> list[np.ndarray]:
    """Extend each shared anchor to every full window that contains it."""
    *text_columns, runs = _deduplicate_rows(columns)
    batch = _Batch(*text_columns)
    words = batch.words
    anchors = _expand_match_positions(words, runs, geometry.anchor)
    row_indices = parent_indices_at(words.offsets, anchors)
    min_starts = np.maximum(anchors - geometry.period + 1, words.offsets[row_indices])
    max_starts = np.minimum(anchors, words.offsets[row_indices + 1] - geometry.window)
    spans = words.merged(min_starts, max_starts - min_starts + 1)
    starts = concat_ranges(spans.start, spans.end - spans.start)
    row_indices = np.repeat(spans.owner, spans.end - spans.start)
    keys = [
        rolling_hashes(words.hashes(seed), geometry.window)[starts] for seed in (1, 2)
    ]
    min_doc_ids, _, is_representative = _summarize_fingerprints(
        keys, batch.doc_ids[row_indices], row_indices
    )
    return batch.occurrences(
        keys,
        starts,
        asked=is_representative,
        settled=batch.doc_ids[row_indices] > min_doc_ids,
    )


class _Batch:
    def __init__(self, texts: pa.Array, doc_ids: pa.Array, versions: pa.Array):
        self.words = Words(texts)
        self.doc_ids = doc_ids.to_numpy()
        self.versions = versions.to_numpy()

    def occurrences(
        self,
        keys: Sequence[np.ndarray],
        starts: np.ndarray,
        asked: np.ndarray,
        settled: np.ndarray,
    ) -> list[np.ndarray]:
        """Build the rows to shuffle. Matches confirmed within the batch are keyed by document, not by fingerprint.

        This limits skew: however common a passage is, each batch sends only one row to its fingerprint's partition.
        """
        runs = self.words.merged(starts[settled], np.ones(settled.sum(), np.int64))
        positions = np.concatenate([starts[asked], runs.start])
        row_indices = parent_indices_at(self.words.offsets, positions)
        return [
            *(
                np.concatenate([key[asked].view(np.int64), self.doc_ids[runs.owner]])
                for key in keys
            ),
            self.doc_ids[row_indices],
            self.versions[row_indices],
            positions - self.words.offsets[row_indices],
            np.concatenate([np.zeros(asked.sum(), np.int64), runs.end - runs.start]),
        ]


def _deduplicate_rows(columns: Sequence[pa.Array]) -> list[pa.Array]:
    _, doc_ids, versions, *_ = columns
    _, first_indices = np.unique(
        np.column_stack([doc_ids, versions]), axis=0, return_index=True
    )
    return [column.take(first_indices) for column in columns]


def _summarize_fingerprints(
    keys: Sequence[np.ndarray], doc_ids: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return, per occurrence, its fingerprint's min and max id in the batch, and whether it is a representative.

    A representative is the fingerprint's first occurrence in each text that has the minimum id.
    """
    order = np.argsort(keys[0], kind="stable")
    is_group_start = run_starts(*(key[order] for key in keys))
    group_ids = np.empty(len(order), np.int64)
    is_first_in_text = np.empty(len(order), bool)
    group_ids[order], is_first_in_text[order] = np.cumsum(
        is_group_start
    ) - 1, is_group_start | run_starts(row_indices[order])
    min_doc_ids, max_doc_ids = (
        ufunc.reduceat(doc_ids[order], np.flatnonzero(is_group_start))[group_ids]
        for ufunc in (np.minimum, np.maximum)
    )
    return min_doc_ids, max_doc_ids, is_first_in_text & (doc_ids == min_doc_ids)


def _remove_duplicate_spans(window: int, texts: pa.Array, runs: pa.Array) -> list:
    words = Words(texts)
    starts = _expand_match_positions(words, runs, window)
    spans = words.merged(starts, np.full(len(starts), window))
    return [
        words.without(spans),
        words.counts,
        words.covered(spans),
        words.listed(spans),
    ]
