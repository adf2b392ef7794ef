"""Find and remove benchmark passages in training documents, with one FM-index per shard of the corpus.

Each task indexes the words of a few megabytes of documents at a time, runs a backward search for every benchmark
n-gram, locates the matches and merges them into spans. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    distinct,
    flatten_lists,
    list_array,
    offsets_of,
    parent_indices_at,
    parent_indices,
    concat_ranges,
)
from tillhouse.llm.documents import text_column
from tillhouse.llm.fm_index import FMIndex
from tillhouse.llm.tasks import SLICE_BYTES, iter_slices, with_computed_columns
from tillhouse.llm.words import SPANS_TYPE, Words, make_translation_table
from tillhouse.runtime import materialized, scratch_passes

_ALPHANUMERIC_WORD_RULE = make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), lower_case=True
)

# The index reserves symbol 0. Symbol 1 terminates each document, and word symbols start at 2.
_DOCUMENT_END = 1

_GROUPS_PER_STEP = 1 << 15

_RESULT_SCHEMA = f"text string, n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove every n-gram of ``window`` words that also occurs in a ``benchmark`` item (``item_id, text``).

    Shorter items are matched in full. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased. The benchmark's size is computed first, and it is broadcast in blocks of about ``block_bytes``. Each
    block requires one pass over the documents.

    Returns every input row with matches removed from ``text``. Adds or replaces ``n_words`` (before removal),
    ``n_hit``, ``hit_spans`` (word offsets) and ``item_ids`` (sorted strings). Rows are processed independently, so
    null and duplicate document ids are allowed. Null and empty texts are unchanged, and null or empty items match
    nothing. Item ids are deduplicated; matches for an item with a null id are removed, but the id is not listed.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spark = documents.sparkSession
    items = (
        benchmark.select(F.col("item_id").cast("string"), text_column())
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_blocks = max(math.ceil(total_bytes / block_bytes), 1)

    def scan_block(df: DataFrame, block: int, cut: bool = False) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        scan = partial(
            _scan_shard,
            spark.sparkContext.broadcast(_Phrases(block_items, window, shard_bytes)),
            cut,
        )
        return with_computed_columns(
            df,
            [text_column(), "hit_spans", "item_ids"],
            scan,
            _RESULT_SCHEMA,
            shard_bytes,
        )

    empty_hit_columns = {
        "hit_spans": F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    annotated = documents.withColumns(empty_hit_columns)
    if num_blocks > 1:
        with scratch_passes(spark) as checkpoint:
            for block in range(num_blocks - 2):
                annotated = checkpoint(scan_block(annotated, block))
            annotated = materialized(scan_block(annotated, num_blocks - 2), "marked")
    annotated = scan_block(annotated, num_blocks - 1, cut=True)
    return annotated.withColumn(
        "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    )


class _Hits(NamedTuple):
    """The word offset and length of each match in a shard, plus the distinct (document, item) pairs."""

    starts: np.ndarray
    lengths: np.ndarray
    documents: np.ndarray
    item_ids: pa.Array


class _Phrases:
    """The concatenated, dictionary-encoded words of benchmark items, roughly the size of the original text.

    Each item's consecutive n-grams form *groups* that overlap by at least half a window. The overlap is searched
    first. It rarely matches, so a single search usually prunes the whole group.
    """

    def __init__(self, benchmark: pa.Table, window: int, slice_bytes: int):
        self._item_ids = benchmark["item_id"].combine_chunks()
        self._vocabulary, self._words, word_counts = _encoded(
            benchmark["text"].combine_chunks(), slice_bytes
        )
        self._offsets = offsets_of(word_counts)

        group_size = window // 2 + 1
        self._overlap = window - group_size + 1
        lengths = np.minimum(word_counts, window)
        ngram_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        group_counts = -(-ngram_counts // group_size)
        item_idx = parent_indices(offsets_of(group_counts))
        group_offsets = group_size * concat_ranges(
            np.zeros_like(word_counts), group_counts
        )
        sizes = np.minimum(ngram_counts[item_idx] - group_offsets, group_size)
        self._groups = np.array(
            [self._offsets[item_idx] + group_offsets, lengths[item_idx], sizes],
            np.int32,
        )

    def hits(self, shard: Words) -> _Hits:
        """Index a shard and return all matches. An n-gram shared by several items is located only once."""
        index = FMIndex(
            np.insert(shard.codes + _DOCUMENT_END + 1, shard.offsets[1:], _DOCUMENT_END)
        )
        shard_codes = (
            pc.index_in(self._vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
        )
        symbols = np.where(shard_codes < 0, -1, shard_codes + _DOCUMENT_END + 1)[
            self._words
        ]
        batches = np.array_split(
            self._groups, self._groups.shape[1] // _GROUPS_PER_STEP + 1, axis=1
        )
        item_idx, lengths, first_rows, counts = np.hstack(
            [self._present(index, symbols, *groups) for groups in batches]
        )

        _, unique_idx, item_ngrams = np.unique(
            first_rows << 32 | lengths, return_index=True, return_inverse=True
        )
        positions = index.locate(
            concat_ranges(first_rows[unique_idx], counts[unique_idx])
        )
        doc_ngrams = parent_indices(offsets_of(counts[unique_idx]))
        doc_idx = parent_indices_at(offsets_of(shard.counts + 1), positions)
        documents, items = _join_documents_to_items(
            doc_ngrams, doc_idx, item_ngrams, item_idx
        )
        return _Hits(
            positions - doc_idx,
            lengths[unique_idx][doc_ngrams],
            documents,
            self._item_ids.take(items),
        )

    def _present(
        self,
        index: FMIndex,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the item index, length, first suffix array row and match count of the groups' matching n-grams."""
        candidates, _, _ = _search(
            index, symbols, starts + sizes - 1, np.minimum(lengths, self._overlap)
        )
        starts = concat_ranges(starts[candidates], sizes[candidates])
        lengths = np.repeat(lengths[candidates], sizes[candidates])
        matched, first_rows, counts = _search(index, symbols, starts, lengths)
        return np.array(
            [
                parent_indices_at(self._offsets, starts[matched]),
                lengths[matched],
                first_rows,
                counts,
            ]
        )


def _encoded(
    texts: pa.Array, slice_bytes: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode the texts. Return the vocabulary, word codes and word count per text."""
    chunks, counts = [], []
    for (text_slice,) in list(iter_slices([texts], slice_bytes)) or [[texts]]:
        words = Words(text_slice, _ALPHANUMERIC_WORD_RULE)
        chunks.append(pa.DictionaryArray.from_arrays(words.codes, words.vocabulary))
        counts.append(words.counts)
    combined = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
    return combined.dictionary, combined.indices.to_numpy(), np.concatenate(counts)


def _search(
    index: FMIndex, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the indices and search results of the matching slices of ``symbols``. Negative symbols never match."""
    positions = (starts + lengths)[:, None] + np.arange(-lengths.max(initial=1), 0)
    patterns = np.where(
        positions >= starts[:, None], symbols.take(positions, mode="clip"), 0
    )
    valid_idx = np.flatnonzero((patterns >= 0).all(axis=1))
    first_rows, counts = index.search(patterns[valid_idx])
    return [values[counts > 0] for values in (valid_idx, first_rows, counts)]


def _join_documents_to_items(
    doc_ngrams: np.ndarray,
    doc_idx: np.ndarray,
    item_ngrams: np.ndarray,
    item_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Join documents to benchmark items on n-gram id and return the distinct (document, item) pairs."""
    (doc_ngrams, doc_idx), (item_ngrams, item_idx) = _distinct_pairs(
        doc_ngrams, doc_idx
    ), _distinct_pairs(item_ngrams, item_idx)
    item_counts = np.bincount(item_ngrams)
    return _distinct_pairs(
        np.repeat(doc_idx, item_counts[doc_ngrams]),
        item_idx[
            concat_ranges(offsets_of(item_counts)[doc_ngrams], item_counts[doc_ngrams])
        ],
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(first << 32 | second), 1 << 32)


def _scan_shard(
    block: Broadcast,
    cut: bool,
    texts: pa.Array,
    earlier_spans: pa.Array,
    earlier_ids: pa.Array,
) -> list:
    """Match a shard against one benchmark block and merge the hits with those from earlier blocks."""
    phrases: _Phrases = block.value
    shard = Words(texts, _ALPHANUMERIC_WORD_RULE)
    hits = phrases.hits(shard)

    offsets, bounds = flatten_lists(earlier_spans)
    start, end = (bounds.field(name).to_numpy() for name in ("start", "end"))
    spans = shard.merged(
        np.concatenate([hits.starts, shard.offsets[parent_indices(offsets)] + start]),
        np.concatenate([hits.lengths, end - start]),
    )

    offsets, existing_ids = flatten_lists(earlier_ids)
    doc_idx = np.concatenate([hits.documents, parent_indices(offsets)])
    ids = pa.concat_arrays([hits.item_ids, existing_ids]).take(np.argsort(doc_idx))
    item_ids = list_array(offsets_of(np.bincount(doc_idx, minlength=len(texts))), ids)
    return [
        shard.without(spans) if cut else texts,
        shard.counts,
        shard.covered(spans),
        shard.listed(spans),
        item_ids,
    ]
