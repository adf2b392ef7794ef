"""Tokenize a batch of texts into words and remove word spans, without a Python loop over the words."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.arrays import (
    binary_array,
    list_array,
    offsets_of,
    parent_indices_at,
    concat_ranges,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


def make_translation_table(
    separators: str = string.whitespace, lower_case: bool = False
) -> bytes:
    """Build a byte translation table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators.encode("ascii"), b" " * len(separators))
    return table.lower() if lower_case else table


WHITESPACE_TRANSLATION = make_translation_table()


class Spans(NamedTuple):
    """Sorted, non-overlapping word spans. ``start`` and the exclusive ``end`` are word indices in the whole batch."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Words:
    """The flattened words of a batch of texts. Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``.

    A null text has no words.
    """

    def __init__(self, texts: pa.Array, rule: bytes = WHITESPACE_TRANSLATION):
        self._texts = (
            texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        )
        filled_texts = [text or b"" for text in self._texts]
        self._bytes = np.frombuffer(
            b" ".join([b"", *filled_texts, b""]).translate(rule), np.uint8
        )
        self._text_starts = offsets_of([len(text) + 1 for text in filled_texts]) + 1
        in_word = self._bytes != ord(" ")
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.offsets = np.searchsorted(self._edges, self._text_starts) // 2
        self.counts = np.diff(self.offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words_and_separators = binary_array(
            np.append(self._edges, len(self._bytes)), self._bytes
        )
        return words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, encoded as UTF-8."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's index in the vocabulary."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def spellings(self) -> list[bytes]:
        """The vocabulary as a Python list."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        hash_fn = xxhash.xxh3_64_intdigest
        return np.array([hash_fn(word, seed) for word in self.spellings], np.uint64)[
            self.codes
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def merged(self, starts: np.ndarray, lengths: np.ndarray) -> Spans:
        """Merge overlapping or adjacent word spans within each text."""
        order = np.argsort(starts)
        starts, max_ends = starts[order], np.maximum.accumulate(
            (starts + lengths)[order]
        )
        text_indices = parent_indices_at(self.offsets, starts)
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return Spans(
            text_indices[is_new_span],
            starts[is_new_span],
            max_ends[np.roll(is_new_span, -1)],
        )

    def covered(self, spans: Spans) -> np.ndarray:
        """Count the words covered by the spans in each text."""
        return np.bincount(
            spans.owner, spans.end - spans.start, len(self.counts)
        ).astype(np.int64)

    def listed(self, spans: Spans) -> pa.Array:
        """Return each text's spans as a ``SPANS_TYPE`` value, with word indices relative to that text."""
        base = self.offsets[spans.owner]
        bounds = pa.StructArray.from_arrays(
            [spans.start - base, spans.end - base], ["start", "end"]
        )
        return list_array(
            offsets_of(np.bincount(spans.owner, minlength=len(self.counts))), bounds
        )

    def without(self, spans: Spans) -> pa.Array:
        """Return the texts with each span and its trailing separators removed. All other bytes are preserved."""
        word_starts = np.append(self._edges[::2], len(self._bytes))
        base = self._text_starts[spans.owner]
        bounds_by_text: dict[int, list[int]] = {}
        for i, start, end in zip(
            spans.owner, word_starts[spans.start] - base, word_starts[spans.end] - base
        ):
            bounds_by_text.setdefault(i, [0]).extend((start, end))
        texts = list(self._texts)
        for i, bounds in bounds_by_text.items():
            texts[i] = b"".join(
                texts[i][start:end]
                for start, end in zip(bounds[::2], [*bounds[1::2], None])
            )
        return pa.array(texts, pa.binary()).view(pa.string())


class WordCache:
    """Cache the results of an expensive per-word function across batches.

    When full, the cache evicts its newest half. Frequent words tend to appear early, so they stay cached.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable], capacity_bytes: int = 128 << 20
    ):
        self._compute = compute
        self._capacity, self._size = capacity_bytes, 0
        self._known: dict[bytes, object] = {}

    def __call__(self, words: Sequence[bytes]) -> list:
        if self._size > self._capacity:
            while self._size > self._capacity / 2:
                self._size -= _estimate_entry_bytes(self._known.popitem()[0])
        values = list(map(self._known.get, words))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        uncached = list(dict.fromkeys(words[i] for i in miss_indices))
        self._known.update(
            zip(
                uncached,
                self._compute([word.decode() for word in uncached]),
                strict=True,
            )
        )
        self._size += sum(map(_estimate_entry_bytes, uncached))
        for i in miss_indices:
            values[i] = self._known[words[i]]
        return values


def _estimate_entry_bytes(word: bytes) -> int:
    """Estimate the size of a cache entry in bytes, including its key and value."""
    return 120 + 3 * len(word)
