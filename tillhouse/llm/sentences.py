"""Split a batch of texts into short sentences, each a set of words, and normalize simple word obfuscations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import concat_ranges
from tillhouse.llm.words import Words

# Longer sentences are split into chunks of this many words so that a single word's signal isn't diluted.
_SENTENCE_WORDS = 12

# A run of at least this many single letters is also treated as one word spelled out with spaces.
_SPELLED_OUT = 4


class Sentences:
    """Dictionary-encoded sentences for a batch of texts.

    Text ``i`` starts at sentence ``offsets[i]``, and sentence ``j`` starts at word ``bounds[j]``. ``codes`` maps each
    word to its index in ``spellings``, which are lowercased with all non-letter characters removed. Duplicate words
    within a sentence map to an empty spelling after their first occurrence.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        raw_words = words.vocabulary.cast(pa.large_string())
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw_words), r"\PL+", ""
        ).dictionary_encode()
        self.spellings: list[bytes] = (
            normalized.dictionary.cast(pa.binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        self.codes = normalized.indices.to_numpy()[words.codes]

        ends_sentence = pc.match_substring_regex(raw_words, r"[.!?]$").to_numpy(
            zero_copy_only=False
        )
        starts_sentence = np.insert(ends_sentence[words.codes], 0, True)
        starts_sentence[words.offsets] = True
        boundaries = np.flatnonzero(starts_sentence)
        n_chunks = -(-np.diff(boundaries) // _SENTENCE_WORDS)
        starts = np.repeat(boundaries[:-1], n_chunks) + _SENTENCE_WORDS * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        self.bounds = np.append(starts, len(self.codes))
        self.offsets = np.searchsorted(starts, words.offsets)
        self._join_spelled_out(
            words, (pc.utf8_length(normalized.dictionary).to_numpy() == 1)[self.codes]
        )
        self._blank_repeats()

    def _join_spelled_out(self, words: Words, is_single_letter: np.ndarray) -> None:
        runs = words.merged(
            np.flatnonzero(is_single_letter), np.ones(is_single_letter.sum(), np.int64)
        )
        is_long_run = runs.end - runs.start >= _SPELLED_OUT
        for start, end in zip(runs.start[is_long_run], runs.end[is_long_run]):
            self.spellings.append(
                b"".join(self.spellings[code] for code in self.codes[start:end])
            )
            self.codes[start] = len(self.spellings) - 1

    def _blank_repeats(self) -> None:
        lengths = np.diff(self.bounds)
        positions = concat_ranges(np.zeros_like(lengths), lengths).astype(np.int8)
        is_duplicate = np.zeros(len(self.codes), bool)
        for lag in range(1, _SENTENCE_WORDS):
            is_duplicate[lag:] |= (self.codes[lag:] == self.codes[:-lag]) & (
                positions[lag:] >= lag
            )
        self.codes[is_duplicate] = len(self.spellings)
        self.spellings.append(b"")
