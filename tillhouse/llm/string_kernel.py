"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002) and its Nystroem approximation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import factorize, offsets_of, parent_indices, run_starts

# Word similarity is based on shared three-character subsequences, with word boundaries counted as characters.
# Each skipped character multiplies an occurrence's weight by _DECAY; occurrences over _MAX_SKIPPED skips are ignored.
_DECAY = 0.7
_MAX_SKIPPED = 3

_CODE_POINT_BITS = 21
_CHARACTERS_PER_STEP = 2048


class LandmarkKernel:
    """Computes kernel similarities between arbitrary words and a fixed list of landmark words."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = tuple(landmarks)
        self._known, word_indices, codes, weights = _extract_subsequence_features(
            self.landmarks
        )
        self._weights = np.zeros((len(self._known), len(landmarks)), np.float32)
        self._weights[codes, word_indices] = weights

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix, with values in [0, 1], in blocks of consecutive rows.

        Values are normalized and then squared, so words that only share a syllable score close to zero.
        """
        block_ids = (
            offsets_of([len(word) + 2 for word in words])[:-1] // _CHARACTERS_PER_STEP
        )
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(block_ids)), len(words)]
        ):
            subsequences, word_indices, codes, weights = _extract_subsequence_features(
                words[start:end]
            )
            known_codes = (
                pc.index_in(subsequences, pa.array(self._known))
                .fill_null(-1)
                .to_numpy()
            )
            # Subsequences not found in any landmark map to column 0, which is excluded from the product.
            columns = np.cumsum(known_codes >= 0) * (known_codes >= 0)
            features = np.zeros((end - start, columns.max(initial=0) + 1), np.float32)
            features[word_indices, columns[codes]] = weights
            yield np.square(
                features[:, 1:] @ self._weights[known_codes[known_codes >= 0]]
            )

    def project(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix by a vector or matrix without materializing it in full.

        Words are processed in sorted order, so words in the same block share most of their subsequences.
        """
        order = sorted(range(len(words)), key=words.__getitem__)
        projected = np.empty((len(words), *coefficients.shape[1:]), coefficients.dtype)
        offset = 0
        for block in self.similarities([words[index] for index in order]):
            projected[order[offset : offset + len(block)]] = block @ coefficients
            offset += len(block)
        return projected

    def nystroem_map(self) -> np.ndarray:
        """Return the matrix that projects similarities to features whose dot products approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(
            np.concatenate(list(self.similarities(self.landmarks))).astype(np.float64)
        )
        is_significant = eigvals > 1e-4
        return (eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])).astype(
            np.float32
        )


def _extract_subsequence_features(words: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Return distinct subsequences and L2-normalized word features in COO format (word indices, codes, weights)."""
    characters = np.frombuffer(
        "".join(f" {word} " for word in words).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    char_to_word = parent_indices(offsets_of([len(word) + 2 for word in words]))
    occurrences = []
    for skipped in range(_MAX_SKIPPED + 1):
        span = skipped + 2
        starts = np.flatnonzero(char_to_word[:-span] == char_to_word[span:])
        outer_chars = (
            characters[starts] << 2 * _CODE_POINT_BITS | characters[starts + span]
        )
        for middle in range(1, span):
            subsequences = outer_chars | characters[starts + middle] << _CODE_POINT_BITS
            occurrences.append(
                (
                    char_to_word[starts],
                    subsequences,
                    np.full(len(starts), _DECAY**skipped),
                )
            )
    word_indices, subsequences, weights = map(np.concatenate, zip(*occurrences))

    vocabulary, codes = factorize(subsequences)
    entry_keys, entry_indices = factorize(word_indices * len(vocabulary) + codes)
    word_indices, codes = np.divmod(entry_keys, len(vocabulary))
    weights = np.bincount(entry_indices, weights)
    return (
        vocabulary,
        word_indices,
        codes,
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )
