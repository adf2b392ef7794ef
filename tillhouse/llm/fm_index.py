"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with batched pattern search."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import run_starts
from tillhouse.llm.succinct import BitVector, pack_bits


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. ``symbols`` must end with a unique 0 sentinel."""
    size = len(symbols)
    bit_width = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bit_width
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys |= padded[offset : offset + size]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_idx = np.argsort(keys)
        order[rows] = suffixes = suffixes[sort_idx]
        is_run_start = run_starts(keys[sort_idx])
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class WaveletTree:
    """A wavelet tree with one bit vector per level (the wavelet matrix layout of Claude and Navarro, 2012).

    Levels run from the least to the most significant bit, so the leaves are sorted by symbol. Traversing from position
    i along the path of symbol c therefore yields the number of smaller symbols plus the rank of c before i.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[BitVector, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            zeros = symbols.compress(~bits)
            self._levels.append((BitVector(pack_bits(bits)), len(zeros)))
            symbols = np.concatenate([zeros, symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to the leaf level along the paths of ``symbols`` (default: the symbols at those positions)."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            goes_right = bits[positions] if symbols is None else symbols >> level & 1
            ones = bits.rank(positions)
            positions = np.where(goes_right, num_zeros + ones, positions - ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols, with a suffix array sampled every ``sampling`` positions."""

    def __init__(self, symbols: np.ndarray, sampling: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sampling == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(pack_bits(is_sampled))
        self._samples = suffixes[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each row of ``patterns``.

        Patterns must use symbols from the indexed text. Shorter patterns are left-padded with 0.
        """
        bounds = np.repeat([[0], [self._size]], len(patterns), axis=1)
        active = np.arange(len(patterns))
        for column in patterns.T[::-1]:
            active = active[
                (column[active] > 0) & (bounds[0, active] < bounds[1, active])
            ]
            bounds[:, active] = self._transform.descend(
                bounds[:, active], column[active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array ``rows``, applying LF-mapping until each reaches a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps += 1
        return positions
