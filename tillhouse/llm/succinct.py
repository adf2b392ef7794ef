"""Bit vectors with rank and select, and Elias-Fano encoding of sorted integers. All queries are vectorized."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import offsets_of, parent_indices_at

_ONE = np.uint64(1)
_LOW_BIT_MASKS = (_ONE << np.arange(64, dtype=np.uint64)) - _ONE


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into little-endian 64-bit words, with at least one padding bit at the end."""
    words = np.zeros(len(bits) // 64 + 1, "<u8")
    words.view(np.uint8)[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
    return words


class BitVector:
    """A packed bit vector with a rank directory that stores the number of set bits before each word."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._ones_before = offsets_of(np.bitwise_count(words)).astype(np.uint32)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        ranks_in_word = np.bitwise_count(
            self.words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )
        return self._ones_before[word_indices].astype(np.int64) + ranks_in_word

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the set bit position for each zero-based rank, by directory lookup and binary search in the word."""
        word_indices = parent_indices_at(self._ones_before, ranks)
        bits = self.words[word_indices]
        ranks_in_word = ranks - self._ones_before[word_indices]
        bit_offsets = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offsets += step * (
                np.bitwise_count(bits & _LOW_BIT_MASKS[bit_offsets + step])
                <= ranks_in_word
            )
        return word_indices * 64 + bit_offsets


@dataclass(frozen=True)
class EliasFano:
    """A random-access encoding of ``count`` sorted integers up to u, using about 2 + log2(u / count) bits each.

    Each value's low bits are stored verbatim. Its high part h is encoded by setting bit h + index of a bit vector.
    """

    count: int
    low_width: int
    low_words: np.ndarray
    high_bits: BitVector

    # Value count, low-part bit width, and the lengths in 64-bit words of the low and high arrays that follow.
    _HEADER = struct.Struct("<4I")

    @classmethod
    def of(cls, sorted_values: np.ndarray) -> EliasFano:
        """Encode non-negative integers sorted in ascending order. Duplicates are allowed."""
        values = sorted_values.astype(np.uint64)
        count = len(sorted_values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        low_bits = np.empty((count, width), bool)
        for bit in range(width):
            low_bits[:, bit] = values >> np.uint64(bit) & _ONE
        high_bits = np.zeros((max_value >> width) + count, bool)
        high_bits[(values >> np.uint64(width)).astype(np.int64) + np.arange(count)] = (
            True
        )
        return cls(
            count, width, pack_bits(low_bits.ravel()), BitVector(pack_bits(high_bits))
        )

    @classmethod
    def from_buffer(cls, buffer, offset: int = 0) -> EliasFano:
        """Deserialize the output of ``to_bytes`` without copying the buffer."""
        count, width, low_count, high_count = cls._HEADER.unpack_from(buffer, offset)
        words = np.frombuffer(
            buffer, "<u8", low_count + high_count, offset + cls._HEADER.size
        )
        return cls(count, width, words[:low_count], BitVector(words[low_count:]))

    def to_bytes(self) -> bytes:
        """Serialize to bytes. The length is always a multiple of eight."""
        header = self._HEADER.pack(
            self.count, self.low_width, len(self.low_words), len(self.high_bits.words)
        )
        return header + self.low_words.tobytes() + self.high_bits.words.tobytes()

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        word_indices, shift = np.divmod(indices * self.low_width, 64)
        shift = shift.astype(np.uint64)
        next_word_bits = (
            self.low_words.take(word_indices + 1, mode="clip")
            << _ONE
            << (np.uint64(63) - shift)
        )
        low = (self.low_words[word_indices] >> shift | next_word_bits) & _LOW_BIT_MASKS[
            self.low_width
        ]
        high = (self.high_bits.select(indices) - indices).astype(np.uint64)
        return high << np.uint64(self.low_width) | low
