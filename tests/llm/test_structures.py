"""The data structures that tasks work with, against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.arrays import concat_ranges, rolling_hashes
from tillhouse.llm.fm_index import FMIndex, suffix_array
from tillhouse.llm.succinct import BitVector, EliasFano, pack_bits
from tillhouse.llm.words import WordCache, Words

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.none() | st.text("ab É\t\n\x0b\x1c\u00a0\x00"), max_size=6))
def test_words_lie_between_ascii_white_space(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    spelled = [words.spellings[code].decode() for code in words.codes]
    found = [spelled[start:end] for start, end in zip(words.offsets, words.offsets[1:])]
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


def test_cuts_keep_all_other_bytes_and_stop_at_the_end_of_a_text():
    words = Words(pa.array([" a\tb  c\nd ", None, "é f", "g"]))
    spans = words.merged(np.array([3, 1, 4]), np.array([1, 1, 1]))
    assert words.without(spans).to_pylist() == [" a\tc\n", None, "f", "g"]
    assert words.covered(spans).tolist() == [2, 0, 1, 0]


def test_a_full_memo_forgets_its_newer_half_and_stays_right():
    computed = []
    memo = WordCache(
        lambda words: computed.extend(words) or map(len, words), capacity_bytes=300
    )
    batches = [[b"a", b"bb", b"a"], [b"bb", b"ccc"], [b"a", b"ccc"]]
    assert [memo(words) for words in batches] == [[1, 2, 1], [2, 3], [1, 3]]
    assert computed == ["a", "bb", "ccc", "ccc"]


@no_deadline
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 11))
def test_windows_hash_alike_exactly_if_they_are_alike(symbols, width):
    hashes = rolling_hashes(
        np.array([0x9E3779B97F4A7C15, 0x1234567], np.uint64)[symbols], width
    ).tolist()
    windows = [
        tuple(symbols[start : start + width])
        for start in range(len(symbols) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@no_deadline
@given(st.lists(st.booleans(), max_size=300))
def test_rank_and_select(flags):
    bits = np.array(flags, bool)
    vector = BitVector(pack_bits(bits))
    assert vector[np.arange(len(bits))].tolist() == flags
    assert vector.rank(np.arange(len(bits) + 1)).tolist() == [
        sum(flags[:end]) for end in range(len(bits) + 1)
    ]
    assert (
        vector.select(np.arange(bits.sum())).tolist() == np.flatnonzero(bits).tolist()
    )


@no_deadline
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1), max_size=200).map(sorted)
)
def test_elias_fano_round_trip(values):
    stored = EliasFano.of(np.array(values, np.uint64)).to_bytes()
    assert (
        EliasFano.from_buffer(b"12345678" + stored, 8)[np.arange(len(values))].tolist()
        == values
    )


def test_elias_fano_is_near_the_minimal_size():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    assert (
        8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets)
        < 2 + np.log2(1000) + 0.05
    )


@no_deadline
@given(st.lists(st.sampled_from([1, 2, 2**20]), max_size=80))
def test_suffix_array(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@no_deadline
@given(st.lists(st.integers(1, 5), min_size=1, max_size=120), st.data())
def test_the_index_locates_every_occurrence(text, data):
    patterns = data.draw(
        st.lists(st.lists(st.sampled_from(text), min_size=1, max_size=4), min_size=1)
    )
    index = FMIndex(np.array(text), sampling=data.draw(st.integers(1, 9)))
    firsts, counts = index.search(
        np.array([[0] * (4 - len(pattern)) + pattern for pattern in patterns])
    )
    located = np.split(
        index.locate(concat_ranges(firsts, counts)), np.cumsum(counts)[:-1]
    )
    for pattern, positions in zip(patterns, located):
        assert sorted(positions) == [
            at for at in range(len(text)) if text[at : at + len(pattern)] == pattern
        ]
