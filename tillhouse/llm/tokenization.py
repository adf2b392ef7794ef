"""Tokenize text inside Spark tasks using a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import offsets_of
from tillhouse.llm.words import WordCache, Words
from tillhouse.llm.worker_memory import operator_cache

# Token ids in binary columns are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORD_DELIMITER = "\x01"
_SPACING_PROBE = " It's  a\ttest,\n\nof 12 spaced\r\nwords . "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast so that executors don't need a local copy of the file."""

    digest: str
    size: int
    by_word: bool
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        file_name: str,
        folder: str | None = None,
        by_word: bool = False,
    ) -> Vocabulary:
        """Load ``file_name`` from a local ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

        Set ``by_word`` if the tokenizer discards whitespace and tokenizes each word independently. Each distinct word
        is then encoded only once, which produces the same ids many times faster.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
            encoding="utf-8"
        )
        tokenizer = _parse_tokenizer(definition)
        if by_word:
            per_word_ids = np.frombuffer(
                b"".join(_encode_words(tokenizer, _SPACING_PROBE.split())), ID_TYPE
            )
            if (
                per_word_ids.tolist()
                != tokenizer.encode(_SPACING_PROBE, add_special_tokens=False).ids
            ):
                raise ValueError(
                    f"{file_name} depends on white space, so it can't encode word by word."
                )
        digest = hashlib.sha256(definition.encode()).hexdigest()
        return cls(
            digest,
            tokenizer.get_vocab_size(),
            by_word,
            spark.sparkContext.broadcast(definition),
        )

    def tokenizer(self, markers: tuple[str, ...] = ()) -> Tokenizer:
        """Return this process's cached tokenizer, with ``markers`` added as special tokens."""
        return _get_tokenizer(self, markers)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and token ids of ``texts``, appending ``end_id`` to each. Nulls are treated as empty."""
        offsets, ids = (
            self._word_by_word(texts) if self.by_word else self._text_by_text(texts)
        )
        return offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)

    def _text_by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = self.tokenizer()
        encoded = [
            tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return offsets_of([len(ids) for ids in encoded]), np.fromiter(
            chain.from_iterable(encoded), ID_TYPE
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        encoded_words = pa.array(
            _get_word_cache(self)(words.spellings), pa.large_binary()
        ).take(words.codes)
        _, offsets_buffer, data_buffer = encoded_words.buffers()
        offsets = (
            np.frombuffer(offsets_buffer, np.int64)[words.offsets] // ID_TYPE.itemsize
        )
        return offsets, np.frombuffer(data_buffer, ID_TYPE, offsets[-1])


def _parse_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@operator_cache(maxsize=2)
def _get_tokenizer(vocabulary: Vocabulary, markers: tuple[str, ...]) -> Tokenizer:
    tokenizer = _parse_tokenizer(vocabulary.definition.value)
    tokenizer.add_special_tokens(list(markers))
    return tokenizer


@operator_cache(maxsize=1)
def _get_word_cache(vocabulary: Vocabulary) -> WordCache:
    return WordCache(partial(_encode_words, vocabulary.tokenizer()))


def _encode_words(
    tokenizer: Tokenizer, words: list[str], per_call: int = 256
) -> list[bytes]:
    """Return each word's token ids as bytes. Batching words with a delimiter is twice as fast as tracking offsets."""

    def encode_batch(texts: list[str]) -> list[np.ndarray]:
        return [
            np.array(encoding.ids, ID_TYPE)
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    (delimiter_ids,), encoded = encode_batch([_WORD_DELIMITER]), []
    for start in range(0, len(words), per_call):
        batch = words[start : start + per_call]
        (ids,) = encode_batch([f" {_WORD_DELIMITER} ".join([*batch, ""])])
        ends = (
            np.flatnonzero(ids == delimiter_ids[0]) * ID_TYPE.itemsize
            if len(delimiter_ids) == 1
            else []
        )
        if len(ends) == len(batch):
            data, item_size = ids.tobytes(), ID_TYPE.itemsize
            encoded += [
                data[prev_end + item_size : end]
                for prev_end, end in pairwise([-item_size, *ends.tolist()])
            ]
        else:
            # Encode words separately if one contains the delimiter, or the delimiter is not a single token.
            encoded += [ids.tobytes() for ids in encode_batch(batch)]
    return encoded
