"""Compute digests of decoded token IDs and loss masks, to validate formatted conversations against their source."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.chat import PART_ORDER, decode_conversations
from tillhouse.llm.tasks import SLICE_ROWS, map_tasks, iter_rows
from tillhouse.llm.tokenization import Vocabulary

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(formatted_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row of digests and counts per conversation in the output of ``format_conversations``.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the text selected by the loss mask. Single-row conversations are hashed map-side to avoid shuffling text.
    SHA-256 is sequential, so a split conversation streams through one task in order without being fully buffered.
    """

    def digest_if_whole(texts: Column | str) -> Column:
        joined = F.array_join(texts, "")
        return F.when(F.col("is_whole"), F.sha2(joined, 256)).otherwise(joined)

    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts_df = decode_conversations(formatted_df, vocabulary).select(
        digest_if_whole(transcript).alias("transcript"),
        digest_if_whole("loss_texts").alias("loss_text"),
        F.size("turns").alias("n_turns"),
        F.length(F.array_join("loss_texts", "")).alias("n_loss_chars"),
        F.length("text").alias("n_chars"),
        "is_whole",
        "conv_id",
        *PART_ORDER,
    )
    sorted_df = (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", *PART_ORDER)
        .drop(*PART_ORDER)
    )
    return map_tasks(sorted_df, _digest_task, _DIGEST_SCHEMA)


def _digest_task(slices: Iterator[list[pa.Array]]) -> Iterator[list]:
    digests = (
        _digest_conversation(conv_id, parts)
        for conv_id, parts in groupby(iter_rows(slices), itemgetter(-1))
    )
    while batch := list(islice(digests, SLICE_ROWS)):
        yield list(zip(*batch))


def _digest_conversation(conv_id: int | None, parts: Iterable[tuple]) -> tuple:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for transcript, loss_text, n_turns, n_loss_chars, n_chars, is_whole, _ in parts:
        if is_whole:
            return conv_id, n_turns, transcript, n_loss_chars, loss_text, n_chars
        turns_hasher.update(transcript.encode())
        loss_hasher.update(loss_text.encode())
        turn_count += n_turns
        loss_chars += n_loss_chars
        formatted_chars += n_chars
    return (
        conv_id,
        turn_count,
        turns_hasher.hexdigest(),
        loss_chars,
        loss_hasher.hexdigest(),
        formatted_chars,
    )
