"""Format conversations for supervised fine-tuning, with a loss mask aligned to the tokens by character offsets.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. The markers are special tokens, so no token
crosses a text boundary. Within roles and texts, ``<|`` is escaped as ``<\\|`` (and ``<\\|`` as ``<\\\\|``, and
so on) to prevent special token injection.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import flatten_lists, concat_ranges
from tillhouse.llm.documents import text_column
from tillhouse.llm.tasks import SLICE_BYTES, map_tasks, iter_rows, with_computed_columns
from tillhouse.llm.tokenization import Vocabulary
from tillhouse.operators.skew import join_lookup
from tillhouse.runtime import materialized

START, SEPARATOR, END = MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")

# Sort columns for the output rows within a conversation.
PART_ORDER = ["section", "part"]

Turn = tuple[str, str]

_MARKER_PREFIX = re.compile(r"<(\\*\|)")
_ESCAPED_MARKER_PREFIX = re.compile(r"<\\(\\*\|)")
_MAX_TURN = 2**63 - 1
_FORMATTED_SCHEMA = (
    "conv_id long, section long, part int, is_whole boolean, "
    "text string, input_ids array<int>, loss_mask array<boolean>"
)

# Text prefix length for range partitioning. A prefix preserves the sort order and keeps the range bounds small.
_BOUND_CHARS = 64


@dataclass(frozen=True)
class ChatFormat:
    """Settings for loss masking and for splitting oversized conversations.

    The loss covers the texts of ``trained_roles``, plus their end markers if ``train_on_end`` is set. A conversation
    with more than ``section_turns`` turns is split into sections that are formatted by separate tasks. A new row also
    starts at the next turn boundary once the current row reaches ``part_chars`` characters.
    """

    trained_roles: Collection[str] = ("assistant",)
    train_on_end: bool = True
    section_turns: int = 4096
    part_chars: int = 1 << 20


def format_conversations(
    turns: DataFrame, vocabulary: Vocabulary, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to ``conv_id, section, part, is_whole, text, input_ids, loss_mask``.

    Each conversation is rendered and tokenized once, into a single row with ``is_whole`` set. Oversized conversations
    are split across rows and tasks; concatenating those rows in ``PART_ORDER`` gives exactly the same tokens.

    A null text or role is treated as empty. Rows with the same turn number, including duplicates, are all kept and
    sorted by role and text. Null turns sort last, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces no rows.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    typed_df = turns.select(
        text_column(),
        F.col("role").cast("string"),
        F.col("conv_id").cast("long"),
        turn.alias("turn"),
    )
    sorted_df = _partition_by_section(
        typed_df.fillna(""), chat_format.section_turns
    ).drop("turn")
    return map_tasks(
        sorted_df, partial(_format_task, vocabulary, chat_format), _FORMATTED_SCHEMA
    )


def decode_conversations(formatted_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``turns`` and ``loss_texts`` columns, decoded only from the trainer's inputs ``input_ids`` and ``loss_mask``.

    Both are unescaped, with one loss text per contiguous span of the loss mask. The vocabulary must be lossless.
    """
    schema = "turns array<struct<role: string, text: string>>, loss_texts array<string>"
    return with_computed_columns(
        formatted_df, ["input_ids", "loss_mask"], partial(_decode, vocabulary), schema
    )


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no markers or other special tokens."""
    return _MARKER_PREFIX.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED_MARKER_PREFIX.sub(r"<\1", text)


def render(turns: Iterable[Turn], chat_format: ChatFormat) -> tuple[str, np.ndarray]:
    """Return the rendered conversation and the sorted character spans that contribute to the loss."""
    segments, loss_spans, length = [], [], 0
    for role, text in turns:
        header = f"{START}{escape(role)}{SEPARATOR}"
        body = escape(text)
        segments += [header, body, END]
        start = length + len(header)
        length = start + len(body) + len(END)
        if role in chat_format.trained_roles:
            loss_spans.append(
                (start, length if chat_format.train_on_end else start + len(body))
            )
    return "".join(segments), np.array(loss_spans, np.int64).reshape(-1, 2)


def parse(text: str) -> list[Turn]:
    """Parse text produced by ``render`` back into ``(role, text)`` turns."""
    turns = (
        turn.removeprefix(START).partition(SEPARATOR) for turn in text.split(END)[:-1]
    )
    return [(unescape(role), unescape(body)) for role, _, body in turns]


def build_token_mask(token_spans: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Mark the tokens contained in any of ``spans``, using two binary searches per span. Both inputs must be sorted."""
    starts = np.searchsorted(token_spans[:, 0], spans[:, 0], side="left")
    ends = np.searchsorted(token_spans[:, 1], spans[:, 1], side="right")
    mask = np.zeros(len(token_spans), bool)
    mask[concat_ranges(starts, np.maximum(ends - starts, 0))] = True
    return mask


def _partition_by_section(turns: DataFrame, section_turns: int) -> DataFrame:
    """Sort each section's turns into one partition. Oversized conversations number sections from 1; others use 0.

    Oversized conversations are detected by row count and range-partitioned, so turn numbers may have gaps or repeat.
    """
    sort_keys = ["conv_id", "turn", "role"]

    def partition_by_conversation(df: DataFrame) -> DataFrame:
        return (
            df.repartition("conv_id")
            .sortWithinPartitions(*sort_keys, "text")
            .withColumn("section", F.lit(0))
        )

    oversized_df = materialized(
        turns.groupBy("conv_id").count().filter(F.col("count") > section_turns),
        "giants",
    )
    if oversized_df.isEmpty():
        return partition_by_conversation(turns)
    split_df = (
        join_lookup(turns, oversized_df, ["conv_id"], "left_semi")
        .repartitionByRange(*sort_keys, F.substring("text", 1, _BOUND_CHARS))
        .sortWithinPartitions(*sort_keys, "text")
        .withColumn("section", F.spark_partition_id() + 1)
    )
    return partition_by_conversation(
        join_lookup(turns, oversized_df, ["conv_id"], "left_anti")
    ).union(split_df)


def _format_task(
    vocabulary: Vocabulary, chat_format: ChatFormat, slices: Iterator[list[pa.Array]]
) -> Iterator[list]:
    tokenizer = vocabulary.tokenizer(MARKERS)

    def iter_formatted_rows() -> Iterator[tuple]:
        for (conv_id, section), turns in groupby(iter_rows(slices), itemgetter(2, 3)):
            chunks = chain(_batch_by_size(turns, chat_format.part_chars), [None])
            for part, (chunk, next_chunk) in enumerate(pairwise(chunks)):
                text, loss_spans = render(
                    [(role, body) for body, role, _, _ in chunk], chat_format
                )
                encoding = tokenizer.encode(text, add_special_tokens=False)
                mask = build_token_mask(np.array(encoding.offsets), loss_spans)
                is_whole = section == part == 0 and next_chunk is None
                yield text, conv_id, section, part, is_whole, np.array(
                    encoding.ids, np.int32
                ), mask

    for batch in _batch_by_size(iter_formatted_rows(), SLICE_BYTES):
        text, *metadata, input_ids, loss_mask = zip(*batch)
        yield [*metadata, text, input_ids, loss_mask]


def _batch_by_size(
    rows: Iterable[Sequence], target_chars: int
) -> Iterator[list[Sequence]]:
    """Batch rows, flushing once their text (the first field) plus markers reaches ``target_chars`` characters."""
    batch, batch_chars = [], 0
    for row in rows:
        batch.append(row)
        batch_chars += len(row[0]) + sum(map(len, MARKERS))
        if batch_chars >= target_chars:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _decode(vocabulary: Vocabulary, input_ids: pa.Array, loss_masks: pa.Array) -> list:
    decode = partial(vocabulary.tokenizer(MARKERS).decode, skip_special_tokens=False)
    offsets, flat_ids = flatten_lists(input_ids)
    masks = np.split(loss_masks.flatten().to_numpy(zero_copy_only=False), offsets[1:-1])
    turns, loss_texts = [], []
    for ids, mask in zip(np.split(flat_ids.to_numpy(), offsets[1:-1]), masks):
        loss_spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        turns.append(parse(decode(ids.tolist())))
        loss_texts.append(
            [unescape(decode(ids[start:end].tolist())) for start, end in loss_spans]
        )
    return [turns, loss_texts]
