"""Pack documents into bounded-length training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

The packer receives chunk lengths rather than tokens. Chunks are hash-partitioned into shards with similar length
distributions, and each shard is packed by one task. Sharding costs at most about one partly filled sequence per shard.
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import binary_array, offsets_of, parent_indices, concat_ranges
from tillhouse.llm.documents import select_keyed_texts
from tillhouse.llm.tasks import map_groups, map_slices, unused_column_name
from tillhouse.llm.tokenization import Vocabulary
from tillhouse.runtime import materialized


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` is binary-encoded as ``tokenization.ID_TYPE``. Every
    chunk except a document's last is full. Null or empty text yields only ``end_id``. Each row is treated as a
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenize_and_chunk = partial(_tokenize_and_chunk, vocabulary, end_id, capacity)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        select_keyed_texts(documents).select("text", "doc_id"),
        tokenize_and_chunk,
        schema,
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_pieces: int = 100_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, replacing those columns if they exist.

    ``chunks`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Chunks are contiguous within a
    sequence, but sequence ids may have gaps. Ties in length are broken by a hash of ``doc_id`` and ``piece``. Empty
    input produces no sequences.
    """
    id_col = unused_column_name(chunks)
    with_row_ids = chunks.drop("sequence_id", "offset").withColumn(
        id_col, F.monotonically_increasing_id()
    )
    stored = materialized(with_row_ids, "pieces")
    shard_count = max(math.ceil(stored.count() / shard_pieces), 1)
    lengths = stored.select(
        F.pmod(F.xxhash64(id_col), F.lit(shard_count)).alias("shard"),
        F.col(id_col).alias("row"),
        F.col("length").cast("long"),
        F.xxhash64("doc_id", "piece").alias("tie_breaker"),
    )
    pack = partial(_pack_shard, capacity, shard_count)
    assignments = map_groups(
        lengths,
        ["shard"],
        pack,
        f"{id_col} long, sequence_id long, offset long",
        ["tie_breaker", "row"],
    )
    return stored.join(assignments, id_col).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one ``sequence_id, doc_ids, offsets, length, ids`` row per sequence."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Pack items into bins and yield the item indices for each bin.

    Each bin is filled greedily with the longest item that fits. If it then has multiple items and spare capacity, its
    smallest item is swapped for the best-fitting pair of unpacked items, provided the pair leaves less unused space.
    """
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"Lengths must lie between 1 and {capacity}.")
    unpacked = _UnpackedItems(lengths, capacity)
    while unpacked.lengths:
        items, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        min_length = int(lengths[items[-1]])
        if (
            free_space
            and len(items) > 1
            and sum(pair := unpacked.best_pair(free_space + min_length)) > min_length
        ):
            evicted = items.pop()
            items += [unpacked.take(length) for length in pair]
            unpacked.put(min_length, evicted)
        yield items


class _UnpackedItems:
    """Items not yet assigned to a bin, indexed by length."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths: list[int] = []
        self._items: dict[int, list[int]] = {}
        self._counts = np.zeros(capacity + 1, np.int64)
        for item, length in enumerate(lengths.tolist()):
            self.put(length, item)

    def put(self, length: int, item: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1
        self._items.setdefault(length, []).append(item)

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._items[length].pop()

    def longest_within(self, free_space: int) -> int:
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else 0

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two item lengths with the largest sum up to ``free_space``, or ``()`` if no pair fits."""
        available = np.flatnonzero(self._counts[:free_space])
        shorter = available[2 * available <= free_space]
        longer = available[
            np.searchsorted(available, free_space - shorter, side="right") - 1
        ]
        sums = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), shorter + longer, 0
        )
        if not sums.any():
            return ()
        # Break ties with the most balanced pair, which saves short items for later gaps.
        best = np.flatnonzero(sums == sums.max())[-1]
        return int(longer[best]), int(shorter[best])


def _tokenize_and_chunk(
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    texts: pa.Array,
    doc_ids: pa.Array,
) -> list:
    offsets, ids = vocabulary.encode(texts, end_id)
    n_chunks = -(-np.diff(offsets) // capacity)
    doc_index = parent_indices(offsets_of(n_chunks))
    chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    bounds = np.append(offsets[doc_index] + chunk_index * capacity, len(ids))
    return [
        doc_ids.take(doc_index),
        chunk_index,
        chunk_index * capacity,
        np.diff(bounds),
        binary_array(bounds, ids),
    ]


def _pack_shard(
    capacity: int, shard_count: int, shard: pa.RecordBatch
) -> list[np.ndarray]:
    lengths = shard["length"].fill_null(0).to_numpy()
    bins = list(best_two_fit(lengths, capacity))
    items, bin_offsets = np.concatenate(bins), offsets_of(
        [len(items) for items in bins]
    )
    bin_index = parent_indices(bin_offsets)
    token_offsets = offsets_of(lengths[items])
    return [
        shard["row"].to_numpy()[items],
        bin_index * shard_count + shard["shard"][0].as_py(),
        token_offsets[:-1] - token_offsets[bin_offsets[bin_index]],
    ]
