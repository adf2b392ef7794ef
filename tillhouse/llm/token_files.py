"""Store a tokenized corpus as flat binary files that a training job can memory-map.

A corpus folder contains ``*.tokens`` files and a Parquet table ``manifest`` that lists them in order. Each file is
little-endian and has four sections:

1. a header, described at ``_HEADER``;
2. document boundary offsets, Elias-Fano encoded: about 12 bits for a document of 1,000 tokens;
3. document ids relative to the first id, also Elias-Fano encoded;
4. the concatenated token ids of all documents, as 16-bit integers if they fit and 32-bit otherwise.

Every task attempt writes to unique file names, and Spark commits the manifest rows of only one attempt. Orphaned
files from a lost executor are therefore never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.llm.arrays import binary_array, offsets_of, run_starts
from tillhouse.llm.documents import ROW_KEY, select_keyed_texts
from tillhouse.llm.succinct import EliasFano
from tillhouse.llm.tasks import SLICE_BYTES, map_tasks
from tillhouse.llm.tokenization import ID_TYPE, Vocabulary
from tillhouse.operators.skew import with_preceding_aggregates
from tillhouse.runtime import scratch_steps

# Magic bytes, bytes per token id, the first document id, and the byte offsets of sections 3 and 4.
_HEADER = struct.Struct("<8sQqQQ")
_MAGIC = b"TOKENS01"

# A file's global index is its partition id times this value, plus its index within the task.
_FILE_INDICES_PER_TASK = 1 << 24


class TokenFile:
    """A random-access reader for the documents in one token file, backed by bytes or a memory map."""

    def __init__(self, buffer):
        magic, id_bytes, self._first_doc_id, doc_ids_offset, tokens_offset = (
            _HEADER.unpack_from(buffer)
        )
        if magic != _MAGIC:
            raise ValueError("This is not a token file.")
        self._bounds = EliasFano.from_buffer(buffer, _HEADER.size)
        self._doc_ids = EliasFano.from_buffer(buffer, doc_ids_offset)
        self.tokens = np.frombuffer(
            buffer,
            f"<u{id_bytes}",
            self.offsets(np.array([len(self)]))[0],
            tokens_offset,
        )

    def __len__(self) -> int:
        return self._bounds.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index ``number``."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        start, end = self.offsets(np.array([number, number + 1]))
        return self.tokens[start:end]

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return the starting token offset within the file for each document index."""
        return self._bounds[indices].astype(np.int64)

    def doc_ids(self) -> pa.Array:
        """Return the id of each document, with nulls last."""
        non_null_ids = (
            self._doc_ids[np.arange(self._doc_ids.count)].view(np.int64)
            + self._first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
            ]
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    file_tokens: int = 32 << 20,
) -> None:
    """Write every document's token ids, followed by ``end_id``, into a new ``folder`` in ascending ``doc_id`` order.

    The folder must be on a file system accessible to both Spark and Arrow. Files roll over after reaching
    ``file_tokens`` tokens, and documents never span files. A null or empty text produces only ``end_id``. Rows with
    duplicate ids are all written, in an order determined by their texts, and null ids sort last. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus.")
    storage.make_folder(spark, folder)
    # Break ties by input partition id, so that even exact duplicates can be spread across range partitions.
    sort_keys = [F.col("doc_id").asc_nulls_last(), "version", "task"]
    sorted_texts = (
        select_keyed_texts(documents)
        .withColumn("task", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("text", *ROW_KEY)
    )
    write_partition = partial(
        _write_task,
        storage.qualify_path(spark, folder),
        vocabulary,
        end_id,
        file_tokens,
    )
    with scratch_steps(spark) as store:
        files = store(
            map_tasks(
                sorted_texts,
                write_partition,
                "file string, place long, n_documents long, n_tokens long",
            )
        )
        sums = {"start": F.col("n_tokens")}
        with_preceding_aggregates(
            files, [], F.col("place"), 1024 * _FILE_INDICES_PER_TASK, sums=sums
        ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus folder as one ``doc_id, start, n_tokens, ids`` row per document.

    ``start`` is the document's token offset in the corpus, and ``ids`` is binary, encoded as ``tokenization.ID_TYPE``.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    partitioned_by_file = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    read_partition = partial(_read_task, storage.qualify_path(spark, folder))
    return map_tasks(
        partitioned_by_file,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_task(
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    file_tokens: int,
    slices: Iterator[list[pa.Array]],
) -> Iterator[list]:
    id_type = np.dtype("<u2") if max(vocabulary.size - 1, end_id) < 1 << 16 else ID_TYPE

    def iter_file_contents() -> Iterator[list[tuple]]:
        parts = []
        for texts, doc_ids, _ in slices:
            offsets, ids = vocabulary.encode(texts, end_id)
            # Copy the document ids, because a view would keep the whole batch's texts in memory.
            parts.append(
                (np.array(doc_ids.drop_null()), np.diff(offsets), ids.astype(id_type))
            )
            if sum(len(tokens) for _, _, tokens in parts) >= file_tokens:
                yield parts
                parts = []
        if parts:
            yield parts

    for file_index, parts in enumerate(
        iter_file_contents(), TaskContext.get().partitionId() * _FILE_INDICES_PER_TASK
    ):
        doc_ids, lengths, tokens = zip(*parts)
        file_name, offsets = f"{file_index:016x}-{uuid.uuid4().hex}.tokens", offsets_of(
            np.concatenate(lengths)
        )
        _write_file(f"{folder}/{file_name}", np.concatenate(doc_ids), offsets, tokens)
        yield [[file_name], [file_index], [len(offsets) - 1], offsets[-1:]]


def _write_file(
    uri: str, doc_ids: np.ndarray, offsets: np.ndarray, tokens: tuple[np.ndarray, ...]
) -> None:
    first_doc_id = doc_ids[0] if len(doc_ids) else 0
    encoded_offsets = EliasFano.of(offsets).to_bytes()
    encoded_doc_ids = EliasFano.of(doc_ids - first_doc_id).to_bytes()
    doc_ids_offset = _HEADER.size + len(encoded_offsets)
    header = _HEADER.pack(
        _MAGIC,
        tokens[0].itemsize,
        first_doc_id,
        doc_ids_offset,
        doc_ids_offset + len(encoded_doc_ids),
    )
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_output_stream(path) as stream:
        for part in (header, encoded_offsets, encoded_doc_ids, *tokens):
            stream.write(part)


def _read_task(folder: str, slices: Iterator[list[pa.Array]]) -> Iterator[list]:
    for file_names, file_starts in slices:
        for file_name, file_start in zip(
            file_names.to_pylist(), file_starts.to_pylist()
        ):
            file_system, path = FileSystem.from_uri(f"{folder}/{file_name}")
            with file_system.open_input_file(path) as stream:
                file = TokenFile(stream.read_buffer())
            doc_ids = file.doc_ids()
            offsets = file.offsets(np.arange(len(file) + 1))
            for start, end in pairwise(
                [*np.flatnonzero(run_starts(offsets[:-1] // SLICE_BYTES)), len(file)]
            ):
                bounds = offsets[start : end + 1]
                ids = binary_array(
                    bounds - bounds[0],
                    file.tokens[bounds[0] : bounds[-1]].astype(ID_TYPE),
                )
                yield [
                    doc_ids[start:end],
                    file_start + bounds[:-1],
                    np.diff(bounds),
                    ids,
                ]
