"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' temporary columns, plus some that require escaping.
CLASHING_NAMES = [
    "_work",
    "_WORK_",
    "version",
    "runs",
    "node",
    "root",
    "row",
    "page",
    "site",
    "digest",
    "a.b",
    "x`y",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünïcödé\u00a0wörds 漢字 🙂",
    "nul\x00byte \x1f unit",
    "x" * 70_000,
]


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``num_partitions`` partitions from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).repartition(num_partitions)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return table(spark, "doc_id long, text string", rows, num_partitions)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns set to the literal "mine" whose names may collide with an operator's own columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CLASHING_NAMES, *extra_names]}
    )


def read_corpus_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows for comparison, using ``repr`` as the key to support nulls and mixed types."""
    return sorted(map(tuple, rows), key=repr)


def random_words(rng: random.Random, count: int, vocab_size: int = 10**6) -> list[str]:
    """Sample ``count`` words with replacement from a vocabulary of ``vocab_size`` words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def expected_component_ids(ids: Sequence, edges: Iterable[tuple[int, int]]) -> list:
    """Find the minimum id in each row's connected component by label propagation. ``edges`` are row index pairs."""
    component_ids, edges = list(ids), list(edges)
    while unconverged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unconverged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
