"""Run NumPy code inside Spark tasks, on Arrow batches of bounded size.

The supplied functions must return one array or list for each column of the output schema.
"""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import islice, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.llm.arrays import offsets_of, run_starts
from tillhouse.llm.worker_memory import as_operator
from tillhouse.runtime import new_scratch_folder

# Maximum text bytes and rows per slice; a single oversized text can exceed the byte limit. Intermediate arrays use
# tens of times as much memory as the text.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 2048

_RESULTS_PER_BATCH = 128


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    function: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``function`` computes from ``input_cols``, the first of which must be a text column.

    Existing columns with the same names are replaced. All other columns stay in the JVM.
    """
    arrow_schema, function = _prepare_arrow_task(df, schema), as_operator(function)

    def compute(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(function(*part), arrow_schema)
            for part in iter_slices(columns, slice_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Wrap the UDF in explode so that pushdown of a later filter on its results can't evaluate it a second time.
    result_col = unused_column_name(df)
    computed_df = df.withColumn(
        result_col,
        F.explode(
            F.array(F.arrow_udf(compute, StructType.fromDDL(schema))(*input_cols))
        ),
    )
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def map_slices(
    df: DataFrame, function: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Map each slice of ``df`` to any number of output rows. The first column must hold text or vectors."""
    return _map_partitions(df, partial(starmap, as_operator(function)), schema)


def map_tasks(
    df: DataFrame,
    function: Callable[[Iterator[list[pa.Array]]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Like ``map_slices``, but pass ``function`` an iterator of a task's slices so it can keep state across them."""
    return _map_partitions(df, as_operator(function), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``function`` to each group of rows. Keys must be non-null integers, and the caller must bound group size.

    Unlike ``applyInArrow``, this transfers many small groups to and from Python in one batch. If the function depends
    on row order within a group, pass the sort columns as ``order`` so that task retries are deterministic.
    """
    arrow_schema, function = _prepare_arrow_task(df, schema), as_operator(function)

    def process_partition(batches):
        results = map(function, _groups(batches, keys))
        while chunk := list(islice(results, _RESULTS_PER_BATCH)):
            yield _to_record_batch(
                [np.concatenate(parts) for parts in zip(*chunk)], arrow_schema
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def iter_rows(slices: Iterable[Sequence[pa.Array]]) -> Iterator[tuple]:
    """Iterate over a task's rows, materializing only one slice at a time."""
    return (
        row
        for columns in slices
        for row in zip(*(column.to_pylist() for column in columns))
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def iter_slices(
    columns: Sequence[pa.Array], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    """Yield slices with at most ``slice_bytes`` in the first column, unless a single value exceeds that limit."""
    payload = columns[0]
    sizes = (
        pc.multiply(payload.value_lengths(), 8)
        if pa.types.is_list(payload.type)
        else pc.binary_length(payload)
    )
    byte_offsets = offsets_of(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(payload):
        max_rows = (
            np.searchsorted(
                byte_offsets, byte_offsets[start] + slice_bytes, side="right"
            )
            - 1
            - start
        )
        count = int(np.clip(max_rows, 1, SLICE_ROWS))
        yield [column.slice(start, count) for column in columns]
        start += count


def _map_partitions(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    arrow_schema = _prepare_arrow_task(df, schema)

    def process_partition(batches):
        slices = (
            part
            for batch in batches
            for part in iter_slices(batch.columns, SLICE_BYTES)
        )
        return (_to_record_batch(columns, arrow_schema) for columns in function(slices))

    return df.mapInArrow(process_partition, schema)


def _groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    current_key, parts = None, []
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(*columns)).tolist(), len(batch)]
        ):
            key = [column[start] for column in columns]
            if parts and key != current_key:
                yield pa.concat_batches(parts)
                parts = []
            current_key = key
            parts.append(batch.slice(start, end - start))
    if parts:
        yield pa.concat_batches(parts)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_arrow_task(df: DataFrame, schema: str) -> pa.Schema:
    _ship_library(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def _ship_library(spark: SparkSession) -> None:
    """Ship this package to executors as a zip file so they can import it without installing it."""
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files(package), package)
    path = f"{new_scratch_folder(spark, 'code')}/{package}-{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
