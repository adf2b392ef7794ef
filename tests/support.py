"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.datasets import DATASETS, Dataset
from tillhouse.sources.export_archive import EXPORT_LINE_SCHEMA
from tillhouse.sources.messages import LOG_SCHEMA

SCHEMAS = {
    **{dataset.table: dataset.schema for dataset in DATASETS},
    "topic_messages": LOG_SCHEMA,
    "export_lines": EXPORT_LINE_SCHEMA,
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(
    spark: SparkSession, schema: StructType | Dataset, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    schema = schema.schema if isinstance(schema, Dataset) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_message(
    dataset: Dataset,
    offset: int,
    sent_at: str,
    value: Mapping | str | None,
    partition: int = 0,
) -> dict:
    """Build a message log row. Dict values are serialized as JSON; strings are used unchanged."""
    payload = json.dumps(value) if isinstance(value, Mapping) else value
    return dict(
        topic=dataset.name,
        partition_no=partition,
        msg_offset=offset,
        msg_timestamp=at(sent_at),
        msg_value=payload,
    )


def write_data_folder(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all eight tables to a data folder as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in a data folder."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(statement).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first and timestamps in UTC."""
    table = _to_arrow(table)
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert column names, types and rows match. Doubles may differ in their last three digits, far below a cent."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string. After an action, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-13, abs_tol=1e-12)
    return ours == theirs
