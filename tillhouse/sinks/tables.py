"""Output tables with a declared schema and sort key, stored as Parquet folders."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.functions import column_named
from tillhouse.operators.salting import rebalance

# Maps each type to the types it can be widened to without loss.
_WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "double"},
    "smallint": {"int", "bigint", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}

_VERSION_PATTERN = re.compile(r"v\d{8}")


class SchemaMismatchError(ValueError):
    """Raised when columns don't match the target table's schema."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and layout: partitioned by ``partition_by``, with each file sorted by ``sort_key``."""

    name: str
    schema: StructType = field(compare=False, repr=False)
    sort_key: str
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if unknown_columns := sorted(
            {self.sort_key, *self.partition_by} - set(self.schema.fieldNames())
        ):
            raise SchemaMismatchError(
                f"Table {self.name} can't be sorted or split by {unknown_columns}: it has no such column."
            )

    @classmethod
    def for_rows(cls, name: str, rows: DataFrame) -> TableSpec:
        """Build a spec from the schema of ``rows``, using the first column as the sort key."""
        return cls(name, rows.schema, sort_key=rows.columns[0])


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``rows`` to ``schema`` by exact column name, allowing lossless numeric widening.

    A misnamed, missing, extra or wrongly typed column raises ``SchemaMismatchError`` before any job runs.
    """
    if sorted(rows.columns) != sorted(schema.fieldNames()):
        raise SchemaMismatchError(
            f"Expected the columns {schema.fieldNames()}, but got {rows.columns}."
        )
    actual_types = dict(rows.dtypes)
    for column in schema:
        actual_type = actual_types[column.name]
        expected_type = column.dataType.simpleString()
        if expected_type != actual_type and expected_type not in _WIDER_TYPES.get(
            actual_type, ()
        ):
            raise SchemaMismatchError(
                f"Column {column.name} is declared as {expected_type}, but holds {actual_type}."
            )
    return rows.to(schema.toNullable())


def prepare_for_write(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform ``rows`` to the table's schema and sort within partitions by its sort key.

    A partitioned table is rebalanced first, which splits large partitions across tasks and coalesces small
    ones. Otherwise every task would write a file to every partition folder.
    """
    conformed_df = conform_to_schema(rows, spec.schema)
    if spec.partition_by:
        conformed_df = rebalance(conformed_df, spec.partition_by)
    return conformed_df.sortWithinPartitions(
        *spec.partition_by, column_named(spec.sort_key)
    )


def append_by_name(rows: DataFrame, table: str) -> None:
    """Append to an existing ``[catalog.]database.table``. A schema mismatch rejects the whole batch."""
    conform_to_schema(rows, rows.sparkSession.table(table).schema).write.insertInto(
        table
    )


class Target(Protocol):
    """A storage backend for output tables."""

    spark: SparkSession

    def create(self, spec: TableSpec) -> None:
        """Create an empty table if it doesn't exist."""

    def write(
        self,
        spec: TableSpec,
        rows: DataFrame,
        append: bool = False,
        run_id: str | None = None,
    ) -> None:
        """Overwrite or append to the table, creating it if needed. A failed write leaves existing rows intact.

        Appending with a ``run_id`` is idempotent: the run's rows are added once, however often it is retried.
        """

    def resume(self, spec: TableSpec, run_id: str) -> bool:
        """Finish a run's append if possible without its input rows, and return whether the run is now committed."""

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the latest version of the table."""


@dataclass(frozen=True)
class FolderTarget:
    """Stores tables as versioned Parquet folders ``<root>/<table>/v<number>``. The latest complete version is current.

    Overwriting a table writes a new version. Readers see the previous version until the new one is complete, so
    a failed run can't corrupt the table. Output tables consist mostly of IDs, which Snappy fails to compress;
    hence the default ``compression``.
    """

    spark: SparkSession
    root: str
    compression: str = "zstd"

    def create(self, spec: TableSpec) -> None:
        if self.location(spec) is None:
            storage.write_text(self.spark, f"{self._next_version(spec)}/_SUCCESS", "")

    def write(
        self,
        spec: TableSpec,
        rows: DataFrame,
        append: bool = False,
        run_id: str | None = None,
    ) -> None:
        """Write a new version, or append by staging the files and moving them into the table once complete.

        The emptied staging folder remains as a commit marker, so a retry only moves any remaining files.
        """
        writer = (
            prepare_for_write(rows, spec)
            .write.option("compression", self.compression)
            .partitionBy(*spec.partition_by)
        )
        if not append:
            writer.parquet(self._next_version(spec))
            return
        self.create(spec)
        if run_id and self.resume(spec, run_id):
            return
        current_path = self.location(spec)
        staging_path = f"{self._run_folder(current_path, run_id or uuid.uuid4().hex)}/{uuid.uuid4().hex}"
        writer.parquet(staging_path)
        storage.publish_files(self.spark, staging_path, current_path)

    def resume(self, spec: TableSpec, run_id: str) -> bool:
        current_path = self.location(spec)
        if current_path is None:
            return False
        run_path = self._run_folder(current_path, run_id)
        attempt_paths = [
            f"{run_path}/{name}" for name in storage.list_folder(self.spark, run_path)
        ]
        staging_path = next(
            (
                folder
                for folder in attempt_paths
                if storage.is_complete(self.spark, folder)
            ),
            None,
        )
        if staging_path is not None:
            storage.publish_files(self.spark, staging_path, current_path)
        return staging_path is not None

    def read(self, spec: TableSpec) -> DataFrame:
        current_path = self.location(spec)
        if current_path is None:
            raise FileNotFoundError(f"No complete table {spec.name} in {self.root}.")
        return (
            self.spark.read.schema(spec.schema)
            .parquet(current_path)
            .select(spec.schema.fieldNames())
        )

    def location(self, spec: TableSpec) -> str | None:
        """Return the path of the table's current version, which any Parquet reader can open."""
        newest_first = reversed(self._folders(spec))
        return next(
            (
                folder
                for folder in newest_first
                if storage.is_complete(self.spark, folder)
            ),
            None,
        )

    def superseded(self, spec: TableSpec) -> list[str]:
        """List the version folders older than the current one, which a retention job may delete."""
        current_path = self.location(spec)
        return [
            folder
            for folder in self._folders(spec)
            if current_path and folder < current_path
        ]

    @staticmethod
    def _run_folder(version_path: str, run_id: str) -> str:
        return f"{version_path}/_runs/run-{quote(run_id, safe='')}"

    def _next_version(self, spec: TableSpec) -> str:
        latest_version = max(
            (int(name[1:]) for name in self._versions(spec)), default=0
        )
        return f"{self.root}/{spec.name}/v{latest_version + 1:08d}"

    def _versions(self, spec: TableSpec) -> list[str]:
        names = storage.list_folder(self.spark, f"{self.root}/{spec.name}")
        return [name for name in names if _VERSION_PATTERN.fullmatch(name)]

    def _folders(self, spec: TableSpec) -> list[str]:
        return [f"{self.root}/{spec.name}/{name}" for name in self._versions(spec)]
