"""Merge-on-read Parquet tables with exactly-once batch updates, without a transactional table format.

Each batch writes only its own changes to a folder ``<first batch>-<last batch>-<attempt>``, which becomes visible
once complete. Folders are merged on read. Write cost therefore depends on the batch size rather than the table size,
failed attempts are never visible, and retrying a committed batch is a no-op.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tillhouse import storage
from tillhouse.datasets import BIGINT, extend_schema
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.narrowing import KeySet, write_for_lookup
from tillhouse.operators.skew import join_lookup
from tillhouse.runtime import create_empty_df
from tillhouse.sinks.tables import conform_to_schema

# Number of folders in one tier compacted into one folder of the next. Higher values mean cheaper writes but slower reads.
COMPACTION_INTERVAL = 16

_BATCH_FOLDER_PATTERN = re.compile(r"(\d+)-(\d+)-[0-9a-f]+")


class _BatchFolder(NamedTuple):
    first: int
    last: int
    path: str


class MergingTable:
    """A merge-on-read table whose content is ``merge`` applied to all appended rows.

    ``merge`` must give the same result if it is first applied to any subset of its input, as "latest row per
    key" or "sum per key" do. This allows tiered compaction: every ``fold_every``-th batch compacts preceding folders
    into its own, so n batches leave about log n folders to read. With ``fold_every=1``, each batch rewrites the table.

    ``lookup_by`` lists the columns used for data skipping when reading with a ``KeySet``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = COMPACTION_INTERVAL,
        lookup_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._fold_every = fold_every
        self._lookup_by = lookup_by

    def append(
        self, changes_df: DataFrame, batch_id: int, merged: bool = False
    ) -> None:
        """Write a batch unless it is already committed. Set ``merged`` if merging the batch alone would be a no-op."""
        if self.has(batch_id):
            return
        first_batch_id = self._first_folded_by(batch_id)
        folders_to_compact = [
            folder for folder in self._current() if folder.first >= first_batch_id
        ]
        df = conform_to_schema(changes_df, self._schema)
        if folders_to_compact:
            df = self._merge(df.unionByName(self._open(folders_to_compact)))
        elif not merged:
            df = self._merge(df)
        write_for_lookup(
            df,
            f"{self._path}/{first_batch_id:010d}-{batch_id:010d}-{uuid.uuid4().hex[:8]}",
            self._lookup_by,
        )

    def read(
        self, through: int | None = None, within: KeySet | None = None
    ) -> DataFrame:
        """Read the table, optionally as of batch ``through`` and filtered to the keys in ``within``."""
        folders = self._current(through)
        df = self._open(folders, within)
        return self._merge(df) if len(folders) > 1 else df

    def unmerged(self, through: int | None = None) -> DataFrame:
        """Return the stored rows without merging, so the caller can filter by key first."""
        return self._open(self._current(through))

    def written_by(self, batch_id: int) -> DataFrame:
        """Read one batch's folder, which holds its changes merged with any folders it compacted."""
        return self._open(
            [folder for folder in self._current(batch_id) if folder.last == batch_id]
        )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max((folder.last for folder in self._current()), default=-1)

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is already committed."""
        return batch_id <= self.last_batch()

    def _first_folded_by(self, batch_id: int) -> int:
        if self._fold_every == 1:
            return 0
        span = 1
        while (batch_id + 1) % (span * self._fold_every) == 0:
            span *= self._fold_every
        return batch_id + 1 - span

    def _current(self, through: int | None = None) -> list[_BatchFolder]:
        return _select_covering_folders(
            self._spark, _list_batch_folders(self._spark, self._path), through
        )

    def _open(
        self, folders: Sequence[_BatchFolder], within: KeySet | None = None
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self._schema)
        df = self._spark.read.schema(self._schema).parquet(
            *(folder.path for folder in folders)
        )
        return df if within is None else within.narrow(df)


class AppendOnlyTable(MergingTable):
    """An append-only table. Compaction only combines small files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        lookup_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, lambda df: df, lookup_by=lookup_by)


class UpsertTable(MergingTable):
    """A table in which each batch replaces all existing rows for the keys it contains.

    Set ``lists_all_keys`` if every batch after the first passes all its keys to ``replace``, including those that get
    new rows. Reads can then skip scanning the data rows for replaced keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_every: int = COMPACTION_INTERVAL,
        lists_all_keys: bool = False,
    ) -> None:
        super().__init__(
            spark,
            path,
            extend_schema(schema, _batch=BIGINT, _is_row=BooleanType()),
            self._newest,
            fold_every,
        )
        self._key = list(key)
        self._lists_all_keys = lists_all_keys

    def replace(
        self, df: DataFrame, batch_id: int, keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete any ``keys`` that have no rows in ``df``."""
        changes_df = df.withColumn("_is_row", F.lit(True))
        if keys is not None:
            tombstones_df = keys.select(*self._key, F.lit(False).alias("_is_row"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(
            changes_df.withColumn("_batch", F.lit(batch_id)), batch_id, merged=True
        )

    def read(
        self, through: int | None = None, within: KeySet | None = None
    ) -> DataFrame:
        """Read each key's latest rows. The newest folder is never superseded and the oldest supersedes nothing, so each skips a step."""
        folders = self._current(through)
        df = self._open(folders[:1], within)
        if len(folders) > 1:
            newer_df = self._open(folders[:-1], within)
            replacements_df = (
                newer_df.filter(~F.col("_is_row")) if self._lists_all_keys else newer_df
            )
            df = df.unionByName(
                self._newest(self._open(folders[1:], within), replacements_df)
            )
        return df.filter("_is_row").drop("_batch", "_is_row")

    def _newest(
        self, changes_df: DataFrame, replacements_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the changes whose key has no later batch in ``replacements_df``, which defaults to ``changes_df``."""
        replacements_df = changes_df if replacements_df is None else replacements_df
        latest_batch_df = replacements_df.groupBy(self._key).agg(
            F.max("_batch").alias("_newest")
        )
        is_current = F.col("_newest").isNull() | (F.col("_batch") >= F.col("_newest"))
        return (
            join_lookup(changes_df, latest_batch_df, self._key, "left")
            .filter(is_current)
            .drop("_newest")
        )


class SummingTable(MergingTable):
    """Row counts and cent totals per key, updated incrementally with signed deltas from each batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: StructType,
        fold_every: int = COMPACTION_INTERVAL,
        lookup_by: Sequence[str] = (),
    ) -> None:
        schema = extend_schema(key, row_count=BIGINT, valued_count=BIGINT, cents=BIGINT)
        super().__init__(spark, path, schema, self._net, fold_every, lookup_by)
        self._key = key.fieldNames()

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add rows to the totals. ``df`` must have the key columns and a nullable ``cents`` column."""
        self.correct(df.filter(F.lit(False)), df, batch_id)

    def correct(self, before_df: DataFrame, after_df: DataFrame, batch_id: int) -> None:
        """Retract ``before_df`` and add ``after_df``. Both must have the key columns and a nullable ``cents`` column.

        Keys whose aggregates don't change aren't written.
        """

        def to_deltas(df: DataFrame, sign: int) -> DataFrame:
            return df.select(
                *self._key,
                F.lit(sign).alias("row_count"),
                F.when(F.col("cents").isNotNull(), sign).alias("valued_count"),
                (F.col("cents") * sign).alias("cents"),
            )

        self.append(
            to_deltas(after_df, 1).unionByName(to_deltas(before_df, -1)), batch_id
        )

    def read(
        self, through: int | None = None, within: KeySet | None = None
    ) -> DataFrame:
        """Return each key that has rows, with ``row_count`` and ``cents``. ``cents`` is null if all its inputs are null."""
        cents = F.when(F.col("valued_count") > 0, F.col("cents"))
        return (
            super()
            .read(through, within)
            .select(*self._key, "row_count", cents.alias("cents"))
        )

    def _net(self, deltas_df: DataFrame) -> DataFrame:
        metric_columns = ["row_count", "valued_count", "cents"]
        totals_df = deltas_df.groupBy(self._key).agg(
            *(sum_or_zero(name).alias(name) for name in metric_columns)
        )
        return totals_df.filter(F.greatest(*map(F.abs, metric_columns)) > 0)


def list_superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List the folders, across all merging tables under ``root``, that neither readers nor a retry of the last batch need.

    A retention job may delete them once all reads that started before the last batch have finished.
    """
    folders = _list_batch_folders(spark, root)
    if not folders:
        child_paths = [f"{root}/{name}" for name in storage.list_folder(spark, root)]
        subfolders = [
            child_path
            for child_path in child_paths
            if storage.is_folder(spark, child_path)
        ]
        return [
            path
            for subfolder in subfolders
            for path in list_superseded_folders(spark, subfolder)
        ]
    current_folders = _select_covering_folders(spark, folders, None)
    last_batch_id = max((folder.last for folder in current_folders), default=-1)
    retained_folders = {
        *current_folders,
        *_select_covering_folders(spark, folders, last_batch_id - 1),
    }
    return [
        folder.path
        for folder in folders
        if folder.last <= last_batch_id and folder not in retained_folders
    ]


def _list_batch_folders(spark: SparkSession, table_path: str) -> list[_BatchFolder]:
    matches = map(
        _BATCH_FOLDER_PATTERN.fullmatch, storage.list_folder(spark, table_path)
    )
    return [
        _BatchFolder(int(match[1]), int(match[2]), f"{table_path}/{match[0]}")
        for match in matches
        if match
    ]


def _select_covering_folders(
    spark: SparkSession, folders: Sequence[_BatchFolder], through: int | None
) -> list[_BatchFolder]:
    """Return the committed folders that together cover each batch up to ``through`` exactly once, newest first."""
    selected_folders = []
    for folder in sorted(folders, key=lambda folder: -folder.last):
        if (through is None or folder.last <= through) and storage.is_complete(
            spark, folder.path
        ):
            selected_folders.append(folder)
            through = folder.first - 1
    return selected_folders
