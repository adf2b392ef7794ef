"""Sinks that write result tables to a catalog, where they can be queried by name."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import BIGINT, STRING, build_schema
from tillhouse.runtime import scratch_space
from tillhouse.sinks.tables import (
    FolderTarget,
    TableSpec,
    append_by_name,
    prepare_for_write,
)

SESSION_CATALOG = "spark_catalog"

# Table property names for the engine and sort key, as expected by the ClickHouse plugin.
ENGINE, SORT_KEY = "engine", "order_by"

# A run logs one row when its insert starts, with the table's row counts before and after, and a second on completion.
_LEDGER_SCHEMA = build_schema(run_id=STRING, rows_before=BIGINT, rows_after=BIGINT)


class IncompleteAppendError(RuntimeError):
    """An append was interrupted and must be resolved before the table accepts another."""


def create_catalog_target(
    spark: SparkSession, database: str, engine: str | None = None
) -> CatalogTarget:
    """Create the appropriate target for the catalog of ``[catalog.]database``."""
    catalog = database.rpartition(".")[0] or spark.catalog.currentCatalog()
    return (SessionCatalogTarget if catalog == SESSION_CATALOG else CatalogTarget)(
        spark, database, engine
    )


@dataclass(frozen=True)
class CatalogTarget:
    """Tables in ``[catalog.]database`` of any catalog, such as a warehouse accessed through a catalog plugin.

    An overwrite writes to a staging table and then swaps it in by renaming. Appended runs are tracked in a small
    ledger table, ``<name>_runs``. Each table supports only one writer at a time.
    """

    spark: SparkSession
    database: str
    engine: str | None = None

    def create(self, spec: TableSpec) -> None:
        if not self._exists(spec):
            self._declare(spec)

    def write(
        self,
        spec: TableSpec,
        rows: DataFrame,
        append: bool = False,
        run_id: str | None = None,
    ) -> None:
        prepared_df = prepare_for_write(rows, spec)
        if not append:
            staging_spec = self._beside(spec, "draft")
            self._declare(staging_spec)
            try:
                append_by_name(prepared_df, self._name(staging_spec))
                self._put_in_place(staging_spec, spec)
            finally:
                self._run("DROP TABLE IF EXISTS {table}", staging_spec)
            return
        self.create(spec)
        if run_id is None:
            append_by_name(prepared_df, self._name(spec))
        else:
            self._append_once(spec, rows, run_id)

    def resume(self, spec: TableSpec, run_id: str) -> bool:
        ledger = self._ledger(spec)
        if not (self._exists(spec) and self._exists(ledger)):
            return False
        return self.read(ledger).filter(F.col("run_id") == run_id).count() > 1

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self._name(spec)).select(spec.schema.fieldNames())

    def properties(self, spec: TableSpec) -> dict[str, str]:
        """Return the table properties stored in the catalog."""
        return dict(self._run("SHOW TBLPROPERTIES {table}", spec).collect())

    def superseded(self, spec: TableSpec) -> list[str]:
        """List the backup tables left by overwrites, which a retention job may drop."""
        pattern = f"{spec.name}_superseded_*"
        return [
            f"{self.database}.{table.name}"
            for table in self.spark.catalog.listTables(self.database, pattern)
        ]

    def _append_once(self, spec: TableSpec, rows: DataFrame, run_id: str) -> None:
        """Append idempotently. For an interrupted run, the table's row count shows whether its insert committed."""
        ledger = self._ledger(spec)
        self.create(ledger)
        run_status_df = (
            self.read(ledger)
            .groupBy(_LEDGER_SCHEMA.names)
            .agg((F.count("*") > 1).alias("is_done"))
        )
        runs_by_id = {
            run.run_id: run
            for run in run_status_df.filter(
                (F.col("run_id") == run_id) | ~F.col("is_done")
            ).collect()
        }
        prior_attempt = runs_by_id.pop(run_id, None)
        if prior_attempt and prior_attempt.is_done:
            return
        if runs_by_id:
            raise IncompleteAppendError(
                f"Start run {min(runs_by_id)} again before appending another to {spec.name}."
            )
        with scratch_space(self.spark) as materialize:
            staged_df = materialize(rows)
            row_count = self.read(spec).count()
            rows_before, rows_after = (
                (prior_attempt.rows_before, prior_attempt.rows_after)
                if prior_attempt
                else (row_count, row_count + staged_df.count())
            )
            ledger_entry_df = (
                self.spark.range(1)
                .select(*map(F.lit, (run_id, rows_before, rows_after)))
                .toDF(*_LEDGER_SCHEMA.names)
            )
            if not prior_attempt:
                append_by_name(ledger_entry_df, self._name(ledger))
            if row_count == rows_before:
                append_by_name(prepare_for_write(staged_df, spec), self._name(spec))
            elif row_count != rows_after:
                raise IncompleteAppendError(
                    f"{spec.name} holds only part of run {run_id}; its catalog didn't undo the insert."
                )
            append_by_name(ledger_entry_df, self._name(ledger))

    def _put_in_place(self, staging_spec: TableSpec, spec: TableSpec) -> TableSpec:
        """Rename the staging table to ``spec``, and return the backup spec for any previous table."""
        backup_spec = self._beside(spec, "superseded")
        if self._exists(spec):
            self._rename(spec, backup_spec)
        try:
            self._rename(staging_spec, spec)
        finally:
            if not self._exists(spec) and self._exists(backup_spec):
                self._rename(backup_spec, spec)
        return backup_spec

    def _declare(self, spec: TableSpec, location: str | None = None) -> None:
        properties = {SORT_KEY: spec.sort_key} | (
            {ENGINE: self.engine} if self.engine else {}
        )
        clauses = [
            f"({spec.schema.toNullable().toDDL()})",
            "USING parquet" if location else "",
            (
                f"PARTITIONED BY ({', '.join(spec.partition_by)})"
                if spec.partition_by
                else ""
            ),
            "LOCATION :location" if location else "",
            f"TBLPROPERTIES ({', '.join(f'{name} = :{name}' for name in properties)})",
        ]
        params = {"table": self._name(spec), **properties} | (
            {"location": location} if location else {}
        )
        self.spark.sql(f"CREATE TABLE IDENTIFIER(:table) {' '.join(clauses)}", params)

    def _rename(self, spec: TableSpec, new: TableSpec) -> None:
        name_in_catalog = f"{self.database.rpartition('.')[2]}.{new.name}"
        self._run(
            "ALTER TABLE {table} RENAME TO IDENTIFIER(:new)", spec, new=name_in_catalog
        )

    def _run(self, statement: str, spec: TableSpec, **params: str) -> DataFrame:
        return self.spark.sql(
            statement.format(table="IDENTIFIER(:table)"),
            {"table": self._name(spec), **params},
        )

    def _exists(self, spec: TableSpec) -> bool:
        return self.spark.catalog.tableExists(self._name(spec))

    def _name(self, spec: TableSpec) -> str:
        return f"{self.database}.{spec.name}"

    @staticmethod
    def _ledger(spec: TableSpec) -> TableSpec:
        return TableSpec(f"{spec.name}_runs", _LEDGER_SCHEMA, sort_key="run_id")

    @staticmethod
    def _beside(spec: TableSpec, suffix: str) -> TableSpec:
        return replace(spec, name=f"{spec.name}_{suffix}_{uuid.uuid4().hex}")


class SessionCatalogTarget(CatalogTarget):
    """Tables in Spark's session catalog, backed by the versioned folders of a ``FolderTarget``.

    An overwrite only points the catalog entry at the new version, so the table stays available and active readers keep
    their files. Tables created outside this target fall back to the ``CatalogTarget`` behavior.
    """

    def create(self, spec: TableSpec) -> None:
        if not self._exists(spec):
            self._folders().create(spec)
            self._point_at_current_version(spec)

    def write(
        self,
        spec: TableSpec,
        rows: DataFrame,
        append: bool = False,
        run_id: str | None = None,
    ) -> None:
        if self._was_made_elsewhere(spec):
            super().write(spec, rows, append, run_id)
            return
        self._folders().write(spec, rows, append, run_id)
        self._point_at_current_version(spec)

    def resume(self, spec: TableSpec, run_id: str) -> bool:
        if self._was_made_elsewhere(spec):
            return super().resume(spec, run_id)
        is_committed = self._folders().resume(spec, run_id)
        if is_committed:
            self._point_at_current_version(spec)
        return is_committed

    def superseded(self, spec: TableSpec) -> list[str]:
        """List the folders of older versions and any backup tables."""
        return self._folders().superseded(spec) + super().superseded(spec)

    def _was_made_elsewhere(self, spec: TableSpec) -> bool:
        return self._exists(spec) and not self._location(spec).startswith(
            self._folders().root
        )

    def _point_at_current_version(self, spec: TableSpec) -> None:
        location = self._folders().location(spec)
        existing_schema = (
            self.spark.table(self._name(spec)).schema if self._exists(spec) else None
        )
        if existing_schema == spec.schema.toNullable() and not spec.partition_by:
            self._run(
                "ALTER TABLE {table} SET LOCATION :location", spec, location=location
            )
        else:
            # The catalog also stores the schema and partitions, so recreate the entry. Dropping it deletes no files.
            new_spec = spec if existing_schema is None else self._beside(spec, "draft")
            self._declare(new_spec, location)
            if spec.partition_by:
                self.spark.catalog.recoverPartitions(self._name(new_spec))
            if existing_schema is not None:
                self._run("DROP TABLE {table}", self._put_in_place(new_spec, spec))
        self.spark.catalog.refreshTable(self._name(spec))

    def _folders(self) -> FolderTarget:
        database_location = self.spark.catalog.getDatabase(self.database).locationUri
        return FolderTarget(
            self.spark, f"{database_location.rstrip('/')}/table-versions"
        )

    def _location(self, spec: TableSpec) -> str:
        details = {
            name: value
            for name, value, _ in self._run("DESCRIBE EXTENDED {table}", spec).collect()
        }
        return details.get("Location", "")
