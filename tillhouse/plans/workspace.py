"""Output locations for the files and tables that named queries write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import DATASETS, Dataset
from tillhouse.jobs.result_tables import ResultTable
from tillhouse.runtime import create_database, new_scratch_folder, new_work_folder
from tillhouse.settings import load_settings, write_folder_settings
from tillhouse.sinks.catalogs import CatalogTarget
from tillhouse.sinks.tables import FolderTarget
from tillhouse.sources.brokers import FolderBroker
from tillhouse.sources.export_archive import restore_exports
from tillhouse.sources.snapshot import read_export_lines, read_tables


def create_target(spark: SparkSession) -> FolderTarget:
    """Create an empty folder target for result tables."""
    return FolderTarget(spark, new_work_folder(spark, "results"))


def create_warehouse(spark: SparkSession, engine: str = "MergeTree") -> CatalogTarget:
    """Create an empty database in the session catalog, configured through a settings file like a real warehouse."""
    target_config = {"database": create_database(spark, "warehouse"), "engine": engine}
    return load_settings(
        spark,
        write_folder_settings(
            spark, new_work_folder(spark, "settings"), target=target_config
        ),
    ).target


def create_broker(spark: SparkSession) -> FolderBroker:
    """Create an empty folder-backed broker."""
    return FolderBroker(spark, new_work_folder(spark, "topics"))


def restore_csv_exports(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = DATASETS
) -> dict[Dataset, str]:
    """Restore a data folder's archived exports as CSV files, and return the path for each dataset."""
    return restore_exports(
        read_export_lines(spark, data_dir),
        new_scratch_folder(spark, "exports"),
        datasets,
    )


def materialize_result(
    spark: SparkSession, data_dir: str, result_table: ResultTable
) -> DataFrame:
    """Write one result table from a data folder's typed tables, and read it back."""
    target = create_target(spark)
    target.write(
        result_table.spec,
        result_table.rule(*read_tables(spark, data_dir, *result_table.inputs)),
    )
    return target.read(result_table.spec)
