"""Readers for a snapshot directory with one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import DATASETS, Dataset
from tillhouse.sources.export_archive import EXPORT_LINE_SCHEMA
from tillhouse.sources.messages import LOG_SCHEMA


def read_table(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's table with its declared schema."""
    return spark.read.schema(dataset.schema).parquet(
        f"{data_dir}/{dataset.table}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *datasets: Dataset
) -> list[DataFrame]:
    """Read the tables of several datasets, in the order given."""
    return [read_table(spark, data_dir, dataset) for dataset in datasets]


def read_all_tables(spark: SparkSession, data_dir: str) -> dict[Dataset, DataFrame]:
    """Read the tables of all six datasets."""
    return {dataset: read_table(spark, data_dir, dataset) for dataset in DATASETS}


def read_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived messages of all topics."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{data_dir}/topic_messages.parquet")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of all CSV exports."""
    return spark.read.schema(EXPORT_LINE_SCHEMA).parquet(
        f"{data_dir}/export_lines.parquet"
    )
