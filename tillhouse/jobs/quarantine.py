"""Validate raw feeds, loading valid records into typed tables and quarantining invalid ones with a rejection reason."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    BIGINT,
    DATASETS,
    INT,
    STRING,
    Dataset,
    extend_schema,
    build_schema,
)
from tillhouse.operators.validation import validate_lines, validate_messages
from tillhouse.runtime import run_in_parallel, scratch_tables
from tillhouse.sinks.tables import TableSpec, Target
from tillhouse.sources.export_archive import EXPORT_LINE_SCHEMA
from tillhouse.sources.messages import filter_topics

REJECTED_MESSAGES = TableSpec(
    "rejected_messages",
    build_schema(
        topic=STRING,
        partition_no=INT,
        msg_offset=BIGINT,
        msg_value=STRING,
        reason=STRING,
    ),
    sort_key="topic",
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    extend_schema(EXPORT_LINE_SCHEMA, reason=STRING),
    sort_key="file_name",
)


def accepted_table(dataset: Dataset) -> TableSpec:
    """Return the table spec for a dataset's valid records."""
    return TableSpec(dataset.table, dataset.schema, sort_key=dataset.key[0])


def load_messages(log: DataFrame, target: Target) -> DataFrame:
    """Route messages from the six topics to typed tables or quarantine, and return the quarantine table."""
    validated = {
        dataset: validate_messages(filter_topics(log, dataset.name), dataset)
        for dataset in DATASETS
    }
    return _validate_and_quarantine(
        log.sparkSession, validated, REJECTED_MESSAGES, target
    )


def load_export_lines(lines: DataFrame, target: Target) -> DataFrame:
    """Route CSV lines from the six datasets to typed tables or quarantine, and return the quarantine table."""
    validated = {
        dataset: validate_lines(lines.filter(F.col("dataset") == dataset.name), dataset)
        for dataset in DATASETS
    }
    return _validate_and_quarantine(
        lines.sparkSession, validated, REJECTED_LINES, target
    )


def _validate_and_quarantine(
    spark: SparkSession,
    validated: Mapping[Dataset, DataFrame],
    quarantine_spec: TableSpec,
    target: Target,
) -> DataFrame:
    """Write valid and rejected rows. Staging runs the expensive parse once and keeps raw text only for rejects."""
    rejection = F.when(
        F.col("reason").isNotNull(), F.struct(quarantine_spec.schema.fieldNames())
    ).alias("rejection")
    is_valid = F.col("rejection").isNull()
    with scratch_tables(spark) as materialize:
        staged = materialize(
            {
                dataset: df.select("record", rejection)
                for dataset, df in validated.items()
            }
        )
        tables = {
            accepted_table(dataset): df.filter(is_valid).select("record.*")
            for dataset, df in staged.items()
        }
        rejected_dfs = [
            df.filter(~is_valid).select("rejection.*") for df in staged.values()
        ]
        tables[quarantine_spec] = reduce(DataFrame.unionByName, rejected_dfs)
        run_in_parallel(
            spark, [partial(target.write, spec, df) for spec, df in tables.items()]
        )
    return target.read(quarantine_spec)
