"""The main pipeline: ingest files into topics, then transform the topics into result tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import DATASETS, Dataset
from tillhouse.jobs.result_tables import (
    RESULT_TABLES,
    ResultTable,
    summarize,
    write_result_tables,
)
from tillhouse.runtime import run_in_parallel, scratch_tables
from tillhouse.settings import InputSettings, load_settings
from tillhouse.sinks.tables import Target
from tillhouse.sources.brokers import Broker
from tillhouse.sources.files import read_files
from tillhouse.sources.messages import decode_records
from tillhouse.sources.offsets import Offsets

logger = logging.getLogger(__name__)


def run(spark: SparkSession, settings_path: str, **options) -> DataFrame:
    """Run ``ingest`` and ``transform`` as configured in a settings file, and return the result table summary.

    Only messages published by this run are transformed, so earlier messages in the topics don't inflate the totals.
    ``options`` are forwarded to ``transform``.
    """
    settings = load_settings(spark, settings_path)
    return transform(
        ingest(spark, settings.inputs, settings.broker), settings.target, **options
    )


def ingest(
    spark: SparkSession, inputs: Mapping[Dataset, InputSettings], broker: Broker
) -> DataFrame:
    """Publish every row of each input to its dataset's topic, and return the newly published messages.

    All inputs are opened before publishing starts, so an invalid path leaves the topics unchanged.
    """

    def publish(dataset: Dataset, df: DataFrame) -> Offsets:
        offsets = broker.position(dataset.name)
        broker.publish(df, dataset.name)
        logger.info("Published data set %s", dataset.name)
        return offsets

    tables = {
        dataset: read_files(
            spark,
            source.path,
            dataset.schema,
            source.format,
            source.columns == "header",
        )
        for dataset, source in inputs.items()
    }
    topic_offsets = run_in_parallel(
        spark, [partial(publish, dataset, df) for dataset, df in tables.items()]
    )
    start_offsets = {
        partition: offset
        for offsets in topic_offsets
        for partition, offset in offsets.items()
    }
    return broker.read(*(dataset.name for dataset in inputs), after=start_offsets)


def transform(
    log: DataFrame,
    target: Target,
    *,
    append: bool = False,
    run_id: str | None = None,
    clean: bool = False,
    results: Sequence[ResultTable] = RESULT_TABLES,
) -> DataFrame:
    """Decode the six topics in ``log``, write the result and audit tables, and return the result table summary.

    Every message is one input row, unless ``clean`` is set to drop duplicates and invalid orders first. The topics
    are decoded once and staged as Parquet, so all rules see the same rows and benefit from column pruning.
    """
    records = {dataset: decode_records(log, dataset) for dataset in DATASETS}
    with scratch_tables(log.sparkSession) as materialize:
        write_result_tables(
            log.sparkSession,
            materialize(records),
            target,
            append=append,
            run_id=run_id,
            clean=clean,
            results=results,
        )
    return summarize(target.read, results)
