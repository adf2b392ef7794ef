"""Streaming job types that write to a table with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.incremental import ExportingView, IncrementalView
from tillhouse.sinks.merging import UpsertTable
from tillhouse.sinks.tables import TableSpec, Target

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that persists all progress in one folder, so it can be restarted any number of times."""

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.stream = stream
        self.folder = folder

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. "1 minute"); if omitted, process the backlog and stop.

        ``partitions`` overrides the session's shuffle partition count for this job. The number of state store
        partitions is fixed permanently by the first run.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _override_shuffle_partitions(self.stream.sparkSession, partitions):
            return self._with_sink(writer.trigger(**trigger)).start()

    def catch_up(self, partitions: int | None = None) -> None:
        """Process all available data, blocking until done."""
        catch_up([self], partitions)

    def export(self, target: Target, table_name: str) -> None:
        """Overwrite the plain table ``table_name`` in ``target`` with the current result, for external consumers."""
        result_df = self.read()
        target.write(TableSpec.for_rows(table_name, result_df), result_df)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    @abstractmethod
    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink on ``writer``."""


def catch_up(jobs: Iterable[StreamJob], partitions: int | None = None) -> None:
    """Process the backlogs of ``jobs`` concurrently. If one fails, the others are stopped."""
    queries = []
    try:
        for job in jobs:
            queries.append(job.start(partitions=partitions))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], within_watermark: bool = False
) -> DataFrame:
    """Deduplicate a stream by ``key`` in two stages to avoid skew from hot keys.

    Spark doesn't combine streaming duplicates before the shuffle. The first stage therefore salts the key with the
    input partition ID, so at most one row per key and input partition reaches the final stateful deduplication.
    """
    drop_duplicates = (
        type(stream).dropDuplicatesWithinWatermark
        if within_watermark
        else type(stream).dropDuplicates
    )
    partially_deduped_df = drop_duplicates(
        stream.withColumn("_input_task", F.spark_partition_id()), [*key, "_input_task"]
    )
    return drop_duplicates(partially_deduped_df.drop("_input_task"), list(key))


class AppendJob(StreamJob):
    """Appends finalized rows to a Parquet table. Spark's file sink logs each batch, so retries are idempotent."""

    def read(self) -> DataFrame:
        return self.stream.sparkSession.read.schema(self.stream.schema).parquet(
            f"{self.folder}/table"
        )

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.folder}/table")


class UpdateJob(StreamJob):
    """Upserts the changed rows of a streaming aggregation, so the result includes windows that are still open."""

    def __init__(self, stream: DataFrame, folder: str, key: Sequence[str]) -> None:
        super().__init__(stream, folder)
        self._table = UpsertTable(
            stream.sparkSession, f"{folder}/table", stream.schema, key
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode("update").foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            # Force evaluation even on a retry: Spark only commits aggregation state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.replace(batch_df, batch_id)


class ViewJob(StreamJob):
    """Applies each micro-batch to an incremental view, for results where later rows can update earlier ones."""

    def __init__(self, stream: DataFrame, folder: str, view: IncrementalView) -> None:
        super().__init__(stream, folder)
        self.view = view

    def exporting(self, target: Target) -> ViewJob:
        """Return a copy of this job that refreshes the view's plain tables in ``target`` after every micro-batch."""
        return ViewJob(self.stream, self.folder, ExportingView(self.view, target))

    def read(self) -> DataFrame:
        return self.view.read()

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.view.apply)


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Override the shuffle partition count only during query startup, when the query copies the session config."""
    with _QUERY_START_LOCK:
        original_partitions = spark.conf.get(_PARTITIONS_SETTING)
        spark.conf.set(_PARTITIONS_SETTING, partitions or original_partitions)
        try:
            yield
        finally:
            spark.conf.set(_PARTITIONS_SETTING, original_partitions)
