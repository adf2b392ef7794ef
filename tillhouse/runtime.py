"""Spark runtime utilities: shared scratch space, lineage truncation and parallel actions."""

from __future__ import annotations

import atexit
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import cache, partial
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import storage

Key = TypeVar("Key")
Result = TypeVar("Result")

# Performance settings for a new session; they don't affect results. One micro-batch of the result tables generates
# more classes than Spark's default codegen cache holds, and tracking call sites makes building each expression slower.
SESSION_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Sorting or aggregating this many narrow rows (a few IDs and numbers) takes about 100 MB.
ROWS_PER_TASK = 400_000

# Maximum size of a cached table to broadcast, as a fraction of the heap. Its hash table is several times larger.
_BROADCAST_HEAP_FRACTION = 0.05


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path on shared storage for persistent output."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a folder path on shared storage for files that back a returned DataFrame. It is deleted on process exit."""
    return f"{_create_temp_folder(spark, get_shared_folder(spark))}/{label}-{uuid.uuid4().hex}"


def create_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named catalog database on shared storage, and return its name."""
    name = f"{label}_{uuid.uuid4().hex}"
    location = new_work_folder(spark, label)
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :location",
        {"name": name, "location": location},
    )
    return name


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).filter(F.lit(False))


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast join threshold, without running a job."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(rows) <= threshold


def fits_in_memory(rows: DataFrame) -> bool:
    """Return whether the driver and each executor have enough memory for a copy of the cached ``rows``.

    Always returns False if automatic broadcast joins are disabled.
    """
    spark = rows.sparkSession
    if spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold() < 0:
        return False
    conf = spark._jsc.getConf()
    min_heap_mb = min(
        conf.getSizeAsMb(f"spark.{role}.memory", "1g")
        for role in ("driver", "executor")
    )
    return _estimate_size_bytes(rows) <= _BROADCAST_HEAP_FRACTION * min_heap_mb * 2**20


def get_partition_count(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a partition count that uses all cores and limits each task to about ``rows_per_task`` rows."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def materialized(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` on shared storage to truncate lineage. The result survives executor loss.

    Unlike ``checkpoint()``, this gives Spark accurate size statistics for planning later joins. A checkpoint
    inherits a size estimate that multiplies with every join of an iterative job.
    """
    return _stored(rows, new_scratch_folder(rows.sparkSession, label))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame. Its results are only valid inside the ``with`` block."""
    with storage.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda rows: _stored(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def scratch_tables(
    spark: SparkSession,
) -> Iterator[Callable[[Mapping[Key, DataFrame]], dict[Key, DataFrame]]]:
    """Like ``scratch_space``, but materialize several DataFrames in parallel."""
    with scratch_space(spark) as materialize:
        yield lambda tables: dict(
            zip(
                tables,
                run_in_parallel(
                    spark, [partial(materialize, df) for df in tables.values()]
                ),
            )
        )


@contextmanager
def cached_tables(
    spark: SparkSession, tables: Mapping[Key, DataFrame]
) -> Iterator[dict[Key, DataFrame]]:
    """Eagerly cache shuffled DataFrames for a ``with`` block. Unlike writing to files, this preserves partitioning.

    The cache is memory-only to avoid a second copy on disk: partitions that don't fit are reread from shuffle files.
    """
    with ExitStack() as cleanup:
        for df in tables.values():
            cleanup.callback(df.persist(StorageLevel.MEMORY_ONLY).unpersist)
        run_in_parallel(spark, [df.count for df in tables.values()])
        yield {key: df.select("*") for key, df in tables.items()}


@contextmanager
def fetched_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a ``with`` block, so that queries on different subsets share one scan of the source.

    Filters aren't pushed down to a micro-batch source, so each query would read all of it. The executors cache it
    instead, spilling to disk if needed. File-backed DataFrames aren't cached, because they support filter pushdown.
    """
    with ExitStack() as cleanup:
        if not (rows.is_cached or rows.inputFiles()):
            cleanup.callback(rows.persist(StorageLevel.MEMORY_AND_DISK_DESER).unpersist)
            rows.count()
        yield rows.select("*")


@contextmanager
def scratch_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``scratch_space``, but with eager shuffle file cleanup for multi-step jobs with large shuffles.

    Spark normally keeps each step's shuffle files until its next garbage collection. Inside the block it deletes them
    as soon as the step is materialized, so the job needs disk space for its largest step, not for all steps combined.
    """
    shuffle_cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with ExitStack() as cleanup:
        if spark.conf.get(shuffle_cleanup_key) != "true":
            spark.conf.set(shuffle_cleanup_key, "true")
            cleanup.callback(spark.conf.set, shuffle_cleanup_key, "false")
        yield cleanup.enter_context(scratch_space(spark))


@contextmanager
def scratch_passes(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``scratch_space``, but for loops: materializing an iteration deletes the previous iteration's files."""
    with ExitStack() as cleanup:

        def materialize_iteration(rows: DataFrame) -> DataFrame:
            with cleanup.pop_all():
                return cleanup.enter_context(scratch_space(spark))(rows)

        yield materialize_iteration


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then raises the first error, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@cache
def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    cleanup = ExitStack()
    atexit.register(cleanup.close)
    return cleanup.enter_context(storage.temporary_folder(spark, parent))


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
