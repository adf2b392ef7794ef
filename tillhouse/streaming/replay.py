"""Replay historical data through a streaming job, for backfills or testing before deployment.

All rows are delivered unchanged, in chunks. The job stops after each chunk and resumes from its
checkpoint for the next, as it would when run on a schedule.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.datasets import Dataset
from tillhouse.runtime import new_work_folder, get_shared_folder
from tillhouse.sources.brokers import Broker, FolderBroker, read_folder_stream
from tillhouse.sources.messages import filter_topics
from tillhouse.sources.offsets import filter_messages_between, split_offset_ranges
from tillhouse.streaming.runs import StreamJob, catch_up

# The minimum number of chunks that exercises a restart. Each additional chunk costs another scan of the history.
REPLAY_CHUNKS = 2


@contextmanager
def replay_broker(spark: SparkSession) -> Iterator[FolderBroker]:
    """Yield a temporary broker whose topics start empty and are deleted on exit."""
    with storage.temporary_folder(spark, get_shared_folder(spark)) as topics_folder:
        yield FolderBroker(spark, topics_folder)


def publish_log_in_chunks(
    log_df: DataFrame,
    broker: FolderBroker,
    jobs: Collection[StreamJob],
    portions: int = REPLAY_CHUNKS,
) -> None:
    """Publish ``log_df`` to the broker's topics in offset order, letting ``jobs`` catch up after each chunk."""
    for start_offsets, end_offsets in pairwise(
        [{}, *split_offset_ranges(log_df, portions)]
    ):
        broker.mirror(filter_messages_between(log_df, start_offsets, end_offsets))
        catch_up(jobs)


def replay_log(
    log_df: DataFrame,
    datasets: Sequence[Dataset],
    job_factory: Callable[[Broker, str], StreamJob],
    portions: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Replay the archived messages of ``datasets`` through a topic job and return its final result."""
    with replay_broker(log_df.sparkSession) as broker:
        job = job_factory(broker, new_work_folder(log_df.sparkSession, "stream"))
        publish_log_in_chunks(
            filter_topics(log_df, *(dataset.name for dataset in datasets)),
            broker,
            [job],
            portions,
        )
    return job.read()


def replay_table(
    df: DataFrame,
    job_factory: Callable[[DataFrame, str], StreamJob],
    portions: int = REPLAY_CHUNKS,
) -> DataFrame:
    """Replay a stored table's rows through a table job in arbitrary order and return its final result."""
    spark = df.sparkSession
    chunk_col = F.width_bucket(
        F.hash(*df.columns), F.lit(-(2**31)), F.lit(2**31), portions
    )
    with storage.temporary_folder(spark, get_shared_folder(spark)) as input_folder:
        job = job_factory(
            read_folder_stream(spark, input_folder, df.schema),
            new_work_folder(spark, "stream"),
        )
        for chunk_id in range(1, portions + 1):
            df.filter(chunk_col == chunk_id).write.mode("append").parquet(input_folder)
            job.catch_up()
    return job.read()
