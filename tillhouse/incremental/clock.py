"""Event-time tracking and watermarking, so that a replay produces the same results as the live run."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import BIGINT, build_schema
from tillhouse.functions.times import to_micros
from tillhouse.incremental import IncrementalView
from tillhouse.sinks.merging import MergingTable
from tillhouse.sinks.tables import TableSpec


class EventTimeTracker:
    """Tracks the maximum value of an event-time column across batches."""

    def __init__(self, spark: SparkSession, folder: str, time_col: str) -> None:
        self._time = time_col
        self._table = MergingTable(
            spark, folder, build_schema(newest=BIGINT), _newest, fold_every=1
        )

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        """Update the maximum event time from a batch."""
        self._table.append(
            batch.select(F.unix_micros(self._time).alias("newest")), batch_id
        )

    def after(self, batch_id: int) -> int | None:
        """Return the maximum event time as of a batch in epoch microseconds, or ``None`` if there is none yet."""
        row = self._table.read(batch_id).first()
        return row.newest if row else None


class WatermarkedView(IncrementalView):
    """A view wrapper that drops rows more than ``lateness`` behind the maximum event time of earlier batches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        view: IncrementalView,
        time_col: str,
        lateness: timedelta,
    ) -> None:
        self._view = view
        self._clock = EventTimeTracker(spark, folder, time_col)
        self._with_grace = F.unix_micros(time_col) + to_micros(lateness)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        max_event_time = self._clock.after(batch_id - 1)
        self._view.apply(
            (
                batch
                if max_event_time is None
                else batch.filter(self._with_grace >= max_event_time)
            ),
            batch_id,
        )
        self._clock.advance(batch, batch_id)

    def read(self) -> DataFrame:
        return self._view.read()

    def tables(self) -> dict[TableSpec, DataFrame]:
        return self._view.tables()


def _newest(times: DataFrame) -> DataFrame:
    return times.agg(F.max("newest").alias("newest"))
