"""Materialized views that are maintained incrementally, one batch at a time.

Each is an ``IncrementalView``. The same view can be updated by a stream (``streaming.runs.ViewJob``) or by scheduled
loads from a message log (``incremental.loads.OffsetLoader``).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.runtime import run_in_parallel
from tillhouse.sinks.tables import TableSpec, Target


class IncrementalView(ABC):
    """A materialized view that persists all of its state, so that a new process can resume where another stopped.

    Its directories store deltas, which ``read`` merges. Use ``export`` to write plain tables for downstream consumers.
    """

    name: str

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch. Batch IDs increase from 0. Retries are idempotent, even after a partial failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches applied so far."""

    def tables(self) -> dict[TableSpec, DataFrame]:
        """Return the tables to export. Defaults to the result of ``read``, named after the view."""
        df = self.read()
        return {TableSpec.for_rows(self.name, df): df}

    def export(self, target: Target) -> None:
        """Overwrite the view's plain, sorted tables in ``target`` with the current snapshot."""
        run_in_parallel(
            target.spark,
            [partial(target.write, spec, df) for spec, df in self.tables().items()],
        )


class ExportingView(IncrementalView):
    """A view wrapper that exports to a target after every batch. Each export is a full refresh."""

    def __init__(self, view: IncrementalView, target: Target) -> None:
        self._view = view
        self._target = target

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._view.apply(batch, batch_id)
        self.export(self._target)

    def read(self) -> DataFrame:
        return self._view.read()

    def tables(self) -> dict[TableSpec, DataFrame]:
        return self._view.tables()
