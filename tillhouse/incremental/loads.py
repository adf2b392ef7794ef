"""Scheduled incremental loads from a message log that is read as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import storage
from tillhouse.incremental import IncrementalView
from tillhouse.sources.offsets import (
    Offsets,
    filter_messages_after,
    filter_messages_between,
    split_offset_ranges,
    read_offsets,
    write_offsets,
)


class OffsetLoader:
    """Loads unconsumed messages into a view and checkpoints the consumed offsets in ``folder``.

    Each load writes its end offsets before updating the view. After a failure, the next load first replays
    exactly that range, so no message is skipped or counted twice even if the log has grown since. Every scan of the
    log starts after the consumed offsets.
    """

    def __init__(self, spark: SparkSession, folder: str, view: IncrementalView) -> None:
        self._spark = spark
        self._folder = folder
        self._view = view

    def load(self, message_log: DataFrame) -> None:
        """Apply all new messages in ``message_log`` as one batch."""
        self.backfill(message_log, loads=1)

    def backfill(self, message_log: DataFrame, loads: int) -> None:
        """Apply new messages in several loads, in offset order, so that a failure requires replaying only one."""
        last_load_id = self._last_load()
        if last_load_id >= 0 and not storage.exists(
            self._spark, self._receipt(last_load_id)
        ):
            self._apply(message_log, last_load_id)
        consumed = self._end_of(last_load_id)
        for load_id, end_offsets in enumerate(
            split_offset_ranges(filter_messages_after(message_log, consumed), loads),
            start=last_load_id + 1,
        ):
            write_offsets(
                self._spark,
                f"{self._folder}/ends/{load_id}",
                {**consumed, **end_offsets},
            )
            self._apply(message_log, load_id)

    def position(self) -> Offsets:
        """Return the end offsets of the latest load."""
        return self._end_of(self._last_load())

    def _apply(self, message_log: DataFrame, load_id: int) -> None:
        self._view.apply(
            filter_messages_between(
                message_log, self._end_of(load_id - 1), self._end_of(load_id)
            ),
            load_id,
        )
        storage.write_text(self._spark, self._receipt(load_id), "")

    def _last_load(self) -> int:
        names = storage.list_folder(self._spark, f"{self._folder}/ends")
        return max((int(name) for name in names if name.isdigit()), default=-1)

    def _end_of(self, load_id: int) -> Offsets:
        return (
            read_offsets(self._spark, f"{self._folder}/ends/{load_id}")
            if load_id >= 0
            else {}
        )

    def _receipt(self, load_id: int) -> str:
        return f"{self._folder}/applied/{load_id}"
