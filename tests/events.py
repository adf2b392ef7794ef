"""Capture executed plans and per-scan and per-task row counts from a Spark event log."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class SparkEventRecording:
    """Parsed event log. ``plans`` holds the final plan of each SQL execution, including writes and micro-batches."""

    def __init__(self) -> None:
        self.plans: dict[int, dict] = {}
        self.bytes_shuffled = 0
        self._metrics: Counter[int] = Counter()
        self._shuffled: dict[int, list[int]] = defaultdict(list)

    def operators(self) -> set[str]:
        """Return the names of all executed operators."""
        return {
            node["nodeName"]
            for plan in self.plans.values()
            for node in _walk_plan(plan)
        }

    def queries_with(self, operator: str) -> int:
        """Count the queries whose plan contains the named operator."""
        return sum(
            any(node["nodeName"] == operator for node in _walk_plan(plan))
            for plan in self.plans.values()
        )

    def rows_scanned(self, path_part: str) -> int:
        """Count the output rows of scans whose location contains ``path_part``, after any data skipping."""
        nodes = (node for plan in self.plans.values() for node in _walk_plan(plan))
        metrics = (
            metric
            for node in nodes
            if path_part in _location(node)
            for metric in node["metrics"]
        )
        accumulator_ids = {
            metric["accumulatorId"]
            for metric in metrics
            if metric["name"] == "number of output rows"
        }
        return sum(self._metrics[accumulator_id] for accumulator_id in accumulator_ids)

    def most_rows_in_a_shuffle(self) -> int:
        """Return the maximum number of shuffle records read by a single stage."""
        return max(map(sum, self._shuffled.values()), default=0)

    def shuffles_of_at_least(self, min_rows: int) -> int:
        """Count the stages that read at least ``min_rows`` shuffle records."""
        return sum(
            sum(rows_per_task) >= min_rows for rows_per_task in self._shuffled.values()
        )

    def most_rows_in_a_task(self) -> int:
        """Return the maximum number of shuffle records read by a single task."""
        return max(map(max, self._shuffled.values()), default=0)

    def add(self, event: dict) -> None:
        if "sparkPlanInfo" in event:
            self.plans[event["executionId"]] = event["sparkPlanInfo"]
        elif "Task Metrics" in event:
            records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            self._shuffled[event["Stage ID"]].append(records_read)
            self.bytes_shuffled += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            for update in event["Task Info"]["Accumulables"]:
                if str(update.get("Update")).isdigit():
                    self._metrics[update["ID"]] += int(update["Update"])


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[SparkEventRecording]:
    """Create ``folder`` and log the block's Spark events to it. The yielded recording is populated on exit."""
    folder.mkdir()
    jvm, context = spark._jvm, spark._jsc.sc()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "recording",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    recording = SparkEventRecording()
    context.listenerBus().waitUntilEmpty(120_000)
    listener.start()
    context.listenerBus().addToEventLogQueue(listener)
    try:
        yield recording
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "recording").open() as log_file:
        for line in log_file:
            recording.add(json.loads(line))


def _walk_plan(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _walk_plan(child)


def _location(node: dict) -> str:
    return node["metadata"].get("Location", "")
