"""Diagnostics for a message log: schema drift, field statistics and out-of-order messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField

from tillhouse.datasets import DATASETS, DOUBLE, INT, STRING, Dataset
from tillhouse.functions.money import total_amount
from tillhouse.functions.parsing import evaluate_once
from tillhouse.functions.times import DAY, HOUR, SECOND
from tillhouse.operators.skew import with_preceding_aggregates
from tillhouse.sources.messages import filter_topics, parse_json_object, decode_records

# Maps a value's first character to its JSON type, after string values are emptied. Anything else is a number.
_JSON_TYPES = {
    "": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}

# Matches a field name (group 1) or a string value (group 2 is its opening quote).
_NAME_OR_STRING = r'("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+"'


def schema_drift(log: DataFrame, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Count each topic's top-level fields by JSON type, to show what is lost when decoding with fixed schemas.

    Only complete JSON objects are counted. If an object has duplicate keys, the last value is used.
    """
    payload = F.col("msg_value")
    map_schema = MapType(STRING, STRING)
    with_empty_strings = F.regexp_replace(payload, _NAME_OR_STRING, "$1$2$2")
    fields = F.when(
        parse_json_object(payload, map_schema).isNotNull(),
        parse_json_object(with_empty_strings, map_schema),
    )
    entries = (
        log.select("topic", "msg_timestamp", evaluate_once(fields).alias("fields"))
        .withColumn("names_from_end", F.reverse(F.map_keys("fields")))
        .select(
            "topic",
            "msg_timestamp",
            "names_from_end",
            F.posexplode("fields").alias("at", "field_name", "value"),
        )
    )
    last_occurrence = F.size("names_from_end") - F.array_position(
        "names_from_end", F.col("field_name")
    )
    declared_checks = [
        F.when(
            F.col("topic") == dataset.name, F.col("field_name").isin(dataset.columns)
        )
        for dataset in datasets
    ]
    return (
        entries.filter(F.col("at") == last_occurrence)
        .groupBy(
            "topic", "field_name", _infer_json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.coalesce(*declared_checks, F.lit(False)).alias("declared"),
            F.count("*").alias("message_count"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )


def field_presence(log: DataFrame, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """For each topic and declared column, count all messages and those that contain the field."""

    def count_fields(dataset: Dataset) -> DataFrame:
        json_keys = filter_topics(log, dataset.name).select(
            evaluate_once(F.json_object_keys("msg_value")).alias("names")
        )
        field_stats = [
            F.struct(
                F.lit(dataset.name).alias("topic"),
                F.lit(column).alias("field_name"),
                F.count("*").alias("message_count"),
                F.count_if(F.array_contains("names", column)).alias("present_count"),
            )
            for column in dataset.columns
        ]
        return json_keys.agg(F.array(field_stats).alias("fields")).select(
            F.inline("fields")
        )

    return reduce(DataFrame.unionByName, map(count_fields, datasets))


def field_profile(log: DataFrame, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Profile each topic's decoded columns: message, non-null and distinct counts, and the sum if numeric."""

    def profile_dataset(dataset: Dataset) -> DataFrame:
        def sum_if_numeric(field: StructField) -> Column:
            is_numeric = field.dataType in (INT, DOUBLE)
            return (
                total_amount(F.col(field.name).cast(DOUBLE))
                if is_numeric
                else F.lit(None).cast(DOUBLE)
            )

        field_stats = [
            F.struct(
                F.lit(dataset.name).alias("topic"),
                F.lit(field.name).alias("field_name"),
                F.count("*").alias("message_count"),
                F.count(field.name).alias("present_count"),
                F.count_distinct(field.name).alias("distinct_count"),
                sum_if_numeric(field).alias("value_total"),
            )
            for field in dataset.schema
        ]
        return (
            decode_records(log, dataset)
            .agg(F.array(field_stats).alias("fields"))
            .select(F.inline("fields"))
        )

    return reduce(DataFrame.unionByName, map(profile_dataset, datasets))


def measure_lateness(log: DataFrame, offsets_per_task: int = 100_000) -> DataFrame:
    """Measure how far messages lag behind the latest timestamp seen so far in each topic partition.

    The counts of messages over an hour and over a day late show what a streaming watermark would drop. Topic
    partitions can be arbitrarily skewed, so each is processed in offset ranges of ``offsets_per_task``.
    """
    partition_cols = ["topic", "partition_no"]
    messages = log.select(
        *partition_cols, "msg_offset", F.unix_micros("msg_timestamp").alias("sent")
    )
    with_running_max = with_preceding_aggregates(
        messages,
        partition_cols,
        F.col("msg_offset"),
        offsets_per_task,
        maxima={"newest": F.col("sent")},
    )
    lateness = F.greatest("newest", "sent") - F.col("sent")
    return with_running_max.groupBy(*partition_cols).agg(
        F.count("*").alias("message_count"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(lateness > HOUR).alias("late_count"),
        F.count_if(lateness > DAY).alias("very_late_count"),
        (F.max(lateness) / SECOND).alias("max_lateness_seconds"),
    )


def _infer_json_type(text: Column) -> Column:
    type_cases = [
        F.when(F.substring(text, 1, 1) == prefix, json_type)
        for prefix, json_type in _JSON_TYPES.items()
    ]
    return F.coalesce(F.when(text.isNull(), "null"), *type_cases, F.lit("number"))
