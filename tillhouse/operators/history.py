"""Record version history (SCD Type 2) and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import DAY
from tillhouse.operators.skew import with_preceding_aggregates

# Sentinel in epoch microseconds, earlier than any Spark timestamp in the years 1 to 9999.
_MIN_TIME = -(1 << 60)


def with_validity_periods(messages: DataFrame, key: str) -> DataFrame:
    """Return each key's versions with their ``[valid_from, valid_to)`` intervals, where null means unbounded.

    ``messages`` holds records with their ``version``, as returned by ``messages.decode_versioned_records``. When
    timestamps tie, only the latest version takes effect. Each key's first message is also backdated indefinitely.
    """
    columns = [name for name in messages.columns if name != "version"]
    record = F.struct(columns)
    sent_at = F.col("version.msg_timestamp")
    changes = messages.groupBy(key, sent_at.alias("valid_from")).agg(
        F.max_by(record, "version").alias("record")
    )
    # Negating the timestamps makes the next change the maximum over the preceding rows.
    negated_time = -F.unix_micros("valid_from")
    with_next_change = with_preceding_aggregates(
        changes, [key], negated_time, DAY, maxima={"next": negated_time}
    )
    initial_versions = messages.groupBy(key).agg(
        F.min_by(record, "version").alias("record"), F.min(sent_at).alias("valid_to")
    )
    periods = with_next_change.withColumn(
        "valid_to", F.timestamp_micros(-F.col("next"))
    )
    return periods.unionByName(initial_versions, allowMissingColumns=True).select(
        "record.*", "valid_from", "valid_to"
    )


def lookup_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Look up ``columns`` as of each distinct ``key`` and ``time_column`` in ``df``; null if no version applies.

    Joining on the key and filtering by interval would pair every row of a hot key with all of its versions.
    Instead, both inputs are unioned into one timeline, bucketed by day, and the latest version is forward-filled.
    """
    start_micros = F.coalesce(F.unix_micros("valid_from"), F.lit(_MIN_TIME))
    changes = versions.select(
        key,
        (2 * start_micros).alias("place"),
        F.struct(start_micros, *columns).alias("version"),
    )
    probes = (
        df.select(key, time_column)
        .dropna()
        .distinct()
        .withColumn("place", 2 * F.unix_micros(time_column) + 1)
    )
    timeline = probes.unionByName(changes, allowMissingColumns=True)
    filled = with_preceding_aggregates(
        timeline, [key], F.col("place"), 2 * DAY, maxima={"in_force": F.col("version")}
    )
    return filled.dropna(subset=time_column).select(
        key, time_column, *(F.col("in_force")[name].alias(name) for name in columns)
    )
