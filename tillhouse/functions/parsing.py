"""Strict parsing of strings into typed values. Malformed input becomes null.

Spark's casts alone are too lenient for validation: they trim whitespace, accept ``NaN`` and ``1d`` as numbers and
``2024`` or ``10:30`` as timestamps. Each parser therefore validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.datasets import BIGINT, DOUBLE, INT, STRING, TIMESTAMP

_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DATE = r"\d{4}-\d\d-\d\d"
_MINUTES = r"\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")


def _parse_utc_timestamp(text: Column) -> Column:
    return F.concat(text, F.lit("Z")).try_cast(TIMESTAMP)


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a CSV field. Integers allow leading zeros but not ``7.0``; timestamps are UTC ``yyyy-MM-dd HH:mm:ss``."""
    if data_type == STRING:
        return text
    if data_type in (INT, BIGINT):
        return F.when(_full_match(text, _INTEGER), text.try_cast(data_type))
    if data_type == DOUBLE:
        return F.when(_full_match(text, _NUMBER), finite_or_null(text.try_cast(DOUBLE)))
    if data_type == TIMESTAMP:
        return F.when(
            _full_match(text, rf"{_DATE} {_MINUTES}:\d\d"), _parse_utc_timestamp(text)
        )
    raise TypeError(f"Text fields can't be read as {data_type.simpleString()}.")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, using its offset if present and UTC otherwise.

    Nearly all values are full UTC timestamps, so those take a fast path that skips regex matching.
    """
    is_full_utc = text.endswith("Z") & (
        F.substring(text, len("yyyy-MM-ddTHH:mm:"), 1) == ":"
    )
    with_zero_seconds = F.overlay(text, F.lit(":00"), len("yyyy-MM-ddTHH:mm:"), 0)
    normalized = text.try_cast("timestamp_ntz").cast(STRING)
    return (
        F.when(
            is_full_utc | _full_match(text, f"{_DATE}[T ]{_MINUTES}{_SECONDS}{_ZONE}"),
            text.try_cast(TIMESTAMP),
        )
        .when(
            _full_match(text, f"{_DATE}[T ]{_MINUTES}{_ZONE}"),
            with_zero_seconds.try_cast(TIMESTAMP),
        )
        .when(
            _full_match(text, f"{_DATE}(?:[T ]{_MINUTES}(?:{_SECONDS})?)?"),
            _parse_utc_timestamp(normalized),
        )
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row when selected.

    Catalyst inlines a plain projection into every pushed-down filter, which would parse the same string
    once per filter. A generator blocks predicate pushdown, even if it yields a single row.
    """
    return F.explode(F.array(expression))
