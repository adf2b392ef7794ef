"""Tests for monetary, datetime and string parsing column expressions."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_df, collect_sorted_rows
from tillhouse.datasets import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillhouse.functions import money, parsing, times
from tillhouse.functions.numbers import floor_div


def evaluate(spark, function, data_type, inputs) -> dict:
    df = make_df(
        spark, build_schema(given=data_type), [{"given": value} for value in inputs]
    )
    return dict(
        collect_sorted_rows(
            df.select("given", function(F.col("given")).alias("result"))
        )
    )


@pytest.mark.parametrize("rate", [Decimal("0.05"), Decimal("0.125"), 0.1, 0, 1])
def test_discounts_match_decimal_arithmetic(spark, rate):
    prices = range(-1500, 1500)
    expected = {
        cents: int((cents * (1 - Decimal(str(rate)))).quantize(1, ROUND_HALF_UP))
        for cents in prices
    }
    assert (
        evaluate(
            spark, lambda cents: money.discounted_cents(cents, rate), BIGINT, prices
        )
        == expected
    )


def test_rejects_discount_rate_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        money.discounted_cents(F.lit(100), 5)


def test_totals_are_exact_to_the_cent(spark):
    assert (
        spark.range(100_000).agg(money.total_amount(F.lit(0.07))).first()[0] == 7000.0
    )
    assert spark.range(0).agg(money.total_amount(F.lit(0.07))).first()[0] == 0.0


def test_floor_division_is_exact_for_negative_and_large_numbers(spark):
    numbers = [-7, -6, -1, 0, 5, 6, 2**62 + 1]
    assert evaluate(spark, lambda number: floor_div(number, 3), BIGINT, numbers) == {
        n: n // 3 for n in numbers
    }


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.utc_date, [date(1969, 12, 31), date(2024, 3, 1), date(2024, 11, 3)]),
        (times.utc_month, [date(1969, 12, 1), date(2024, 3, 1), date(2024, 11, 1)]),
        (
            times.utc_hour,
            [at("1969-12-31 23:00"), at("2024-03-01 00:00"), at("2024-11-03 04:00")],
        ),
    ],
)
def test_calendar_functions_use_utc_regardless_of_session_time_zone(
    spark, function, expected
):
    timestamps = [
        at("1969-12-31 23:59:59.999999"),
        at("2024-03-01 00:00"),
        at("2024-11-03 04:45"),
    ]
    assert evaluate(spark, function, TIMESTAMP, timestamps) == dict(
        zip(timestamps, expected)
    )


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            INT,
            {"01037": 1037, "-7": -7, "+7": 7},
            ["250.0", " 7", "7\n", "n/a", "3000000000", "٧"],
        ),
        (BIGINT, {"3000000000": 3_000_000_000}, ["1e3", "9" * 20]),
        (
            DOUBLE,
            {"12.5": 12.5, "7": 7.0, ".5": 0.5, "1E2": 100.0},
            ["free", "NaN", "Infinity", "1d", "1e999", "1,5"],
        ),
        (
            TIMESTAMP,
            {"2024-02-29 23:59:59": at("2024-02-29 23:59:59")},
            [
                "2023-02-29 00:00:00",
                "0000-00-00 00:00:00",
                "2024-01-01",
                "2024-01-01 24:00:00",
                "2024",
                "10:30:00",
            ],
        ),
    ],
)
def test_csv_fields_are_parsed_strictly(spark, data_type, good, bad):
    parsed = evaluate(
        spark, lambda text: parsing.parse_field(text, data_type), STRING, [*good, *bad]
    )
    assert parsed == good | dict.fromkeys(bad)


def test_parse_field_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="date"):
        parsing.parse_field(F.lit("2024-01-01"), DATE)


def test_parse_iso_time_applies_utc_offset(spark):
    expected = {
        "2024-03-05T10:11:12.000001Z": at("2024-03-05 10:11:12.000001"),
        "2024-03-05T22:11:12.000-03:00": at("2024-03-06 01:11:12"),
        "2024-03-05T10:11+05:30": at("2024-03-05 04:41"),
        "2024-03-10T02:30:00": at("2024-03-10 02:30"),
        "2024-03-05": at("2024-03-05 00:00"),
        **dict.fromkeys(
            [
                "n/a",
                "2024-02-30T00:00:00Z",
                "0000-00-00 00:00:00",
                "2024",
                "1709633472",
                "now",
                "",
            ]
        ),
    }
    assert evaluate(spark, parsing.parse_iso_time, STRING, expected) == expected
