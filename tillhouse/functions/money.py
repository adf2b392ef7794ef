"""Exact money arithmetic.

Tables store amounts as doubles with cent precision. Floating-point sums depend on the order of addition, so jobs
convert to integer cents, compute, and convert back. This is as exact as a decimal type and much faster.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import as_column
from tillhouse.functions.numbers import floor_div, sum_or_zero


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return F.rint(as_column(amount) * 100).cast("long")


def to_amount(cents: Column | str) -> Column:
    """Convert integer cents to the nearest double amount."""
    return as_column(cents) / 100


def total_amount(amount: Column | str) -> Column:
    """Sum amounts exactly to the cent, returning 0 if there are no non-null values."""
    return to_amount(sum_or_zero(to_cents(amount)))


def item_cents() -> Column:
    """Return an item's price plus freight in cents, or null if either is null."""
    return to_cents("price") + to_cents("freight_value")


def discounted_cents(cents: Column, rate: Decimal | float) -> Column:
    """Apply a discount ``rate`` to a price in cents, rounding half away from zero."""
    multiplier = 1 - Fraction(str(rate))
    if not 0 <= multiplier <= 1:
        raise ValueError(f"A discount rate lies between 0 and 1, not at {rate}.")
    magnitude = floor_div(
        F.abs(cents) * (2 * multiplier.numerator) + multiplier.denominator,
        2 * multiplier.denominator,
    )
    return F.when(cents < 0, -magnitude).otherwise(magnitude)
