"""Integer arithmetic helpers with no built-in Spark equivalent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import as_column


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Unlike ``floor(a / b)``, this is exact beyond 2**53."""
    dividend = as_column(dividend)
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no non-null values."""
    return F.zeroifnull(F.sum(column))
