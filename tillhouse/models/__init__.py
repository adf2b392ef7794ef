"""Models trained on the shop's historical data.

Predictive models take a ``cutoff`` date. They train only on data available before the start of that day in UTC, and
return the actual outcomes alongside their predictions, so every run is also a backtest.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_date


def before(timestamp_col: str, cutoff: date) -> Column:
    """Return whether a timestamp is before the start of ``cutoff`` in UTC."""
    return utc_date(timestamp_col) < F.lit(cutoff)


def feature_vector(*features: Column) -> Column:
    """Assemble numeric columns into an MLlib feature vector, replacing nulls with 0."""
    return array_to_vector(
        F.array([F.zeroifnull(feature.cast("double")) for feature in features])
    )
