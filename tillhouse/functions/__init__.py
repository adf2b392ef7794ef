"""Column expressions for money, time and text. All use built-in Spark functions, so rows stay in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def column_named(name: str) -> Column:
    """Return a column by its literal name, escaping any dots or backticks (e.g. from a file header)."""
    return F.col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, so thousands of them don't overflow the optimizer's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])
