"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    application,
    audits,
    baskets,
    customers,
    estimates,
    feeds,
    logistics,
    merges,
    predictions,
    revenue,
    rules,
    sales,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    application,
    rules,
    feeds,
    audits,
    sales,
    revenue,
    customers,
    logistics,
    baskets,
    estimates,
    predictions,
    merges,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
