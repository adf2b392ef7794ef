"""Load the result tables and payment reports into a warehouse catalog, appending one run at a time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import STRING, Dataset
from tillhouse.jobs.result_tables import (
    WAREHOUSE_TABLES,
    summarize,
    write_result_tables,
)
from tillhouse.sinks.catalogs import ENGINE, SORT_KEY, CatalogTarget
from tillhouse.sinks.tables import Target


def create_tables(target: Target) -> None:
    """Create any missing warehouse tables, so they can be queried before the first run."""
    for result in WAREHOUSE_TABLES:
        target.create(result.spec)


def load_run(tables: Mapping[Dataset, DataFrame], target: Target, run_id: str) -> None:
    """Clean ``tables`` and append the computed results. After a failure, retry with the same ``run_id``."""
    write_result_tables(
        target.spark,
        tables,
        target,
        append=True,
        run_id=run_id,
        clean=True,
        audit=False,
        results=WAREHOUSE_TABLES,
    )


def describe_tables(target: CatalogTarget) -> DataFrame:
    """Return each table's catalog metadata (engine, sort key and column count), row count and control total."""
    metadata_exprs = []
    for result in WAREHOUSE_TABLES:
        properties = target.properties(result.spec)
        columns = target.spark.table(f"{target.database}.{result.spec.name}").columns
        metadata = F.struct(
            F.lit(properties.get(ENGINE)).cast(STRING).alias("engine"),
            F.lit(properties.get(SORT_KEY)).cast(STRING).alias("sort_key"),
            F.lit(len(columns)).alias("column_count"),
        )
        metadata_exprs.append(F.when(F.col("table_name") == result.spec.name, metadata))
    summary_df = summarize(target.read, WAREHOUSE_TABLES).withColumn(
        "record", F.coalesce(*metadata_exprs)
    )
    return summary_df.select("table_name", "record.*", "row_count", "control_total")
