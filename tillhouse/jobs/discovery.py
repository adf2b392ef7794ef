"""Load files that have no declared schema, using schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.datasets import BIGINT, INT, STRING, build_schema
from tillhouse.runtime import create_empty_df, run_in_parallel, materialized
from tillhouse.sinks.tables import TableSpec, Target
from tillhouse.sources.inference import read_with_inferred_schema

_REPORT_SCHEMA = build_schema(
    dataset=STRING,
    column_name=STRING,
    column_position=INT,
    inferred_type=STRING,
    value_count=BIGINT,
)


def load_with_inferred_schema(
    spark: SparkSession,
    paths: Mapping[str, str],
    target: Target,
    file_format: str = "csv",
) -> DataFrame:
    """Load each named path into a table with inferred types, sorted by its first column, and return a column profile.

    Empty folders are skipped: they produce no table and no profile rows. A missing path raises an error.
    """

    def load_table(name: str, path: str) -> DataFrame:
        if storage.exists(spark, path) and not storage.list_folder(spark, path):
            return create_empty_df(spark, _REPORT_SCHEMA)
        source = read_with_inferred_schema(spark, path, file_format)
        profile_df = materialized(source.describe(), "columns")
        typed_df = source.table(profile_df)
        target.write(TableSpec.for_rows(name, typed_df), typed_df)
        return profile_df.select(F.lit(name).alias("dataset"), "*")

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, [partial(load_table, *item) for item in paths.items()]),
    )
