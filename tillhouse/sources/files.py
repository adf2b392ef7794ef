"""File readers for datasets with a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.datasets import STRING, build_schema
from tillhouse.functions.parsing import parse_field
from tillhouse.runtime import materialized

# The export dialect: comma-separated, untrimmed, optionally quoted, with embedded quotes escaped by doubling.
CSV_DIALECT = {"sep": ",", "quote": '"', "escape": '"'}
CSV_FILE_OPTIONS = {**CSV_DIALECT, "header": "true", "recursiveFileLookup": "true"}


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return build_schema(**dict.fromkeys(schema.fieldNames(), STRING))


def is_header(first_field: Column, first_column_name: str) -> Column:
    """Detect a header row left in the middle of a file by concatenating exports. Never evaluates to null."""
    return first_field.eqNullSafe(first_column_name)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the CSV files under ``path``, skipping blank lines and header rows anywhere in a file.

    Fields map to columns by position. An empty, missing or unparseable field becomes null without affecting the rest
    of the row; extra fields are ignored.
    """
    raw_df = (
        spark.read.schema(to_string_schema(schema))
        .options(**CSV_FILE_OPTIONS)
        .csv(path)
    )
    first_column_name = schema[0].name
    return _parse_columns(
        raw_df.filter(~is_header(F.col(first_column_name), first_column_name)), schema
    )


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files like ``read_csv``, but resolve column positions from each file's header.

    Names must match exactly, and a duplicate name resolves to its first occurrence. Unknown columns are ignored and missing
    ones are null. Headers are joined to the rows as a DataFrame, so any number of files can have different layouts.
    """
    headers_df = materialized(_read_header_lines(spark, path), "headers")
    max_fields = headers_df.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    positional_schema = build_schema(
        **{f"field_{index}": STRING for index in range(max_fields)}
    )
    parsed_header = F.from_csv("header", positional_schema.simpleString(), CSV_DIALECT)
    layouts_df = headers_df.select(
        "file",
        F.array([parsed_header[name] for name in positional_schema.names]).alias(
            "names"
        ),
    )
    positions = [
        F.nullifzero(F.array_position("names", name)).cast("int")
        for name in schema.names
    ]

    raw_df = spark.read.schema(positional_schema).options(**CSV_FILE_OPTIONS).csv(path)
    joined_df = raw_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.array(positional_schema.names).alias("fields"),
    ).join(layouts_df.withColumn("positions", F.array(positions)), "file")
    aligned_df = joined_df.filter(F.col("fields") != F.col("names")).select(
        [
            F.element_at("fields", F.col("positions")[index]).alias(name)
            for index, name in enumerate(schema.names)
        ]
    )
    return _parse_columns(aligned_df, schema)


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "csv",
    by_header: bool = False,
) -> DataFrame:
    """Read a dataset from CSV or any self-describing format, such as JSON, ORC or Parquet."""
    if file_format == "csv":
        return (read_csv_by_header if by_header else read_csv)(spark, path, schema)
    return (
        spark.read.format(file_format)
        .schema(schema)
        .option("timeZone", "UTC")
        .load(path)
    )


def _parse_columns(raw_df: DataFrame, schema: StructType) -> DataFrame:
    return raw_df.select(
        [
            parse_field(F.col(column.name), column.dataType).alias(column.name)
            for column in schema
        ]
    )


def _read_header_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file, header`` with each file's first non-blank line, which the CSV reader treats as the header."""
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    return (
        lines_df.filter(
            (F.col("_metadata.file_block_start") == 0) & F.col("value").rlike(r"\S")
        )
        .select(
            F.col("_metadata.file_path").alias("file"),
            "value",
            F.monotonically_increasing_id().alias("place"),
        )
        .groupBy("file")
        .agg(F.min_by("value", "place").alias("header"))
    )
