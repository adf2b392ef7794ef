"""Schema inference for datasets without a declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.datasets import BIGINT, DOUBLE, INT, STRING, TIMESTAMP
from tillhouse.functions import column_named
from tillhouse.functions.parsing import parse_field
from tillhouse.sources.files import CSV_FILE_OPTIONS

# Candidate types for a string column, narrowest first, each with its own bit flag.
_TYPE_BITS = {INT: 1, BIGINT: 2, DOUBLE: 4, TIMESTAMP: 8}
_TYPE_BY_NAME = {
    data_type.simpleString(): data_type for data_type in (*_TYPE_BITS, STRING)
}


@dataclass(frozen=True)
class InferredDataset:
    """A dataset whose column types are inferred from a full scan of its values."""

    raw: DataFrame
    all_text: bool

    def describe(self) -> DataFrame:
        """Return one row per column: ``column_name, column_position, inferred_type, value_count``.

        A CSV column gets the first of int, bigint, double and timestamp that fits all its values, falling back to
        string if none does or all values are null. Typed formats keep their own types.
        """

        def describe_column(position: int, field: StructField) -> Column:
            column = column_named(field.name)
            type_name = (
                _infer_common_type(column)
                if self.all_text
                else F.lit(field.dataType.simpleString())
            )
            return F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("column_position"),
                type_name.alias("inferred_type"),
                F.count(column).alias("value_count"),
            )

        column_summaries = [
            describe_column(position, field)
            for position, field in enumerate(self.raw.schema, start=1)
        ]
        return self.raw.agg(F.array(column_summaries).alias("reports")).select(
            F.inline("reports")
        )

    def table(self, description_df: DataFrame | None = None) -> DataFrame:
        """Return the rows parsed to their inferred types. Pass a saved ``describe()`` result to skip the inference scan."""
        if not self.all_text:
            return self.raw
        column_summaries = (
            self.describe() if description_df is None else description_df
        ).collect()
        column_types = {
            summary.column_name: _TYPE_BY_NAME[summary.inferred_type]
            for summary in column_summaries
        }
        return self.raw.select(
            [
                parse_field(column_named(name), column_types[name]).alias(name)
                for name in self.raw.columns
            ]
        )


def read_with_inferred_schema(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> InferredDataset:
    """Read the files under ``path``. The first line of a CSV file is its header; every later non-blank line is data."""
    is_csv = file_format == "csv"
    options = CSV_FILE_OPTIONS if is_csv else {}
    return InferredDataset(
        spark.read.format(file_format).options(**options).load(path), all_text=is_csv
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types a value can be parsed as, or null for a null value."""
    bits = _TYPE_BITS
    return (
        F.when(text.isNull(), None)
        .when(
            parse_field(text, INT).isNotNull(), bits[INT] | bits[BIGINT] | bits[DOUBLE]
        )
        .when(parse_field(text, BIGINT).isNotNull(), bits[BIGINT] | bits[DOUBLE])
        .when(parse_field(text, DOUBLE).isNotNull(), bits[DOUBLE])
        .when(parse_field(text, TIMESTAMP).isNotNull(), bits[TIMESTAMP])
        .otherwise(0)
    )


def _infer_common_type(text: Column) -> Column:
    """Return an aggregate expression for the name of the narrowest type that fits all values."""
    common_mask = F.bit_and(_compatible_type_mask(text))
    type_names = [
        F.when(common_mask.bitwiseAND(bit) != 0, data_type.simpleString())
        for data_type, bit in _TYPE_BITS.items()
    ]
    return F.coalesce(*type_names, F.lit(STRING.simpleString()))
