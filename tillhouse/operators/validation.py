"""Validate raw messages and CSV lines against a dataset's declared schema.

Both validators preserve all input columns and add ``record``, a struct of the typed values, and ``reason``, which is
null for valid input and otherwise names the first validation error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.datasets import STRING, Dataset, extend_schema
from tillhouse.functions import any_of
from tillhouse.functions.parsing import evaluate_once, parse_field
from tillhouse.sources.files import CSV_DIALECT, to_string_schema, is_header
from tillhouse.sources.messages import decode_field, parse_json_object, to_wire_schema


def validate_messages(messages: DataFrame, dataset: Dataset) -> DataFrame:
    """Flag invalid messages as ``malformed``, ``bad_value`` or ``missing_key``, in that order of precedence.

    A ``bad_value`` is non-null when read as a string but null when parsed as its declared type.
    """
    payload = F.col("msg_value")
    typed_record = F.struct(
        [
            decode_field(F.col("parsed"), field).alias(field.name)
            for field in dataset.schema
        ]
    )
    parsed_messages = (
        messages.withColumn(
            "parsed",
            evaluate_once(parse_json_object(payload, to_wire_schema(dataset.schema))),
        )
        .withColumn("record", evaluate_once(typed_record))
        .withColumn(
            "fields",
            evaluate_once(_reparse_if_incomplete(payload, _non_string_schema(dataset))),
        )
    )
    reason = F.when(F.col("parsed").isNull(), "malformed").otherwise(
        _content_error_reason(dataset)
    )
    return parsed_messages.select(*messages.columns, "record", reason.alias("reason"))


def validate_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Flag invalid CSV lines as ``header``, ``field_count``, ``bad_value`` or ``missing_key``.

    The first line of each file and blank lines aren't records, so they are dropped.
    """
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": "_misfit"}
    raw_fields = F.from_csv(
        "line_text",
        extend_schema(to_string_schema(dataset.schema), _misfit=STRING).simpleString(),
        options,
    )
    fields = F.col("fields")
    typed_record = F.struct(
        [
            parse_field(fields[field.name], field.dataType).alias(field.name)
            for field in dataset.schema
        ]
    )
    parsed_lines = (
        lines.filter((F.col("line_no") > 1) & F.col("line_text").rlike(r"\S"))
        .withColumn("fields", evaluate_once(raw_fields))
        .withColumn("record", evaluate_once(typed_record))
    )
    first_col = dataset.columns[0]
    reason = (
        F.when(is_header(fields[first_col], first_col), "header")
        .when(fields["_misfit"].isNotNull(), "field_count")
        .otherwise(_content_error_reason(dataset))
    )
    return parsed_lines.select(*lines.columns, "record", reason.alias("reason"))


def _non_string_schema(dataset: Dataset) -> StructType:
    return StructType([field for field in dataset.schema if field.dataType != STRING])


def _reparse_if_incomplete(payload: Column, schema: StructType) -> Column:
    """Reparse the fields in ``schema`` as strings, but only if any of them is null in the typed record."""
    is_incomplete = any_of(
        [F.col("record")[name].isNull() for name in schema.fieldNames()]
    )
    return F.when(is_incomplete, parse_json_object(payload, to_string_schema(schema)))


def _content_error_reason(dataset: Dataset) -> Column:
    fields, record = F.col("fields"), F.col("record")
    has_bad_value = any_of(
        [
            fields[name].isNotNull() & record[name].isNull()
            for name in _non_string_schema(dataset).fieldNames()
        ]
    )
    return F.when(has_bad_value, "bad_value").when(
        any_of([record[name].isNull() for name in dataset.key]), "missing_key"
    )
