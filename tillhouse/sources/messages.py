"""Message serialization: one JSON object per row, with column names as field names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tillhouse.datasets import (
    BIGINT,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    Dataset,
    build_schema,
)
from tillhouse.functions.parsing import evaluate_once, finite_or_null, parse_iso_time

LOG_SCHEMA = build_schema(
    topic=STRING,
    partition_no=INT,
    msg_offset=BIGINT,
    msg_timestamp=TIMESTAMP,
    msg_value=STRING,
)

# The columns that identify a message within its topic.
POSITION_COLUMNS = ("partition_no", "msg_offset")

# The columns that order messages with the same record key. The greatest is the latest version.
VERSION_SCHEMA = build_schema(
    msg_timestamp=TIMESTAMP, partition_no=INT, msg_offset=BIGINT
)

_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def serialize_message(columns: Sequence[str]) -> Column:
    """Serialize a row to JSON, omitting null fields and writing timestamps in UTC with microsecond precision."""
    return F.to_json(F.struct(*columns), _WRITE_OPTIONS)


def encode(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each row into ``msg_value``, passing through the columns in ``keep``."""
    return df.select(*keep, serialize_message(df.columns).alias("msg_value"))


def parse_json_object(text: Column, data_type: DataType) -> Column:
    """Parse a string containing exactly one JSON object into a struct or map. Any other input yields null.

    ``from_json`` ignores content after the first object. Wrapping the text in an array exposes trailing content
    in the same pass. Only input that could close that array early is validated a second time.
    """
    may_close_array = text.contains("]") & text.rlike(r"\}\s*\]")
    is_single_value = F.json_object_keys(
        F.concat(F.lit('{"v":'), text, F.lit("}"))
    ).isNotNull()
    json_array = F.when(
        ~may_close_array | is_single_value, F.concat(F.lit("["), text, F.lit("]"))
    )
    objects = F.from_json(json_array, ArrayType(data_type), _READ_OPTIONS)
    return F.get(
        F.transform(
            F.array(objects),
            lambda parsed: F.when(F.size(parsed) == 1, F.get(parsed, 0)),
        ),
        0,
    )


def to_wire_schema(schema: StructType) -> StructType:
    """Return the schema for parsing messages. Timestamps stay strings, or Spark would accept numbers as timestamps."""
    return build_schema(
        **{
            field.name: STRING if field.dataType == TIMESTAMP else field.dataType
            for field in schema
        }
    )


def decode_field(parsed: Column, field: StructField) -> Column:
    """Extract one typed field from a message parsed with its wire schema."""
    value = parsed[field.name]
    if field.dataType == TIMESTAMP:
        return parse_iso_time(value)
    return finite_or_null(value) if field.dataType == DOUBLE else value


def decode(
    messages_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Deserialize each message of a batch or stream into one typed row, preceded by the log columns in ``keep``.

    Fields match by exact name and unknown ones are ignored. A missing or wrongly typed field becomes null without
    affecting the others. A message that isn't a JSON object yields a row of nulls.
    """
    record = parse_json_object(F.col("msg_value"), to_wire_schema(schema))
    parsed_df = messages_df.select(*keep, evaluate_once(record).alias("parsed"))
    return parsed_df.select(
        *keep,
        *(decode_field(F.col("parsed"), field).alias(field.name) for field in schema),
    )


def filter_topics(log_df: DataFrame, *topics: str) -> DataFrame:
    """Filter a message log to the given topics."""
    return log_df.filter(F.col("topic").isin(*topics))


def decode_records(
    log_df: DataFrame, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode the messages of a dataset's topic from a log that may also contain other topics."""
    return decode(filter_topics(log_df, dataset.name), dataset.schema, keep)


def decode_versioned_records(log_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Decode a dataset's messages, drop records with a null key column, and add a ``version`` struct."""
    records_df = decode_records(
        log_df, dataset, keep=VERSION_SCHEMA.fieldNames()
    ).dropna(subset=list(dataset.key))
    return records_df.select(
        *dataset.columns, F.struct(VERSION_SCHEMA.fieldNames()).alias("version")
    )


def latest_versions(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``version``."""
    payload = F.struct([name for name in versions.columns if name not in key])
    return (
        versions.groupBy(*key)
        .agg(F.max_by(payload, "version").alias("latest"))
        .select(*key, "latest.*")
    )
