"""Build row keys for documents and join operator results back to them, allowing for duplicate ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ``version`` is a hash of the text. It only needs to distinguish texts that share a ``doc_id``.
ROW_KEY = ["doc_id", "version"]


def text_column() -> Column:
    """Return ``text`` cast to string, so that an all-null column still has the right type."""
    return F.col("text").cast("string")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``text`` and the row key columns ``doc_id, version``."""
    return documents.select(
        text_column(), F.col("doc_id").cast("long"), F.hash("text").alias("version")
    )


def join_results(
    documents: DataFrame, results: DataFrame, struct_name: str
) -> DataFrame:
    """Left join ``results`` as the struct column ``struct_name``. Expects at most one result per ``ROW_KEY``."""
    packed = results.select(F.struct("*").alias(struct_name))
    join_condition = [
        F.col("doc_id") == F.col(struct_name)["doc_id"],
        F.hash("text") == F.col(struct_name)["version"],
    ]
    return documents.join(packed, join_condition, "left")


def apply_operator(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame], predicate: Column
) -> DataFrame:
    """Apply ``operator``, filter its output by ``predicate`` and return the documents with their updated text.

    Input columns are preserved even if their names collide with result columns. ``n_chars`` is recomputed when the
    text is shortened.
    """
    aliases = [f"column_{i}" for i in range(len(documents.columns))]
    alias_by_name = {
        name.lower(): alias for name, alias in zip(documents.columns, aliases)
    }
    packed = documents.toDF(*aliases).select(
        alias_by_name["doc_id"], alias_by_name["text"], F.struct(*aliases)
    )
    operator_input = packed.toDF("doc_id", "text", "row").withColumns(
        {
            "bytes_before": F.octet_length("text"),
            "row": F.col("row").dropFields(alias_by_name["text"]),
        }
    )
    output_columns = {alias: F.col("row")[alias] for alias in aliases} | {
        alias_by_name["text"]: F.col("text")
    }
    if n_chars_alias := alias_by_name.get("n_chars"):
        is_shortened = F.octet_length("text") < F.col("bytes_before")
        n_chars_type = documents.schema[aliases.index(n_chars_alias)].dataType
        output_columns[n_chars_alias] = F.when(
            is_shortened, F.length("text").cast(n_chars_type)
        ).otherwise(output_columns[n_chars_alias])
    return (
        operator(operator_input)
        .filter(predicate)
        .select(*output_columns.values())
        .toDF(*documents.columns)
    )
