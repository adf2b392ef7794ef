"""External catalog tables that query CSV files in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.files import CSV_FILE_OPTIONS

_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}


def declare_text_table(
    spark: SparkSession, table_name: str, path: str, schema: StructType
) -> DataFrame:
    """Create an external table over the CSV files under ``path`` if it doesn't exist, and return it.

    No data is copied, and each call refreshes the table to pick up new files. The first line of each file and blank
    lines are skipped; a field that doesn't match its type becomes null.
    """
    if spark.catalog.tableExists(table_name):
        spark.catalog.refreshTable(table_name)
    else:
        spark.catalog.createTable(
            table_name,
            path=path,
            source="csv",
            schema=schema,
            **CSV_FILE_OPTIONS,
            **_TIME_OPTIONS,
        )
    return spark.table(table_name)


def copy_without_header_rows(
    spark: SparkSession, source_table: str, target_table: str
) -> DataFrame:
    """Create ``target_table`` from the CSV-backed ``source_table`` unless it already exists, and return it.

    Rows are dropped if their first column is null or equals the column name, quoted or not, as in a repeated header.
    """
    source_df = spark.table(source_table)
    first_column_name = source_df.columns[0]
    records_df = source_df.filter(
        ~F.col(first_column_name).isin(first_column_name, f'"{first_column_name}"')
    )
    records_df.write.mode("ignore").saveAsTable(target_table)
    return spark.table(target_table)
