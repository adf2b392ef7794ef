"""Restore CSV export files from a table that archives them line by line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.datasets import BIGINT, DATASETS, STRING, Dataset, build_schema
from tillhouse.functions.numbers import floor_div

EXPORT_LINE_SCHEMA = build_schema(
    file_name=STRING, line_no=BIGINT, dataset=STRING, line_text=STRING
)


def restore_exports(
    lines_df: DataFrame,
    output_dir: str,
    datasets: Sequence[Dataset] = DATASETS,
    lines_per_file: int = 1_000_000,
) -> dict[Dataset, str]:
    """Write archived lines as CSV files to a new ``output_dir``, and return each dataset's subfolder.

    A file longer than ``lines_per_file`` is split into parts that each repeat its header, so that no
    single task has to write a large export.
    """
    selected_df = lines_df.filter(
        F.col("dataset").isin([dataset.name for dataset in datasets])
    )
    chunked_df = selected_df.withColumn(
        "part", floor_div(F.col("line_no") - 1, lines_per_file)
    )
    later_parts_df = (
        chunked_df.filter(F.col("line_no") > lines_per_file)
        .select("file_name", "part")
        .distinct()
    )
    repeated_headers_df = later_parts_df.join(
        selected_df.filter(F.col("line_no") == 1), "file_name"
    )
    (
        chunked_df.unionByName(repeated_headers_df)
        .withColumn("file", F.concat_ws(".", "file_name", "part"))
        .repartition("dataset", "file")
        .sortWithinPartitions("dataset", "file", "line_no")
        .select("dataset", "file", "line_text")
        .write.partitionBy("dataset", "file")
        .text(output_dir)
    )
    paths = {dataset: f"{output_dir}/dataset={dataset.name}" for dataset in datasets}
    for path in paths.values():
        storage.make_folder(lines_df.sparkSession, path)
    return paths
