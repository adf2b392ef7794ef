"""Tests for CSV reads with explicit and inferred schemas, text tables, and the export archive. Malformed lines are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_sorted_rows,
    session_settings,
)
from tillhouse.datasets import CUSTOMERS, ORDERS, SELLERS
from tillhouse.jobs.discovery import load_with_inferred_schema
from tillhouse.runtime import create_database
from tillhouse.sinks.tables import FolderTarget
from tillhouse.sources.export_archive import restore_exports
from tillhouse.sources.files import read_csv, read_csv_by_header, read_files
from tillhouse.sources.inference import read_with_inferred_schema
from tillhouse.sources.snapshot import read_export_lines
from tillhouse.sources.text_tables import copy_without_header_rows, declare_text_table

CUSTOMER_LINES = [
    ",".join(CUSTOMERS.columns),
    'a,u,01037," the ""old"", town ",AA',
    "",
    ",".join(f'"{name}"' for name in CUSTOMERS.columns),
    'b,"",250.0',
    ",u,7,x,BB,surplus",
]


def write_csv(directory: Path, lines: list[str], file_name: str = "part.csv") -> str:
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_text("\n".join(lines) + "\n")
    return str(directory)


def test_read_csv_maps_by_position_and_nulls_only_invalid_fields(spark, tmp_path):
    assert collect_sorted_rows(
        read_csv(spark, write_csv(tmp_path, CUSTOMER_LINES), CUSTOMERS.schema)
    ) == [
        (None, "u", 7, "x", "BB"),
        ("a", "u", 1037, ' the "old", town ', "AA"),
        ("b", None, None, None, None),
    ]


def test_read_csv_by_header_resolves_columns_per_file(spark, tmp_path):
    header = '"a, note",seller_state,"seller_id",SELLER_CITY,seller_state'
    write_csv(tmp_path, ["", header, "x,AA,a,ignored,ZZ", header, ",,,,"], "a b.csv")
    write_csv(
        tmp_path / "later",
        ["\ufeffseller_zip_code,seller_id", "n/a,b,surplus", *["007,c"] * 300],
    )
    write_csv(tmp_path, [], "empty.csv")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert collect_sorted_rows(
            read_csv_by_header(spark, str(tmp_path), SELLERS.schema)
        ) == [
            (None, None, None, None),
            ("a", None, None, "AA"),
            ("b", None, None, None),
            *[("c", 7, None, None)] * 300,
        ]


@pytest.mark.parametrize("file_format", ["json", "orc", "parquet"])
def test_non_csv_formats_resolve_columns_by_name(spark, tmp_path, file_format):
    orders_df = make_df(
        spark,
        ORDERS,
        [{"order_id": "a", "order_approved_at": at("2024-03-05 10:11:12")}],
    )
    orders_df.select(orders_df.columns[::-1]).write.format(file_format).save(
        str(tmp_path / "orders")
    )
    assert_same_rows(
        read_files(spark, str(tmp_path / "orders"), ORDERS.schema, file_format),
        orders_df,
    )


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "absent"), ORDERS.schema)


def test_schema_inference_picks_narrowest_compatible_type(spark, tmp_path):
    lines = [
        '"small",large,real.number,time,mixed,flag,blank',
        '"007",1,1,2024-01-01 00:00:00,1,true,',
        "-1,3000000000,7.0,,2024-01-01 00:00:00,false",
    ]
    target = FolderTarget(spark, str(tmp_path / "tables"))
    report = load_with_inferred_schema(
        spark, {"sample": write_csv(tmp_path / "in", lines)}, target
    )
    assert collect_sorted_rows(
        report, "column_position", "column_name", "inferred_type", "value_count"
    ) == [
        (1, "small", "int", 2),
        (2, "large", "bigint", 2),
        (3, "real.number", "double", 2),
        (4, "time", "timestamp", 1),
        (5, "mixed", "string", 2),
        (6, "flag", "string", 2),
        (7, "blank", "string", 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "tables/sample/v00000001"))
    ) == [
        (-1, 3_000_000_000, 7.0, None, "2024-01-01 00:00:00", "false", None),
        (7, 1, 1.0, at("2024-01-01"), "1", "true", None),
    ]


def test_schema_inference_preserves_parquet_types(spark, tmp_path):
    make_df(spark, SELLERS, [{"seller_id": "7", "seller_zip_code": 7}]).write.parquet(
        str(tmp_path / "sellers")
    )
    source = read_with_inferred_schema(spark, str(tmp_path / "sellers"), "parquet")
    assert collect_sorted_rows(source.describe(), "column_position", "inferred_type")[
        :2
    ] == [(1, "string"), (2, "int")]
    assert collect_sorted_rows(source.table()) == [("7", 7, None, None)]


def test_text_table_reads_in_place_and_is_copied_only_once(spark, tmp_path):
    database = create_database(spark, "text")
    raw_table = f"{database}.raw"
    clean_table = f"{database}.clean"
    raw_df = declare_text_table(
        spark, raw_table, write_csv(tmp_path, CUSTOMER_LINES), CUSTOMERS.schema
    )
    assert raw_df.inputFiles() == [(tmp_path / "part.csv").as_uri()]
    assert collect_sorted_rows(raw_df, "customer_id") == [
        (None,),
        ("a",),
        ("b",),
        ("customer_id",),
    ]
    assert collect_sorted_rows(
        copy_without_header_rows(spark, raw_table, clean_table), "customer_id"
    ) == [("a",), ("b",)]

    write_csv(tmp_path, CUSTOMER_LINES, "later.csv")
    assert (
        declare_text_table(spark, raw_table, str(tmp_path), CUSTOMERS.schema).count()
        == 8
    )
    assert copy_without_header_rows(spark, raw_table, clean_table).count() == 2
    assert (tmp_path / "part.csv").read_text().splitlines() == CUSTOMER_LINES


def test_restored_exports_match_archived_lines(spark, small_shop, tmp_path):
    lines_df = read_export_lines(spark, small_shop)
    restore_exports(lines_df, str(tmp_path / "exports"))
    restored_lines = [
        (file.parent.name.removeprefix("file=").removesuffix(".0"), line_no, text)
        for file in tmp_path.rglob("part-*")
        for line_no, text in enumerate(file.read_text().split("\n")[:-1], start=1)
    ]
    assert sorted(restored_lines) == collect_sorted_rows(
        lines_df, "file_name", "line_no", "line_text"
    )


def test_restore_splits_large_export_and_preserves_records(spark, small_shop, tmp_path):
    lines_df = read_export_lines(spark, small_shop)
    unsplit_path = restore_exports(lines_df, str(tmp_path / "whole"), [ORDERS])[ORDERS]
    split_path = restore_exports(
        lines_df, str(tmp_path / "parts"), [ORDERS], lines_per_file=5
    )[ORDERS]
    assert (
        max(
            len(file.read_text().splitlines())
            for file in Path(split_path).rglob("part-*")
        )
        == 6
    )
    assert_same_rows(
        read_csv(spark, split_path, ORDERS.schema),
        read_csv(spark, unsplit_path, ORDERS.schema),
    )
