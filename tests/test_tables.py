"""Tests for writing result tables to folder and catalog targets."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_sorted_rows
from tillhouse import storage
from tillhouse.datasets import BIGINT, INT, ORDERS, STRING, build_schema
from tillhouse.operators.facts import purchase_month
from tillhouse.plans.feeds import MONTHLY_ORDERS
from tillhouse.runtime import create_database
from tillhouse.sinks import catalogs
from tillhouse.sinks.catalogs import (
    CatalogTarget,
    SessionCatalogTarget,
    IncompleteAppendError,
)
from tillhouse.sinks.tables import (
    FolderTarget,
    SchemaMismatchError,
    TableSpec,
    append_by_name,
    conform_to_schema,
)
from tillhouse.sources.snapshot import read_table

COUNTS = TableSpec("counts", build_schema(name=STRING, number=BIGINT), sort_key="name")


def counts(spark, **counts_by_name):
    return make_df(
        spark,
        build_schema(number=INT, name=STRING),
        [{"name": k, "number": v} for k, v in counts_by_name.items()],
    )


@pytest.fixture(params=["folder", "catalog", "session catalog"])
def target(request, spark, tmp_path):
    if request.param == "folder":
        return FolderTarget(spark, str(tmp_path))
    target_cls = CatalogTarget if request.param == "catalog" else SessionCatalogTarget
    return target_cls(
        spark,
        f"spark_catalog.{create_database(spark, 'results')}",
        engine="MergeTree()",
    )


def make_failing_df(spark):
    return spark.range(9).selectExpr(
        "if(id < 8, 'b', raise_error('disk full')) name", "id number"
    )


def test_conform_to_schema_matches_columns_by_name_and_widens_types(spark):
    assert conform_to_schema(counts(spark, a=1), COUNTS.schema).dtypes == [
        ("name", "string"),
        ("number", "bigint"),
    ]


@pytest.mark.parametrize(
    "columns",
    [
        ["name"],
        ["name", "number", "1 AS extra"],
        ["name", "number AS amount"],
        ["name", "number AS Number"],
        ["name", "number", "number"],
        ["name", "double(number) AS number"],
        ["number AS name", "number"],
    ],
)
def test_append_rejects_schema_mismatch(spark, columns):
    table_name = f"{create_database(spark, 'refusals')}.counts"
    spark.catalog.createTable(table_name, source="parquet", schema=COUNTS.schema)
    with pytest.raises(SchemaMismatchError):
        append_by_name(counts(spark, a=1).selectExpr(*columns), table_name)
    assert spark.table(table_name).isEmpty()


def test_append_requires_existing_table(spark):
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        append_by_name(counts(spark, a=1), "default.absent")


def test_write_overwrites_unless_append_is_set(spark, target):
    target.write(COUNTS, counts(spark, a=1), append=True)
    target.write(COUNTS, counts(spark, b=2), append=True)
    assert collect_sorted_rows(target.read(COUNTS)) == [("a", 1), ("b", 2)]
    target.write(COUNTS, counts(spark, c=3))
    assert collect_sorted_rows(target.read(COUNTS)) == [("c", 3)]
    target.write(COUNTS, counts(spark))
    assert collect_sorted_rows(target.read(COUNTS)) == []


def test_overwrite_replaces_all_partitions(spark, small_shop, target):
    orders = read_table(spark, small_shop, ORDERS).select("*", purchase_month())
    may_orders = orders.filter(F.month("purchase_month") == 5)
    for df in (orders, may_orders):
        target.write(MONTHLY_ORDERS, df)
        assert_same_rows(target.read(MONTHLY_ORDERS), df)


def test_output_is_partitioned_by_month_and_sorted_within_files(
    spark, medium_shop, tmp_path
):
    target = FolderTarget(spark, str(tmp_path))
    target.write(
        MONTHLY_ORDERS,
        read_table(spark, medium_shop, ORDERS).select("*", purchase_month()),
    )
    files = list(
        Path(target.location(MONTHLY_ORDERS)).glob("purchase_month=*/*.parquet")
    )
    assert {file.parent.name for file in files} >= {
        f"purchase_month=2024-{month:02}-01" for month in range(1, 13)
    }
    for file in files:
        order_ids = pq.ParquetFile(file).read(["order_id"])["order_id"].to_pylist()
        assert order_ids == sorted(order_ids)


def test_reading_missing_folder_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderTarget(spark, str(tmp_path)).read(COUNTS)


def test_failed_write_preserves_existing_rows(spark, target):
    target.write(COUNTS, counts(spark, a=1))
    for options in ({}, {"append": True}, {"append": True, "run_id": "x"}):
        with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
            target.write(COUNTS, make_failing_df(spark), **options)
        assert collect_sorted_rows(target.read(COUNTS)) == [("a", 1)]
    assert target.superseded(COUNTS) == []

    target.write(COUNTS, counts(spark, c=3))
    assert collect_sorted_rows(target.read(COUNTS)) == [("c", 3)]
    first_version = target.superseded(COUNTS)[0]
    assert collect_sorted_rows(
        spark.read.parquet(first_version)
        if "/" in first_version
        else spark.table(first_version)
    ) == [("a", 1)]


@pytest.mark.parametrize("steps_before_the_crash", [0, 1, 2])
def test_append_is_idempotent_after_crash_at_any_step(
    spark, target, monkeypatch, steps_before_the_crash
):
    df = spark.range(0, 3, numPartitions=3).selectExpr("'a' AS name", "1 AS number")
    completed_steps = []

    def inject_failure(step):
        def wrapper(*args):
            if len(completed_steps) == steps_before_the_crash:
                raise ConnectionError("storage went away")
            completed_steps.append(step(*args))

        return wrapper

    target.write(COUNTS, df, append=True, run_id="2024/05")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "_rename", inject_failure(storage._rename))
        patch.setattr(catalogs, "append_by_name", inject_failure(append_by_name))
        target.write(COUNTS, df, append=True, run_id="2024/06")
    for run_id in ("2024/06", "2024/05", "2024/06"):
        target.create(COUNTS)
        target.write(COUNTS, df, append=True, run_id=run_id)
    assert collect_sorted_rows(target.read(COUNTS)) == [("a", 1)] * 6


def test_incomplete_append_blocks_subsequent_runs(spark, monkeypatch):
    target = CatalogTarget(spark, create_database(spark, "results"))

    def insert_one_row_and_fail(df, table_name):
        append_by_name(df.limit(1), table_name)
        if table_name.endswith(COUNTS.name):
            raise ConnectionError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(catalogs, "append_by_name", insert_one_row_and_fail)
        target.write(COUNTS, counts(spark, a=1, b=2), append=True, run_id="x")
    for run_id, expected_message in [
        ("y", "Start run x again"),
        ("x", "only part of run x"),
    ]:
        with pytest.raises(IncompleteAppendError, match=expected_message):
            target.write(COUNTS, counts(spark, a=1, b=2), append=True, run_id=run_id)


@pytest.mark.parametrize("target", ["catalog", "session catalog"], indirect=True)
def test_engine_and_sort_key_properties_persist_after_overwrite(spark, target):
    target.create(COUNTS)
    assert target.read(COUNTS).isEmpty()
    target.write(COUNTS, counts(spark, a=1))
    assert target.properties(COUNTS) == {"engine": "MergeTree()", "order_by": "name"}


def test_append_to_externally_created_table_preserves_rows_and_format(spark):
    target = SessionCatalogTarget(spark, create_database(spark, "results"))
    conform_to_schema(counts(spark, a=1), COUNTS.schema).write.saveAsTable(
        f"{target.database}.counts", format="orc"
    )
    for _ in range(2):
        target.write(COUNTS, counts(spark, b=2), append=True, run_id="x")
    assert collect_sorted_rows(target.read(COUNTS)) == [("a", 1), ("b", 2)]
    assert all(file.endswith(".orc") for file in target.read(COUNTS).inputFiles())


def test_sort_key_must_exist_in_schema():
    with pytest.raises(SchemaMismatchError, match="no such column"):
        TableSpec("counts", COUNTS.schema, sort_key="absent")
