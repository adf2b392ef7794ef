"""Tests for incrementally updated tables: appends, upserts, corrections and compaction."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.events import recorded
from tests.support import make_df, collect_sorted_rows, session_settings
from tillhouse.datasets import BIGINT, STRING, build_schema
from tillhouse.operators.narrowing import KeySet
from tillhouse.sinks.merging import (
    MergingTable,
    UpsertTable,
    SummingTable,
    list_superseded_folders,
)

SCHEMA = build_schema(key=STRING, cents=BIGINT)


def make_entries_df(spark, *pairs):
    return make_df(
        spark, SCHEMA, [{"key": key, "cents": cents} for key, cents in pairs]
    )


def summed(rows):
    return rows.groupBy("key").agg(F.sum("cents").alias("cents"))


def get_input_folders(rows) -> set[str]:
    return {Path(file).parent.name for file in rows.inputFiles()}


@pytest.mark.parametrize(("fold_every", "folders"), [(1, 1), (2, 2), (3, 2), (16, 6)])
def test_compaction_includes_each_batch_exactly_once(
    spark, tmp_path, fold_every, folders
):
    table_dir = tmp_path / "view" / "table"
    table = MergingTable(spark, str(table_dir), SCHEMA, summed, fold_every)
    assert (table.last_batch(), collect_sorted_rows(table.read())) == (-1, [])
    for batch_id in range(6):
        table.append(make_entries_df(spark, ("a", 10**batch_id)), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 111_111)]
    assert collect_sorted_rows(table.read(through=2)) == [("a", 111)]
    assert len(get_input_folders(table.read())) == folders

    required_folders = get_input_folders(table.read()) | get_input_folders(
        table.read(through=4)
    )
    (tmp_path / "note.txt").write_text("")
    superseded = {
        Path(path).name for path in list_superseded_folders(spark, str(tmp_path))
    }
    assert superseded == {path.name for path in table_dir.iterdir()} - required_folders


def test_batch_retry_is_idempotent(spark, tmp_path):
    for _ in range(2):
        table = MergingTable(spark, str(tmp_path), SCHEMA, summed)
        table.append(make_entries_df(spark, ("a", 1), ("a", 1)), 0)
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_uncommitted_write_is_ignored(spark, tmp_path):
    writer = make_entries_df(spark, ("a", 99)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(str(tmp_path / "0000000000-0000000000-00000000"))
    table = MergingTable(spark, str(tmp_path), SCHEMA, summed)
    assert not table.has(0)
    table.append(make_entries_df(spark, ("a", 1)), 0)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_upserts_and_deletes_persist_after_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], fold_every=2)
    table.replace(
        make_entries_df(spark, ("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)), 0
    )
    table.replace(
        make_entries_df(spark, ("b", 5), ("b", 6)),
        4,
        keys=make_entries_df(spark, ("b", 0), ("c", 0)),
    )
    table.replace(make_entries_df(spark, (None, 7)), 5)
    assert collect_sorted_rows(table.read()) == [
        (None, 7),
        ("a", 1),
        ("a", 1),
        ("b", 5),
        ("b", 6),
    ]


@pytest.mark.parametrize("lists_all_keys", [False, True])
def test_upsert_keeps_duplicates_and_null_keys_across_empty_batches_and_compaction(
    spark, tmp_path, lists_all_keys
):
    table = UpsertTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        fold_every=3,
        lists_all_keys=lists_all_keys,
    )
    batches = [
        {"a": [1, 1], "b": [2], "c": [3], "d": [4], None: [5]},
        {"b": [6, 6], "c": []},
        {"b": [7], "e": [None]},
        {},
        {None: [8], "c": [9]},
        {"d": []},
        {None: [], "f": [10]},
    ]
    assert collect_sorted_rows(table.read()) == []
    expected_state = {}

    def to_df(cents_by_key):
        return make_entries_df(
            spark,
            *((key, cents) for key in cents_by_key for cents in cents_by_key[key]),
        )

    for batch_id, batch in enumerate(batches):
        keys = make_entries_df(
            spark, *((key, 0) for key in batch if lists_all_keys or not batch[key])
        )
        table.replace(to_df(batch), batch_id, keys if batch_id else None)
        expected_state |= batch
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            to_df(expected_state)
        )
    key_filter = KeySet(make_entries_df(spark, ("a", 0), (None, 0)), "key")
    assert collect_sorted_rows(table.read(through=5, within=key_filter)) == [
        (None, 8),
        ("a", 1),
        ("a", 1),
    ]


def test_merge_on_read_scans_each_row_once_and_does_not_shuffle_new_rows(
    spark, tmp_path
):
    table = UpsertTable(
        spark, str(tmp_path / "stored"), SCHEMA, ["key"], lists_all_keys=True
    )
    table.replace(spark.range(100).selectExpr("string(id) AS key", "id AS cents"), 0)
    table.replace(
        spark.range(5000).selectExpr("'7' AS key", "id AS cents"),
        1,
        make_entries_df(spark, ("7", 0), ("8", 0)),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings), recorded(spark, tmp_path / "events") as run:
        assert len(collect_sorted_rows(table.read())) == 98 + 5000
    assert run.rows_scanned("/stored/") == 100 + 5000 + 2
    assert run.most_rows_in_a_shuffle() <= 100 + 2


def test_corrections_distinguish_zero_null_and_deleted_rows(spark, tmp_path):
    table = SummingTable(spark, str(tmp_path), build_schema(key=STRING))
    initial_df = make_entries_df(
        spark, ("zero", 5), ("unvalued", 5), ("gone", 5), ("same", 5)
    )
    table.correct(make_entries_df(spark), initial_df, 0)
    table.correct(
        initial_df,
        make_entries_df(spark, ("zero", 0), ("unvalued", None), ("same", 5)),
        1,
    )
    assert collect_sorted_rows(table.read()) == [
        ("same", 1, 5),
        ("unvalued", 1, None),
        ("zero", 1, 0),
    ]
    assert collect_sorted_rows(table.written_by(1), "key") == [
        ("gone",),
        ("unvalued",),
        ("zero",),
    ]
