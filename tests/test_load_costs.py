"""Scan and shuffle costs of loading the result tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.events import recorded
from tests.support import make_df, collect_sorted_rows, session_settings
from tests.test_batch_costs import generate_rows
from tillhouse.datasets import DATASETS, ITEMS, PAYMENTS
from tillhouse.jobs import warehouse
from tillhouse.jobs.result_tables import (
    CARD_DISCOUNTS,
    ENRICHED_ITEMS,
    WAREHOUSE_TABLES,
    clean_tables,
    select_required_inputs,
    write_result_tables,
)
from tillhouse.sinks.tables import FolderTarget
from tillhouse.sources.snapshot import read_all_tables

ORDER_COUNT = 2_000
ITEM_COUNT = 10 * ORDER_COUNT


def make_large_basket_tables(spark):
    """Build synthetic tables in which each order has ten items from different sellers."""
    items = generate_rows(spark, ITEMS, ITEM_COUNT).withColumns(
        {
            "order_id": F.expr("md5(string(order_item_id div 10))"),
            "seller_id": F.expr(f"md5(string(order_item_id % {ORDER_COUNT}))"),
        }
    )
    return {
        **{dataset: generate_rows(spark, dataset, ORDER_COUNT) for dataset in DATASETS},
        ITEMS: items,
    }


def test_load_scans_each_table_once_for_keys_and_once_for_rows(spark, tmp_path):
    for dataset in DATASETS:
        generate_rows(spark, dataset, ORDER_COUNT).write.parquet(
            str(tmp_path / f"{dataset.table}.parquet")
        )
    tables = read_all_tables(spark, str(tmp_path))
    target = FolderTarget(spark, str(tmp_path / "tables"))
    full_path_settings = {"spark.sql.maxMetadataStringLength": "1000"}
    with session_settings(spark, full_path_settings), recorded(
        spark, tmp_path / "events"
    ) as run:
        warehouse.load_run(tables, target, "a")
    assert {run.rows_scanned(f"{dataset.table}.parquet") for dataset in DATASETS} == {
        2 * ORDER_COUNT
    }


def test_restart_shuffles_only_inputs_of_missing_tables_and_rerun_is_noop(
    spark, tmp_path
):
    tables = make_large_basket_tables(spark)
    target = FolderTarget(spark, str(tmp_path / "tables"))
    preloaded = [result for result in WAREHOUSE_TABLES if result != CARD_DISCOUNTS]
    write_result_tables(
        spark,
        tables,
        target,
        append=True,
        run_id="a",
        clean=True,
        audit=False,
        results=preloaded,
    )
    with recorded(spark, tmp_path / "whole") as full_shuffle:
        tables[ITEMS].repartition("order_id").write.parquet(str(tmp_path / "items"))
    with recorded(spark, tmp_path / "restart") as restart:
        warehouse.load_run(tables, target, "a")
    with recorded(spark, tmp_path / "repeat") as rerun:
        warehouse.load_run(tables, target, "a")
    assert target.read(CARD_DISCOUNTS.spec).count() == ITEM_COUNT
    assert restart.bytes_shuffled < full_shuffle.bytes_shuffled / 2
    assert not rerun.plans


def test_rows_differing_only_in_pruned_columns_are_not_deduplicated(spark, tmp_path):
    item = {"order_id": "o", "price": 5.0}
    items = 2 * [
        {**item, "product_id": "x"},
        {**item, "seller_id": "x"},
        {**item, "seller_id": "y"},
    ]
    tables = {dataset: generate_rows(spark, dataset, 1) for dataset in DATASETS}
    tables |= {
        ITEMS: make_df(spark, ITEMS, items),
        PAYMENTS: make_df(spark, PAYMENTS, [{"order_id": "o"}]),
    }
    target = FolderTarget(spark, str(tmp_path))
    write_result_tables(
        spark, tables, target, clean=True, audit=False, results=[CARD_DISCOUNTS]
    )
    assert collect_sorted_rows(target.read(CARD_DISCOUNTS.spec)) == 3 * [
        ("o", 5.0, None, 5.0)
    ]


def test_column_pruning_keeps_required_inputs_of_each_result_table(spark):
    tables = {dataset: generate_rows(spark, dataset, 1) for dataset in DATASETS}
    for result in WAREHOUSE_TABLES:
        pruned_tables = clean_tables(tables | select_required_inputs(tables, [result]))
        assert result.compute(pruned_tables).dtypes == result.compute(tables).dtypes


@pytest.mark.parametrize(("broadcast_limit", "item_shuffles"), [("1", 1), ("-1", 2)])
def test_cleaned_items_are_reshuffled_only_when_sellers_cannot_be_broadcast(
    spark, tmp_path, broadcast_limit, item_shuffles
):
    tables = make_large_basket_tables(spark)
    target = FolderTarget(spark, str(tmp_path / "tables"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings), recorded(spark, tmp_path / "events") as run:
        write_result_tables(
            spark,
            tables,
            target,
            clean=True,
            audit=False,
            results=[ENRICHED_ITEMS, CARD_DISCOUNTS],
        )
    assert collect_sorted_rows(target.read(ENRICHED_ITEMS.spec)) == collect_sorted_rows(
        ENRICHED_ITEMS.compute(tables)
    )
    assert run.shuffles_of_at_least(ITEM_COUNT) == item_shuffles


def make_skewed_tables(spark, skew_column):
    """Build tables with duplicates and all-null rows, where half of 120,000 items share one ``skew_column`` value."""
    key_exprs = {
        name: f"order_item_id % {ORDER_COUNT}" for name in ("order_id", "seller_id")
    }
    key_exprs[skew_column] = f"if(order_item_id % 2 = 0, 0, {key_exprs[skew_column]})"
    id_columns = {
        name: F.expr(f"md5(string({key_expr}))") for name, key_expr in key_exprs.items()
    }
    tables = {
        dataset: generate_rows(spark, dataset, 2 * ORDER_COUNT, "id div 2")
        for dataset in DATASETS
    }
    tables[ITEMS] = generate_rows(spark, ITEMS, 120_000, partitions=4).withColumns(
        id_columns
    )
    return {
        dataset: df.union(make_df(spark, dataset, [{}, {}]))
        for dataset, df in tables.items()
    }


def load_joined_items(spark, tables, output_dir):
    """Write the two item-level tables, check them against a direct computation, and return the recorded run."""
    target = FolderTarget(spark, str(output_dir / "tables"))
    results = [ENRICHED_ITEMS, CARD_DISCOUNTS]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings), recorded(
        spark, output_dir / "events"
    ) as run:
        write_result_tables(
            spark, tables, target, clean=True, audit=False, results=results
        )
    for result in results:
        assert collect_sorted_rows(target.read(result.spec)) == collect_sorted_rows(
            result.compute(clean_tables(tables))
        )
    return run


def test_cleaned_items_skip_skew_probe_and_salting_for_copartitioned_orders_and_broadcast_sellers(
    spark, tmp_path
):
    run = load_joined_items(spark, make_skewed_tables(spark, "seller_id"), tmp_path)
    # Five tables are cached and two are written. In between, only the orders-customers join is probed for skew.
    assert run.queries_with("InMemoryTableScan") == 5 + 2 + 1
    assert "Generate" not in run.operators()


def test_items_with_hot_order_key_are_distributed_across_tasks(spark, tmp_path):
    run = load_joined_items(spark, make_skewed_tables(spark, "order_id"), tmp_path)
    assert run.most_rows_in_a_task() < 60_000
