"""Tests for the application, its settings file and its CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tillhouse import cli
from tillhouse.datasets import DATASETS, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.jobs import application, quarantine
from tillhouse.jobs.reconciliation import diff_tables
from tillhouse.jobs.result_tables import (
    AUDIT_TABLES,
    RESULT_TABLES,
    summarize,
    write_result_tables,
)
from tillhouse.plans import audits, sql
from tillhouse.plans.application import (
    CLEAN_RESULT_TABLES_SQL,
    FILES_TO_RESULT_TABLES_SQL,
)
from tillhouse.plans.streams import STREAM_RESULT_TABLES_SQL
from tillhouse.runtime import create_database
from tillhouse.settings import SettingsError, load_settings
from tillhouse.sinks.catalogs import CatalogTarget
from tillhouse.sinks.tables import FolderTarget
from tillhouse.sources.brokers import FolderBroker, KafkaBroker
from tillhouse.sources.export_archive import restore_exports
from tillhouse.sources.snapshot import (
    read_export_lines,
    read_message_log,
    read_all_tables,
)

EXAMPLES = Path(__file__).parents[1] / "conf"


@pytest.fixture(scope="module")
def exports(spark, small_shop, tmp_path_factory):
    return restore_exports(
        read_export_lines(spark, small_shop),
        str(tmp_path_factory.mktemp("exports") / "csv"),
    )


@pytest.fixture
def document(exports, tmp_path):
    return {
        "inputs": {
            dataset.name: {"path": path, "topic": f"shop.{dataset.name}"}
            for dataset, path in exports.items()
        },
        "broker": {"folder": str(tmp_path / "topics")},
        "target": {"folder": str(tmp_path / "results")},
    }


def write_settings(settings, folder) -> str:
    path = folder / "settings.json"
    path.write_text(json.dumps(settings))
    return str(path)


def test_rerun_overwrites_and_append_mode_adds_rows(
    spark, small_shop, document, tmp_path
):
    document["target"] = {"database": create_database(spark, "results")}
    path = write_settings(document, tmp_path)
    baseline = run_sql(small_shop, FILES_TO_RESULT_TABLES_SQL)
    cli.main(["run", path])
    assert_same_rows(application.run(spark, path), baseline)
    cli.main(["run", path, "--append", "second"])
    after_append = collect_sorted_rows(
        application.run(spark, path, append=True, run_id="second")
    )
    assert after_append == [
        (name, 2 * n_rows, 2 * total)
        for name, n_rows, total in collect_sorted_rows(baseline)
    ]


def test_separate_steps_write_sorted_results_and_audit_tables(
    spark, small_shop, document, tmp_path, capsys
):
    path = write_settings(document, tmp_path)
    cli.main(["ingest", path])
    cli.main(["transform", path, "--clean", "--payment-reports"])
    assert "overall_top_transactions" in capsys.readouterr().out
    cli.main(
        ["reconcile", path, str(tmp_path / "findings"), "--clean", "--payment-reports"]
    )
    mismatch_counts = [
        pq.read_table(folder).num_rows
        for folder in (tmp_path / "findings").glob("*/v*")
    ]
    assert mismatch_counts == [0] * 11

    target = load_settings(spark, path).target
    for result in RESULT_TABLES:
        for file in Path(target.location(result.spec)).glob("*.parquet"):
            keys = pq.read_table(file)[result.spec.sort_key].drop_null().to_pylist()
            assert keys == sorted(keys)
    overrides = {
        dataset: sql.exported_records(dataset)
        for dataset in (ORDERS, PAYMENTS, PRODUCTS)
    }
    statements = [
        audits.ORDER_STATUS_COUNTS_SQL,
        audits.PAYMENT_TYPE_COUNTS_SQL,
        audits.REPEATED_PAYMENTS_SQL,
        f"{audits.PRODUCTS_MISSING_WEIGHT_SQL} OR product_length_cm IS NULL",
    ]
    for report, statement in zip(AUDIT_TABLES, statements, strict=True):
        assert_same_rows(
            target.read(report.spec),
            run_sql(small_shop, sql.with_table_overrides(statement, overrides)),
        )


def test_stream_command_exports_live_tables(spark, small_shop, document, tmp_path):
    messages_df = read_message_log(spark, small_shop).withColumn(
        "topic", F.concat(F.lit("shop."), "topic")
    )
    FolderBroker(spark, document["broker"]["folder"]).mirror(messages_df)
    cli.main(
        [
            "stream",
            write_settings(document, tmp_path),
            str(tmp_path / "live"),
            "--export",
        ]
    )
    exported = summarize(FolderTarget(spark, document["target"]["folder"]).read)
    assert_same_rows(exported, run_sql(small_shop, STREAM_RESULT_TABLES_SQL))


def test_diff_tables_handles_duplicates_nulls_and_cent_precision(spark):
    actual_df = spark.sql(
        "VALUES ('a', 0.3D), ('a', 0.3D), (NULL, NULL), ('b', 1D) AS t(name, amount)"
    )
    expected_df = spark.sql("VALUES (NULL, NULL), (1.01D, 'b') AS t(amount, name)")
    diff_df = diff_tables(
        actual_df, expected_df.union(spark.range(5).selectExpr("0.1D + 0.2D", "'a'"))
    )
    assert collect_sorted_rows(diff_df) == [
        ("a", 0.3, "missing", 3),
        ("b", 1, "surplus", 1),
        ("b", 1.01, "missing", 1),
    ]


def test_duplicate_inputs_do_not_change_cleaned_results(spark, small_shop, tmp_path):
    duplicated_inputs = {
        dataset: df.union(df)
        for dataset, df in read_all_tables(spark, small_shop).items()
    }
    target = FolderTarget(spark, str(tmp_path))
    write_result_tables(spark, duplicated_inputs, target, clean=True, audit=False)
    assert_same_rows(
        summarize(target.read), run_sql(small_shop, CLEAN_RESULT_TABLES_SQL)
    )


def test_missing_input_path_fails_before_publishing(spark, document, tmp_path):
    document["inputs"]["sellers"]["path"] = str(tmp_path / "absent")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        application.run(spark, write_settings(document, tmp_path))
    assert not (tmp_path / "topics").exists()


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda settings: settings.pop("target"), "settings lacks target"),
        (lambda settings: settings["inputs"].pop("orders"), "inputs lacks orders"),
        (
            lambda settings: settings["inputs"]["orders"].update(fromat="csv"),
            "has no setting fromat",
        ),
        (
            lambda settings: settings["inputs"]["orders"].update(path=""),
            "orders.path must be text",
        ),
        (
            lambda settings: settings["inputs"]["orders"].update(topic="shop.sellers"),
            "a topic of its own",
        ),
        (
            lambda settings: settings["broker"].update(servers="kafka.example:9092"),
            "has no setting folder",
        ),
        (
            lambda settings: settings.update(broker="here"),
            "broker must be a JSON object",
        ),
    ],
)
def test_rejects_invalid_settings(spark, document, tmp_path, spoil, complaint):
    spoil(document)
    with pytest.raises(SettingsError, match=complaint):
        load_settings(spark, write_settings(document, tmp_path))


def test_cli_reports_unreadable_settings_file(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["run", str(tmp_path / "absent.json")])
    assert exc_info.value.code == 2 and "absent.json" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("name", "broker", "target"),
    [
        ("folders.json", FolderBroker, FolderTarget),
        ("kafka_to_catalog.json", KafkaBroker, CatalogTarget),
    ],
)
def test_example_settings_are_valid(spark, name, broker, target):
    session = spark.newSession()
    settings = load_settings(session, str(EXAMPLES / name))
    assert isinstance(settings.broker.broker, broker) and isinstance(
        settings.target, target
    )
    for key, value in (
        json.loads((EXAMPLES / name).read_text()).get("spark", {}).items()
    ):
        assert session.conf.get(key) == value


def test_cli_runs_named_queries(spark, small_shop, tmp_path, capsys):
    cli.main(["list"])
    assert "payment_type_counts" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "payment_type_counts",
            small_shop,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "counts"),
        run_sql(small_shop, audits.PAYMENT_TYPE_COUNTS_SQL),
    )


@pytest.mark.parametrize(
    ("load", "read", "records", "position"),
    [
        (
            quarantine.load_messages,
            read_message_log,
            sql.decoded_messages,
            ("topic", "partition_no", "msg_offset"),
        ),
        (
            quarantine.load_export_lines,
            read_export_lines,
            sql.parsed_lines,
            ("file_name", "line_no"),
        ),
    ],
)
def test_loads_all_non_quarantined_records(
    spark, medium_shop, tmp_path, load, read, records, position
):
    target = FolderTarget(spark, str(tmp_path))
    rejected_keys = set(
        collect_sorted_rows(load(read(spark, medium_shop), target), *position)
    )
    n_key_columns = len(position)
    for dataset in DATASETS:
        source_records = run_sql(medium_shop, records(dataset, *position))
        accepted_mask = [
            tuple(row.values())[:n_key_columns] not in rejected_keys
            for row in source_records.to_pylist()
        ]
        expected = source_records.filter(accepted_mask).select(dataset.columns)
        assert_same_rows(target.read(quarantine.accepted_table(dataset)), expected)
