"""Tests for shared scratch storage and parallel actions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tillhouse import runtime, storage


def session_without_shared_folder(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(session_without_shared_folder(master))


def test_local_session_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")
    assert (
        runtime.get_shared_folder(session)
        == runtime.get_shared_folder(session)
        == str(*tmp_path.iterdir())
    )


def test_list_folder_preserves_special_characters(spark, tmp_path):
    names = ["a b", "a,b", "topic=é", "{50%}"]
    assert (
        storage.list_folder(spark, str(tmp_path))
        == storage.list_folder(spark, str(tmp_path / "absent"))
        == []
    )
    for name in names:
        (tmp_path / name).mkdir()
    assert storage.list_folder(spark, str(tmp_path)) == names


def test_materialization_writes_to_checkpoint_dir(spark):
    files = runtime.materialized(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_only_intermediate_tables_are_removed_at_exit(spark, monkeypatch):
    exit_handlers = []
    monkeypatch.setattr("atexit.register", exit_handlers.append)
    session = spark.newSession()
    output_dir = runtime.new_work_folder(session, "output")
    scratch_dir = runtime.new_scratch_folder(session, "step")
    for folder in (output_dir, scratch_dir):
        session.range(1).write.parquet(folder)
    for handler in exit_handlers:
        handler()
    assert Path(output_dir).exists() and not Path(scratch_dir).exists()


def test_scratch_tables_are_cleaned_up_on_error(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), runtime.scratch_tables(spark) as materialize:
        assert materialize({"numbers": spark.range(3)})["numbers"].count() == 3
        raise ZeroDivisionError
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_loop_retains_only_latest_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    df = spark.range(3)
    with runtime.scratch_passes(spark) as checkpoint:
        for _ in range(3):
            df = checkpoint(df.selectExpr("id + 1 AS id"))
            assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        assert sorted(df.collect()) == [(3,), (4,), (5,)]
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_nested_scratch_steps_restore_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with runtime.scratch_steps(spark):
        with runtime.scratch_steps(spark):
            pass
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"


def test_parallel_actions_preserve_result_order_and_finish_before_raising(spark):
    assert runtime.run_in_parallel(spark, [spark.range(n).count for n in range(4)]) == [
        0,
        1,
        2,
        3,
    ]
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
