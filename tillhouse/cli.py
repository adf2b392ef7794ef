"""Command-line interface. See ``python -m tillhouse --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillhouse.datasets import DATASETS
from tillhouse.jobs import application
from tillhouse.jobs.reconciliation import reconcile
from tillhouse.jobs.result_tables import RESULT_TABLES, WAREHOUSE_TABLES
from tillhouse.plans.index import named_queries
from tillhouse.runtime import SESSION_SETTINGS
from tillhouse.settings import SettingsError, load_settings
from tillhouse.sinks.tables import FolderTarget
from tillhouse.streaming import topic_jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with an error on invalid settings or a failed read or write."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.command(options)
    except SettingsError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _run(options: argparse.Namespace) -> None:
    """Publish the input files to their topics, then build the result tables from those messages."""
    application.run(
        _get_spark_session(), options.settings, **_transform_options(options)
    ).show(truncate=False)


def _ingest(options: argparse.Namespace) -> None:
    """Publish the input files to their topics."""
    spark = _get_spark_session()
    settings = load_settings(spark, options.settings)
    application.ingest(spark, settings.inputs, settings.broker)


def _transform(options: argparse.Namespace) -> None:
    """Build the result tables from all messages in the topics."""
    settings = load_settings(_get_spark_session(), options.settings)
    messages = settings.broker.read(*(dataset.name for dataset in DATASETS))
    application.transform(
        messages, settings.target, **_transform_options(options)
    ).show(truncate=False)


def _stream(options: argparse.Namespace) -> None:
    """Incrementally update the result tables from the topics, resuming from the last checkpoint."""
    settings = load_settings(_get_spark_session(), options.settings)
    job = topic_jobs.result_tables(settings.broker, options.folder, options.results)
    query = (job.exporting(settings.target) if options.export else job).start(
        options.every
    )
    query.awaitTermination()
    if options.export and not any(
        progress.numInputRows for progress in query.recentProgress
    ):
        job.view.export(settings.target)
    job.read().show(truncate=False)


def _reconcile(options: argparse.Namespace) -> None:
    """Compare the stored result tables, row by row, with results recomputed from all messages in the topics."""
    spark = _get_spark_session()
    settings = load_settings(spark, options.settings)
    messages = settings.broker.read(*(dataset.name for dataset in DATASETS))
    report = reconcile(
        messages,
        settings.target,
        FolderTarget(spark, options.folder),
        options.clean,
        options.results,
    )
    report.show(truncate=False)


def _query(options: argparse.Namespace) -> None:
    """Run a named query over a data folder."""
    result = named_queries()[options.name](_get_spark_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    lines = [
        f"{name:30} {inspect.getdoc(query).splitlines()[0]}\n"
        for name, query in named_queries().items()
    ]
    print("".join(lines), end="")


def _transform_options(options: argparse.Namespace) -> dict:
    return dict(
        append=options.append is not None,
        run_id=options.append,
        clean=options.clean,
        results=options.results,
    )


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("tillhouse")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Order analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run)
    ingest_parser = add_command("ingest", _ingest)
    transform_parser = add_command("transform", _transform)
    stream_parser = add_command("stream", _stream)
    reconcile_parser = add_command("reconcile", _reconcile)
    query_parser = add_command("query", _query)
    add_command("list", _list)

    for subparser in (
        run_parser,
        ingest_parser,
        transform_parser,
        stream_parser,
        reconcile_parser,
    ):
        subparser.add_argument("settings", help="path of the settings file")
    for subparser in (run_parser, transform_parser):
        subparser.add_argument(
            "--append",
            metavar="RUN_ID",
            help="add this run to each table that doesn't have it yet",
        )
    for subparser in (run_parser, transform_parser, reconcile_parser):
        subparser.add_argument(
            "--clean",
            action="store_true",
            help="remove copies and invalid orders first",
        )
    for subparser in (run_parser, transform_parser, stream_parser, reconcile_parser):
        flag_kwargs = dict(
            dest="results",
            action="store_const",
            const=WAREHOUSE_TABLES,
            default=RESULT_TABLES,
        )
        subparser.add_argument(
            "--payment-reports", **flag_kwargs, help="include the two payment reports"
        )
    stream_parser.add_argument(
        "folder", help="shared folder for the checkpoint and the live tables"
    )
    stream_parser.add_argument(
        "--export",
        action="store_true",
        help="refresh the target's tables after every batch",
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "1 minute" or the like',
    )
    reconcile_parser.add_argument(
        "folder", help="shared folder for the tables of differing rows"
    )
    query_parser.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="a name from the list command",
    )
    query_parser.add_argument("data_dir", help="folder with the Parquet tables")
    query_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows to this new folder instead of showing some",
    )
    return parser
