"""Audit stored result tables, row by row, against what the topics give now."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import BIGINT, DATASETS, DOUBLE, TEXT, extended
from tillhouse.functions.money import to_amount, to_cents
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.jobs.result_tables import RESULT_TABLES, ResultTable, cleaned
from tillhouse.runtime import in_parallel, scratch_tables
from tillhouse.sinks.tables import TableSpec, Target
from tillhouse.sources.messages import records_of


def differences(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """The rows that two tables don't hold equally often: whether each is "missing" or "surplus", and how many times.

    Columns match by name, null equals null, and amounts compare to the cent. It takes one aggregation and no join,
    so copies of a row cancel out before they are shuffled.
    """
    signed = stored.withColumn("_excess", F.lit(1)).unionByName(
        expected.withColumn("_excess", F.lit(-1))
    )
    amounts = {
        field.name: to_amount(to_cents(field.name))
        for field in stored.schema
        if field.dataType == DOUBLE
    }
    balance = (
        signed.withColumns(amounts)
        .groupBy(stored.columns)
        .agg(F.sum("_excess").alias("_excess"))
    )
    return balance.filter(F.col("_excess") != 0).select(
        *stored.columns,
        F.when(F.col("_excess") > 0, "surplus")
        .otherwise("missing")
        .alias("difference"),
        F.abs("_excess").alias("difference_count"),
    )


def differences_table(spec: TableSpec) -> TableSpec:
    """The table that takes the differing rows of a result table."""
    schema = extended(spec.schema, difference=TEXT, difference_count=BIGINT)
    return TableSpec(f"{spec.name}_differences", schema, spec.sort_key)


def reconcile(
    log: DataFrame,
    stored: Target,
    findings: Target,
    clean: bool = False,
    results: Sequence[ResultTable] = RESULT_TABLES,
) -> DataFrame:
    """Write each table's differing rows to ``findings``, and count its matched, missing and surplus rows.

    The stored tables are only read. ``clean`` must say whether they were built from cleaned inputs.
    """

    def audit(result: ResultTable, expected: DataFrame) -> DataFrame:
        rows = stored.read(result.spec)
        spec = differences_table(result.spec)
        findings.write(spec, differences(rows, expected))
        missing, surplus = (
            sum_or_zero(F.when(F.col("difference") == kind, F.col("difference_count")))
            for kind in ("missing", "surplus")
        )
        return findings.read(spec).agg(
            F.lit(result.spec.name).alias("table_name"),
            (rows.count() - surplus).alias("matched_count"),
            missing.alias("missing_count"),
            surplus.alias("surplus_count"),
        )

    with scratch_tables(log.sparkSession) as store:
        records = {dataset: records_of(log, dataset) for dataset in DATASETS}
        tables = store(cleaned(records) if clean else records)
        counts = in_parallel(
            log.sparkSession,
            [partial(audit, result, result.compute(tables)) for result in results],
        )
    return reduce(DataFrame.unionByName, counts)
