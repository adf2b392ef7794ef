"""Tests that corpus queries match their reference SQL and avoid expensive physical operators."""

from __future__ import annotations

import duckdb
import pytest

from tests.events import recorded
from tests.support import assert_same_rows
from tillhouse.llm import queries
from tillhouse.plans.index import equivalent_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_sql_and_avoids_expensive_operators(
    spark, corpus, tmp_path, query
):
    with recorded(spark, tmp_path / "events") as run:
        actual = query(spark, corpus).toArrow()
    assert run.operators().isdisjoint(
        {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}
    )
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        assert_same_rows(actual, conn.sql(equivalent_sql(query)).to_arrow_table())
