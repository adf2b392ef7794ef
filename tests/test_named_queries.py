"""Compare each named query with its equivalent SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.events import recorded
from tests.support import assert_same_rows, run_sql, write_data_folder
from tillhouse.plans.index import equivalent_sql, named_queries

QUERIES = named_queries()

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


@pytest.fixture(scope="module", params=["realistic", "awkward", "empty"])
def data_dir(request, tmp_path_factory, small_shop):
    if request.param == "realistic":
        return small_shop
    tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_data_folder(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def run(request, spark, data_dir, tmp_path_factory):
    """Return a future per selected query and their event recording. Runs concurrently, as one query leaves cores idle."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query
    ]
    with recorded(
        spark, tmp_path_factory.mktemp("events") / "log"
    ) as recording, ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in dict.fromkeys(selected)
        }
    return futures, recording


def test_query_plans_have_no_cartesian_joins_or_python_udfs(run):
    _, recording = run
    assert [
        name
        for name in recording.operators()
        if any(pattern in name for pattern in UNSCALABLE_OPERATORS)
    ] == []


@pytest.mark.parametrize("name", QUERIES)
def test_query(run, data_dir, name):
    futures, _ = run
    actual = futures[name].result()
    # Estimates and models have no equivalent SQL. They are tested separately and only need to run without error here.
    if expected_sql := equivalent_sql(QUERIES[name]):
        assert_same_rows(actual, run_sql(data_dir, expected_sql))


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
