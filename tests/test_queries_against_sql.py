"""Tests that each query with reference SQL matches that SQL's result on supplied, edge-case and empty tables."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from featureworks.cli import QUERIES
from tests.support import assert_same_rows, get_final_plan, run_sql

REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected cases in a thread pool, since a single query on small tables leaves most cores idle."""

    def run_query(folder, name):
        result_df = QUERIES[name](spark, folder)
        return result_df, result_df.collect()

    selected = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [
        (request.getfixturevalue(params["folder"]), params["name"])
        for params in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(runs, folder, name):
    result_df, rows = runs[folder, name].result()
    expected = run_sql(folder, REFERENCE_SQL[name])

    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(rows, (row.values() for row in expected.to_pylist()))
    for operator in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in get_final_plan(result_df)
