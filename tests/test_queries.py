"""Tests that built-in queries match their equivalent SQL and avoid physical operators that scale poorly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedyard.catalog import get_equivalent_sql, get_builtin_queries
from tests.support import assert_matches_sql

QUERIES = get_builtin_queries()
CASES = [
    (name, "awkward") for name, query in QUERIES.items() if get_equivalent_sql(query)
]
CASES += [(name, "empty") for name in QUERIES]


def check(spark, query, data_dir):
    result_df = query(spark, data_dir)
    if sql := get_equivalent_sql(query):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        assert result_df.isEmpty()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
        if node in plan
    ]


@pytest.fixture(scope="module")
def running_checks(request, spark, awkward_feeds, empty_feeds):
    """Yield a future per selected case. Checks run concurrently because one small query leaves most cores idle."""
    data_dirs = {"awkward": awkward_feeds, "empty": empty_feeds}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["feeds"]): pool.submit(
            check, spark, QUERIES[case["name"]], data_dirs[case["feeds"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "feeds"), CASES)
def test_query_returns_expected_rows(running_checks, name, feeds):
    running_checks[name, feeds].result()
