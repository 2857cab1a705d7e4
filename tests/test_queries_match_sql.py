"""Test that every query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from callveil.queries.catalog import QUERIES
from callveil.queries.sql import list_sql_queries, build_statement
from tests.compare import query_duckdb, assert_same_rows


@pytest.fixture(scope="module")
def answers(request, spark, sample_dir, spread_spark, awkward_dir):
    """Yield a future of (Spark, DuckDB) results per selected test. Small queries mostly wait, so run concurrently."""
    inputs = {"sample": (spark, sample_dir), "awkward": (spread_spark, awkward_dir)}

    def run_on_both_engines(data, name):
        session, data_dir = inputs[data]
        return QUERIES[name](session, data_dir).toArrow(), query_duckdb(
            data_dir, build_statement(name)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(run_on_both_engines, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_query_matches_reference_sql(answers, data, name):
    actual, expected = answers[data, name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
