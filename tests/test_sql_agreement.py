"""Test that every deterministic query matches its reference SQL statement."""

from contextlib import nullcontext

import pytest

from corater import cli
from corater.plans import (
    erasure_sql,
    evaluation_sql,
    graphs_sql,
    learning_sql,
    loading_sql,
    maintenance_sql,
    preparation_sql,
    profiling_sql,
    recommending_sql,
    similarity_sql,
    splitting_sql,
)
from corater.streaming import results_sql
from tests.support import assert_matches_sql, large_data_paths, run_queries_concurrently

SQL_MODULES = (
    loading_sql,
    preparation_sql,
    profiling_sql,
    splitting_sql,
    similarity_sql,
    recommending_sql,
    evaluation_sql,
    maintenance_sql,
    erasure_sql,
    graphs_sql,
    learning_sql,
    results_sql,
)

QUERIES = {query.__name__: query for query in cli.discover_reports().values()}
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir, odd_dir):
    """Run the selected queries on one dataset, using large-data code paths for edge-case data."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in module_tests)
    with large_data_paths(spark) if data_dir == odd_dir else nullcontext():
        return run_queries_concurrently(
            spark, [(QUERIES[name], data_dir) for name in query_names]
        )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(result_of, data_dir, name):
    assert_matches_sql(
        result_of(QUERIES[name], data_dir), SQL_STATEMENTS[name], data_dir
    )
