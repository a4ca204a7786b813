"""Tests that each registered query matches its reference SQL definition."""

from __future__ import annotations

import pytest

from covermill.catalog import get_query_registry
from covermill.plans.definitions import list_definition_names, build_sql_definition
from tests.support import assert_same, run_sql, run_cases_concurrently

QUERIES = get_query_registry()


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Compute the Spark and DuckDB results for the selected test cases concurrently."""

    def run_case(name, data):
        actual = QUERIES[name](spark, folders[data]).toArrow()
        return actual, run_sql(folders[data], build_sql_definition(name))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    return run_cases_concurrently(
        run_case, [(case["name"], case["data"]) for case in cases]
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize(
    "name", [name for name in list_definition_names() if name in QUERIES]
)
def test_query_matches_sql_definition(results, name, data):
    assert_same(*results[name, data].result())
