"""Test that each query returns the same rows as its reference SQL, where one is defined."""

import inspect

import pytest

from hailway.queries.index import all_queries
from tests.compare import assert_same_rows, run_sql

QUERIES = all_queries()
REFERENCE_SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, sql in REFERENCE_SQL.items() if sql]


@pytest.mark.runs(*QUERIES_WITH_SQL, on=["small", "awkward", "empty"])
def test_query_matches_reference_sql(name, data, result):
    assert_same_rows(result, run_sql(REFERENCE_SQL[name], data.folder))


@pytest.mark.runs(*sorted(QUERIES.keys() - QUERIES_WITH_SQL), on=["empty"])
def test_query_without_reference_sql_handles_empty_input(name, result):
    assert result.count() == (5 if name == "tip_weather_regression" else 0)
