"""Test that each built-in query with a SQL equivalent matches its reference SQL."""

from importlib import import_module

import pytest

from clinimart.cli.reading import discover_queries
from tests.support import assert_same_rows, run_queries_concurrently, run_duckdb

QUERIES = discover_queries()

# These queries are nondeterministic or need a replay to verify, so each has its own test.
TESTED_ELSEWHERE = {
    "approx_active_users",
    "approx_patient_reach",
    "approx_usage_latency",
    "classify_disease_category",
    "export_clipped_text",
    "forecast_daily_consultations",
    "table_preview",
    "upsert_device_sessions",
}
QUERIES_WITH_SQL = {
    name: query for name, query in QUERIES.items() if name not in TESTED_ELSEWHERE
}


def get_reference_sql(name: str) -> str:
    sql_module = import_module(QUERIES[name].__module__.replace(".queries", ".sql"))
    return getattr(sql_module, name.removeprefix("build_").upper())


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_queries_concurrently(spark, QUERIES_WITH_SQL, folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, folder, results):
    assert_same_rows(
        results[name].result(), run_duckdb(get_reference_sql(name), folder)
    )


@pytest.mark.parametrize(
    "other",
    [
        [{"a": 1, "b": 2.0}],
        [{"a": 1, "b": 2.0}, {"a": 1, "b": 2.001}],
        [{"a": 1, "b": 2.0}, {"a": None, "b": 2.0}],
        [{"a": 1, "b": 2.0}, {"a": 1, "b": 2}],
        [{"b": 1, "a": 2.0}, {"b": 1, "a": 2.0}],
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1, "b": 2.0}] * 2, other)
