"""Test each query against its DuckDB reference SQL on realistic, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tallyhouse.operators import skew
from tallyhouse.queries import all_queries
from tallyhouse.runtime.parallel import map_parallel
from tests.comparing import assert_matches_sql

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".duckdb_sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]
SKEW_AWARE_QUERIES = [
    "last_push_before_opening",
    "push_bursts",
    "push_gap_percentiles",
    "pushes_while_open",
    "work_sessions",
]


def assert_query_matches_sql(spark, name: str, *data_dirs: str) -> None:
    def compare(data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
        )

    map_parallel(spark, compare, data_dirs)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    assert_query_matches_sql(spark, name, sample_dir, awkward_dir, empty_dir)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_query_matches_reference_sql_with_hot_keys(
    spark, monkeypatch, name, sample_dir, awkward_dir
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 70)
    assert_query_matches_sql(spark, name, sample_dir, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_edge_cases_and_empty_tables(
    spark, name, awkward_dir, empty_dir
):
    edge_case_df = QUERIES[name](spark, awkward_dir)
    empty_df = QUERIES[name](spark, empty_dir)
    assert edge_case_df.collect()
    assert not empty_df.collect()
    assert empty_df.dtypes == edge_case_df.dtypes


def test_events_are_sorted_by_time(spark, awkward_dir):
    sort_keys = [
        (e.created_at, e.seq)
        for e in QUERIES["events_by_time"](spark, awkward_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)
