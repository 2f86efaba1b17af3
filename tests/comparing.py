"""Assertions that compare Spark results with DuckDB results or hand-written expected rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.sources.dataset import TABLE_SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table)
    return connection


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def assert_rows(df: DataFrame, expected) -> None:
    assert collect_row_counts(df) == Counter(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match DuckDB's, ignoring row order and float rounding error."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_close_rows(df, expected.fetchall(), data_dir)


def assert_close_rows(df: DataFrame, expected, label: str = "") -> None:
    """Like :func:`assert_rows`, but compare doubles with a small tolerance."""
    expected_rows = sorted(expected, key=_row_sort_key)
    actual_rows = sorted(map(tuple, df.collect()), key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows), label
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{label}: {actual_row} != {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return found == wanted


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )
