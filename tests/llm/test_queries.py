"""Compare queries that can be expressed in SQL with their DuckDB reference implementations."""

import duckdb
import pytest

from tallyhouse.llm import duckdb_sql, queries
from tests.comparing import SPARK_TYPES, assert_rows

QUERIES_WITH_SQL = [
    "near_duplicate_documents",
    "near_duplicate_embeddings",
    "repeated_passages",
    "url_verdicts",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, name):
    actual = getattr(queries, name)(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(duckdb_sql, name.upper()))
        expected_types = [
            SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_rows(actual, expected.fetchall())
