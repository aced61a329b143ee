"""Tests that compare corpus queries with their SQL equivalents in DuckDB, where one exists."""

import duckdb
import pytest

from tests.llm.support import get_sample_dir
from tests.support.compare import assert_same_rows
from tillwatch.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.CONTAMINATION_COUNTS,
    queries.archived_pages: queries_sql.ARCHIVE_RECORDS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, query):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{get_sample_dir()}/{table}.parquet'"
        )
    expected = connection.sql(SQL_BY_QUERY[query])
    assert_same_rows(
        query(spark, get_sample_dir()).select(*expected.columns), expected.fetchall()
    )
