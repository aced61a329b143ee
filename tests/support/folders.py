"""Query a test data folder with DuckDB and return plain Python rows."""

from collections import namedtuple
from functools import cached_property
from pathlib import Path

import duckdb

_TABLES = (
    "stored_transactions",
    "staging_transactions",
    "csv_lines",
    "error_transactions",
    "error_corrections",
    "fraud_reviews",
    "watch_areas",
)


class DataFolder:
    """DuckDB views over the Parquet tables under `path`."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._database = duckdb.connect()
        for table in _TABLES:
            self._database.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{path / table}.parquet'"
            )

    def sql(self, statement: str) -> list[tuple]:
        """Run a SQL statement and return its rows as named tuples."""
        relation = self._database.sql(statement)
        row_type = namedtuple("Row", relation.columns)
        return [row_type(*values) for values in relation.fetchall()]

    def columns(self, statement: str) -> list[str]:
        """Return the output column names of a SQL statement."""
        return list(self._database.sql(statement).columns)

    @cached_property
    def stored(self) -> list[tuple]:
        """All rows of the `stored_transactions` table."""
        return self.sql("FROM stored_transactions")
