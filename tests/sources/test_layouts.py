"""Tests for file skipping with sorted table layouts."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from tests.support.build import stored
from tests.support.compare import assert_same_rows, count_scanned_rows
from tillwatch.plans import reports
from tillwatch.queries.layouts import lookups_after_load
from tillwatch.sources.transactions import TransactionTable

NUM_ROWS = 800


@pytest.fixture(scope="module")
def transactions(many_files) -> DataFrame:
    rng = random.Random(0)
    rows = [
        {
            "status": rng.choice(["Success"] * 5 + ["Failed"]),
            "created_at": datetime(2023, 1, 1) + timedelta(days=rng.randrange(365)),
            "agent_name": f"Desk {rng.randrange(40)}",
            "email": f"user{rng.randrange(40)}@x.example",
            "lat": rng.randrange(8, 32),
            "lon": rng.randrange(69, 95),
        }
        for _ in range(NUM_ROWS)
    ]
    return stored(many_files, *rows)


def test_yearly_report_skips_older_files_in_appended_table(transactions, tmp_path):
    table = TransactionTable(transactions.sparkSession, str(tmp_path))
    as_of = datetime(2024, 11, 15)
    table.append(transactions)
    top_agents_df = reports.top_agents(
        reports.read_past_year(table, as_of), as_of=as_of
    )
    assert 0 < count_scanned_rows(top_agents_df) < NUM_ROWS / 3
    assert_same_rows(top_agents_df, reports.top_agents(transactions, as_of=as_of))


@pytest.mark.parametrize("write", [TransactionTable.merge, TransactionTable.replace])
def test_incremental_read_raises_after_merge_or_replace(spark, tmp_path, write):
    table = TransactionTable(spark, str(tmp_path))
    table.append(stored(spark, {}))
    bookmark = table.mark()
    write(table, stored(spark, {"agent_name": "Other"}))
    with pytest.raises(ValueError, match="after the mark"):
        table.appended_after(bookmark)
