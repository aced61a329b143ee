"""Tests that loads are atomic, idempotent and recoverable after interruption. The invalid records are synthetic."""

import logging

import pytest

from tests.support.build import staged, stored
from tests.support.compare import assert_same_rows, get_sorted_values, collect_rows
from tillwatch.plans import loading
from tillwatch.sources.tables import Table
from tillwatch.sources.transactions import TransactionTable


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return TransactionTable(spark, str(tmp_path / "transactions"))


def read_logged_report(spark, caplog):
    (warning,) = [
        record for record in caplog.records if record.levelno == logging.WARNING
    ]
    return spark.read.parquet(warning.args[-1])


def test_staged_loads_reconcile_and_are_idempotent(spark, table):
    invalid_load = [{"load_id": 2}, {"load_id": 2, "updated_at": "?"}]
    staged_df = staged(
        spark, {}, {"transaction_id": "S0"}, {"email": None}, *invalid_load
    )
    first_run, second_run = (
        collect_rows(
            loading.reconcile_row_counts(loading.load_staged(staged_df, table))
        )
        for _ in range(2)
    )
    assert_same_rows(first_run, [(1, True, 3, 1, 1, 1), (2, False, 2, 0, 0, 0)])
    assert_same_rows(second_run, [(1, True, 3, 1, 2, 0), (2, False, 2, 0, 0, 0)])
    assert get_sorted_values(table.read(), "transaction_id") == ["S0"]


def test_concurrent_loads_do_not_insert_duplicate_ids(spark, table, overtaken_by):
    staged_df = staged(spark, {}, {})
    with overtaken_by(
        lambda: loading.load_staged(staged(spark, {}), table), before="append"
    ):
        loading.load_staged(staged_df, table)
    assert get_sorted_values(table.read(), "transaction_id") == ["S0"]
    loading.load_staged(staged_df, table)
    assert get_sorted_values(table.read(), "transaction_id") == ["S0", "S1"]
