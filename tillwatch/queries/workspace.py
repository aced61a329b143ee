"""Shared helpers for the named queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.concurrency import together
from tillwatch.plans.validation import get_clean_rows
from tillwatch.scratch import new_scratch_path, temporary_path
from tillwatch.sources import dataset
from tillwatch.sources.deliveries import DeliveryFolder, restore_archive
from tillwatch.sources.transactions import TransactionTable

# Snapshot time of the data folder, which reports use as the current time.
AS_OF = datetime(2024, 1, 31)


def create_working_table(spark: SparkSession, data_dir: str) -> TransactionTable:
    """Create a transaction table seeded with a copy of the stored transactions."""
    table = TransactionTable(spark, new_scratch_path(spark, "transactions"))
    table.append(dataset.stored_transactions(spark, data_dir))
    return table


@contextmanager
def restored_deliveries(spark: SparkSession, data_dir: str) -> Iterator[DeliveryFolder]:
    """Restore the archived deliveries as CSV files in a temporary folder that is deleted on exit."""
    with temporary_path(spark, "deliveries") as path:
        restore_archive(dataset.csv_lines(spark, data_dir), path)
        yield DeliveryFolder(spark, path)


@contextmanager
def deliveries_and_table(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[DeliveryFolder, TransactionTable]]:
    """Yield the restored deliveries and a working table to load them into. Only the table is kept on exit."""
    with temporary_path(spark, "deliveries") as path:
        lines = dataset.csv_lines(spark, data_dir)
        _, table = together(
            spark,
            lambda: restore_archive(lines, path),
            lambda: create_working_table(spark, data_dir),
        )
        yield DeliveryFolder(spark, path), table


def get_clean_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that are eligible for loading, normalized to the stored format."""
    return get_clean_rows(dataset.staging_transactions(spark, data_dir))
