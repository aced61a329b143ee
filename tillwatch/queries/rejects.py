"""Queries on rows that fail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.plans import rejects
from tillwatch.queries.workspace import restored_deliveries, create_working_table
from tillwatch.scratch import new_scratch_path
from tillwatch.sources.dataset import (
    error_corrections,
    error_transactions,
    staging_transactions,
    stored_transactions,
)
from tillwatch.sources.deliveries import archived_file_id
from tillwatch.sources.tables import Table


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid staged rows in a new error table, unchanged and with their reject reason."""
    error_table = rejects.quarantine_table(spark, new_scratch_path(spark, "errors"))
    rejects.quarantine(staging_transactions(spark, data_dir), error_table)
    return error_table.read()


def quarantine_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV records in a new error table, identified by file and starting line number."""
    error_table = rejects.rejected_records_table(
        spark, new_scratch_path(spark, "errors")
    )
    with restored_deliveries(spark, data_dir) as source:
        rejects.quarantine_csv(source, error_table)
    return (
        error_table.read()
        .select(archived_file_id(col("delivery")).alias("file_id"), "*")
        .drop("delivery")
    )


def reject_rates_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's reject rate and total amount rejected for invalid contact data."""
    return rejects.reject_rates_by_agent(staging_transactions(spark, data_dir))


def suggest_phone_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row rejected for its phone number, suggest the user's latest number as of that transaction."""
    return rejects.suggest_phones(
        error_transactions(spark, data_dir), stored_transactions(spark, data_dir)
    )


def replay_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate and reload the corrected rows, and return the outcome for each."""
    rejected = error_transactions(spark, data_dir)
    error_table = Table(
        spark, new_scratch_path(spark, "errors"), rejected.schema, keys=["error_id"]
    )
    error_table.append(rejected)
    return rejects.replay_corrections(
        error_table,
        error_corrections(spark, data_dir),
        create_working_table(spark, data_dir),
    )
