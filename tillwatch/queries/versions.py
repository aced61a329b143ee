"""Deduplication, upsert and history queries for transactions with multiple versions."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.joins import sparse_join
from tillwatch.plans import loading, versions
from tillwatch.queries.workspace import (
    AS_OF,
    get_clean_staged_rows,
    create_working_table,
)
from tillwatch.scratch import new_scratch_path
from tillwatch.sources.dataset import stored_transactions
from tillwatch.sources.tables import Table


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first clean version and duplicate count of each staged transaction, even if already stored."""
    return loading.deduplicate_keep_first(get_clean_staged_rows(spark, data_dir))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently updated clean version of each staged transaction."""
    return versions.get_latest_versions(get_clean_staged_rows(spark, data_dir))


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows, keeping the latest versions, and return the table with each row's merge action."""
    table = create_working_table(spark, data_dir)
    merge_actions = versions.upsert(get_clean_staged_rows(spark, data_dir), table)
    return sparse_join(table.read(), merge_actions, ["transaction_id"], "left").fillna(
        {"merge_action": "kept"}
    )


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows, then compact the transaction table into a single sorted segment and return it."""
    table = create_working_table(spark, data_dir)
    versions.upsert(get_clean_staged_rows(spark, data_dir), table)
    table.compact()
    return table.read()


def merge_agent_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged changes and return each agent's updated daily totals of successful transactions."""
    totals_table = versions.daily_totals_table(
        spark, new_scratch_path(spark, "daily-totals")
    )
    table = create_working_table(spark, data_dir)
    versions.upsert_with_daily_totals(
        get_clean_staged_rows(spark, data_dir), table, totals_table, label="staged"
    )
    return totals_table.read()


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table of each transaction's statuses and their validity periods."""
    history = versions.status_history(
        get_clean_staged_rows(spark, data_dir), stored_transactions(spark, data_dir)
    )
    return Table(
        spark, new_scratch_path(spark, "status-history"), history.schema
    ).replace(history)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with multiple rows, distinguishing exact duplicates from conflicting versions."""
    return versions.find_version_conflicts(
        get_clean_staged_rows(spark, data_dir), stored_transactions(spark, data_dir)
    )


def dedup_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's yearly total under keep-first and keep-latest deduplication."""
    return versions.compare_dedup_policies(
        get_clean_staged_rows(spark, data_dir),
        stored_transactions(spark, data_dir),
        AS_OF,
    )
