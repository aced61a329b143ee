"""Queries on user activity patterns."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import behaviour, summaries
from tillwatch.scratch import new_scratch_path
from tillwatch.sources.dataset import stored_transactions


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its user's activity metrics for the preceding hour and day."""
    return behaviour.compute_velocity(stored_transactions(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of more than two consecutive failures per user, with the transaction following each streak."""
    return behaviour.find_failure_streaks(stored_transactions(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that succeeded twice within a minute under different ids."""
    return behaviour.find_double_charges(stored_transactions(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts, user counts and amounts by month, status and agent, with subtotals."""
    return summaries.build_activity_rollup(stored_transactions(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct users per grid cell from persisted sketches."""
    sketches = summaries.user_sketch_table(
        spark, new_scratch_path(spark, "user-sketches")
    )
    sketches.replace(summaries.user_sketches(stored_transactions(spark, data_dir)))
    return summaries.estimate_distinct_users(sketches.read())
