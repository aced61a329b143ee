"""Data quality checks on delivered and stored data."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import quality
from tillwatch.queries.workspace import AS_OF
from tillwatch.schema import FIELDS
from tillwatch.sources.dataset import (
    csv_lines,
    error_transactions,
    staging_transactions,
    stored_transactions,
)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with exact distinct ID counts for the stored, staged and rejected transactions."""
    tables = {
        "stored_transactions": stored_transactions(spark, data_dir),
        "staging_transactions": staging_transactions(spark, data_dir),
        "error_transactions": error_transactions(spark, data_dir),
    }
    return quality.audit_ids(tables, stored="stored_transactions")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ten staged fields for null counts, distinct counts, skew and lengths."""
    return quality.profile_columns(staging_transactions(spark, data_dir), FIELDS)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in over 0.2% of staged rows, such as placeholder contacts, repeated IDs and dominant agents."""
    columns = ("transaction_id", "agent_name", "email", "phone_number")
    return quality.find_heavy_hitters(staging_transactions(spark, data_dir), columns)


def stored_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that pass validation but distort the reports."""
    return quality.find_value_problems(stored_transactions(spark, data_dir), AS_OF)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delay in days, to determine how long daily reports must accept late data."""
    return quality.compute_arrival_lateness(staging_transactions(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each delivered file that already appeared in earlier files."""
    return quality.detect_resent_files(csv_lines(spark, data_dir))
