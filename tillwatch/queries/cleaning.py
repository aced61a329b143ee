"""Queries for each step of parsing, normalising and validating raw CSV input."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.plans import staging, validation
from tillwatch.schema import FIELDS
from tillwatch.sources.dataset import csv_lines, staging_transactions

log = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each CSV record into ten string fields, or flag it as malformed."""
    records = csv_lines(spark, data_dir).where(~staging.is_header())
    return staging.split_fields(records).select(
        "file_id", "line_no", "malformed", *FIELDS
    )


def typed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast well-formed records to the staging schema and list the fields that failed conversion."""
    return staging.coerce_fields(
        csv_scan(spark, data_dir).where(~col("malformed")).drop("malformed")
    )


def csv_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each input file and report whether it would load, with fatal error counts."""
    return validation.preflight(csv_lines(spark, data_dir), "file_id")


def csv_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every record that would fail its file's load, with the reason, so the sender can fix them all at once."""
    return (
        validation.validate_records(csv_lines(spark, data_dir))
        .select("file_id", "line_no", "fault")
        .dropna()
    )


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise staged phone numbers to ten digits and flag valid mobile numbers."""
    validated = validation.normalize_contacts(staging_transactions(spark, data_dir))
    return validated.select(
        "row_id", "phone_number", col("valid_phone").alias("is_valid")
    )


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase staged emails and flag those with a valid format."""
    validated = validation.normalize_contacts(staging_transactions(spark, data_dir))
    return validated.select("row_id", "email", col("valid_email").alias("is_valid"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both timestamps of each staged row and flag rows where either fails to parse."""
    parsed = validation.parse_timestamp_columns(staging_transactions(spark, data_dir))
    return parsed.select("row_id", "created_at", "updated_at", "unreadable")


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a valid phone and email, both normalised."""
    return validation.valid_rows(
        staging_transactions(spark, data_dir).select("row_id", *FIELDS)
    )


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each staged load, checking its valid rows for missing ids and unparseable timestamps."""
    return validation.preflight_staged(staging_transactions(spark, data_dir))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that pass all validation, in the target format."""
    staged = staging_transactions(spark, data_dir).select("row_id", *FIELDS)
    cleaned, dropped_counts = validation.clean_and_count(staged)
    log.info(
        "Left out %d valid rows: %d without an id, %d with an unreadable time",
        *dropped_counts
    )
    return cleaned
