"""Readers for the named queries' input tables, each stored as `<table>.parquet` in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructType

from tillwatch.schema import (
    COORDINATE_TYPE,
    LINEAGE_SCHEMA,
    STAGED_SCHEMA,
    STORED_SCHEMA,
    TEXT_TYPE,
    TIMESTAMP_TYPE,
    record,
)

_ID_TYPE = LongType()


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored transactions, one row per `transaction_id`."""
    return _read(spark, data_dir, "stored_transactions", STORED_SCHEMA)


def staging_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but unvalidated staged rows. `row_id` gives the input order and `load_id` the delivery."""
    return _read(
        spark,
        data_dir,
        "staging_transactions",
        record(LINEAGE_SCHEMA, STAGED_SCHEMA, received_at=TIMESTAMP_TYPE),
    )


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per record. Line 1 is the header."""
    return _read(
        spark,
        data_dir,
        "csv_lines",
        record(file_id=_ID_TYPE, line_no=_ID_TYPE, line=TEXT_TYPE),
    )


def error_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows rejected by earlier loads, with their original staged values."""
    return _read(
        spark,
        data_dir,
        "error_transactions",
        record(record(error_id=_ID_TYPE), STAGED_SCHEMA),
    )


def error_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual corrections to rejected rows. A null email or phone number means unchanged."""
    schema = record(
        correction_id=_ID_TYPE,
        error_id=_ID_TYPE,
        corrected_at=TIMESTAMP_TYPE,
        email=TEXT_TYPE,
        phone_number=TEXT_TYPE,
    )
    return _read(spark, data_dir, "error_corrections", schema)


def fraud_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analysts' fraud reviews of stored transactions. `is_fraud` is null for open cases."""
    schema = record(
        review_id=_ID_TYPE,
        transaction_id=TEXT_TYPE,
        reviewed_at=TIMESTAMP_TYPE,
        is_fraud=BooleanType(),
    )
    return _read(spark, data_dir, "fraud_reviews", schema)


def watch_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the circular geofences that analysts monitor."""
    schema = record(
        area_id=_ID_TYPE,
        area_name=TEXT_TYPE,
        lat=COORDINATE_TYPE,
        lon=COORDINATE_TYPE,
        radius_meters=IntegerType(),
    )
    return _read(spark, data_dir, "watch_areas", schema)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
