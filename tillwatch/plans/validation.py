"""Validation of staged rows.

A row is *valid* when both its phone and email are valid; invalid rows are filtered out without failing
the load. A valid row with a missing id or an unparseable timestamp has a fatal error, recorded in
`fault`, which fails the entire load. A valid row with no fatal error is *clean*.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from tillwatch.functions.contacts import (
    validate_phone_length,
    is_valid_email,
    is_mobile,
    extract_national_digits,
    normalize_email,
)
from tillwatch.functions.fields import join_matching_names
from tillwatch.functions.times import parse_timestamp
from tillwatch.operators.filters import add_pushdown_barrier
from tillwatch.plans.staging import coerce_fields, is_header, split_fields
from tillwatch.scratch import checkpoint, observe_metrics

_TIMESTAMP_COLUMNS = ("created_at", "updated_at")


class DroppedRowCounts(NamedTuple):
    """Counts of valid rows that cannot be stored. A row can have both a missing id and a bad timestamp."""

    rows: int
    missing_ids: int
    bad_times: int


def normalize_contacts(staged: DataFrame) -> DataFrame:
    """Normalise `phone_number` and `email`, and add `valid_phone`, `valid_email` and `valid`."""
    phone = col("phone_number")
    email = col("email")
    return (
        staged.withColumns(
            {
                "phone_number": extract_national_digits(phone),
                "email": normalize_email(email),
            }
        )
        .withColumn("phone_number", validate_phone_length(phone))
        .withColumns(
            {"valid_phone": is_mobile(phone), "valid_email": is_valid_email(email)}
        )
        .withColumn("valid", col("valid_phone") & col("valid_email"))
    )


def parse_timestamp_columns(staged: DataFrame) -> DataFrame:
    """Parse both timestamp columns and flag parse failures in `unreadable`. Null inputs are not flagged."""
    bad_created, bad_updated = (
        col(name).isNotNull() & col(f"_{name}").isNull() for name in _TIMESTAMP_COLUMNS
    )
    return (
        staged.withColumns(
            {f"_{name}": parse_timestamp(col(name)) for name in _TIMESTAMP_COLUMNS}
        )
        .withColumn("unreadable", bad_created | bad_updated)
        .withColumns({name: col(f"_{name}") for name in _TIMESTAMP_COLUMNS})
        .drop(*[f"_{name}" for name in _TIMESTAMP_COLUMNS])
    )


def validate_staged(staged: DataFrame) -> DataFrame:
    """Convert staged rows to the target format, adding validation flags and `fault` (null if no fatal error)."""
    error = when(col("transaction_id").isNull(), "no transaction id").when(
        col("unreadable"), "unreadable time"
    )
    validated = parse_timestamp_columns(normalize_contacts(staged)).withColumn(
        "fault", when(col("valid"), error)
    )
    return add_pushdown_barrier(validated, "valid", "fault")


def validate_records(records: DataFrame) -> DataFrame:
    """Parse CSV records and apply `validate_staged`. Staging errors set `fault` regardless of contact validity.

    Header rows are kept with a null `valid` so that files with no records are still reported. A header
    only gets a `fault` when its `line` is null, meaning it could not be separated from the records.
    """
    staging_error = when(col("malformed"), "malformed record").otherwise(
        concat(lit("bad value in "), "bad_columns")
    )
    valid = when(~is_header(), col("valid") & staging_error.isNull())
    error = when(~is_header(), coalesce(staging_error, "fault")).when(
        col("_lost"), "malformed header"
    )
    validated = validate_staged(
        coerce_fields(split_fields(records.withColumn("_lost", isnull("line"))))
    )
    return validated.withColumns({"valid": valid, "fault": error}).drop("_lost")


def is_clean() -> Column:
    """Return a predicate matching rows that are valid and have no fatal error."""
    return col("valid") & col("fault").isNull()


def get_clean_rows(staged: DataFrame) -> DataFrame:
    """Return clean rows in the target format. Rows are validated independently and are not deduplicated."""
    return validate_staged(staged).where(is_clean()).select(*staged.columns)


def valid_rows(staged: DataFrame) -> DataFrame:
    """Return valid rows with normalised contacts. Ids and timestamps are not validated."""
    return (
        add_pushdown_barrier(normalize_contacts(staged), "valid")
        .where("valid")
        .select(*staged.columns)
    )


def rejected_rows(staged: DataFrame) -> DataFrame:
    """Return invalid rows with their original values and a `reject_reason`: 'phone', 'email' or 'phone,email'."""
    validated = normalize_contacts(
        staged.withColumn("_staged", struct(*staged.columns))
    )
    invalid = add_pushdown_barrier(validated, "valid").where(~col("valid"))
    reason = join_matching_names(
        {"phone": ~col("valid_phone"), "email": ~col("valid_email")}
    )
    return invalid.select("_staged.*", reason.alias("reject_reason"))


def clean_and_count(staged: DataFrame) -> tuple[DataFrame, DroppedRowCounts]:
    """Materialise the same rows as `get_clean_rows` and count the dropped valid rows in a single pass."""
    metrics = dict(zip(DroppedRowCounts._fields, [count("fault"), *_fault_counts()]))
    validated, observation = observe_metrics(validate_staged(staged), **metrics)
    return checkpoint(
        validated.where(is_clean()).select(*staged.columns)
    ), DroppedRowCounts(**observation.get)


def preflight(records: DataFrame, file_column: str) -> DataFrame:
    """Report whether each file in `file_column` would load, with record and fatal error counts."""
    counts = (
        validate_records(records)
        .groupBy(file_column)
        .agg(
            count_if(~is_header()).alias("records"),
            count_if(~is_header() & col("malformed")).alias("malformed_records"),
            count_if(~is_header() & col("bad_columns").isNotNull()).alias(
                "mistyped_records"
            ),
            count_if("valid").alias("valid_records"),
            *_fault_counts(),
        )
    )
    error_count = sum(
        col(name)
        for name in (
            "malformed_records",
            "mistyped_records",
            "missing_ids",
            "bad_times",
        )
    )
    return counts.withColumn("loadable", error_count == 0)


def preflight_staged(staged: DataFrame) -> DataFrame:
    """Report whether each `load_id` would load, with row and fatal error counts."""
    row_counts = count("*").alias("staged_rows"), count_if("valid").alias("valid_rows")
    loadable = (count("fault") == 0).alias("loadable")
    return (
        validate_staged(staged)
        .groupBy("load_id")
        .agg(*row_counts, *_fault_counts(), loadable)
    )


def _fault_counts() -> list[Column]:
    return [
        count_if(col("valid") & col("transaction_id").isNull()).alias("missing_ids"),
        count_if(col("valid") & col("unreadable")).alias("bad_times"),
    ]
