"""Parse CSV records into typed, staged rows. Errors are flagged, never raised, and other columns pass through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, when

from tillwatch.functions import fields
from tillwatch.operators.filters import add_pushdown_barrier
from tillwatch.schema import FIELDS, STAGED_SCHEMA, MAX_TEXT_LENGTHS


def is_header() -> Column:
    """Check whether a record is the first in its file. The header is skipped regardless of its content."""
    return col("line_no") == 1


def split_fields(records: DataFrame) -> DataFrame:
    """Replace `line` with a `malformed` flag and the ten text fields, mapped by position.

    All fields of a malformed record are null.
    """
    parts = col("_parts")
    split_df = (
        records.withColumn("line", fields.strip_carriage_return(col("line")))
        .withColumn("_parts", fields.split_record(col("line")))
        .withColumn("_parts", when(array_size(parts) == len(FIELDS), parts))
    )
    field_columns = {
        name: fields.unquote(parts[index]) for index, name in enumerate(FIELDS)
    }
    return (
        add_pushdown_barrier(split_df, "_parts")
        .withColumns({"malformed": parts.isNull(), **field_columns})
        .drop("line", "_parts")
    )


def coerce_fields(df: DataFrame) -> DataFrame:
    """Cast the ten text fields to their staged types. Fields that fail to cast become null and are listed in `bad_columns`."""
    typed_names = {name: f"_typed_{name}" for name in FIELDS}
    cast_failed = {
        name: col(name).isNotNull() & col(typed_names[name]).isNull() for name in FIELDS
    }
    coerced = (
        df.withColumns({typed_names[name]: _coerce_field(name) for name in FIELDS})
        .withColumn("bad_columns", fields.join_matching_names(cast_failed))
        .withColumns({name: col(typed_names[name]) for name in FIELDS})
        .drop(*typed_names.values())
    )
    return add_pushdown_barrier(coerced, "bad_columns")


def _coerce_field(name: str) -> Column:
    if name in MAX_TEXT_LENGTHS:
        return fields.to_varchar(col(name), MAX_TEXT_LENGTHS[name])
    return fields.to_decimal(col(name), STAGED_SCHEMA[name].dataType)
