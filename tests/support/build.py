"""Test data builders with defaults, so each test sets only the relevant fields. All values are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, LongType, StructType

from tillwatch.schema import (
    FIELDS,
    STAGED_SCHEMA,
    STORED_SCHEMA,
    TIMESTAMP_TYPE,
    record,
)

_DEFAULT_FIELDS = {
    "agent_name": "Desk",
    "amount": "10.00",
    "status": "Success",
    "created_at": "2024-01-02T03:04:05.123456",
    "updated_at": "2024-01-02T03:04:05.123456",
    "lat": "12.0",
    "lon": "77.0",
    "email": "user@x.example",
    "phone_number": "9876543210",
}
STAGING_SCHEMA = record(
    record(row_id=LongType(), load_id=LongType(), received_at=TIMESTAMP_TYPE),
    STAGED_SCHEMA,
)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples. Decimal columns also accept numbers and strings."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def coerce_value(value, field):
        return (
            Decimal(str(value))
            if isinstance(field.dataType, DecimalType) and value is not None
            else value
        )

    records = [
        dict(zip(schema.names, map(coerce_value, row, schema), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def stored(spark: SparkSession, *row_overrides: Mapping) -> DataFrame:
    """Build one stored transaction per override mapping, by default with IDs T0, T1, ... a microsecond apart."""

    def make_row(index: int, overrides: Mapping) -> tuple:
        timestamp = datetime(2024, 1, 2, microsecond=index)
        values = (
            _DEFAULT_FIELDS
            | {
                "transaction_id": f"T{index}",
                "created_at": timestamp,
                "updated_at": timestamp,
            }
            | overrides
        )
        return tuple(values[name] for name in FIELDS)

    return make_df(
        spark, STORED_SCHEMA, [make_row(*item) for item in enumerate(row_overrides)]
    )


def staged(spark: SparkSession, *row_overrides: Mapping) -> DataFrame:
    """Build one staged row per override mapping, by default in one load with row IDs 0, 1, ... and IDs S0, S1, ..."""

    def make_row(index: int, overrides: Mapping) -> tuple:
        row_defaults = {
            "row_id": index,
            "load_id": 1,
            "received_at": datetime(2024, 1, 3),
            "transaction_id": f"S{index}",
        }
        values = _DEFAULT_FIELDS | row_defaults | overrides
        return tuple(values[name] for name in STAGING_SCHEMA.names)

    return make_df(
        spark, STAGING_SCHEMA, [make_row(*item) for item in enumerate(row_overrides)]
    )


def make_csv_record(transaction_id: str, **fields: str) -> str:
    """Build one CSV record. Fields are inserted verbatim, so the caller must handle quoting."""
    values = _DEFAULT_FIELDS | fields | {"transaction_id": transaction_id}
    return ",".join(values[name] for name in FIELDS)


def write_csv(
    path: Path, *records: str, header: str = ",".join(FIELDS), line_end: str = "\n"
) -> None:
    """Write a CSV delivery file with the given header and records."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in (header, *records)).encode())
