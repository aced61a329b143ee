"""Schemas for the ten payment fields in their delivered, staged and stored formats."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT_TYPE = StringType()
TIMESTAMP_TYPE = TimestampNTZType()
AMOUNT_TYPE = DecimalType(12, 2)
TOTAL_TYPE = DecimalType(22, 2)
COORDINATE_TYPE = DecimalType(9, 6)

# The only two recognized statuses. Both require an exact match.
SUCCESS = "Success"
FAILED = "Failed"


def record(*schemas: StructType, **columns: DataType) -> StructType:
    """Merge `schemas` and then `columns` into one schema. A repeated name keeps its first position and last type."""
    field_types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


STORED_SCHEMA = record(
    transaction_id=TEXT_TYPE,
    agent_name=TEXT_TYPE,
    amount=AMOUNT_TYPE,
    status=TEXT_TYPE,
    created_at=TIMESTAMP_TYPE,
    updated_at=TIMESTAMP_TYPE,
    lat=COORDINATE_TYPE,
    lon=COORDINATE_TYPE,
    email=TEXT_TYPE,
    phone_number=TEXT_TYPE,
)
STAGED_SCHEMA = record(STORED_SCHEMA, created_at=TEXT_TYPE, updated_at=TEXT_TYPE)
FIELDS = tuple(STORED_SCHEMA.names)

# A staged row's position in the input and its source delivery.
LINEAGE_SCHEMA = record(row_id=LongType(), load_id=LongType())

# Maximum length, in characters, of each delivered text field.
MAX_TEXT_LENGTHS = {
    "transaction_id": 50,
    "agent_name": 100,
    "status": 10,
    "created_at": 30,
    "updated_at": 30,
    "email": 100,
    "phone_number": 20,
}
