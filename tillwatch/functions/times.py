"""Timezone-naive timestamp helpers. Parsing and arithmetic do not depend on the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, localtimestamp, regexp_extract, to_date, trunc

from tillwatch.schema import TIMESTAMP_TYPE

# Input format: a date, optionally followed by a time, fractional seconds and (only after a fraction) a zone suffix.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FRACTION_PATTERN = r"\.[0-9]{1,6}"
_ZONE_PATTERN = r"Z|[+-][0-9]{2}:[0-9]{2}"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:\z|{_TIME_PATTERN}(?:\z|{_FRACTION_PATTERN}(?=(?:{_ZONE_PATTERN})?\z)))"

_EPOCH = datetime(1970, 1, 1)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-style timestamp, returning null if invalid. A zone suffix is ignored, not applied."""
    return regexp_extract(text, _TIMESTAMP_PATTERN, 0).try_cast(TIMESTAMP_TYPE)


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal, or the current time in the session time zone if `value` is None."""
    return (
        localtimestamp()
        if value is None
        else lit(value.replace(tzinfo=None).isoformat()).cast(TIMESTAMP_TYPE)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to microseconds since the epoch."""
    return micros_between(timestamp_ntz_literal(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timezone-naive timestamp. Inverse of `to_epoch_micros`."""
    return timestamp_ntz_literal(_EPOCH) + lit(timedelta(microseconds=1)) * micros


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def truncate_to_week(timestamp: Column) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(to_date(timestamp), "week")
