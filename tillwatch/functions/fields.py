"""Parse raw CSV records into typed fields.

Spark's CSV reader is too permissive for an all-or-nothing load: it skips blank lines, accepts unclosed
quotes and thousands separators, and misses incorrect field counts once columns are pruned.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    is_valid_utf8,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substring,
    when,
)
from pyspark.sql.types import DecimalType

QUOTE = '"'

# A CSV field is either quoted, with inner quotes doubled, or contains no quote, comma or line break.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_SINGLE_RECORD_PATTERN = r'\A(?:[^"\r\n]++|"[^"]*+")*+\r?\z'

_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = rf"\A *+{_MANTISSA_PATTERN} *+\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"\A *+{_MANTISSA_PATTERN}[eE][+-]?[0-9]++ *+\z"


def split_record(line: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null for malformed quoting or invalid UTF-8."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return (
        when(~is_valid_utf8(line), None)
        .when(~line.contains(QUOTE) & ~line.contains("\n"), split(line, ","))
        .when(line.rlike(_RECORD_PATTERN), quoted_fields)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones. An empty field is null unless it is quoted."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith(QUOTE), replace(inner, lit(QUOTE * 2), lit(QUOTE))
    ).when(field != "", field)


def has_unbalanced_quotes(line: Column) -> Column:
    """Check whether a physical line opens a quoted field without closing it, or vice versa."""
    return (octet_length(line) - octet_length(replace(line, lit(QUOTE)))) % 2 == 1


def quote_if_malformed(line: Column) -> Column:
    """Quote the entire line if it has an unclosed quote or unquoted line break, so it parses as one record."""
    quoted = concat(lit(QUOTE), replace(line, lit(QUOTE), lit(QUOTE * 2)), lit(QUOTE))
    return when(line.rlike(_SINGLE_RECORD_PATTERN), line).otherwise(quoted)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def to_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero. Return null for non-numeric text or on overflow."""
    # Check extreme exponents as doubles, since rescaling them as decimals takes unbounded time.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = when(
        magnitude < 10.0 ** -(decimal_type.scale + 1), lit(0).cast(decimal_type)
    ).when(magnitude < 10.0**decimal_type.precision, text.try_cast(decimal_type))
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(decimal_type)).when(
        text.rlike(_SCIENTIFIC_NUMBER_PATTERN), scientific_value
    )


def to_varchar(text: Column, max_length: int) -> Column:
    """Limit text to `max_length` characters by trimming excess trailing spaces. Return null if still too long."""
    return when(length(rtrim(text)) <= max_length, substring(text, 1, max_length))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or null if there are none."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return nullif(concat_ws(",", *names), lit(""))
