"""The two word tokenization schemes used by the operators.

A *whitespace-delimited token* is a run of anything but ASCII whitespace. An *alphanumeric token* is a run of
ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so ASCII punctuation is ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    replace,
    sequence,
    split,
    transform,
    when,
)

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def tokenize_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of tokens. Null text returns an empty array."""
    # Splitting on a single literal character is several times faster than matching a regex for each token.
    text = coalesce(text, lit(""))
    for separator in "\t\n\v\f\r":
        text = replace(text, lit(separator), lit(" "))
    return array_remove(split(text, " "), "")


def to_normalized_bytes(text: str) -> bytes:
    """Encode text as UTF-8, lowercasing A to Z and replacing token separators with spaces. Byte offsets are preserved."""
    return text.encode().translate(_BYTE_NORMALIZATION_TABLE)


def tokenize_alphanumeric(text: str) -> list[bytes]:
    """Split text into UTF-8 encoded alphanumeric tokens."""
    return to_normalized_bytes(text).split()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Used directly in a lambda, it would be recomputed per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to `count`, exclusive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
