"""Column expressions for cleaning, parsing and hashing strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    nullif,
    rtrim,
    sha2,
    substring,
    when,
)

# Characters with the Unicode White_Space property. By default, Spark's trim removes only ASCII spaces.
WHITE_SPACE = "".join(
    map(
        chr,
        [
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

NOT_AVAILABLE = "N/A"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, leaving whitespace-only strings unchanged."""
    return nullif(text, lit(""))


def last_characters(text: Column | str, length: int) -> Column:
    """Return the last `length` characters, or the whole string if it is shorter."""
    return substring(text, -length, length)


def digits_to_number(text: Column) -> Column:
    """Parse a string of ASCII digits as a decimal. Return null for anything else, including signed or padded values."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("decimal(38,9)"))


def format_plain_decimal(number: Column) -> Column:
    """Format a decimal with non-zero scale without an exponent or trailing zeros, e.g. 100, -10.5, 0."""
    # With ANSI mode off, cast uses scientific notation for very small values; try_cast never does.
    return rtrim(rtrim(number.try_cast("string"), lit("0")), lit("."))


def fingerprint(columns: Sequence[Column]) -> Column:
    """Return the hex SHA-256 of strings joined by '|'. Nulls propagate, whereas concat_ws would skip them."""
    separator = lit("|")
    parts = [part for column in columns for part in (separator, column)]
    return sha2(concat(*parts[1:]), 256)
