"""Flow hash columns: `row_key` identifies a flow and `hash_diff` detects changes to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    overlay,
    regexp_extract,
    right,
    rpad,
    rtrim,
    substr,
    translate,
    unhex,
    upper,
    when,
)

from flowledger.functions.text import fingerprint, format_plain_decimal, strip
from flowledger.sources.schemas import FLOW_SIDE_COLUMNS

# Stored keys depend on this column order and on which columns are case-insensitive.
ROW_KEY_COLUMNS = (
    "flow_direction",
    *FLOW_SIDE_COLUMNS,
    "all_retail_mfi_flag",
    "transaction_type",
)
CASE_INSENSITIVE_SUFFIXES = ("_fi", "_portfolio", "_product_group")

# A packed value of exactly this length is a digest. Other strings are prefixed with a digest and a separator byte.
DIGEST_BYTES = 32
_DIGEST_LENGTH = 2 * DIGEST_BYTES
_HEX_DIGITS = "0123456789abcdef"

# Packed as a non-digest string, because it is also the prefix for strings that sort before every digest.
_MIN_DIGEST = "0" * _DIGEST_LENGTH


def row_key(dimensions: Sequence[str]) -> Column:
    """Hash a flow's dimensions after trimming values and uppercasing names. Return null if the date is null."""

    def normalize(name: str) -> Column:
        trimmed = strip(coalesce(name, lit("")))
        return upper(trimmed) if name.endswith(CASE_INSENSITIVE_SUFFIXES) else trimmed

    date_string = col("transaction_date").cast("string")
    return fingerprint(
        [
            date_string,
            *(normalize(name) for name in ROW_KEY_COLUMNS if name in dimensions),
        ]
    )


def change_hash(measures: Sequence[str]) -> Column:
    """Hash a flow's amounts and counts. Return null if any of them is null."""
    return fingerprint(
        [
            (
                format_plain_decimal(col(name))
                if name.endswith("_amount")
                else col(name).cast("string")
            )
            for name in measures
        ]
    )


def pack_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode hex digests as binary to halve their shuffle size.

    Non-digest strings are encoded losslessly. Equality and sort order are preserved.
    """

    def encode(text: Column) -> Column:
        is_digest = text.rlike(rf"\A[0-9a-f]{{{_DIGEST_LENGTH}}}\z") & (
            text != _MIN_DIGEST
        )
        prefixed = concat(unhex(_floor_digest(text)), lit(b" "), text.cast("binary"))
        return when(is_digest, unhex(text)).otherwise(prefixed)

    return df.withColumns({name: encode(col(name)) for name in columns})


def unpack_hashes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode columns encoded by `pack_hashes` back to strings."""

    def decode(packed: Column) -> Column:
        unprefixed = substr(packed, lit(DIGEST_BYTES + 2)).cast("string")
        return when(length(packed) == DIGEST_BYTES, lower(F.hex(packed))).otherwise(
            unprefixed
        )

    return df.withColumns({name: decode(col(name)) for name in columns})


def _floor_digest(text: Column) -> Column:
    """Return the greatest digest that sorts at or before `text`, or the minimum digest if there is none."""
    digits = regexp_extract(text, rf"\A[0-9a-f]{{0,{_DIGEST_LENGTH}}}", 0)
    trimmed = rtrim(digits, lit("0"))
    decremented_digit = translate(
        right(trimmed, lit(1)), _HEX_DIGITS[1:], _HEX_DIGITS[:-1]
    )
    prefix = (
        when(
            (length(digits) == _DIGEST_LENGTH) | (text > concat(digits, lit("f"))),
            digits,
        )
        .when(text > concat(digits, lit("9")), concat(digits, lit("9")))
        .when(trimmed == "", _MIN_DIGEST)
        .otherwise(overlay(trimmed, decremented_digit, length(trimmed)))
    )
    return rpad(prefix, _DIGEST_LENGTH, "f")
