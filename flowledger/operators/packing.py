"""Pack multiple string columns into one to reduce shuffle size.

Spark stores an offset, a length and padding for every string in a shuffled row. For short codes, this
overhead exceeds the data itself. Packing preserves the equality and sort order of the original columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    is_valid_utf8,
    isnull,
    lit,
    replace,
    sequence,
    split,
    substring_index,
    transform,
    when,
)

PACKED_COLUMN = "_texts"

# Use the three lowest code points so that nulls sort first and a prefix sorts before any longer string.
_NULL = "\x00"
_SEPARATOR = "\x01"
_ESCAPE = "\x02"
_ESCAPES = tuple(
    (char, f"{_ESCAPE}{ord(char)}") for char in (_ESCAPE, _SEPARATOR, _NULL)
)


def get_string_columns(df: DataFrame, but: Sequence[str] = ()) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string" and name not in but]


def pack_strings(
    df: DataFrame, columns: Sequence[str], packed_column: str = PACKED_COLUMN
) -> DataFrame:
    """Replace `columns` with a single `packed_column` at the position of the first one."""

    def escape_reserved_chars(text: Column) -> Column:
        for char, escape in _ESCAPES:
            text = replace(text, lit(char), lit(escape))
        return text

    concatenated = concat_ws("", *columns)
    needs_escapes = (
        concatenated.contains(_NULL)
        | concatenated.contains(_SEPARATOR)
        | concatenated.contains(_ESCAPE)
    )
    with_escapes = array_join(
        transform(array(*columns), escape_reserved_chars), _SEPARATOR, _NULL
    )
    without_escapes = concat_ws(
        _SEPARATOR, *(coalesce(column, lit(_NULL)) for column in columns)
    )
    # Add a trailing separator, otherwise an empty string in the last column would sort before a null.
    packed = concat(
        when(needs_escapes, with_escapes).otherwise(without_escapes), lit(_SEPARATOR)
    )
    return (
        df.withColumn(columns[0], packed)
        .drop(*columns[1:])
        .withColumnRenamed(columns[0], packed_column)
    )


def unpack_strings(
    df: DataFrame, columns: Sequence[str], packed_column: str = PACKED_COLUMN
) -> DataFrame:
    """Replace `packed_column` with its unpacked string `columns`."""
    # `split` is fast, but does not handle escapes and would corrupt bytes that are not valid UTF-8.
    can_split = isnull(packed_column) | is_valid_utf8(packed_column) & ~col(
        packed_column
    ).contains(_ESCAPE)
    fallback_parts = transform(
        sequence(lit(1), lit(len(columns))),
        lambda position: _get_string_at(packed_column, position),
    )
    parts = when(col("_simple"), split(packed_column, _SEPARATOR)).otherwise(
        fallback_parts
    )
    unpack_exprs = [
        f"if(_simple AND `{packed_column}`[{index}] = chr({ord(_NULL)}), NULL, `{packed_column}`[{index}]) AS `{column}`"
        for index, column in enumerate(columns)
    ]
    select_exprs = (
        expr
        for column in df.columns
        for expr in (unpack_exprs if column == packed_column else [f"`{column}`"])
    )
    return (
        df.withColumn("_simple", can_split)
        .withColumn(packed_column, parts)
        .selectExpr(*select_exprs)
    )


def get_packed_string(
    columns: Sequence[str], column: str, packed_column: str = PACKED_COLUMN
) -> Column:
    """Extract one of the packed `columns`, so that a join can use it without shuffling a separate copy."""
    return _get_string_at(packed_column, lit(columns.index(column) + 1))


def _get_string_at(packed_column: str, position: Column) -> Column:
    prefix = call_function(
        "substring_index", col(packed_column), lit(_SEPARATOR), position
    )
    text = part = substring_index(prefix, _SEPARATOR, -1)
    for char, escape in reversed(_ESCAPES):
        text = replace(text, lit(escape), lit(char))
    return when(part != _NULL, text)
