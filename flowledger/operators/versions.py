"""Deduplication and record version selection by key.

`order_by` always lists columns from most to least significant, ascending with nulls first. Null keys
are grouped together. No function here shuffles all rows of a key to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lead,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from flowledger.operators.joins import add_bloom_filter_flag, without_nulls


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key. Each task applies the limit locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest record per key, with all columns."""
    return get_top_n_per_key(df, keys, order_by)


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest record per key, with all columns."""
    return get_top_n_per_key(df, keys, [desc(name) for name in order_by])


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`, ignoring keys that contain nulls."""
    key_counts_df = (
        without_nulls(df, *keys).groupBy(*keys).agg(count("*").alias("row_count"))
    )
    return key_counts_df.filter(col("row_count") > 1)


def split_by_key_uniqueness(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a guaranteed unique key and possible duplicates, shuffling only a key hash.

    No key appears in both outputs. The possible duplicates include false positives, at a rate that grows
    with the number of duplicate keys. `df` is scanned three times, so it should be materialised.
    """
    key_hash = xxhash64(*keys)
    flagged_df = add_bloom_filter_flag(
        df,
        key_hash,
        find_duplicate_keys(df.select(key_hash.alias("hash")), ["hash"]),
        "_rivalled",
    )
    return flagged_df.filter("NOT _rivalled").drop("_rivalled"), flagged_df.filter(
        "_rivalled"
    ).drop("_rivalled")


def mark_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a Boolean `output_column` that is true for exactly one latest row per key."""
    is_last = lead(lit(1)).over(_latest_candidates_window(keys, order_by)).isNull()
    return (
        _mark_partition_latest(df, keys, order_by)
        .withColumn(output_column, col("_finalist") & is_last)
        .drop("_salt", "_finalist")
    )


def with_next_time(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add the timestamp of the next row per key as `output_column`; `order_by[0]` is the timestamp column.

    Any row that is not the last for its key and timestamp is followed by one with the same timestamp, so
    only the latest-row candidates for each timestamp need to be sorted together.
    """
    time_column = order_by[0]
    next_time = when(
        col("_finalist"),
        lead(time_column).over(_latest_candidates_window(keys, order_by)),
    ).otherwise(col(time_column))
    return (
        _mark_partition_latest(df, [*keys, time_column], order_by)
        .withColumn(output_column, next_time)
        .drop("_salt", "_finalist")
    )


def _mark_partition_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Flag the latest row per key within each input partition.

    The partition ID is used as the salt: unlike a row hash it can spread exact duplicates, and
    unlike a random number it is deterministic across task retries.
    """
    salted_window = Window.partitionBy(*keys, "_salt").orderBy(*order_by)
    return df.withColumn("_salt", spark_partition_id()).withColumn(
        "_finalist", lead(lit(1)).over(salted_window).isNull()
    )


def _latest_candidates_window(
    keys: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    """Return a window that partitions latest-row candidates by key, and all other rows by key and salt."""
    return Window.partitionBy(*keys, when(~col("_finalist"), col("_salt"))).orderBy(
        *order_by
    )
