"""Mitigate data skew by salting keys with too many rows for a single task.

Adaptive query execution detects skew by compressed size, so it misses groups of duplicates whose narrow rows
compress to almost nothing. This module detects hot keys by row count instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flowledger.operators.joins import lookup
from flowledger.session import stage_to_parquet

# Use several hot-key splits per task to even out the imbalance from hash partitioning.
SPLITS_PER_TASK = 4
MIN_SPLIT_ROWS = 128


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """The values of `keys` that need salting to distribute `df` evenly across partitions.

    A key is hot if its share of all rows exceeds 1 / (`SPLITS_PER_TASK` * shuffle partitions).
    The number of hot keys is below that denominator, which bounds the broadcast size.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._key = xxhash64(*keys)
        key_counts = df.groupBy(self._key.alias("_hot")).count()
        rows_per_split = key_counts.agg(F.sum("count")).scalar() / (
            SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        )
        n_splits = ceil(col("count") / greatest(rows_per_split, lit(MIN_SPLIT_ROWS)))
        hot_keys = key_counts.select("_hot", n_splits.alias("_pieces")).filter(
            "_pieces > 1"
        )
        self._hot = broadcast(stage_to_parquet(hot_keys))

    def salted(self, df: DataFrame, salt_by: Column) -> DataFrame:
        """Add a `_salt` column that distributes each hot key's rows by the hash of `salt_by`."""
        return self._with_salt(df, pmod(xxhash64(salt_by), col("_pieces")))

    def replicated(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row of `lookup_df` once per `_salt` value of its key."""
        return self._with_salt(lookup_df, explode(sequence(lit(0), col("_pieces") - 1)))

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(self._hot, self._key == col("_hot"), "left").fillna(
            {"_pieces": 1}
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "left",
) -> DataFrame:
    """Run `lookup` with hot keys salted by `salt_by`. `df` is read twice, so it should be materialised."""
    hot_keys = HotKeys(df, keys)
    return lookup(
        hot_keys.salted(df, salt_by),
        hot_keys.replicated(lookup_df),
        [*keys, "_salt"],
        how,
    ).drop("_salt")
