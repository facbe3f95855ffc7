"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_and,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftright,
)

Keys = Sequence[str] | Mapping[str, Column | str]

# Maximum Bloom filter size in 64-bit words, regardless of the number of hashes inserted.
SIEVE_WORDS = 2**18

# Each hash sets one bit in its word per offset. The offsets avoid the hash bits used for the word index.
_BLOOM_HASH_OFFSETS = (0, 52, 58)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Keys,
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join `facts` to `table` so that adaptive query execution (AQE) can split skewed partitions.

    `keys` lists shared column names, or maps each key column of `table` to a column or expression
    of `facts`. The result has the columns of `facts` and the non-key columns of `table`. `where` is
    an additional join condition.

    Spark splits a skewed partition only if both join inputs come directly from a shuffle. An input
    that was just grouped or joined on the same key needs no shuffle, which silently disables skew handling
    and sends all rows of a hot key to one task. To prevent this, the join uses null-safe equality, which
    hashes differently from any grouping, and temporary key copies, whose partitioning downstream operators
    cannot reuse. No hints are applied: Spark broadcasts `table` only if it is below the session's threshold.
    """
    join_keys = dict(keys) if isinstance(keys, Mapping) else dict(zip(keys, keys))
    left_keys, right_keys = (
        [f"_{side}_{name}" for name in join_keys] for side in ("probe", "key")
    )
    facts = facts.withColumns(
        {
            name: col(probe) if isinstance(probe, str) else probe
            for name, probe in zip(left_keys, join_keys.values())
        }
    )
    table = table.withColumnsRenamed(dict(zip(join_keys, right_keys)))
    if not nulls_match:
        table = without_nulls(table, *right_keys)
        if how in ("inner", "semi"):
            facts = without_nulls(facts, *left_keys)
    condition = expr(
        " AND ".join(
            f"`{probe}` <=> `{key}`" for probe, key in zip(left_keys, right_keys)
        )
    )
    return facts.join(
        table, condition if where is None else condition & where, how
    ).drop(*left_keys, *right_keys)


def interval_lookup(
    facts: DataFrame, table: DataFrame, keys: Keys, moment: Column, start: str, end: str
) -> DataFrame:
    """Left join to the effective-dated rows of `table` where `moment` is between `start` and `end`, inclusive."""
    return lookup(facts, table, keys, where=moment.between(col(start), col(end)))


def add_bloom_filter_flag(
    rows: DataFrame, probe: Column, hashes: DataFrame, flag_column: str
) -> DataFrame:
    """Add a Boolean `flag_column` that is false only if the 64-bit `probe` is not in the `hash` column of `hashes`.

    Broadcasts a bounded-size Bloom filter, so `rows` is not shuffled. The false positive rate grows with
    the number of hashes, so flagged rows must be verified with an exact join.
    """

    def get_word_index(value: Column) -> Column:
        return pmod(shiftright(value, 6), lit(SIEVE_WORDS))

    def build_bitmask(value: Column) -> Column:
        positions = (
            shiftright(value, offset).bitwiseAND(63).cast("int")
            for offset in _BLOOM_HASH_OFFSETS
        )
        return reduce(
            lambda mask, bit: mask.bitwiseOR(bit),
            (
                call_function("shiftleft", lit(1).cast("long"), position)
                for position in positions
            ),
        )

    bloom_filter = hashes.groupBy(get_word_index(col("hash")).alias("_word")).agg(
        bit_or(build_bitmask(col("hash"))).alias("_bits")
    )
    joined = rows.join(
        broadcast(bloom_filter), get_word_index(probe) == col("_word"), "left"
    )
    missing_bits = bitwise_not(coalesce("_bits", lit(0))).bitwiseAND(
        build_bitmask(probe)
    )
    return joined.withColumn(flag_column, missing_bits == 0).drop("_word", "_bits")


def is_key_non_null(keys: Sequence[str]) -> Column:
    """Return a condition that is true when all key columns are non-null."""
    return all_of(isnotnull(name) for name in keys)


def not_in(
    rows: DataFrame,
    exclusions: DataFrame,
    keys: Sequence[str],
    exclusions_non_null: Column | None = None,
) -> DataFrame:
    """Apply SQL's three-valued NOT IN, treating a key as null if any of its columns is null.

    If `exclusions` is empty, all rows are kept. Otherwise rows with null keys are dropped, and any null key
    in `exclusions` makes the result empty. Spark's native plan broadcasts `exclusions` regardless of size.
    This version uses a regular anti join and one Boolean, `exclusions_non_null`: whether all keys in
    `exclusions` are non-null, or null if it is empty. Pass a precomputed value to avoid an extra scan.
    """
    key_non_null = is_key_non_null(keys)
    if exclusions_non_null is None:
        exclusions_non_null = exclusions.agg(bool_and(key_non_null)).scalar()
    candidates = rows.filter(
        exclusions_non_null.isNull() | (exclusions_non_null & key_non_null)
    )
    return lookup(candidates, exclusions.select(*keys).distinct(), keys, "anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def without_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, the filter is pushed down to the Parquet scan."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
