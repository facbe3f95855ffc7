"""Data quality checks for stored flows and their change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    equal_null,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from flowledger.flows.dimensions import DAY_AND_DIRECTION, MEASURES, SNAPSHOT_DIMENSIONS
from flowledger.flows.hashes import change_hash, row_key
from flowledger.history.change_log import (
    DELETED_COLUMN,
    KEY_COLUMNS,
    INSERT_TIME_COLUMN,
    is_live,
    get_version_sort_columns,
)
from flowledger.operators.joins import without_nulls
from flowledger.operators.sequences import with_previous


def find_key_collisions(flows_df: DataFrame) -> DataFrame:
    """Return row keys shared by multiple flows that differ only in padding, case, or empty versus null strings."""
    # The key is null exactly when the date is null, and filtering on the date avoids hashing every transaction.
    return (
        without_nulls(flows_df, "transaction_date")
        .groupBy(*KEY_COLUMNS, *DAY_AND_DIRECTION)
        .agg(
            count("*").alias("flow_count"),
            count_distinct("hash_diff").alias("hash_count"),
            *(F.sum(name).alias(name) for name in MEASURES),
        )
        .filter(col("flow_count") > 1)
    )


def audit_change_log(log_df: DataFrame) -> DataFrame:
    """Count rows with a null key, a hash mismatch, or an ambiguous or invalid version order, per key and problem.

    Exact duplicates are collapsed into one row with a count first. Each additional copy follows an identical
    row, so it counts as a tied version and, if it is a tombstone, as an orphan.
    """
    deduplicated_df = (
        without_nulls(log_df, *KEY_COLUMNS)
        .groupBy(*log_df.columns)
        .agg(count("*").alias("copies"))
    )
    # Versions are sorted by run and then by change hash, so these buckets preserve the sort order.
    bucket = struct(INSERT_TIME_COLUMN, substring("hash_diff", 1, 2))
    versions_df = with_previous(
        deduplicated_df,
        KEY_COLUMNS,
        bucket,
        get_version_sort_columns(log_df),
        [INSERT_TIME_COLUMN, DELETED_COLUMN, "hash_diff"],
    )

    def to_indicator(condition: Column) -> Column:
        return when(condition, 1).otherwise(0)

    copy_count = col("copies")
    is_same_run = col(f"previous.{INSERT_TIME_COLUMN}") == col(INSERT_TIME_COLUMN)
    is_unchanged = col("previous.hash_diff") == col("hash_diff")
    violation_counts = {
        "wrong_row_key": copy_count
        * to_indicator(~equal_null("row_key", row_key(SNAPSHOT_DIMENSIONS))),
        "wrong_hash_diff": copy_count
        * to_indicator(~equal_null("hash_diff", change_hash(MEASURES))),
        "tied_version": copy_count - 1 + to_indicator(is_same_run),
        "orphan_tombstone": to_indicator(~is_live())
        * (copy_count - to_indicator(is_live("previous"))),
        "unchanged_version": to_indicator(
            is_live() & is_live("previous") & ~is_same_run & is_unchanged
        ),
    }
    violations_df = versions_df.withColumns(violation_counts).unpivot(
        [*KEY_COLUMNS, INSERT_TIME_COLUMN], list(violation_counts), "problem", "rows"
    )
    null_key_df = log_df.filter(isnull("row_key")).select(
        *KEY_COLUMNS,
        INSERT_TIME_COLUMN,
        lit("null_key").alias("problem"),
        lit(1).alias("rows"),
    )
    return (
        violations_df.filter(col("rows") > 0)
        .unionByName(null_key_df)
        .groupBy(*KEY_COLUMNS, "problem")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min(INSERT_TIME_COLUMN).alias("first_seen"),
        )
    )
