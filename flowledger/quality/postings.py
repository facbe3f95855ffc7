"""Data quality checks for the posting sources: column profiling, validation, late arrivals and feed gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    unix_micros,
    when,
)

from flowledger.functions.time import utc_date
from flowledger.operators.joins import lookup, union_all, without_nulls
from flowledger.operators.versions import mark_latest, find_duplicate_keys
from flowledger.session import materialise, stage_to_parquet
from flowledger.staging.legs import CORES

CARD_FEEDS = tuple(range(1, 13))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, empty-string, distinct and most-frequent-value counts for every column.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    is_not_null = isnotnull("value")

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("rows")).otherwise(0)

    return (
        union_all(
            _count_values(df).withColumn("table_name", lit(name))
            for name, df in tables.items()
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(row_count_if(~is_not_null)).alias("null_count"),
            F.sum(row_count_if(col("value") == "")).alias("empty_count"),
            count("value").alias("distinct_count"),
            F.max(row_count_if(is_not_null)).alias("top_count"),
        )
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Count rows per column and value, adding a zero-count row per column so empty tables are still reported."""
    # Use epoch microseconds: distinct timestamps can cast to the same string when DST ends in the session time zone.
    string_columns = [
        (unix_micros(name) if dtype == "timestamp" else col(name))
        .cast("string")
        .alias(name)
        for name, dtype in df.dtypes
    ]
    unpivoted_df = df.select(string_columns).unpivot(
        [], df.columns, "column_name", "value"
    )
    zero_counts_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("rows")
    )
    return union_all(
        [
            unpivoted_df.groupBy("column_name", "value").agg(count("*").alias("rows")),
            zero_counts_df,
        ]
    )


def validate_legs(deposit_legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split legs into valid rows and rejected rows with a `reason`. For duplicate legs, keep the latest row."""
    rejection_rules = {
        "unknown_core": ~col("core").isin(*CORES),
        "missing_id": col("transaction_id") == "",
        "missing_time": isnull("transaction_datetime"),
        "missing_account": col("account_number") == "",
        "bad_bsb": ~col("account_bsb").rlike(r"\A[0-9]{6}\z"),
        "missing_amount": isnull("transaction_amount"),
    }
    # A rule that evaluates to null because its column is null also rejects the row.
    first_reason = coalesce(
        *(
            when(coalesce(rule, lit(True)), reason)
            for reason, rule in rejection_rules.items()
        )
    )
    checked_df = deposit_legs.withColumn("reason", first_reason)
    valid_df, duplicates_df = _split_duplicates(
        checked_df.filter(isnull("reason")).drop("reason")
    )
    invalid_df = checked_df.filter(isnotnull("reason"))
    return valid_df, invalid_df.unionByName(
        duplicates_df.withColumn("reason", lit("duplicate"))
    )


def _split_duplicates(legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split legs into the latest row per key and its duplicates. Only the few rows with duplicate keys are ranked."""
    keys = ["core", "transaction_id"]
    duplicate_keys_df = stage_to_parquet(find_duplicate_keys(legs, keys))
    order_by = ["loaded_at", *legs.drop("loaded_at", *keys).columns]
    ranked_df = materialise(
        mark_latest(
            lookup(legs, duplicate_keys_df, keys, "semi"), keys, order_by, "is_latest"
        )
    )
    latest_df = ranked_df.filter("is_latest").drop("is_latest")
    duplicates_df = ranked_df.filter(~col("is_latest")).drop("is_latest")
    return (
        lookup(legs, duplicate_keys_df, keys, "anti").unionByName(latest_df),
        duplicates_df,
    )


def profile_arrival_delays(deposit_legs: DataFrame) -> DataFrame:
    """Count legs by days late for each core and transaction date, with the cumulative count and share."""
    partition_keys = ["core", "transaction_date"]
    arrivals_df = (
        without_nulls(deposit_legs, "transaction_id", "transaction_datetime")
        .groupBy("core", "transaction_id", "transaction_datetime")
        .agg(F.min("loaded_at").alias("arrived_at"))
        .withColumn("transaction_date", utc_date("transaction_datetime"))
        .groupBy(
            *partition_keys,
            datediff(utc_date("arrived_at"), "transaction_date").alias("days_late"),
        )
        .agg(count("*").alias("leg_count"))
    )
    daily_window = Window.partitionBy(*partition_keys)
    cumulative_count = F.sum("leg_count").over(daily_window.orderBy("days_late"))
    return arrivals_df.withColumns(
        {
            "arrived_count": cumulative_count,
            "arrived_share": cumulative_count / F.sum("leg_count").over(daily_window),
        }
    )


def find_feed_gaps(
    card_postings: DataFrame, feeds: Sequence[int] = CARD_FEEDS
) -> DataFrame:
    """Find each feed's date ranges with no deliveries, between the first and last load date across all feeds."""
    daily_counts_df = materialise(
        card_postings.groupBy("feed", utc_date("rec_eff_from_ts").alias("day")).agg(
            count("*").alias("rows_after")
        )
    )
    # Add a zero-count sentinel row per feed after the last date so that trailing gaps are detected.
    sentinel_df = daily_counts_df.agg(date_add(F.max("day"), 1).alias("day")).select(
        explode(lit(list(feeds))).alias("feed"), "day", lit(0).alias("rows_after")
    )
    expected_date = date_add(
        lag("day").over(Window.partitionBy("feed").orderBy("day")), 1
    )
    return (
        daily_counts_df.filter(col("feed").isin(*feeds))
        .unionByName(sentinel_df)
        .withColumn("first_day", daily_counts_df.agg(F.min("day")).scalar())
        .withColumn("gap_from", coalesce(expected_date, "first_day"))
        .filter(col("gap_from") < col("day"))
        .select(
            "feed",
            "gap_from",
            date_sub("day", 1).alias("gap_to"),
            datediff("day", "gap_from").alias("missed_days"),
            "rows_after",
        )
    )
