"""Load a change feed into a table holding the latest state of each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowledger.functions.time import timestamp_literal, to_utc_ntz
from flowledger.operators.joins import union_all, without_nulls
from flowledger.operators.versions import latest
from flowledger.runs import Run
from flowledger.sources.schemas import SCHEMAS
from flowledger.storage.table import StoredTable, collect_distinct_days

KEY = ("key_hash",)
UPDATE_DATE_COLUMN = "last_updated_date"


def get_record_sort_columns(feed: DataFrame) -> list[str]:
    """Return the columns that order a key's records: update date, then load time, then the remaining values.

    The result is independent of the feed's column order; columns not in the schema come last, sorted by name.
    """
    ordered_columns = dict.fromkeys(
        [
            UPDATE_DATE_COLUMN,
            "loaded_at",
            *SCHEMAS["transaction_updates"].names,
            *sorted(feed.columns),
        ]
    )
    return [
        name for name in ordered_columns if name in feed.columns and name not in KEY
    ]


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the latest record for each key. Null keys are treated as a single key."""
    return latest(feed, KEY, get_record_sort_columns(feed))


def full_refresh(table: StoredTable, feed: DataFrame, run: Run) -> None:
    """Overwrite the table with the latest record for each key."""
    table.replace(_with_insert_timestamp(get_latest_records(feed), run))


def upsert_daily_partitions(table: StoredTable, feed: DataFrame, run: Run) -> None:
    """Rewrite only the daily partitions with a change at or after the watermark (the latest stored update date).

    A key that moves to another day keeps its old row until that partition is rewritten too, and late-arriving rows
    in unaffected partitions are likewise deferred; `full_refresh` repairs both. The table adopts the feed's columns.
    """
    if table.holds(run.sequence):
        return
    watermark = (
        table.read().agg(F.max(UPDATE_DATE_COLUMN)).first()[0] if table.exists else None
    )
    if watermark is None:
        table.replace(
            _with_insert_timestamp(get_latest_records(feed), run), run.sequence
        )
        return
    changed_days = collect_distinct_days(
        without_nulls(feed, "transaction_date").filter(
            col(UPDATE_DATE_COLUMN) >= watermark
        )
    )
    candidates = union_all(
        [
            feed.filter(col("transaction_date").isin(changed_days)),
            table.read(changed_days),
        ]
    ).select(*feed.columns)
    table.replace_days(
        _with_insert_timestamp(get_latest_records(candidates), run),
        sequence=run.sequence,
    )


def _with_insert_timestamp(df: DataFrame, run: Run) -> DataFrame:
    return df.withColumn("inserted_datetime", to_utc_ntz(timestamp_literal(run.time)))
