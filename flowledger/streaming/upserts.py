"""Streaming upserts that maintain one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, isnull, lit, struct

from flowledger.history import change_log, upsert
from flowledger.operators.joins import lookup
from flowledger.session import stage_to_parquet
from flowledger.storage.table import StoredTable, collect_distinct_days
from flowledger.streaming.consumer import Consumer, filter_by_batch_keys

DAYS_SEEN_COLUMN = "_days_seen"


def get_latest_with_days_seen(
    stream_df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `sort_columns`, with every date seen for that key in `DAYS_SEEN_COLUMN`."""
    # collect_set drops nulls, so wrap the date in a struct to preserve them.
    days_seen = collect_set(struct("transaction_date")).getField("transaction_date")
    latest_df = stream_df.groupBy(*keys).agg(
        F.max(struct(*sort_columns)).alias("last"), days_seen.alias(DAYS_SEEN_COLUMN)
    )
    return latest_df.select(*keys, "last.*", DAYS_SEEN_COLUMN).select(
        *stream_df.columns, DAYS_SEEN_COLUMN
    )


def apply_changes(
    table: StoredTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    upsert_condition: Column,
    batch_id: int,
) -> None:
    """Upsert the changes that satisfy `upsert_condition` and delete the rows of all other changed keys.

    Only the date partitions of the changed keys are read, and only those where a row differs are rewritten.
    If a key can move between partitions, `changes_df` must include `DAYS_SEEN_COLUMN`.
    """
    # Staging evaluates the changes once and moves them to the table's session, because a stateful
    # stream's session cannot split skewed joins.
    changes_df = stage_to_parquet(changes_df, table.spark)
    upserts_df = changes_df.filter(upsert_condition).drop(DAYS_SEEN_COLUMN)
    if not table.exists:
        table.replace(upserts_df, batch_id)
        return
    day = (
        col(table.day_column) if table.day_column in keys else explode(DAYS_SEEN_COLUMN)
    )
    existing_df = filter_by_batch_keys(
        table.read(collect_distinct_days(changes_df.select(day.alias("day")), "day")),
        changes_df,
        keys,
    )
    changed_days = collect_distinct_days(
        upserts_df.unionByName(existing_df)
        .groupBy(*upserts_df.columns)
        .count()
        .filter("count = 1")
    )
    unchanged_df = lookup(
        table.read(changed_days),
        changes_df.select(*keys),
        keys,
        "anti",
        nulls_match=True,
    )
    in_changed_days = col(table.day_column).isin(changed_days) | isnull(
        table.day_column
    ) & lit(None in changed_days)
    table.replace_days(
        unchanged_df.unionByName(upserts_df.filter(in_changed_days)),
        changed_days,
        batch_id,
    )


class TransactionUpsert(Consumer):
    """Upsert the latest version of each transaction, using streaming state so stale updates never overwrite it."""

    name = "transaction_upsert"
    source = "transaction_updates"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_with_days_seen(
            stream_df, upsert.KEY, upsert.get_record_sort_columns(stream_df)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        apply_changes(
            self.table("transactions"), batch_df, upsert.KEY, lit(True), batch_id
        )

    def result(self) -> DataFrame:
        return self.table("transactions").read()


class CurrentFlows(Consumer):
    """Maintain a table of the current, non-deleted flows in the change log.

    The streaming state holds the latest version of each key, including tombstones, so an older version
    that arrives after a tombstone is ignored and the table only needs to store live rows.
    """

    name = "current_flows"
    source = "flow_log"
    arrival_column = change_log.INSERT_TIME_COLUMN

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_with_days_seen(
            stream_df,
            change_log.KEY_COLUMNS,
            change_log.get_version_sort_columns(stream_df),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        apply_changes(
            self.table("current_flows"),
            batch_df,
            change_log.KEY_COLUMNS,
            change_log.is_live(),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table("current_flows").read().drop(change_log.DELETED_COLUMN)
