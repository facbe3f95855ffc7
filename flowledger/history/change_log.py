"""The append-only change log: every version of every flow, with tombstones for deleted flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, isnull, lit, struct

from flowledger.flows.dimensions import HASHES
from flowledger.flows.hashes import pack_hashes, unpack_hashes
from flowledger.functions.time import timestamp_literal
from flowledger.operators.versions import latest
from flowledger.runs import Run
from flowledger.storage.table import StoredTable

KEY_COLUMNS = ("row_key",)
DELETED_COLUMN = "_deleted_flg"
INSERT_TIME_COLUMN = "_insert_time"


def is_live(version_col: str | None = None) -> Column:
    """Return whether the row, or the version in the struct column `version_col`, is not a tombstone."""
    return (
        col(f"{version_col}.{DELETED_COLUMN}" if version_col else DELETED_COLUMN) == 0
    )


def get_version_sort_columns(history: DataFrame) -> list[str]:
    """Return the sort columns for a key's versions: insert time, then the other non-key columns as tie-breakers."""
    return [
        INSERT_TIME_COLUMN,
        *(
            name
            for name in history.columns
            if name not in (INSERT_TIME_COLUMN, *KEY_COLUMNS)
        ),
    ]


def version(history: DataFrame) -> Column:
    """Return a struct of the non-key columns that sorts in version order."""
    return struct(*get_version_sort_columns(history))


def live_rows(log: DataFrame) -> DataFrame:
    """Return the latest version of each key, unless it is a tombstone."""
    return latest(log, KEY_COLUMNS, get_version_sort_columns(log)).filter(is_live())


def diff_snapshot(current_rows: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Return the change records that bring a log's live rows from `current_rows` to `snapshot`.

    A single full outer join detects inserts, updates and deletes. A flow with a null key or date
    never matches, and one with a null change hash is never treated as updated.
    """
    if current_rows is None:
        return snapshot.withColumn(DELETED_COLUMN, lit(0))
    (key,) = KEY_COLUMNS
    payload = struct(*(name for name in snapshot.columns if name != key))
    # Compare dates in a non-equi condition, not as a join key, to avoid reshuffling the output of `live_rows`.
    is_same_day = datediff("old.transaction_date", "new.transaction_date") == 0
    joined = current_rows.select(col(key).alias("old_key"), payload.alias("old")).join(
        snapshot.select(key, payload.alias("new")),
        (col("old_key") == col(key)) & is_same_day,
        "full",
    )
    is_deleted = isnull("new")
    return (
        joined.filter(
            is_deleted | isnull("old") | (col("new.hash_diff") != col("old.hash_diff"))
        )
        .withColumn("flow", coalesce("new", "old"))
        .select(
            coalesce(key, "old_key").alias(key),
            "flow.*",
            is_deleted.cast("int").alias(DELETED_COLUMN),
        )
        .select(*snapshot.columns, DELETED_COLUMN)
    )


def append_snapshot(log: StoredTable, snapshot: DataFrame, run: Run) -> None:
    """Append the changes detected by `run` to the log. This is a no-op if the run is already committed.

    The first snapshot is written in full and keeps its partitioning, which is by day for a stored snapshot.
    """
    if log.exists:
        packed_changes = diff_snapshot(
            live_rows(pack_hashes(log.read(), HASHES)), pack_hashes(snapshot, HASHES)
        )
        changes = unpack_hashes(
            packed_changes.hint("rebalance", "transaction_date"), HASHES
        )
    else:
        changes = diff_snapshot(None, snapshot)
    log.append(
        changes.withColumn(INSERT_TIME_COLUMN, timestamp_literal(run.time)),
        run.sequence,
        clustered=True,
    )
