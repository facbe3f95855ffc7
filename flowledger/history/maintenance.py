"""Rollback and compaction of the change log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when, xxhash64

from flowledger.functions.time import timestamp_literal
from flowledger.history.change_log import (
    DELETED_COLUMN,
    KEY_COLUMNS,
    INSERT_TIME_COLUMN,
    is_live,
    version,
    get_version_sort_columns,
)
from flowledger.operators.joins import lookup, union_all
from flowledger.operators.versions import mark_latest
from flowledger.runs import Run
from flowledger.session import materialise, stage_to_parquet
from flowledger.storage.table import StoredTable


class CompactionError(ValueError):
    """Raised when the retained and archived rows do not reconcile with the original log."""


def build_rollback_rows(log: DataFrame, restore_to: datetime) -> DataFrame:
    """Build the compensating rows that, once appended, restore the log to its state at `restore_to`.

    They are timestamped one second after the log's latest run. Rows with a null key cannot be rolled back.
    """
    flows = (
        log.filter(isnotnull("row_key"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max(
                when(
                    col(INSERT_TIME_COLUMN) <= timestamp_literal(restore_to),
                    version(log),
                )
            ).alias("wanted"),
            F.max(version(log)).alias("present"),
        )
    )
    target_version, current_version = (
        when(is_live(name), col(name).dropFields(INSERT_TIME_COLUMN))
        for name in ("wanted", "present")
    )
    rollback_time = log.agg(F.max(INSERT_TIME_COLUMN)).scalar() + lit(
        timedelta(seconds=1)
    )
    return (
        flows.filter(~target_version.eqNullSafe(current_version))
        .withColumn(
            "repair",
            coalesce(target_version, current_version.withField(DELETED_COLUMN, lit(1))),
        )
        .select(*KEY_COLUMNS, "repair.*", rollback_time.alias(INSERT_TIME_COLUMN))
        .select(*log.columns)
    )


def roll_back(log: StoredTable, restore_to: datetime) -> DataFrame:
    """Append the rollback rows in one commit and return them."""
    rollback_rows = materialise(build_rollback_rows(log.read(), restore_to))
    log.append(rollback_rows)
    return rollback_rows


def split_at_horizon(log: DataFrame, horizon: datetime) -> tuple[DataFrame, DataFrame]:
    """Split the log into versions still visible to reports at or after `horizon`, and expired versions."""
    is_recent = col(INSERT_TIME_COLUMN) > timestamp_literal(horizon)
    old_versions = materialise(
        mark_latest(
            log.filter(~is_recent),
            KEY_COLUMNS,
            get_version_sort_columns(log),
            "is_last",
        )
    )
    is_visible = col("is_last") & is_live()
    return log.filter(is_recent).unionByName(
        old_versions.filter(is_visible).drop("is_last")
    ), old_versions.filter(~is_visible).drop("is_last")


def validate_split(original: DataFrame, *splits: DataFrame) -> None:
    """Raise `CompactionError` unless the combined `splits` match `original` by row count and full-row checksum."""
    row_hash = xxhash64(*original.columns).cast("decimal(20,0)")
    signed_rows = union_all(
        df.select(lit(sign).alias("rows"), (row_hash * sign).alias("checksum"))
        for df, sign in [(original, -1), *((split, 1) for split in splits)]
    )
    row_count_diff, checksum_diff = signed_rows.agg(
        F.sum("rows"), F.sum("checksum")
    ).first()
    if row_count_diff or checksum_diff:
        raise CompactionError(
            f"the parts differ from the whole in content, and by {row_count_diff} in their number of rows"
        )


def compact(
    log: DataFrame, horizon: datetime, compacted: StoredTable, archive: StoredTable
) -> None:
    """Split a complete `log` between the `compacted` and `archive` tables, leaving the source unchanged.

    Only missing rows are appended to the archive, counting duplicates, so an interrupted or completed compaction
    can be rerun at the same or a later horizon. The split is validated before writing, which rejects a horizon
    that would require restoring archived rows, and again on the stored tables.
    """
    retained_rows, expired_rows = split_at_horizon(log, horizon)
    archived_rows = archive.read() if archive.exists else log.limit(0)
    rows_to_archive = (
        stage_to_parquet(expired_rows.exceptAll(archived_rows))
        if archive.exists
        else expired_rows
    )
    validate_split(log, retained_rows, archived_rows, rows_to_archive)
    archive.append(rows_to_archive)
    compacted.replace(retained_rows)
    validate_split(log, compacted.read(), archive.read())


def compact_in_place(
    table: StoredTable, horizon: datetime, archive: StoredTable
) -> None:
    """Move the versions not visible to any report at or after `horizon` from a stored log to `archive`.

    The split is validated before any write, and the archive is committed first, so a failure between
    the two commits loses no data. To recover, rerun with the same horizon.
    """
    log = table.read()
    retained_rows, expired_rows = split_at_horizon(log, horizon)
    validate_split(log, retained_rows, expired_rows)
    sequence = Run(horizon).sequence
    if archive.holds(sequence):
        archive.append(
            lookup(expired_rows, archive.read(), log.columns, "anti", nulls_match=True)
        )
    else:
        archive.append(expired_rows, sequence)
    table.replace(retained_rows)
