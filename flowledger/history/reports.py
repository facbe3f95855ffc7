"""Reports built from the merged tables and the change log."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from flowledger.flows.dimensions import HASHES, TYPE_AND_FLAG, LONG_DIMENSIONS, MEASURES
from flowledger.flows.packed import filter_packed_flows
from flowledger.functions.text import NOT_AVAILABLE
from flowledger.functions.time import timestamp_literal
from flowledger.history.change_log import (
    DELETED_COLUMN,
    KEY_COLUMNS,
    INSERT_TIME_COLUMN,
    is_live,
    live_rows,
    version,
    get_version_sort_columns,
)
from flowledger.history.merge import AUDIT_COLUMNS
from flowledger.operators.joins import lookup, union_all
from flowledger.operators.versions import (
    get_earliest_records,
    latest,
    split_by_key_uniqueness,
    with_next_time,
)
from flowledger.sources.schemas import FLOW_SIDE_COLUMNS

# Versions timestamped at or before the start of this day are placeholders and were never published.
MIN_INSERT_DATE = date(1900, 1, 1)


def merged_current(merged: DataFrame) -> DataFrame:
    """Return the latest version of each flow. Flows no longer in the source keep their last values."""
    return _select_version(
        merged, lambda df: latest(df, KEY_COLUMNS, get_version_sort_columns(df))
    )


def merged_initial(merged: DataFrame) -> DataFrame:
    """Return the version of each flow with the earliest last-seen time."""
    return _select_version(
        merged,
        lambda df: get_earliest_records(df, KEY_COLUMNS, get_version_sort_columns(df)),
    )


def log_current(log: DataFrame) -> DataFrame:
    """Return the flows that are currently live."""
    return _select_version(log, live_rows, is_live())


def log_initial(log: DataFrame) -> DataFrame:
    """Return each never-deleted flow as first published. `get_first_since_delete` also covers reinserted flows."""
    return _select_version(log, _get_first_if_never_deleted, _is_published())


def _is_published() -> Column:
    return is_live() & (col(INSERT_TIME_COLUMN) > timestamp_literal(MIN_INSERT_DATE))


def _get_first_if_never_deleted(log: DataFrame) -> DataFrame:
    first_versions = get_earliest_records(
        log, KEY_COLUMNS, get_version_sort_columns(log)
    ).filter(_is_published())
    deleted_keys = log.filter(col(DELETED_COLUMN) == 1).select(*KEY_COLUMNS).distinct()
    # Both sides have one row per key and are partitioned by it, so a plain join needs no further shuffle.
    return first_versions.join(deleted_keys, list(KEY_COLUMNS), "anti")


def get_first_since_delete(log: DataFrame) -> DataFrame:
    """Return each live flow's first version since its last delete (if any), with its `times_deleted`."""
    delete_stats = (
        log.filter(~is_live())
        .groupBy(*KEY_COLUMNS)
        .agg(F.max(version(log)).alias("last_delete"), count("*").alias("deletes"))
    )
    versions_since_delete = lookup(
        log.filter(is_live()), delete_stats, KEY_COLUMNS, nulls_match=True
    ).filter(isnull("last_delete") | (version(log) > col("last_delete")))
    with_delete_count = versions_since_delete.select(
        *log.columns, coalesce("deletes", lit(0)).alias("times_deleted")
    )
    return get_earliest_records(
        with_delete_count, KEY_COLUMNS, get_version_sort_columns(log)
    )


def log_history(
    log: DataFrame, dimensions: Sequence[str] = LONG_DIMENSIONS
) -> DataFrame:
    """Return every version, including tombstones, effective from its run until one microsecond before the next."""
    single_version, multi_version = split_by_key_uniqueness(log, KEY_COLUMNS)
    versions = union_all(
        [
            with_next_time(
                multi_version, KEY_COLUMNS, get_version_sort_columns(log), "next_time"
            ),
            single_version,
        ]
    ).select(
        col("row_key").alias("_id"),
        col(INSERT_TIME_COLUMN).alias("_eff_from"),
        (col("next_time") - lit(timedelta(microseconds=1))).alias("_eff_to"),
        DELETED_COLUMN,
        *dimensions,
        *MEASURES,
    )
    return _fill_missing_labels(versions)


def _select_version(
    history: DataFrame,
    selector: Callable[[DataFrame], DataFrame],
    single_version_filter: Column | None = None,
) -> DataFrame:
    """Pick each flow's version with `selector`. Single-version flows use `single_version_filter` to avoid a shuffle."""
    single_version, multi_version = split_by_key_uniqueness(history, KEY_COLUMNS)
    single_version = (
        single_version
        if single_version_filter is None
        else single_version.filter(single_version_filter)
    )
    return _format_report(
        single_version.unionByName(filter_packed_flows(multi_version, selector))
    )


def _format_report(versions: DataFrame) -> DataFrame:
    return _fill_missing_labels(versions.drop(*HASHES, *AUDIT_COLUMNS, DELETED_COLUMN))


def _fill_missing_labels(flows: DataFrame) -> DataFrame:
    return flows.fillna(
        NOT_AVAILABLE,
        [
            name
            for name in flows.columns
            if name in (*FLOW_SIDE_COLUMNS, *TYPE_AND_FLAG)
        ],
    )
