"""Jobs that maintain flow and transaction history and build reports from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowledger.flows.dimensions import DAY_AND_DIRECTION, MEASURES
from flowledger.history import evolution, maintenance, reports, upsert
from flowledger.history.change_log import INSERT_TIME_COLUMN
from flowledger.plans.models import CHANGE_LOG, LONG_HISTORY, SNAPSHOT, WIDE_HISTORY
from flowledger.plans.warehouse import Warehouse, read_stored_report
from flowledger.runs import DEFAULT_SCHEDULE, Run
from flowledger.session import resolve_output_folder
from flowledger.sources.ledgers import open_ledgers, filter_visible_rows
from flowledger.staging.transactions import Staging
from flowledger.storage.table import StoredTable

MONTH_STARTS = tuple(
    datetime(*month, 1)
    for month in [(2023, 10), (2023, 11), (2023, 12), (2024, 1), (2024, 2)]
)


def flow_change_log_append(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = DEFAULT_SCHEDULE,
) -> DataFrame:
    """For each run, rebuild the snapshot and append its inserted, updated and deleted flows to the log."""
    return _apply_runs(spark, source_dir, output_dir, runs, SNAPSHOT, CHANGE_LOG)


def flow_long_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Merge each run's flows, one row per transaction type and owner flag, into the long history."""
    return _apply_runs(spark, source_dir, output_dir, runs, LONG_HISTORY)


def flow_wide_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Merge each run's flows, with columns per transaction type, into the wide history."""
    return _apply_runs(spark, source_dir, output_dir, runs, WIDE_HISTORY)


def flow_long_current_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Update the long history and return the latest version of each flow, also registered as a view."""
    return _build_report_after_runs(
        spark, source_dir, output_dir, runs, LONG_HISTORY, "flow_long_current_report"
    )


def flow_long_initial_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Update the long history and return the earliest version of each flow, also registered as a view."""
    return _build_report_after_runs(
        spark, source_dir, output_dir, runs, LONG_HISTORY, "flow_long_initial_report"
    )


def flow_wide_current_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Update the wide history and return the latest version of each flow, also registered as a view."""
    return _build_report_after_runs(
        spark, source_dir, output_dir, runs, WIDE_HISTORY, "flow_wide_current_report"
    )


def flow_wide_initial_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Update the wide history and return the earliest version of each flow, also registered as a view."""
    return _build_report_after_runs(
        spark, source_dir, output_dir, runs, WIDE_HISTORY, "flow_wide_initial_report"
    )


def flow_log_current_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the flows that are currently live in the change log."""
    return reports.log_current(_read_change_log(spark, source_dir, warehouse_dir))


def flow_log_initial_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the first logged version of each flow that was never deleted."""
    return reports.log_initial(_read_change_log(spark, source_dir, warehouse_dir))


def flow_log_history_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return every logged version of every flow with its validity period."""
    return reports.log_history(_read_change_log(spark, source_dir, warehouse_dir))


def flow_log_initial_since_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each live flow's first version since its latest deletion, or its first version if never deleted."""
    return reports.get_first_since_delete(
        open_ledgers(spark, source_dir)["flow_log"]
    ).select(
        "row_key",
        col(INSERT_TIME_COLUMN).alias("live_since"),
        "times_deleted",
        *DAY_AND_DIRECTION,
        "src_portfolio",
        "dst_portfolio",
        *MEASURES,
    )


def flow_log_as_of_totals(
    spark: SparkSession, source_dir: str, moments: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Reproduce the current report's portfolio totals as of each timestamp in `moments`."""
    return evolution.compute_totals_as_of(
        open_ledgers(spark, source_dir)["flow_log"], moments
    )


def flow_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise restatements and withdrawals of each day's published flows."""
    return evolution.compute_restatements(open_ledgers(spark, source_dir)["flow_log"])


def flow_log_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the changes logged by each run and the live totals after it."""
    return evolution.summarise_runs(open_ledgers(spark, source_dir)["flow_log"])


def flow_log_rollback(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    restore_to: datetime = datetime(2023, 12, 15),
    table_name: str = "flow_log",
) -> DataFrame:
    """Roll back a stored change log to `restore_to` by appending compensating rows, and return those rows.

    If the table does not exist yet, it is first initialised with a copy of the source log.
    """
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/{table_name}"
    )
    if not table.exists:
        table.replace(open_ledgers(spark, source_dir)["flow_log"])
    return maintenance.roll_back(table, restore_to)


def flow_log_compaction(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    horizon: datetime = datetime(2023, 12, 1),
) -> DataFrame:
    """Archive the versions not visible to any report at or after `horizon` and return the compacted log."""
    folder = resolve_output_folder(spark, output_dir)
    compacted, archive = (
        StoredTable(spark, f"{folder}/flow_log_{name}")
        for name in ("compacted", "archive")
    )
    maintenance.compact(
        open_ledgers(spark, source_dir)["flow_log"], horizon, compacted, archive
    )
    return compacted.read()


def transactions_full_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run: Run = Run(datetime(2024, 9, 1)),
) -> DataFrame:
    """Rebuild the transaction table from the whole change feed, keeping the latest state of each key."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/transactions"
    )
    upsert.full_refresh(
        table,
        filter_visible_rows(
            open_ledgers(spark, source_dir)["transaction_updates"], run
        ),
        run,
    )
    return table.read()


def transactions_partition_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Upsert the change feed for each run, rewriting only the daily partitions changed since the stored watermark."""
    change_feed = open_ledgers(spark, source_dir)["transaction_updates"]
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/transactions"
    )
    for run in sorted(runs):
        upsert.upsert_daily_partitions(
            table, filter_visible_rows(change_feed, run), run
        )
    return table.read()


def _apply_runs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    runs: Sequence[Run],
    *models: str,
) -> DataFrame:
    """Apply `runs` to all `models`, skipping completed runs, and return the last model's output."""
    warehouse = Warehouse(
        Staging(open_ledgers(spark, source_dir)),
        resolve_output_folder(spark, output_dir),
    )
    return warehouse.run(*runs, select=models)[models[-1]]


def _build_report_after_runs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    runs: Sequence[Run],
    table_name: str,
    report_name: str,
) -> DataFrame:
    """Apply any pending `runs` to the table and return the named report."""
    folder = resolve_output_folder(spark, output_dir)
    table = StoredTable(spark, f"{folder}/{table_name}")
    if pending_runs := [run for run in runs if not table.holds(run.sequence)]:
        _apply_runs(spark, source_dir, folder, pending_runs, table_name)
    return read_stored_report(spark, folder, report_name)


def _read_change_log(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Read the change log from `warehouse_dir` if given, otherwise from `source_dir`."""
    if warehouse_dir:
        return StoredTable(spark, f"{warehouse_dir.rstrip('/')}/{CHANGE_LOG}").read()
    return open_ledgers(spark, source_dir)["flow_log"]
