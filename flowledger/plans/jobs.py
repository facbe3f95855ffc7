"""Entry points that run the flow warehouse and return its control totals."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowledger.functions.time import timestamp_literal
from flowledger.history.change_log import INSERT_TIME_COLUMN, append_snapshot
from flowledger.operators.joins import union_all
from flowledger.plans.control_totals import compute_control_totals
from flowledger.plans.models import (
    CHANGE_LOG,
    MODELS,
    SNAPSHOT,
    TABLE_NAMES,
    WIDE_HISTORY,
    Model,
)
from flowledger.plans.warehouse import RunFailedError, Warehouse
from flowledger.runs import DEFAULT_RUN, DEFAULT_SCHEDULE, Run
from flowledger.session import resolve_output_folder
from flowledger.sources.ledgers import open_ledgers
from flowledger.staging.transactions import Staging
from flowledger.storage.table import StoredTable

log = logging.getLogger(__name__)


def full_build_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run: Run = DEFAULT_RUN,
    select: Sequence[str] | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Build all mappings, transaction views, flow tables and reports, or the selected ones, from the raw sources.

    A full refresh rebuilds the selected tables from this run and discards their history.
    """
    warehouse = Warehouse(
        Staging(open_ledgers(spark, source_dir)),
        resolve_output_folder(spark, output_dir),
    )
    totals_df = union_all(
        compute_control_totals(name, df).withColumn(
            "kind", lit(warehouse.models[name].kind)
        )
        for name, df in warehouse.run(
            run, select=select, full_refresh=full_refresh
        ).items()
    )
    return totals_df.select("model", "kind", "row_count", "total_amount")


def selected_model_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    select: Sequence[str] = (SNAPSHOT, WIDE_HISTORY),
    run: Run = DEFAULT_SCHEDULE[2],
    earlier_run: Run = DEFAULT_SCHEDULE[1],
) -> DataFrame:
    """Refresh only the selected models and return daily control totals for every table.

    Tables that do not exist yet are first built for `earlier_run`.
    """
    warehouse = Warehouse(
        Staging(open_ledgers(spark, source_dir)),
        resolve_output_folder(spark, output_dir),
    )
    selected_models = warehouse.selection(select)
    missing_tables = [name for name in TABLE_NAMES if not warehouse.table(name).exists]
    warehouse.run_schedule({earlier_run: missing_tables, run: selected_models})

    def compute_daily_totals(name: str) -> DataFrame:
        last_run = lit(warehouse.journal.last_run(name)).cast("timestamp")
        return compute_control_totals(
            name,
            warehouse.table(name).read(),
            "transaction_date",
            last_run.alias("last_run"),
        )

    return union_all(map(compute_daily_totals, TABLE_NAMES))


def incremental_runs_restart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Simulate failure recovery: build all tables for each scheduled run, interrupt one run and resume it.

    The second-to-last run fails after its change log commit but before the journal entry is written. A new
    warehouse instance resumes from persisted state alone, then the last run is resubmitted to exercise idempotency.
    """
    folder = resolve_output_folder(spark, output_dir)

    def create_warehouse(models: Sequence[Model] = MODELS) -> Warehouse:
        return Warehouse(Staging(open_ledgers(spark, source_dir)), folder, models)

    *earlier_runs, interrupted_run, last_run = sorted(runs)
    try:
        create_warehouse(_inject_failure_after_log(interrupted_run)).run(
            *earlier_runs, interrupted_run, select=TABLE_NAMES
        )
    except RunFailedError as failure:
        if not all(
            isinstance(error, InterruptedError) for error in failure.failed.values()
        ):
            raise
        log.info("resuming after: %s", failure)
    create_warehouse().run(interrupted_run, last_run, select=TABLE_NAMES)
    tables = create_warehouse().run(last_run, select=TABLE_NAMES)

    def compute_totals_by_run(name: str) -> DataFrame:
        run_time = (
            timestamp_literal(last_run.time)
            if name == SNAPSHOT
            else col(INSERT_TIME_COLUMN)
        )
        return compute_control_totals(
            name, tables[name], run_time.alias("run_time"), "transaction_date"
        )

    return union_all(map(compute_totals_by_run, tables))


def _inject_failure_after_log(interrupted_run: Run) -> list[Model]:
    def append_and_fail(table: StoredTable, snapshot_df: DataFrame, run: Run) -> None:
        append_snapshot(table, snapshot_df, run)
        if run == interrupted_run:
            raise InterruptedError(f"rehearsed stop of the run of {run.day}")

    return [
        replace(model, update=append_and_fail) if model.name == CHANGE_LOG else model
        for model in MODELS
    ]
