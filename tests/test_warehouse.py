"""Tests for model execution: ordering, selection, failure handling and restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from flowledger.plans import jobs
from flowledger.plans.models import MODELS, Step, Table, View
from flowledger.plans.sql import INCREMENTAL_RUNS_RESTART_SQL
from flowledger.plans.warehouse import RunFailedError, Warehouse
from flowledger.runs import DEFAULT_SCHEDULE
from flowledger.sources.ledgers import Ledgers, SourceError
from flowledger.staging.transactions import Staging
from tests.comparing import assert_matches_sql
from tests.tables import get_parquet_mtimes, collect_rows

FIRST, SECOND, THIRD = DEFAULT_SCHEDULE


@pytest.fixture
def faults() -> set:
    """Return a mutable set of (failure point, run) pairs at which the test models raise."""
    return set()


@pytest.fixture
def warehouse(spark, odd_dir, tmp_path, faults):
    """Return a factory for a warehouse of minimal models whose tables store run dates."""

    def maybe_fail(failure_point, run):
        if (failure_point, run) in faults:
            raise OSError(failure_point)

    def build_run_date_df(staging, run):
        maybe_fail("day", run)
        return spark.range(1).select("id", lit(run.day).alias("transaction_date"))

    def overwrite(table, df, run):
        maybe_fail("latest", run)
        table.replace(df, run.sequence)

    def append(table, df, run):
        table.append(df, run.sequence)
        maybe_fail(f"after {Path(table.path).name}", run)

    models = [
        Step("day", (), build_run_date_df),
        Table("latest", ("day",), overwrite),
        Table("logged", ("latest",), append),
        Table("beside", ("day",), append),
        View("logged_days", ("logged",), lambda staging, run, df: df),
    ]
    return lambda: Warehouse(
        Staging(Ledgers(spark, odd_dir)), str(tmp_path), models, threads=2
    )


def get_stored_runs(warehouse: Warehouse, table_name: str) -> list:
    runs_by_day = {run.day: run for run in DEFAULT_SCHEDULE}
    return [
        runs_by_day[day]
        for (day,) in collect_rows(
            warehouse.table(table_name).read(), "transaction_date"
        )
    ]


def test_models_are_topologically_sorted():
    names = [model.name for model in MODELS]
    assert all(
        set(model.reads) <= set(names[:index]) for index, model in enumerate(MODELS)
    )


def test_runs_are_applied_in_order_and_views_reflect_latest_run(spark, warehouse):
    warehouse().run(THIRD, FIRST, SECOND)
    assert get_stored_runs(warehouse(), "latest") == [THIRD]
    assert get_stored_runs(warehouse(), "logged") == [FIRST, SECOND, THIRD]
    assert spark.table("logged_days").count() == 3


def test_unselected_tables_are_read_without_being_rebuilt(warehouse, tmp_path):
    warehouse().run(FIRST)
    mtimes_before = get_parquet_mtimes(tmp_path / "latest")
    warehouse().run(SECOND, select=["logged"])
    assert get_stored_runs(warehouse(), "logged") == [FIRST, FIRST]
    assert get_parquet_mtimes(tmp_path / "latest") == mtimes_before
    assert [warehouse().journal.last_run(name) for name in ("latest", "logged")] == [
        FIRST.time,
        SECOND.time,
    ]


def test_rejects_unknown_model_or_invalid_source_before_writing(
    spark, odd_dir, tmp_path
):
    with pytest.raises(ValueError, match="unknown models: flow_tall_merge"):
        jobs.selected_model_run(
            spark, odd_dir, str(tmp_path), select=["flow_tall_merge"]
        )
    with pytest.raises(SourceError):
        jobs.full_build_run(spark, str(tmp_path / "nowhere"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_failure_skips_downstream_models_and_restart_backfills_them(warehouse, faults):
    faults.add(("latest", SECOND))
    with pytest.raises(RunFailedError) as exc_info:
        warehouse().run(FIRST, SECOND, THIRD)
    assert (set(exc_info.value.failed), exc_info.value.skipped) == (
        {"latest"},
        {"logged", "logged_days"},
    )
    assert [get_stored_runs(warehouse(), name) for name in ("logged", "beside")] == [
        [FIRST],
        [FIRST, SECOND, THIRD],
    ]

    faults.clear()
    warehouse().run(FIRST, SECOND, THIRD)
    assert [get_stored_runs(warehouse(), name) for name in ("logged", "beside")] == [
        [FIRST, SECOND, THIRD]
    ] * 2


def test_backfill_reads_upstream_snapshot_for_each_run(warehouse, faults):
    faults.add(("after logged", FIRST))
    with pytest.raises(RunFailedError):
        warehouse().run(FIRST, SECOND, THIRD)
    assert [get_stored_runs(warehouse(), name) for name in ("latest", "logged")] == [
        [THIRD],
        [FIRST],
    ]
    warehouse().run(FIRST, SECOND, THIRD)
    assert get_stored_runs(warehouse(), "logged") == [FIRST, SECOND, THIRD]


def test_failure_between_write_and_journal_update_does_not_duplicate_rows(
    warehouse, faults
):
    faults.add(("after logged", FIRST))
    with pytest.raises(RunFailedError):
        warehouse().run(FIRST)
    assert not warehouse().journal.finished(FIRST, "logged")
    warehouse().run(FIRST)
    assert warehouse().journal.finished(FIRST, "logged")
    assert get_stored_runs(warehouse(), "logged") == [FIRST]


def test_rerunning_completed_runs_is_a_noop(warehouse, faults, tmp_path):
    warehouse().run(FIRST, SECOND)
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    faults.update({("day", FIRST), ("day", SECOND)})
    warehouse().run(FIRST, SECOND)
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before


def test_rejects_run_older_than_latest_stored_run(warehouse):
    warehouse().run(SECOND)
    with pytest.raises(ValueError, match="later run"):
        warehouse().run(FIRST)


def test_restart_after_simulated_failure_matches_uninterrupted_runs(
    spark, odd_dir, caplog
):
    with caplog.at_level("INFO", "flowledger"):
        assert_matches_sql(
            jobs.incremental_runs_restart(spark, odd_dir),
            INCREMENTAL_RUNS_RESTART_SQL,
            odd_dir,
        )
    assert "rehearsed stop" in caplog.text
