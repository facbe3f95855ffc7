"""Test the change log, merged history and incremental upsert across multiple runs."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, unix_micros

from flowledger.functions.time import timestamp_literal
from flowledger.history import jobs, maintenance, reports
from flowledger.history.change_log import append_snapshot, live_rows
from flowledger.history.merge import AmbiguousMergeError, merge_flows
from flowledger.history.upsert import full_refresh, upsert_daily_partitions
from flowledger.runs import Run
from flowledger.sources.ledgers import Ledgers
from flowledger.storage.table import StoredTable
from tests.comparing import assert_same_table
from tests.tables import (
    make_source_df,
    parse_utc,
    get_parquet_mtimes,
    collect_rows,
    write_ledgers,
)

RUNS = [Run(parse_utc("2024-04-01") + timedelta(days=offset)) for offset in range(4)]


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"))


@pytest.fixture
def flows(spark):
    """Return a factory that builds flows from (key, amount) pairs. The key is copied to `src_fi` so reports show it."""

    def build(*pairs: tuple):
        rows = [
            {
                "row_key": key,
                "hash_diff": amount and str(amount),
                "transaction_date": date(2024, 3, 1),
                "src_fi": key,
                "transaction_amount": amount and Decimal(amount),
            }
            for key, amount in pairs
        ]
        return make_source_df(spark, "flow_log", rows).drop(
            "_deleted_flg", "_insert_time"
        )

    return build


def collect_report_rows(report_df) -> list[tuple]:
    return collect_rows(report_df, "src_fi", "transaction_amount")


def test_log_is_append_only_and_reflects_latest_snapshot(table, flows):
    rng, mtimes, previous_snapshot, change_count = Random(3), {}, {}, 0
    for run in RUNS:
        snapshot = {key: rng.choice([1, 2]) for key in rng.sample("abcdefgh", 5)}
        append_snapshot(table, flows(*snapshot.items()), run)
        change_count += sum(
            snapshot.get(key) != previous_snapshot.get(key)
            for key in {*snapshot, *previous_snapshot}
        )
        assert collect_report_rows(reports.log_current(table.read())) == sorted(
            snapshot.items()
        )
        assert table.read().count() == change_count
        assert mtimes.items() <= get_parquet_mtimes(table.path).items()
        mtimes, previous_snapshot = get_parquet_mtimes(table.path), snapshot


def test_null_key_is_reinserted_and_null_hash_is_never_updated(table, flows):
    append_snapshot(table, flows((None, 1), ("a", None)), RUNS[0])
    append_snapshot(table, flows((None, 1), ("a", 2)), RUNS[1])
    log_rows = collect_rows(
        table.read(), "row_key", "transaction_amount", "_deleted_flg"
    )
    assert log_rows == [(None, 1, 0), (None, 1, 0), (None, 1, 1), ("a", None, 0)]


def test_reports_handle_deleted_and_recreated_flow(table, flows):
    for run, pairs in zip(RUNS, [[("a", 1)], [], [("a", 2)], [("a", 3)]]):
        append_snapshot(table, flows(("b", 9), *pairs), run)
    log_df = table.read()
    assert collect_report_rows(reports.log_current(log_df)) == [("a", 3), ("b", 9)]
    assert collect_report_rows(reports.log_initial(log_df)) == [("b", 9)]
    assert collect_report_rows(reports.get_first_since_delete(log_df)) == [
        ("a", 2),
        ("b", 9),
    ]
    durations_df = reports.log_history(log_df).select(
        (unix_micros("_eff_to") - unix_micros("_eff_from")).alias("length")
    )
    assert collect_rows(durations_df) == [(None,)] * 2 + [(86_399_999_999,)] * 3


def test_merge_retains_all_versions_and_refreshes_matched_rows(table, flows):
    for run, pairs in zip(
        RUNS,
        [
            [("a", 1), ("gone", 5)],
            [("a", 2), ("blank", None)],
            [("a", 1), ("blank", None)],
        ],
    ):
        merge_flows(table, flows(*pairs), run)
    assert collect_report_rows(table.read()) == [
        ("a", 1),
        ("a", 2),
        ("blank", None),
        ("blank", None),
        ("gone", 5),
    ]
    assert collect_report_rows(reports.merged_current(table.read())) == [
        ("a", 1),
        ("blank", None),
        ("gone", 5),
    ]
    assert collect_report_rows(reports.merged_initial(table.read())) == [
        ("a", 2),
        ("blank", None),
        ("gone", 5),
    ]


def test_merge_reports_duplicate_hashes_and_rejects_ambiguous_matches_in_strict_mode(
    spark, table, flows
):
    duplicates_df = flows(("a", 1), ("a", 1))
    merge_flows(table, duplicates_df, RUNS[0], strict=True)
    assert collect_rows(
        spark.read.parquet(f"{table.path}/shared_hashes"), "row_key", "row_count"
    ) == [("a", 2)]
    with pytest.raises(AmbiguousMergeError):
        merge_flows(table, duplicates_df, RUNS[1], strict=True)
    merge_flows(table, duplicates_df, RUNS[1])
    assert collect_report_rows(table.read()) == [("a", 1), ("a", 1)]


def test_rollback_restores_earlier_state_and_is_idempotent(spark, odd_dir, table):
    log_df = Ledgers(spark, odd_dir)["flow_log"].filter(isnotnull("row_key"))
    rollback_time = parse_utc("2023-12-01")
    table.replace(log_df)
    mtimes = get_parquet_mtimes(table.path)
    assert not maintenance.roll_back(table, rollback_time).isEmpty()
    expected_df = live_rows(
        log_df.filter(col("_insert_time") <= timestamp_literal(rollback_time))
    )
    actual_df = live_rows(table.read())
    assert collect_rows(actual_df.drop("_insert_time")) == collect_rows(
        expected_df.drop("_insert_time")
    )
    assert maintenance.roll_back(table, rollback_time).isEmpty()
    assert mtimes.items() <= get_parquet_mtimes(table.path).items()


def test_in_place_compaction_is_lossless_and_idempotent(
    spark, odd_dir, tmp_path, table
):
    log_df = Ledgers(spark, odd_dir)["flow_log"]
    archive = StoredTable(spark, str(tmp_path / "archive"))
    table.replace(log_df)
    for horizon in ("2023-10-01", "2023-12-15", "2023-12-15"):
        maintenance.compact_in_place(table, parse_utc(horizon), archive)
        assert_same_table(
            table.read().union(archive.read()).toArrow(), log_df.toArrow()
        )
    assert_same_table(live_rows(table.read()).toArrow(), live_rows(log_df).toArrow())


def test_repeated_compaction_archives_each_row_once(spark, tmp_path):
    insert_dates = [
        "2023-10-01",
        "2023-10-01",
        "2023-11-01",
        "2023-11-01",
        "2023-12-20",
        "2024-02-01",
    ]
    log_rows = [
        {
            "row_key": "k",
            "hash_diff": day,
            "_deleted_flg": 0,
            "_insert_time": parse_utc(day),
        }
        for day in insert_dates
    ]
    source_dir = write_ledgers(tmp_path, flow_log=log_rows)
    output_dir = str(tmp_path / "out")

    def read_dates(suffix: str) -> list[str]:
        return [
            day
            for (day,) in collect_rows(
                StoredTable(spark, f"{output_dir}/flow_log_{suffix}").read(),
                "hash_diff",
            )
        ]

    for horizon, archived_count in [
        ("2023-12-01", 3),
        ("2024-01-01", 4),
        ("2024-01-01", 4),
    ]:
        jobs.flow_log_compaction(spark, source_dir, output_dir, parse_utc(horizon))
        assert (read_dates("archive"), read_dates("compacted")) == (
            insert_dates[:archived_count],
            insert_dates[archived_count:],
        )
    with pytest.raises(maintenance.CompactionError):
        jobs.flow_log_compaction(spark, source_dir, output_dir, parse_utc("2023-12-01"))
    assert read_dates("archive") + read_dates("compacted") == insert_dates


def test_validate_split_rejects_parts_that_do_not_match_source(spark):
    maintenance.validate_split(spark.range(4), spark.range(1), spark.range(1, 4))
    with pytest.raises(maintenance.CompactionError):
        maintenance.validate_split(spark.range(4), spark.range(1), spark.range(3))


def make_state_row(key: str, transaction_day: int, updated_day: int | None) -> dict:
    return {
        "key_hash": key,
        "transaction_date": date(2024, 3, transaction_day),
        "last_updated_date": updated_day and date(2024, 3, updated_day),
    }


def collect_stored_days(table: StoredTable) -> list[tuple]:
    """Return each row's key, transaction day and the day of the run that wrote it."""
    return collect_rows(
        table.read().select(
            "key_hash", F.day("transaction_date"), F.day("inserted_datetime")
        )
    )


def test_upsert_rewrites_only_affected_partitions_and_full_refresh_fixes_stale_ones(
    spark, table
):
    initial_rows = [
        make_state_row("moves", 1, 1),
        make_state_row("stays", 2, 5),
        make_state_row("quiet", 3, 3),
    ]
    updates_df = make_source_df(
        spark,
        "transaction_updates",
        [*initial_rows, make_state_row("moves", 4, 6), make_state_row("late", 3, 4)],
    )
    upsert_daily_partitions(
        table, make_source_df(spark, "transaction_updates", initial_rows), RUNS[0]
    )
    untouched_files = table.read([date(2024, 3, 3)]).inputFiles()
    for _ in range(2):
        upsert_daily_partitions(table, updates_df, RUNS[1])
        assert collect_stored_days(table) == [
            ("moves", 1, 1),
            ("moves", 4, 2),
            ("quiet", 3, 1),
            ("stays", 2, 2),
        ]
    assert table.read([date(2024, 3, 3)]).inputFiles() == untouched_files

    full_refresh(table, updates_df, RUNS[2])
    assert collect_stored_days(table) == [
        ("late", 3, 3),
        ("moves", 4, 3),
        ("quiet", 3, 3),
        ("stays", 2, 3),
    ]


def test_upsert_rebuilds_table_without_watermark(spark, table):
    for run, updates in zip(
        RUNS, [[], [make_state_row("undated", 1, None)], [make_state_row("a", 2, 2)]]
    ):
        upsert_daily_partitions(
            table, make_source_df(spark, "transaction_updates", updates), run
        )
    assert collect_stored_days(table) == [("a", 2, 3)]


def test_schema_evolution_applies_to_untouched_partitions(spark, table):
    updates_df = make_source_df(
        spark,
        "transaction_updates",
        [
            make_state_row("old", 1, 1) | {"channel": "app"},
            make_state_row("new", 2, 2) | {"channel": "app"},
        ],
    )
    upsert_daily_partitions(table, updates_df.drop("channel"), RUNS[0])
    upsert_daily_partitions(table, updates_df.drop("transaction_status"), RUNS[1])
    assert "transaction_status" not in table.read().columns
    assert collect_rows(table.read(), "key_hash", "channel") == [
        ("new", "app"),
        ("old", None),
    ]


def test_dropped_column_no_longer_breaks_ties(spark, table):
    tied_versions = [("PENDING", Decimal(2)), ("POSTED", Decimal(1))]
    rows = [
        make_state_row("a", 1, 1)
        | {"transaction_status": status, "transaction_amount": amount}
        for status, amount in tied_versions
    ]
    updates_df = make_source_df(spark, "transaction_updates", rows)
    upsert_daily_partitions(table, updates_df, RUNS[0])
    assert collect_rows(table.read(), "transaction_amount") == [(1,)]
    upsert_daily_partitions(table, updates_df.drop("transaction_status"), RUNS[1])
    assert collect_rows(table.read(), "transaction_amount") == [(2,)]
