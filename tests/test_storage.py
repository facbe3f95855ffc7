"""Tests for StoredTable write modes and atomicity on failure."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from flowledger.storage.findings import report_findings
from flowledger.storage.table import StoredTable
from tests.tables import get_parquet_mtimes, collect_rows

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
INITIAL_ROWS = [(1, MONDAY), (2, TUESDAY), (3, None)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "value int, transaction_date date"
    )


@pytest.fixture
def table(spark, tmp_path, frame) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path / "table"))
    stored_table.replace(frame(*INITIAL_ROWS), sequence=1)
    return stored_table


def reopen_table(table: StoredTable) -> StoredTable:
    return StoredTable(table.spark, table.path)


def test_table_is_partitioned_by_date_and_reads_selected_partitions(table):
    partition_dirs = {path.parent.name for path in get_parquet_mtimes(table.path)}
    assert partition_dirs == {
        f"transaction_date={day}"
        for day in (MONDAY, TUESDAY, "__HIVE_DEFAULT_PARTITION__")
    }
    assert collect_rows(reopen_table(table).read()) == INITIAL_ROWS
    assert collect_rows(table.read([TUESDAY, None])) == INITIAL_ROWS[1:]
    assert table.read([]).dtypes == table.read().dtypes


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_replace_drops_stale_partitions_without_affecting_existing_readers(
    table, frame
):
    snapshot_df = table.read()
    table.replace(frame((9, MONDAY)))
    assert collect_rows(reopen_table(table).read()) == [(9, MONDAY)]
    assert collect_rows(snapshot_df) == INITIAL_ROWS


def test_replace_days_does_not_rewrite_other_partitions(table, frame):
    null_partition_files = table.read([None]).inputFiles()
    table.replace_days(frame((9, MONDAY)), emptied=[TUESDAY])
    assert collect_rows(table.read()) == [(3, None), (9, MONDAY)]
    assert table.read([None]).inputFiles() == null_partition_files
    assert [Path(folder).name for folder in table.unused_folders()] == [
        f"transaction_date={day}" for day in (MONDAY, TUESDAY)
    ]


@pytest.mark.parametrize(
    "write", [StoredTable.replace, StoredTable.append, StoredTable.replace_days]
)
def test_failed_write_leaves_table_unchanged(table, frame, write):
    failing_df = frame(*INITIAL_ROWS).withColumn(
        "value", when(col("value") == 2, raise_error("broken")).otherwise(7)
    )
    with pytest.raises(PySparkException, match="broken"):
        write(table, failing_df)
    assert collect_rows(reopen_table(table).read()) == INITIAL_ROWS


def test_uncommitted_files_from_conflicting_write_are_never_read(table, frame):
    concurrent_writer = reopen_table(table)
    table.append(frame((4, MONDAY)))
    with pytest.raises(FileExistsError):
        concurrent_writer.append(frame((5, MONDAY)))
    assert collect_rows(reopen_table(table).read()) == [*INITIAL_ROWS, (4, MONDAY)]


def test_append_is_idempotent_per_sequence_number(table, frame):
    for sequence in (2, 2, 1):
        reopen_table(table).append(frame((4, MONDAY)), sequence)
    assert collect_rows(reopen_table(table).read()) == [*INITIAL_ROWS, (4, MONDAY)]


def test_schema_evolves_with_latest_write_without_restoring_dropped_values(
    table, frame
):
    table.append(
        frame((4, MONDAY)).selectExpr(
            "'new' AS note", "transaction_date", "BIGINT(value) AS value"
        )
    )
    assert collect_rows(table.read([MONDAY])) == [(None, MONDAY, 1), ("new", MONDAY, 4)]
    table.append(frame().selectExpr("'' AS note", "transaction_date"))
    table.append(frame((5, MONDAY)))
    assert collect_rows(reopen_table(table).read([MONDAY])) == [
        (None, MONDAY),
        (None, MONDAY),
        (5, MONDAY),
    ]


def test_unpartitioned_table_supports_append(spark, tmp_path, frame):
    table = StoredTable(spark, str(tmp_path), day_column=None)
    for row in INITIAL_ROWS:
        table.append(frame(row))
    assert collect_rows(table.read()) == INITIAL_ROWS


def test_report_findings_writes_rows_and_logs_warning(spark, tmp_path, frame, caplog):
    assert report_findings(frame(), str(tmp_path), "rows are wrong") == 0
    assert not caplog.messages
    assert report_findings(frame(*INITIAL_ROWS), str(tmp_path), "rows are wrong") == 3
    assert "3 rows are wrong" in caplog.text
    assert (
        collect_rows(spark.read.parquet(str(tmp_path)), "value", "transaction_date")
        == INITIAL_ROWS
    )
