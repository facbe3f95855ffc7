"""Reports shuffle only multi-version flows and return the same rows as a full shuffle would."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr, lit

from flowledger.flows import daily
from flowledger.history import change_log, reports
from flowledger.operators import joins, versions
from tests.tables import collect_rows
from tests.volumes import (
    measure_shuffle_ratio,
    with_history_metadata,
    make_varied_totals,
)


def test_initial_report_does_not_shuffle_single_version_long_flows(spark):
    totals = make_varied_totals(spark)
    restated = totals.filter("transaction_amount < 20").withColumn(
        "transaction_count", lit(2).cast("long")
    )
    initial_flows = with_history_metadata(daily.long_flows(totals))
    restated_flows = with_history_metadata(daily.long_flows(restated)).withColumn(
        "_insert_time", expr("_insert_time + INTERVAL 1 DAY")
    )
    report = reports.merged_initial(initial_flows.union(restated_flows))
    assert measure_shuffle_ratio(report.collect, initial_flows, "row_key") < 0.2
    assert (
        collect_rows(report, "transaction_count")
        == [(1,)] * initial_flows.select("row_key").distinct().count()
    )


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_duplicate_keys_are_never_classified_as_unique(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(300).selectExpr(
        "id", "CASE WHEN id >= 60 THEN id WHEN id >= 2 THEN id div 2 END AS key"
    )
    unique_df, possible_duplicates_df = versions.split_by_key_uniqueness(df, ["key"])
    assert min(collect_rows(unique_df, "id")) >= (60,)
    assert collect_rows(unique_df.union(possible_duplicates_df)) == collect_rows(df)


@pytest.mark.parametrize(
    ("report", "shown"),
    [
        (reports.log_current, 1_990),
        (reports.log_initial, 1_980),
        (reports.log_history, 2_000),
    ],
)
def test_reports_do_not_shuffle_flows_of_single_run_change_log(spark, report, shown):
    log_columns = {
        change_log.DELETED_COLUMN: expr("int(transaction_amount < 10)"),
        change_log.INSERT_TIME_COLUMN: expr(
            "if(transaction_amount < 20, TIMESTAMP '1900-01-01 00:00:00Z', _insert_time)"
        ),
    }
    log = with_history_metadata(
        daily.build_snapshot_flows(make_varied_totals(spark))
    ).withColumns(log_columns)
    assert measure_shuffle_ratio(report(log).collect, log, "row_key") < 0.2
    assert report(log).count() == shown


def test_current_report_does_not_shuffle_single_version_wide_flows(spark):
    merged = with_history_metadata(daily.wide_flows(make_varied_totals(spark)))
    assert (
        measure_shuffle_ratio(reports.merged_current(merged).collect, merged, "row_key")
        < 0.2
    )


def test_initial_report_does_not_shuffle_single_version_wide_flows(spark):
    merged = with_history_metadata(daily.wide_flows(make_varied_totals(spark)))
    assert (
        measure_shuffle_ratio(reports.merged_initial(merged).collect, merged, "row_key")
        < 0.2
    )
