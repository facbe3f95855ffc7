"""Flows are aggregated, merged and queried without shuffling full-width rows."""

from __future__ import annotations

from pyspark.sql.functions import lit

from flowledger.flows import daily
from flowledger.history import change_log, merge, reports
from flowledger.plans.models import MODELS
from flowledger.runs import DEFAULT_RUN
from flowledger.storage.table import StoredTable
from tests.tables import collect_rows
from tests.volumes import (
    measure_shuffle_ratio,
    with_history_metadata,
    make_varied_totals,
)


def test_merge_shuffles_stored_flows_in_packed_form(spark):
    stored_df = with_history_metadata(daily.long_flows(make_varied_totals(spark)))
    merged_df = merge.merge_rows(
        stored_df, stored_df.filter("transaction_amount < 10"), ["row_key", "hash_diff"]
    )
    assert measure_shuffle_ratio(merged_df.collect, stored_df, "transaction_date") < 0.6
    assert collect_rows(merged_df) == collect_rows(stored_df)


def test_first_snapshot_is_appended_to_change_log_without_shuffle(spark, tmp_path):
    snapshot_table, log_table = (
        StoredTable(spark, str(tmp_path / name)) for name in ("snapshot", "log")
    )
    snapshot_table.replace(daily.build_snapshot_flows(make_varied_totals(spark)))
    flows_df = snapshot_table.read()
    assert (
        measure_shuffle_ratio(
            lambda: change_log.append_snapshot(log_table, flows_df, DEFAULT_RUN),
            flows_df,
            "row_key",
        )
        == 0
    )
    assert collect_rows(log_table.read(), *flows_df.columns) == collect_rows(flows_df)
    assert len(log_table.read().inputFiles()) == len(flows_df.inputFiles())


def test_change_log_reports_limit_shuffle_size(spark):
    log_df = with_history_metadata(
        daily.build_snapshot_flows(make_varied_totals(spark)).withColumn(
            change_log.DELETED_COLUMN, lit(0)
        )
    )
    assert (
        measure_shuffle_ratio(reports.log_current(log_df).collect, log_df, "row_key")
        < 0.65
    )
    assert (
        measure_shuffle_ratio(reports.log_initial(log_df).collect, log_df, "row_key")
        < 0.65
    )


def test_selecting_latest_wide_flow_versions_limits_shuffle_size(spark):
    merged_df = with_history_metadata(daily.wide_flows(make_varied_totals(spark)))
    assert (
        measure_shuffle_ratio(
            reports.merged_current(merged_df).collect, merged_df, "row_key"
        )
        < 0.7
    )


def test_selecting_initial_wide_flow_versions_limits_shuffle_size(spark):
    merged_df = with_history_metadata(daily.wide_flows(make_varied_totals(spark)))
    assert (
        measure_shuffle_ratio(
            reports.merged_initial(merged_df).collect, merged_df, "row_key"
        )
        < 0.7
    )


def test_flows_are_staged_as_zstd_parquet_before_merge(spark):
    totals_df, (wide_flows_model,) = make_varied_totals(spark), (
        model for model in MODELS if model.name == "wide_flows"
    )
    staged_df = wide_flows_model.define(None, DEFAULT_RUN, totals_df)
    assert {path.endswith(".zstd.parquet") for path in staged_df.inputFiles()} == {True}
    assert collect_rows(staged_df) == collect_rows(daily.wide_flows(totals_df))


def test_transaction_aggregation_and_rollup_limit_shuffle_size(spark):
    transactions_df = make_varied_totals(spark)
    assert (
        measure_shuffle_ratio(
            daily.build_snapshot_flows(
                daily.aggregate_flow_totals(transactions_df)
            ).collect,
            transactions_df,
            "transaction_date",
        )
        < 1.3
    )
