"""Test that each run's flow hashes are written once, directly to the merged table's data files."""

from __future__ import annotations

import pytest

from flowledger.flows import daily
from flowledger.flows.dimensions import HASHES
from flowledger.history import merge
from flowledger.plans.models import MODELS
from flowledger.runs import DEFAULT_SCHEDULE
from flowledger.storage.table import StoredTable
from tests.tables import collect_rows
from tests.volumes import make_varied_totals

APRIL, MAY, JUNE = DEFAULT_SCHEDULE
MODELS_BY_NAME = {model.name: model for model in MODELS}


def test_long_flows_are_merged_without_intermediate_copy(spark, tmp_path):
    totals_df = make_varied_totals(spark, 50)
    table = StoredTable(spark, str(tmp_path))
    flows_df = MODELS_BY_NAME["long_flows"].define(None, APRIL, totals_df)
    assert flows_df.inputFiles() == totals_df.inputFiles()
    merge.merge_flows(table, flows_df, APRIL)
    assert collect_rows(table.read(), *flows_df.columns) == collect_rows(flows_df)
    assert table.unused_folders() == []


def test_merge_failing_after_write_commits_no_rows(spark, tmp_path):
    flows_df = daily.long_flows(make_varied_totals(spark, 50))
    table = StoredTable(spark, str(tmp_path))
    merge.merge_flows(table, flows_df, APRIL)
    rows_before = collect_rows(table.read())
    with pytest.raises(merge.AmbiguousMergeError):
        merge.merge_flows(table, flows_df.union(flows_df), MAY, strict=True)
    reopened_table = StoredTable(spark, str(tmp_path))
    assert collect_rows(
        reopened_table.read()
    ) == rows_before and not reopened_table.holds(MAY.sequence)
    assert len(reopened_table.unused_folders()) == 1


def test_wide_flows_are_staged_without_hash_columns(spark):
    flows_df = MODELS_BY_NAME["wide_flows"].define(
        None, APRIL, make_varied_totals(spark, 50)
    )
    assert set(flows_df.columns) - set(
        spark.read.parquet(*flows_df.inputFiles()).columns
    ) == set(HASHES)
