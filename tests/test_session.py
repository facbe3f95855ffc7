"""Tests for the storage locations of intermediate results."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from flowledger.session import (
    CHECKPOINT_SETTING,
    resolve_output_folder,
    get_shared_folder,
    stage_to_parquet,
    stage_with_count,
    tune_session,
)


def mock_session_without_checkpoints(master: str, **settings: str) -> Mock:
    spark = Mock()
    spark.conf.get = settings.get
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = mock_session_without_checkpoints(
        "yarn", **{CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(
        get_shared_folder(mock_session_without_checkpoints("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_session_without_checkpoints("yarn"))


def test_staged_rows_are_written_to_shared_folder(spark):
    staged_df, matching_count = stage_with_count(spark.range(10), col("id") > 6)
    assert (staged_df.count(), matching_count) == (10, 3)
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )


def test_scratch_folder_is_per_application_and_separate_from_results(spark):
    assert all(
        f"/scratch/{spark.sparkContext.applicationId}/" in path
        for path in stage_to_parquet(spark.range(3)).inputFiles()
    )
    assert resolve_output_folder(spark).startswith(
        f"{get_shared_folder(spark)}/results/"
    )


def test_tune_session_preserves_user_config(spark, settings):
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    assert (
        tune_session(spark).conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "false"
    )
