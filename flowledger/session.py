"""Spark session setup and shared storage for checkpoints, intermediate data and job results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet codec for large tables. Hexadecimal IDs and hashes compress to half the size they do with Snappy.
COMPACT_CODEC = "zstd"

# Settings that only take effect when a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. If `master` is omitted, the spark-submit setting is used."""
    builder = SparkSession.builder.appName("flowledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return tune_session(builder.getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply defaults for any performance settings that are unset. None of them affects query results."""
    defaults = {
        # Split skewed join partitions even if that adds a shuffle for the next operator.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Lower the thresholds: skew is measured by compressed size, and hot-key rows compress better than others.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
        # Preserve parallelism for small tables, which still write one file per date partition.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Constraint propagation takes exponential time for a hash over twenty aliased columns.
        "spark.sql.constraintPropagation.enabled": "false",
        # Run partition discovery with one task per core instead of one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if none is set.

    The folder must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="flowledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_path: str | None = None) -> str:
    """Return `output_path` if given, otherwise a unique path under `results` in the shared folder."""
    return (
        output_path.rstrip("/")
        if output_path
        else f"{get_shared_folder(spark)}/results/{uuid.uuid4().hex}"
    )


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under `scratch/<application id>`, which is safe to delete once the application ends."""
    return f"{get_shared_folder(spark)}/scratch/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder so that it is cheap to reuse and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(
    df: DataFrame,
    read_session: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write `df` to Parquet and read it back. Slower than `materialise`, but gives Spark accurate size statistics.

    A checkpoint inherits the size estimate of its source plan. That estimate is far too high after a
    join, which prevents small results from being broadcast, and it grows without bound in a loop.
    The result is bound to `read_session`, if given.
    """
    path = new_scratch_folder(df.sparkSession)
    df.write.parquet(path, compression=compression)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)


def stage_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Stage `df` to Parquet and compute the aggregate `metric` in the same pass."""
    observation = Observation()
    staged_df = stage_to_parquet(df.observe(observation, metric.alias("value")))
    return staged_df, observation.get["value"]


def stage_with_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Stage `df` to Parquet and count the rows matching `condition` in the same pass."""
    return stage_with_metric(df, count_if(condition))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
