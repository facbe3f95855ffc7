"""Helpers for measuring shuffle write volume and generating synthetic flows and legs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from decimal import Decimal
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowledger.functions.time import timestamp_literal
from flowledger.history.merge import AUDIT_COLUMNS
from flowledger.runs import DEFAULT_RUN
from flowledger.session import stage_to_parquet
from flowledger.sources.schemas import FLOW_SIDE_COLUMNS
from tests.tables import make_source_df, leg

CODES = [None, "EV", "DDA", "STD01", "PROMO24", "Retail savings"]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle bytes written by all stages that `action` triggers."""
    tracker = spark.sparkContext.statusTracker()
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    new_job_ids = set(tracker.getJobIdsForGroup()) - existing_job_ids
    stage_ids = filter(
        tracker.getStageInfo,
        {sid for jid in new_job_ids for sid in tracker.getJobInfo(jid).stageIds},
    )
    return sum(
        jvm_context.statusStore().lastStageAttempt(sid).shuffleWriteBytes()
        for sid in stage_ids
    )


def measure_shuffle_ratio(
    action: Callable[[], object], df: DataFrame, partition_key: str
) -> float:
    """Return the ratio of bytes shuffled by `action` to those from repartitioning `df` by `partition_key`."""
    spark = df.sparkSession
    return measure_shuffle_bytes(spark, action) / measure_shuffle_bytes(
        spark, df.repartition(partition_key).collect
    )


def make_varied_totals(spark: SparkSession, num_rows: int = 2_000) -> DataFrame:
    rng = Random(1)
    defaults = {
        "transaction_date": date(2024, 3, 1),
        "flow_direction": "IN",
        "transaction_count": 1,
    }
    rows = [
        {
            **defaults,
            **{name: rng.choice(CODES) for name in FLOW_SIDE_COLUMNS},
            "transaction_amount": Decimal(i),
        }
        for i in range(num_rows)
    ]
    return stage_to_parquet(
        make_source_df(spark, "flow_log", rows)
        .withColumn("fully_matched", lit(True))
        .coalesce(1)
    )


def with_history_metadata(flows_df: DataFrame) -> DataFrame:
    """Add the merged history table's audit columns to `flows_df` and stage the result to Parquet."""
    return stage_to_parquet(
        flows_df.withColumns(
            dict.fromkeys(AUDIT_COLUMNS, timestamp_literal(DEFAULT_RUN.time))
        )
    )


def make_varied_legs(num_rows: int = 4_000) -> list[dict]:
    rng = Random(1)
    code_columns = (
        "transaction_type",
        "transaction_status",
        "product_code",
        "sub_product_code",
        "marketing_code",
    )
    return [
        leg(
            f"{rng.randrange(10**9):023}",
            i,
            puid=str(i),
            **{name: rng.choice(CODES) for name in code_columns},
        )
        for i in range(num_rows)
    ]
