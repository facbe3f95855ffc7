"""Tests for the query plan properties that the jobs rely on with large tables and skewed keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    format_string,
    least,
    lit,
    sequence,
    sha1,
    spark_partition_id,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from flowledger.functions.time import to_utc_ntz
from flowledger.operators import intervals, joins, sequences, versions
from flowledger.quality.payments import match_unkeyed_legs
from flowledger.runs import Run
from flowledger.session import stage_to_parquet
from flowledger.sources.ledgers import Ledgers
from flowledger.staging import jobs, pairing
from flowledger.staging.legs import normalize_legs
from flowledger.staging.transactions import Staging
from flowledger.storage.table import StoredTable
from flowledger.streaming.flows import FlowChangeLog
from flowledger.streaming.legs import LegIngest, LegPairing
from flowledger.streaming.upserts import TransactionUpsert
from tests.tables import make_source_df, leg, collect_rows

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark, settings) -> DataFrame:
    """Return a DataFrame with key 0 in a third of its rows, and disable automatic broadcast joins."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "id div 1000 AS block"
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    rows_per_partition = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_lookup_splits_skewed_key_when_right_side_is_grouped_by_join_key(skewed, how):
    grouped = skewed.groupBy("key").count().filter(col("count") > 0)
    assert max_partition_share(skewed.join(grouped, "key", how)) > 1 / 3
    assert max_partition_share(joins.lookup(skewed, grouped, ["key"], how)) < 0.1


def test_lookup_splits_skewed_key_when_right_side_is_another_lookup(spark, skewed):
    keys = spark.range(NUM_ROWS).toDF("key")
    assert (
        max_partition_share(
            joins.lookup(skewed, joins.lookup(keys, keys, ["key"], "inner"), ["key"])
        )
        < 0.1
    )


def test_not_in_does_not_require_broadcast(spark, skewed):
    unmatched_df = joins.not_in(skewed, spark.range(1, 100).toDF("key"), ["key"])
    assert "Broadcast" not in get_executed_plan(unmatched_df)
    assert max_partition_share(unmatched_df) < 0.1


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: versions.mark_latest(df, ["key"], ["id"], "last"),
        lambda df: versions.with_next_time(df, ["key"], ["block", "id"], "next"),
        lambda df: sequences.with_previous(df, ["key"], col("block"), ["id"], ["id"]),
        lambda df: sequences.with_running_aggregate(
            df, ["key"], col("block"), ["id"], F.sum, {"so_far": col("id")}
        ),
    ],
    ids=["mark_latest", "with_next_time", "with_previous", "running"],
)
def test_ordered_operators_distribute_skewed_key_across_partitions(skewed, operator):
    assert max_partition_share(operator(skewed)) < 0.12


def test_latest_applies_window_group_limit_before_shuffle(skewed):
    assert (
        "WindowGroupLimit"
        in get_executed_plan(versions.latest(skewed, ["key"], ["id"])).split(
            "Exchange"
        )[-1]
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(
        skewed.selectExpr(
            "id", "date_add(DATE '2024-03-01', int(id < 10)) AS transaction_date"
        )
    )
    files = table.read().inputFiles()
    assert sum("2024-03-01" in path for path in files) > 4
    assert sum("2024-03-02" in path for path in files) == 1


def test_labelling_scans_legs_once_with_filter_pushdown_and_column_pruning(
    spark, sample_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    (scan,) = [
        line
        for line in get_executed_plan(
            jobs.classic_legs_labelled(spark, sample_dir)
        ).splitlines()
        if "deposit_legs" in line
    ]
    assert "EqualTo(core,classic)" in scan and "LessThan(transaction_datetime" in scan
    assert "narrative" not in scan


def test_pairing_stages_only_legs_before_cutoff_and_prunes_columns(
    spark, sample_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    legs = Staging(Ledgers(spark, sample_dir)).labelled_legs(Run.parse("2024-04-01"))
    assert spark.read.parquet(*legs.inputFiles()).count() == legs.count()
    (scan,) = [
        line
        for line in get_executed_plan(pairing.find_pairable_payments(legs)).splitlines()
        if "FileScan parquet" in line
    ]
    assert "LessThan(transaction_datetime" in scan
    assert scan.partition("ReadSchema: ")[2].count(":") == 4


def replicate_legs(spark, num_copies: int, *legs: dict) -> DataFrame:
    """Return `num_copies` copies of each leg, with timestamps one microsecond apart."""
    replicated_df = make_source_df(spark, "deposit_legs", legs).withColumn(
        "copy", explode(sequence(lit(1), lit(num_copies)))
    )
    shifted_timestamp = timestamp_micros(
        unix_micros("transaction_datetime") + col("copy")
    )
    return replicated_df.withColumn("transaction_datetime", shifted_timestamp).drop(
        "copy"
    )


def test_pairing_scales_linearly_for_skewed_payment_and_account(spark):
    payment = make_source_df(
        spark,
        "deposit_legs",
        [leg("A", -5, to="B", puid="p"), leg("B", 5, to="A", puid="p")],
    )
    labels = dict.fromkeys(["src_portfolio", "src_product_group"], lit("Retail"))
    legs = normalize_legs(
        payment.union(replicate_legs(spark, 200_000, leg("A", -1, puid="p")))
    ).withColumns(labels)
    assert pairing.pair_transactions(legs).count() == 2 * 200_001


def test_streaming_pairing_scales_linearly_for_skewed_payment_and_account(
    spark, odd_dir, tmp_path
):
    consumer = LegPairing(Ledgers(spark, odd_dir), str(tmp_path))
    out_of_window_leg = leg("B", 1, "2024-03-03T12:00", puid="p")
    skewed_legs = replicate_legs(
        spark, 100_000, leg("A", -1, puid="p"), leg("A", 1, puid="p"), out_of_window_leg
    )
    consumer.apply(
        consumer.prepare(
            skewed_legs.union(
                make_source_df(spark, "deposit_legs", [leg("C", 1, puid="p")])
            )
        ),
        0,
    )
    assert collect_rows(consumer.result().groupBy("credit_account").count()) == [
        ("C", 100_000)
    ]


def count_shuffled_rows(spark, action: Callable[[], None]) -> int:
    """Run `action` and return the total shuffle write records of the stages it triggers."""
    sc = spark.sparkContext
    previous_job_ids = set(sc.statusTracker().getJobIdsForGroup())
    action()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    new_job_ids = set(sc.statusTracker().getJobIdsForGroup()) - previous_job_ids
    stage_ids = {
        stage_id
        for job_id in new_job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store early.
    retained_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in retained_stage_ids
    )


@pytest.mark.parametrize(
    "kind",
    [LegIngest, LegPairing, FlowChangeLog, TransactionUpsert],
    ids=lambda kind: kind.name,
)
def test_micro_batch_shuffle_volume_is_stable_when_history_grows_tenfold(
    spark, odd_dir, tmp_path, settings, kind
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    consumer = kind(Ledgers(spark, odd_dir), str(tmp_path))
    template = make_source_df(spark, kind.source, [leg("A", -1)])

    def measure_batch_shuffle(batch_id: int, size: int) -> int:
        unique_key = sha1(format_string(f"{batch_id}/%d", "number"))
        df = template.withColumn(
            "number", explode(sequence(lit(1), lit(size)))
        ).withColumns(
            {
                **dict.fromkeys(
                    ["transaction_id", "transfer_puid", "key_hash"], unique_key
                ),
                "transaction_date": date_from_unix_date(lit(batch_id)),
            }
        )
        batch = stage_to_parquet(consumer.prepare(df.select(*template.columns)))
        return count_shuffled_rows(spark, lambda: consumer.apply(batch, batch_id))

    _, small_history_shuffle, _, large_history_shuffle = (
        measure_batch_shuffle(batch_id, size)
        for batch_id, size in enumerate([2_000, 20, 18_000, 20])
    )
    assert 0 < large_history_shuffle <= 1.2 * small_history_shuffle < 500


def test_unkeyed_matching_avoids_cartesian_product_for_similar_legs(spark):
    pair = [leg("A", -5, to="B"), leg("B", 5, to="A")]
    skewed_legs = make_source_df(spark, "deposit_legs", pair).withColumn(
        "transaction_id", explode(expr("sequence(1, 100000)").cast("array<string>"))
    )
    later_legs = make_source_df(
        spark,
        "deposit_legs",
        [leg("A", -5, "2024-03-04", to="B"), leg("B", 5, "2024-03-05", to="A")],
    )
    assert collect_rows(
        match_unkeyed_legs(skewed_legs.union(later_legs)), "debit_id", "credit_id"
    ) == [("A/-5/2024-03-04", "B/5/2024-03-05")]


def test_point_in_time_lookup_avoids_cartesian_product_for_nested_intervals(spark):
    minutes = spark.range(NUM_ROWS).withColumn("key", lit("hot"))
    nested_intervals = minutes.filter(col("id") < NUM_ROWS // 2).select(
        "key",
        to_utc_ntz(timestamp_seconds(col("id") * 60)).alias("start"),
        to_utc_ntz(timestamp_seconds((NUM_ROWS - 1 - col("id")) * 60)).alias("end"),
        col("id").alias("depth"),
    )
    facts = minutes.withColumn("moment", timestamp_seconds(col("id") * 60))
    joined_df = intervals.point_in_time_lookup(
        facts, nested_intervals, "key", "moment", "start", "end", "depth"
    )
    assert (
        joined_df.filter(col("depth") == least("id", NUM_ROWS - 1 - col("id"))).count()
        == NUM_ROWS
    )


def test_labelling_uses_shuffled_hash_join_with_accounts_as_build_side(spark, odd_dir):
    plan = get_executed_plan(jobs.classic_legs_labelled(spark, odd_dir))
    (join,) = [
        line
        for line in plan.splitlines()
        if "Join" in line and "_key_account_number" in line
    ]
    assert "ShuffledHashJoin" in join and "BuildRight" in join
