"""Runs reuse the pairing shuffles, while each run still pairs only the legs visible to it."""

from __future__ import annotations

from datetime import timedelta
from random import Random

from pyspark.sql.functions import input_file_name, lit

from flowledger.runs import DEFAULT_SCHEDULE, Run
from flowledger.sources.ledgers import Ledgers
from flowledger.staging import pairing
from flowledger.staging.legs import normalize_legs
from flowledger.staging.transactions import Staging
from tests.tables import parse_utc, leg, collect_rows, write_ledgers
from tests.test_scale import replicate_legs, count_shuffled_rows
from tests.volumes import measure_shuffle_bytes

APRIL, MAY, JUNE = DEFAULT_SCHEDULE


def make_two_leg_payments(count: int, day: str = "2024-03-01") -> list[dict]:
    return [
        leg(account, sign * number, day, to=counterparty, puid=f"{day}/{number}")
        for number in range(1, count + 1)
        for account, counterparty, sign in [("A", "B", -1), ("B", "A", 1)]
    ]


def test_next_run_pairs_late_leg_without_reshuffling_two_leg_payments(spark, tmp_path):
    late_legs = [
        leg("C", -7, to="D", puid="p"),
        leg(
            "D",
            7,
            to="C",
            puid="p",
            product_code="X",
            loaded_at=parse_utc("2024-05-01"),
        ),
    ]
    staging = Staging(
        Ledgers(
            spark,
            write_ledgers(
                tmp_path, deposit_legs=make_two_leg_payments(500) + late_legs
            ),
        )
    )
    staging.expect(MAY)
    columns = ("src_account_number", "dst_account_number", "dst_product_code")
    on_time_rows = [("A", "B", None)] * 500 + [("B", "A", None)] * 500
    assert collect_rows(staging.deposits(APRIL), *columns) == [
        *on_time_rows,
        ("C", "D", None),
    ]
    actual = []
    assert (
        count_shuffled_rows(
            spark, lambda: actual.extend(collect_rows(staging.deposits(MAY), *columns))
        )
        < 100
    )
    assert actual == [*on_time_rows, ("C", "D", "X"), ("D", "C", None)]


def test_skewed_payment_legs_stay_distributed_across_files(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    labels = dict.fromkeys(["src_portfolio", "src_product_group"], lit("Retail"))
    legs = (
        normalize_legs(
            replicate_legs(spark, 3 * pairing.SKEW_THRESHOLD, leg("A", -1, puid="p"))
        )
        .withColumns(labels)
        .repartition(32)
    )
    linked = pairing.link_legs(legs, pairing.find_skewed_payments(legs))
    rows_per_file = [
        size
        for (size,) in collect_rows(
            linked.filter("undecided").groupBy(input_file_name()).count(), "count"
        )
    ]
    assert (
        sum(rows_per_file) == 3 * pairing.SKEW_THRESHOLD
        and max(rows_per_file) < pairing.SKEW_THRESHOLD
    )


def test_single_legs_are_not_shuffled_by_payment_id(spark, tmp_path):
    single_legs = [
        leg("C", number, to="D", puid=f"own/{number}" if number % 2 else None)
        for number in range(2_000)
    ]
    staging = Staging(
        Ledgers(
            spark,
            write_ledgers(
                tmp_path, deposit_legs=make_two_leg_payments(5) + single_legs
            ),
        )
    )
    actual = []
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            collect_rows(staging.deposits(MAY), "src_account_number")
        ),
    )
    # Allow for shuffling all transaction IDs, the payment IDs of half the legs, and each leg once by account.
    assert shuffled_rows < 2.75 * len(single_legs)
    assert actual == [("A",)] * 5 + [("B",)] * 5 + [("C",)] * len(single_legs)


def test_run_shuffles_multi_leg_payments_once_to_find_paired_legs(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    payroll = [
        leg(f"staff/{number}", number, to="A", puid="payroll")
        for number in range(1_000)
    ]
    legs_with_duplicate = [
        leg("A", -5, to="B", puid="p"),
        leg("B", 5, to="A", puid="p"),
        *[leg("B", 1, puid="p")] * 2,
    ]
    staging = Staging(
        Ledgers(
            spark, write_ledgers(tmp_path, deposit_legs=payroll + legs_with_duplicate)
        )
    )
    staging.expect(MAY)
    staging.deposits(APRIL)
    actual = []
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            collect_rows(staging.deposits(MAY), "dst_account_number")
        ),
    )
    # One shuffle by payment ID, and one to compare transaction IDs with those of the paired legs.
    assert shuffled_rows < 2.5 * len(payroll)
    assert actual == [("A",)] * (len(payroll) + 3) + [("B",)] * 3


def test_load_timestamps_are_shuffled_only_for_replay_runs(spark, tmp_path):
    rng, start = Random(1), parse_utc("2024-03-02")
    legs = [
        {**row, "loaded_at": start + timedelta(days=30 * rng.random())}
        for row in make_two_leg_payments(1_000)
    ]
    late_leg = leg("C", 1, loaded_at=parse_utc("2024-05-01"))
    staging = Staging(
        Ledgers(spark, write_ledgers(tmp_path, deposit_legs=[*legs, late_leg]))
    )
    counts = []

    def measure_run_shuffle_bytes(run: Run) -> int:
        return measure_shuffle_bytes(
            spark, lambda: counts.append(Staging(staging.ledgers).deposits(run).count())
        )

    live_run = Run(APRIL.time)
    assert measure_run_shuffle_bytes(live_run) < 0.96 * measure_run_shuffle_bytes(APRIL)
    assert (
        counts
        == [staging.deposits(run).count() for run in (live_run, APRIL)]
        == [len(legs) + 1, len(legs)]
    )
