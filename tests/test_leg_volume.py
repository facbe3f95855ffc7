"""Test that legs are packed and shuffled once by account and once by payment, even without broadcast joins."""

from __future__ import annotations

from pyspark.sql.functions import col, sha2, xxhash64

from flowledger.operators import joins
from flowledger.operators.packing import PACKED_COLUMN, pack_strings, get_string_columns
from flowledger.runs import DEFAULT_RUN
from flowledger.session import stage_to_parquet
from flowledger.sources.ledgers import Ledgers
from flowledger.staging import pairing
from flowledger.staging.transactions import Staging
from tests.tables import leg, collect_rows, write_ledgers
from tests.test_scale import count_shuffled_rows
from tests.volumes import measure_shuffle_ratio, make_varied_legs


def test_bulk_account_join_reduces_shuffle_size(spark, tmp_path):
    staging = Staging(
        Ledgers(
            spark,
            write_ledgers(
                tmp_path, deposit_legs=[*make_varied_legs(), leg(None, None)]
            ),
        )
    )
    labelled_df = staging.label(staging.legs, bulk=True)
    assert (
        measure_shuffle_ratio(labelled_df.collect, staging.legs, "src_account_number")
        < 0.85
    )
    assert collect_rows(labelled_df) == collect_rows(staging.label(staging.legs))


def test_only_legs_with_duplicate_ids_are_compared_with_paired_legs(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    payment_legs = [
        leg("A", -5, to="B", puid="p", transaction_id="twice"),
        leg("B", 5, to="A", puid="p"),
    ]
    legs = [
        *payment_legs,
        leg("C", 1, transaction_id="twice"),
        *(leg("D", amount) for amount in range(1_000)),
    ]
    staging = Staging(Ledgers(spark, write_ledgers(tmp_path, deposit_legs=legs)))
    for keep_unidentified in (False, True):
        deposits_df = staging.deposits(DEFAULT_RUN, keep_unidentified)
        assert count_shuffled_rows(spark, deposits_df.collect) < 100
        assert collect_rows(deposits_df, "src_account_number") == [
            ("A",),
            ("B",),
            *[("D",)] * 1_000,
        ]


def test_overloaded_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 4)
    members_df = spark.range(300).select(xxhash64("id").alias("hash"))
    flagged_df = joins.add_bloom_filter_flag(
        spark.range(1_000), xxhash64("id"), members_df, "marked"
    ).filter("marked")
    assert (
        set(range(300))
        < {row_id for (row_id,) in collect_rows(flagged_df, "id")}
        < set(range(1_000))
    )


def test_link_legs_reduces_shuffle_size(spark, tmp_path):
    staging = Staging(
        Ledgers(spark, write_ledgers(tmp_path, deposit_legs=make_varied_legs()))
    )
    legs_df = staging.legs.withColumns(
        dict.fromkeys(["src_portfolio", "src_product_group"], col("src_product_code"))
    )
    skewed_payments = pairing.find_skewed_payments(legs_df)
    duplicate_ids = pairing.find_duplicate_ids(legs_df)
    assert (
        measure_shuffle_ratio(
            lambda: pairing.link_legs(legs_df, skewed_payments, duplicate_ids),
            legs_df,
            "transaction_puid",
        )
        < 0.95
    )


def test_bloom_filter_with_multiple_hashes_per_word_has_low_false_positive_rate(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 256)
    members_df = spark.range(800).select(xxhash64("id").alias("hash"))
    flagged_df = joins.add_bloom_filter_flag(
        spark.range(100_000), xxhash64("id"), members_df, "marked"
    ).filter("marked")
    assert flagged_df.filter("id < 800").count() == 800
    assert flagged_df.filter("id >= 800").count() < 1_000


def test_pairing_shuffles_full_rows_once(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    legs = [leg(account, i, puid=str(i)) for i in range(1_000) for account in "AB"]
    staging = Staging(Ledgers(spark, write_ledgers(tmp_path, deposit_legs=legs)))
    long_ids_df = staging.label(staging.legs).withColumn(
        "transaction_id", sha2("transaction_id", 512)
    )
    pairable_df = stage_to_parquet(long_ids_df.select(*pairing.PAIRABLE_LEG_COLUMNS))
    pairs_df = pairing.pair_legs(pairable_df)
    assert measure_shuffle_ratio(pairs_df.collect, pairable_df, "transaction_puid") < 2
    assert (
        collect_rows(pairs_df, "src_account_number", "dst_account_number")
        == [("A", "B")] * 1_000 + [("B", "A")] * 1_000
    )


def test_account_join_key_is_not_duplicated_in_shuffle(spark, tmp_path):
    staging = Staging(
        Ledgers(spark, write_ledgers(tmp_path, deposit_legs=make_varied_legs()))
    )
    labelled_df = staging.label(staging.legs, bulk=True)
    assert (
        measure_shuffle_ratio(
            labelled_df.collect,
            pack_strings(staging.legs, get_string_columns(staging.legs)),
            PACKED_COLUMN,
        )
        < 1.05
    )
