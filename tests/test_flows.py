"""Tests for enrichment, the three flow layouts and their hashes, and the backfill."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from flowledger.flows.daily import long_flows, build_snapshot_flows, wide_flows
from flowledger.flows.enrichment import build_institution_lookup
from tests.tables import make_source_df, leg, collect_rows


def digest(*parts: object) -> str:
    return sha256("|".join(map(str, parts)).encode()).hexdigest()


@pytest.fixture
def totals(spark):
    def build(*rows: dict):
        defaults = {
            "transaction_date": date(2024, 3, 1),
            "flow_direction": "IN",
            "transaction_amount": Decimal("10.50"),
            "transaction_count": 10,
        }
        return make_source_df(
            spark, "flow_log", [defaults | row for row in rows]
        ).withColumn("fully_matched", lit(True))

    return build


def test_hashes_use_documented_fields(totals):
    totals_df = totals(
        {
            "src_fi": " Straße\xa0",
            "src_portfolio": "é",
            "dst_product_code": "\tdda",
            "transaction_type": "fee",
            "all_retail_mfi_flag": "Y",
        }
    )
    long_key = digest(
        "2024-03-01", "IN", "STRASSE", *[""] * 6, "dda", *[""] * 4, "Y", "fee"
    )
    snapshot_key = digest(
        "2024-03-01", "IN", "STRASSE", "É", *[""] * 9, "dda", *[""] * 4, "Y", "fee"
    )
    assert collect_rows(build_snapshot_flows(totals_df), "row_key", "hash_diff") == [
        (snapshot_key, digest("10.5", "10"))
    ]
    assert collect_rows(long_flows(totals_df), "row_key") == [(long_key,)]


def test_flows_differing_in_case_and_padding_share_key_but_are_not_merged(totals):
    keys = collect_rows(
        build_snapshot_flows(totals({"src_fi": "Bank"}, {"src_fi": "bank "})), "row_key"
    )
    assert len(keys) == 2 and keys[0] == keys[1]


def test_null_date_or_amount_produces_null_hash(totals):
    flows_df = build_snapshot_flows(
        totals({"transaction_date": None, "transaction_amount": None})
    )
    assert collect_rows(flows_df, "row_key", "hash_diff", "transaction_count") == [
        (None, None, 10)
    ]


def test_wide_hash_repeats_interest_count_unless_amount_hashing_is_enabled(totals):
    totals_df = totals({"transaction_type": "INTEREST"}, {"transaction_type": "CHEQUE"})
    for hash_amount, second_part in [(False, "10"), (True, "10.5")]:
        expected = digest("21", *[0] * 20, "10", second_part, *[0] * 6)
        assert collect_rows(wide_flows(totals_df, hash_amount), "hash_diff") == [
            (expected,)
        ]


def test_bsb_name_override_deduplicates_institution_names(spark):
    directory_df = make_source_df(
        spark,
        "bsb_directory",
        [{"bsb_number": bsb, "fi_name": name} for bsb in "12" for name in "AB"],
    )
    assert collect_rows(build_institution_lookup(directory_df, {"1": "Brand"})) == [
        ("1", "Brand", None),
        ("2", "A", None),
        ("2", "B", None),
    ]
