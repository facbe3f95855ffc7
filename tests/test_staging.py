"""Tests for labelling and pairing, using cases small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from flowledger.runs import DEFAULT_RUN, Run
from flowledger.sources.ledgers import Ledgers
from flowledger.staging import jobs
from flowledger.staging.accounts import build_cost_centre_map
from flowledger.staging.cards import label_card_postings, standardise_card_postings
from flowledger.staging.classification import classify_products
from flowledger.staging.legs import filter_closed_days, normalize_legs
from flowledger.staging.pairing import pair_transactions
from flowledger.staging.transactions import Staging
from tests.tables import (
    make_source_df,
    parse_utc,
    sort_rows,
    leg,
    collect_rows,
    write_ledgers,
)


def make_rule_arm(
    arm_id: int, rule_no: int, group: str | None, **conditions: list
) -> dict:
    return {
        "arm_id": arm_id,
        "rule_no": rule_no,
        "v0": "Top",
        "portfolio": f"Rule {rule_no}",
        "product_group": group,
        **conditions,
    }


def version(
    centre: int, start: str, end: str, key: int = 100000001, **overrides
) -> dict:
    effective_period = {
        "src_eff_from_dttm": datetime.fromisoformat(start),
        "src_eff_to_dttm": datetime.fromisoformat(end),
    }
    codes = {
        "acc_type": "DDA",
        "product_code": "DDA",
        "sub_product_code": "EV",
        "bsb": Decimal(111),
    }
    return {
        "account_key": key,
        "cost_centre": centre,
        **effective_period,
        **codes,
        **overrides,
    }


def test_each_rule_uses_first_matching_arm_and_rules_can_overlap(spark):
    sheet = [
        {"bu": "Branches", "profit_centre": 111101},
        {"bu": "Branches", "profit_centre": 222201},
        {"bu": "Branches"},
        {},
    ]
    rules = [
        make_rule_arm(2, 1, None, bu_in=["Branches"]),
        make_rule_arm(1, 1, "Special", bu_in=["Branches"], cost_centre_in=["1111"]),
        make_rule_arm(3, 2, "Others", cost_centre_not_in=["1111", None]),
    ]
    labels = classify_products(
        make_source_df(spark, "product_mapping", sheet * 2),
        make_source_df(spark, "portfolio_rules", rules),
    )
    assert collect_rows(labels, "cost_centre", "portfolio", "product_group") == [
        (None, "Rule 1", None),
        ("1111", "Rule 1", "Special"),
        ("2222", "Rule 1", None),
        ("2222", "Rule 2", "Others"),
    ]


def test_product_classification_is_sorted_by_label(spark, odd_dir):
    labels = [
        tuple(row[:3]) for row in jobs.product_classification(spark, odd_dir).collect()
    ]
    assert labels == sort_rows(labels)


def test_cost_centre_map_closes_gaps_and_truncates_loan_numbers(spark):
    versions = [
        version(1, "2024-01-01", "2024-01-31"),
        version(1, "2024-03-01", "2024-03-31"),
        version(2, "2024-02-01", "2024-02-29", product_code="CDA"),
        version(
            3,
            "2024-02-01",
            "2024-02-29",
            key=700000500001,
            acc_type="HL",
            product_code="ILS",
        ),
    ]
    cost_centre_map = build_cost_centre_map(
        make_source_df(spark, "account_versions", versions)
    ).drop("bsb", "acc_type", "sub_product_code")
    assert collect_rows(cost_centre_map) == [
        ("000500001", 3, datetime(2024, 2, 1), datetime(2024, 2, 29)),
        ("100000001", 1, datetime(2024, 1, 1), datetime(2024, 3, 31)),
    ]


def test_labelling_uses_core_specific_lookups(spark, tmp_path):
    classic_fields = {
        "core": "classic",
        "account_bsb": "020111",
        "product_code": "DDA",
        "sub_product_code": "EV",
    }
    source_dir = write_ledgers(
        tmp_path,
        deposit_legs=[
            leg(f"{100000001:023d}", 1, "2024-03-01", **classic_fields),
            leg(f"{100000001:023d}", 2, "2024-03-10", **classic_fields),
            leg(f"{100000001:023d}", 3, "2024-03-20T00:00:00.000001", **classic_fields),
            leg(f"{500001:023d}", 4, "2024-03-01", **classic_fields),
            leg(
                "400000001",
                5,
                account_bsb="027100",
                sub_product_code="XP",
                marketing_code="OWN",
            ),
        ],
        account_versions=[
            version(1111, "2024-03-01", "2024-03-10"),
            version(2222, "2024-03-10", "2024-03-20"),
            version(1111, "2024-03-01", "2024-03-10", key=500001),
        ],
        deposit_accounts=[{"account_number": "400000001", "marketing_code": "FILED"}],
        product_mapping=[
            {"profit_centre": centre, "deal_type": "DDA", "deal_subtype": code}
            for centre, code in [(1111, "EV"), (2222, "EV"), (7100, "XP|FILED")]
        ],
        portfolio_rules=[
            make_rule_arm(centre, 1, f"Group {centre}", cost_centre_in=[str(centre)])
            for centre in (1111, 2222, 7100)
        ],
    )
    labelled = Staging(Ledgers(spark, source_dir)).labelled_legs(DEFAULT_RUN)
    assert collect_rows(
        labelled, "transaction_amount", "src_product_group", "src_marketing_code"
    ) == [
        (1, "Group 1111", None),
        (2, "Group 1111", None),
        (2, "Group 2222", None),
        (3, None, None),
        # Account master data drops leading zeros, so a short account key never joins to its legs.
        (4, None, None),
        (5, "Group 7100", "OWN"),
    ]
    recent_deposits = Staging(Ledgers(spark, source_dir)).deposits_within(
        DEFAULT_RUN, (date(2024, 3, 10), date.max)
    )
    assert recent_deposits.select("transaction_id").distinct().count() == 2


def test_run_keeps_closed_days_and_replay_also_filters_by_load_time(spark):
    rows = [
        leg("A", 1, "2024-03-01T23:59:59"),
        leg("A", 2, "2024-03-02"),
        leg("A", 3, loaded_at=parse_utc("2024-03-02T09:00")),
    ]
    legs = normalize_legs(make_source_df(spark, "deposit_legs", rows))
    assert collect_rows(
        filter_closed_days(legs, Run.parse("2024-03-02T09:00")), "transaction_amount"
    ) == [(1,), (3,)]
    assert collect_rows(
        filter_closed_days(legs, Run.parse("replay:2024-03-02T09:00")),
        "transaction_amount",
    ) == [(1,)]


@pytest.fixture
def paired(spark):
    """Return a helper that pairs legs, using each account as its portfolio, and collects (amount, dst_portfolio)."""

    def pair_legs(*rows: dict, **options) -> list[tuple]:
        labels = dict.fromkeys(
            ["src_portfolio", "src_product_group"], col("src_account_number")
        )
        legs = normalize_legs(make_source_df(spark, "deposit_legs", rows)).withColumns(
            labels
        )
        return collect_rows(
            pair_transactions(legs, **options), "transaction_amount", "dst_portfolio"
        )

    return pair_legs


DEBIT = leg("A", -5, to="B", puid="p")
CREDIT = leg("B", 5, to="A", puid="p", core="classic")


def test_fee_leg_is_paired_but_excluded_from_leg_count(paired):
    assert paired(DEBIT, CREDIT, leg("A", -1, puid="p")) == [
        (-5, "B"),
        (-1, "B"),
        (5, "A"),
        (5, "A"),
    ]


def test_duplicate_leg_leaves_payment_unpaired(paired):
    assert paired(DEBIT, DEBIT, CREDIT) == [(-5, None), (-5, None), (5, None)]


def test_unpaired_leg_sharing_paired_id_is_dropped_only_in_same_core(paired):
    same_id_legs = [
        leg("C", amount, transaction_id=DEBIT["transaction_id"], core=core)
        for amount, core in [(1, "plus"), (2, "classic")]
    ]
    assert paired(DEBIT, CREDIT, *same_id_legs) == [(-5, "B"), (2, None), (5, "A")]


def test_null_ids_drop_unpaired_legs_unless_keep_unidentified_is_set(paired):
    leg_without_id = leg("C", 1, transaction_id=None)
    leg_with_id = leg("C", 2)
    assert paired(leg_without_id, leg_with_id) == [(1, None), (2, None)]
    assert paired(DEBIT, CREDIT, leg_without_id, leg_with_id) == [
        (-5, "B"),
        (2, None),
        (5, "A"),
    ]
    legs = (DEBIT | {"transaction_id": None}, CREDIT, leg_without_id, leg_with_id)
    assert paired(*legs) == [(-5, "B"), (5, "A")]
    assert paired(*legs, keep_unidentified=True) == [
        (-5, "B"),
        (1, None),
        (2, None),
        (5, "A"),
    ]


def test_keep_unidentified_treats_empty_id_as_null(paired):
    legs = [
        row | {"transaction_id": ""}
        for row in (DEBIT, CREDIT, leg("C", 1), leg("C", 2))
    ]
    assert paired(*legs) == [(-5, "B"), (5, "A")]
    assert paired(*legs, keep_unidentified=True) == [
        (-5, "B"),
        (1, None),
        (2, None),
        (5, "A"),
    ]


def test_card_labelling_requires_exact_product_group_match(spark):
    posting = {
        "mt_type": "C",
        "input_source": "",
        "posting_flag": 0,
        "org": Decimal(210),
        "logo": 10,
        "mt_amount": Decimal(1234),
    }
    postings = standardise_card_postings(
        make_source_df(
            spark, "card_postings", [posting, posting | {"input_source": None}]
        )
    )
    classification = classify_products(
        make_source_df(
            spark,
            "product_mapping",
            [
                {"deal_type": "0210", "deal_subtype": "10"},
                {"deal_type": "DDA", "deal_subtype": "10"},
            ],
        ),
        make_source_df(
            spark, "portfolio_rules", [make_rule_arm(1, 1, "Consumer Cards")]
        ),
    )
    columns = ("src_product_code", "src_portfolio", "transaction_amount")
    assert collect_rows(label_card_postings(postings, classification), *columns) == [
        ("210", None, Decimal("-12.34"))
    ]
    assert collect_rows(
        label_card_postings(postings, classification, "Consumer Cards"), *columns
    ) == [("210", "Rule 1", Decimal("-12.34"))]


def test_term_deposits_with_invalid_posting_date_are_kept_and_reported(spark, tmp_path):
    postings = [
        {
            "posting_id": posting_id,
            "acct_number": -7,
            "txn_post_date": posting_date,
            "rec_eff_to_ts": parse_utc(effective_to),
        }
        for posting_id, posting_date, effective_to in [
            (1, 20240229, "9999-12-31"),
            (2, 20240230, "9999-12-31"),
            (3, 20240230, "2024-05-01"),
        ]
    ]
    transactions = jobs.build_term_deposit_transactions(
        spark, write_ledgers(tmp_path, td_postings=postings), str(tmp_path / "out")
    )
    assert (
        collect_rows(transactions, "src_account_number")
        == [("-0000000000000000000007",)] * 2
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out" / "invalid_posting_dates")),
        "posting_id",
    ) == [(2,)]


def test_build_all_transactions_registers_view(spark, odd_dir):
    assert (
        jobs.all_transactions(spark, odd_dir, DEFAULT_RUN).count()
        == spark.table("all_transactions").count()
    )
