"""Owner flags are attached to legs during labelling and match the flags from a separate lookup."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from flowledger.flows.enrichment import (
    enrich_transactions,
    enrich_transactions_for_run,
    build_institution_lookup,
)
from flowledger.plans.models import SNAPSHOT
from flowledger.plans.warehouse import Warehouse
from flowledger.quality.jobs import source_to_flow_reconciliation
from flowledger.runs import DEFAULT_SCHEDULE
from flowledger.sources.ledgers import Ledgers
from flowledger.staging.legs import normalize_legs
from flowledger.staging.pairing import pair_transactions
from flowledger.staging.shape import (
    KNOWN_OWNER_FLAG_COLUMN,
    TRANSACTION_COLUMNS,
    to_transaction_schema,
)
from flowledger.staging.transactions import Staging
from tests.tables import make_source_df, leg, collect_rows, write_ledgers
from tests.test_scale import count_shuffled_rows

APRIL, MAY, JUNE = DEFAULT_SCHEDULE
NUM_LEGS = 2_000

# One shuffle of the leg ids, one by account and one by payment.
MAX_SHUFFLE_RATIO = 3


@pytest.fixture
def source_dir(tmp_path, settings) -> str:
    """Write source tables covering account skew, duplicate join keys and missing owners.

    Includes a hot account, a cold one with the same suffix, one with two marketing codes and one with no owner.
    """
    # An inactive account with a very long synthetic number makes the flags table too large to broadcast.
    inactive_account = Random(1).randbytes(100_000).hex()
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    product = {"product_code": "DDA", "sub_product_code": "EV"}
    hot_account = "2000000001"
    cold_account = "1000000001"
    april_owner, may_owner, unflagged_owner = range(3)
    owners = {
        hot_account: april_owner,
        cold_account: may_owner,
        "twice": may_owner,
        inactive_account: unflagged_owner,
    }
    marketing_codes = [
        (hot_account, "A"),
        (cold_account, "A"),
        ("twice", "A"),
        ("twice", "B"),
        ("ownerless", "A"),
        (inactive_account, "A"),
    ]
    accounts = [hot_account] * NUM_LEGS + [cold_account, "twice", "ownerless"]
    return write_ledgers(
        tmp_path / "sources",
        deposit_legs=[
            leg(account, i, transaction_type=account, **product)
            for i, account in enumerate(accounts)
        ],
        deposit_accounts=[
            {"account_number": account, "marketing_code": code, **product}
            for account, code in marketing_codes
        ],
        account_owners=[
            {
                "account_number": account,
                "ocv_id": owner,
                "legal_owner_indicator": "Y",
                **product,
            }
            for account, owner in owners.items()
        ],
        customer_flags=[
            {
                "ocv_id": owner,
                "summary_date": run.previous_month_end,
                "all_retail_mfi_flag": 1,
            }
            for owner, run in [(april_owner, MAY), (may_owner, JUNE)]
        ],
    )


def expected_flags(hot_flag: str, other_flag: str) -> list[tuple]:
    return [
        ("1000000001", other_flag, 1),
        ("2000000001", hot_flag, NUM_LEGS),
        ("ownerless", None, 1),
        ("twice", other_flag, 4),
    ]


def test_each_run_gets_its_own_flags_without_reshuffling_legs(
    spark, source_dir, tmp_path
):
    warehouse = Warehouse(Staging(Ledgers(spark, source_dir)), str(tmp_path))
    shuffled_rows = count_shuffled_rows(
        spark, lambda: warehouse.run(MAY, JUNE, select=[SNAPSHOT, "all_transactions"])
    )
    assert shuffled_rows < (MAX_SHUFFLE_RATIO + 1) * NUM_LEGS
    columns = ("transaction_type", "all_retail_mfi_flag", "transaction_count")
    assert collect_rows(
        warehouse.table(SNAPSHOT).as_of(MAY.sequence).read(), *columns
    ) == expected_flags("Y", "N")
    assert collect_rows(warehouse.table(SNAPSHOT).read(), *columns) == expected_flags(
        "N", "Y"
    )
    assert tuple(spark.table("all_transactions").columns) == TRANSACTION_COLUMNS


def test_enrichment_shuffles_only_legs_with_missing_flags(spark, source_dir):
    enriched_df = enrich_transactions_for_run(Staging(Ledgers(spark, source_dir)), JUNE)
    assert count_shuffled_rows(spark, enriched_df.collect) < NUM_LEGS / 4
    assert collect_rows(
        enriched_df.groupBy("transaction_type", "all_retail_mfi_flag").count()
    ) == expected_flags("N", "Y")


def test_reconciliation_does_not_shuffle_legs_for_flag_lookup(spark, source_dir):
    results = []
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: results.extend(
            source_to_flow_reconciliation(spark, source_dir).collect()
        ),
    )
    assert shuffled_rows < (MAX_SHUFFLE_RATIO + 1) * NUM_LEGS
    (row,) = results
    assert (row.source_count, row.staged_count, row.enriched_count) == (
        NUM_LEGS + 3,
        NUM_LEGS + 4,
        NUM_LEGS + 6,
    )


def test_pairing_preserves_per_leg_flags_in_multi_leg_payments(spark):
    legs_with_fee = [
        leg("A", -5, to="B", puid="p"),
        leg("B", 5, to="A", puid="p"),
        leg("A", -1, puid="p"),
    ]
    batch_legs = [leg(account, 7, to="E", puid="batch") for account in "ACD"]
    labels = dict.fromkeys(["src_portfolio", "src_product_group"], lit("Retail"))
    legs_df = normalize_legs(
        make_source_df(spark, "deposit_legs", legs_with_fee + batch_legs)
    ).withColumns(labels)
    paired_df = pair_transactions(
        legs_df.withColumn(KNOWN_OWNER_FLAG_COLUMN, col("src_account_number") == "A")
    )
    assert collect_rows(paired_df, "src_account_number", KNOWN_OWNER_FLAG_COLUMN) == [
        (account, account == "A") for account in "AAABBCD"
    ]


def test_transactions_without_account_owner_are_not_shuffled_for_flag_lookup(
    spark, source_dir
):
    staging = Staging(Ledgers(spark, source_dir))
    transactions_df = spark.range(NUM_LEGS).selectExpr(
        "if(id = 0, 'twice', concat('card/', id)) AS src_account_number",
        "'DDA' AS src_product_code",
        "'EV' AS src_sub_product_code",
        "timestamp_seconds(id) AS transaction_datetime",
        "id AS transaction_amount",
        f"boolean(NULL) AS {KNOWN_OWNER_FLAG_COLUMN}",
    )
    institution_lookup = build_institution_lookup(staging.ledgers["bsb_directory"])
    enriched_df = enrich_transactions(
        to_transaction_schema(transactions_df, KNOWN_OWNER_FLAG_COLUMN),
        staging.staged_owner_flags(JUNE),
        institution_lookup,
    )
    assert count_shuffled_rows(spark, enriched_df.collect) < NUM_LEGS / 4
    assert collect_rows(enriched_df.groupBy("all_retail_mfi_flag").count()) == [
        (None, NUM_LEGS - 1),
        ("Y", 2),
    ]
