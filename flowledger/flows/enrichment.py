"""Enrich transactions with their date, flow direction, institutions and owner flag."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, xxhash64

from flowledger.flows.dimensions import TYPE_AND_FLAG
from flowledger.functions.money import direction
from flowledger.functions.text import empty_to_null
from flowledger.functions.time import utc_date
from flowledger.operators.joins import all_of, lookup, add_bloom_filter_flag
from flowledger.runs import Run
from flowledger.session import run_concurrently
from flowledger.sources.schemas import FLOW_SIDE_COLUMNS
from flowledger.staging.accounts import ACCOUNT_PRODUCT_COLUMNS, to_yes_no_flag
from flowledger.staging.shape import KNOWN_OWNER_FLAG_COLUMN
from flowledger.staging.transactions import FLOW_SOURCES, DayRange, Staging

# BSBs reported as separate institutions in flows, overriding their names in the BSB directory.
BSB_NAME_OVERRIDES = {"027100": "Harrowmere Bank (Plus)"}


def build_institution_lookup(
    bsb_directory: DataFrame, overrides: Mapping[str, str] = BSB_NAME_OVERRIDES
) -> DataFrame:
    """Return the distinct institution names per BSB. `interest_rate` is null because no source supplies it."""
    name = col("fi_name")
    for bsb, new_name in overrides.items():
        name = when(col("bsb_number") == bsb, new_name).otherwise(name)
    institutions = bsb_directory.select("bsb_number", name.alias("fi")).distinct()
    return institutions.withColumn("interest_rate", lit(None).cast("string"))


def enrich_transactions(
    transactions: DataFrame, owner_flags: DataFrame, institutions: DataFrame
) -> DataFrame:
    """Left join transactions to their owner flags and their source and destination institutions.

    Returns one row per transaction and combination of matches. Unmatched lookups yield null, and
    `fully_matched` is true if all three matched. Empty codes are valid join keys, so they are converted
    to null only after the joins.
    """
    df = _with_owner_flags(
        transactions,
        owner_flags.select(*ACCOUNT_PRODUCT_COLUMNS, "all_retail_mfi_flag"),
    )
    for side in ("src", "dst"):
        directory = institutions.selectExpr(
            "bsb_number",
            f"fi AS {side}_fi",
            f"interest_rate AS {side}_interest_rate",
            f"true AS {side}_listed",
        )
        df = lookup(df, directory, {"bsb_number": f"{side}_bsb_number"})
    return df.select(
        utc_date("transaction_datetime").alias("transaction_date"),
        direction().alias("flow_direction"),
        *(empty_to_null(name).alias(name) for name in FLOW_SIDE_COLUMNS),
        *TYPE_AND_FLAG,
        "transaction_amount",
        "transaction_src",
        all_of(
            map(isnotnull, ("all_retail_mfi_flag", "src_listed", "dst_listed"))
        ).alias("fully_matched"),
    )


def enrich_transactions_for_run(
    staging: Staging, run: Run, days: DayRange | None = None
) -> DataFrame:
    """Return the enriched transactions for `run`. Most legs already get their owner flag during labelling."""
    staging.ledgers.check(FLOW_SOURCES)
    transactions, owner_flags = run_concurrently(
        staging.ledgers.spark,
        lambda: staging.transactions(run, days, flagged=True),
        lambda: staging.staged_owner_flags(run),
    )
    return enrich_transactions(
        transactions,
        owner_flags,
        build_institution_lookup(staging.ledgers["bsb_directory"]),
    )


def _with_owner_flags(transactions: DataFrame, owner_flags: DataFrame) -> DataFrame:
    """Add owner flags, skipping the join for rows that already have one or that the Bloom filter rules out."""
    join_keys = {name: f"src_{name}" for name in ACCOUNT_PRODUCT_COLUMNS}
    if KNOWN_OWNER_FLAG_COLUMN not in transactions.columns:
        return lookup(transactions, owner_flags, join_keys)
    key_hashes = owner_flags.select(xxhash64(*ACCOUNT_PRODUCT_COLUMNS).alias("hash"))
    probed = add_bloom_filter_flag(
        transactions, xxhash64(*join_keys.values()), key_hashes, "_may_be_owned"
    )
    needs_lookup = isnull(KNOWN_OWNER_FLAG_COLUMN) & col("_may_be_owned")
    flag = when(
        isnotnull(KNOWN_OWNER_FLAG_COLUMN),
        to_yes_no_flag(col(KNOWN_OWNER_FLAG_COLUMN).cast("int")),
    )
    resolved = probed.filter(~needs_lookup).withColumn("all_retail_mfi_flag", flag)
    return resolved.unionByName(
        lookup(probed.filter(needs_lookup), owner_flags, join_keys)
    )
