"""Join fan-out and coverage checks for the lookup tables that label transactions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from flowledger.functions.money import multiply_amount, total
from flowledger.operators.intervals import find_overlapping_pairs
from flowledger.operators.joins import lookup, without_nulls
from flowledger.staging.accounts import SPAN_COLUMNS
from flowledger.staging.legs import LABEL_INPUT_COLUMNS


def find_label_fanout(
    legs_df: DataFrame, apply_labels: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return accounts whose standardised legs fan out in `apply_labels`, with the overcounted rows and amount."""
    grouped_df = legs_df.groupBy(*LABEL_INPUT_COLUMNS).agg(
        count("*").alias("legs"), total(F.abs("transaction_amount")).alias("amount")
    )
    fanout_df = (
        apply_labels(grouped_df)
        .groupBy(*grouped_df.columns)
        .agg(count("*").alias("copies"))
    )
    extra_copies = col("copies") - 1
    return (
        fanout_df.groupBy(
            col("transaction_src").alias("core"),
            col("src_account_number").alias("account_number"),
        )
        .agg(
            F.sum("legs").alias("leg_count"),
            F.sum(when(extra_copies > 0, col("legs"))).alias("multiplied_count"),
            F.max("copies").alias("max_copies"),
            F.sum(col("legs") * extra_copies).alias("extra_rows"),
            F.sum(multiply_amount("amount", extra_copies)).alias("extra_amount"),
        )
        .filter(col("max_copies") > 1)
    )


def compute_lookup_coverage(
    transactions_df: DataFrame, bsb_directory_df: DataFrame
) -> DataFrame:
    """Summarise transactions with a missing label or an unknown BSB, per ledger and product."""
    for side in ("src", "dst"):
        known_bsbs_df = bsb_directory_df.select(
            "bsb_number", lit(True).alias(f"{side}_listed")
        ).distinct()
        transactions_df = lookup(
            transactions_df, known_bsbs_df, {"bsb_number": f"{side}_bsb_number"}
        )
    is_unlabelled = isnull("src_portfolio")
    return transactions_df.groupBy(
        "transaction_src", "src_product_code", "src_sub_product_code"
    ).agg(
        count("*").alias("row_count"),
        count_if(is_unlabelled).alias("no_portfolio_count"),
        total(when(is_unlabelled, F.abs("transaction_amount"))).alias(
            "no_portfolio_amount"
        ),
        count_distinct(when(is_unlabelled, col("src_account_number"))).alias(
            "no_portfolio_accounts"
        ),
        count_if(~is_unlabelled & isnull("src_product_group")).alias("no_group_count"),
        *(
            count_if(isnotnull(f"{side}_bsb_number") & isnull(f"{side}_listed")).alias(
                f"unknown_{side}_bsb_count"
            )
            for side in ("src", "dst")
        ),
    )


def find_overlapping_cost_centres(cost_centres_df: DataFrame) -> DataFrame:
    """Return pairs of cost centres whose validity periods overlap for the same account."""
    account_keys = ["account_number", "bsb", "acc_type", "sub_product_code"]
    start_column, end_column = SPAN_COLUMNS
    return find_overlapping_pairs(
        without_nulls(cost_centres_df, *cost_centres_df.columns),
        account_keys,
        start_column,
        end_column,
    ).select(
        *account_keys,
        least("first.cost_centre", "second.cost_centre").alias("cost_centre_a"),
        greatest("first.cost_centre", "second.cost_centre").alias("cost_centre_b"),
        col(f"second.{start_column}").alias("overlap_from"),
        least(f"first.{end_column}", f"second.{end_column}").alias("overlap_to"),
    )
