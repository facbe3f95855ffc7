"""Transformations for term-deposit postings, which the ledger stores with full version history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    format_string,
    isnotnull,
    isnull,
    lit,
    replace,
    struct,
    when,
)

from flowledger.functions.money import signed
from flowledger.functions.text import digits_to_number, last_characters
from flowledger.functions.time import (
    date_from_digits,
    timestamp_literal,
    to_utc_ntz,
    utc_midnight,
)
from flowledger.operators.joins import interval_lookup, lookup
from flowledger.staging.accounts import (
    ACCOUNT_KEY_LENGTH,
    SPAN_COLUMNS,
    TERM_DEPOSIT_MASTER,
)
from flowledger.staging.classification import build_portfolio_lookup
from flowledger.staging.shape import to_transaction_schema

SOURCE_NAME = "Term Deposit"

# Sentinel end date that marks the current version of a record.
OPEN_END_DATE = date(9999, 12, 31)


def get_current_postings(td_postings: DataFrame) -> DataFrame:
    """Return the current (open-ended) posting versions."""
    return td_postings.filter(col("rec_eff_to_ts") == timestamp_literal(OPEN_END_DATE))


def posting_date() -> Column:
    """Parse the posting date, returning null if it is invalid."""
    return date_from_digits(col("txn_post_date"))


def posting_account() -> Column:
    """Return the account number zero-padded to 23 characters, to match the deposit ledgers."""
    return when(isnotnull("acct_number"), format_string("%023d", "acct_number"))


def posting_amount() -> Column:
    """Return the signed posting amount. Any sign other than `+`, including null, negates the amount."""
    return signed("txn_amount", col("txn_amount_sign") == "+")


def find_invalid_date_postings(td_postings: DataFrame) -> DataFrame:
    """Return current postings with a missing or invalid date. These are still staged, with a null timestamp."""
    return get_current_postings(td_postings).filter(posting_date().isNull())


def normalize_term_deposits(td_postings: DataFrame) -> DataFrame:
    """Map current postings to the common column names. Labels are added later."""
    transaction_type = col("tran_type")
    return get_current_postings(td_postings).select(
        utc_midnight(posting_date()).alias("transaction_datetime"),
        lit(SOURCE_NAME).alias("transaction_src"),
        when(transaction_type == "C", "TD_CREDIT")
        .when(transaction_type == "D", "TD_DEBIT")
        .alias("transaction_type"),
        posting_account().alias("src_account_number"),
        replace("acct_bsb", lit("-")).alias("src_bsb_number"),
        col("product_code").alias("src_product_code"),
        col("sub_product_code").alias("src_sub_product_code"),
        posting_amount().alias("transaction_amount"),
    )


def label_term_deposits(
    postings: DataFrame, cost_centres: DataFrame, classification: DataFrame
) -> DataFrame:
    """Convert normalized postings to transactions, labelled by their account's cost centre as of the posting date."""
    with_cost_centre = interval_lookup(
        postings,
        cost_centres.filter(col("acc_type") == TERM_DEPOSIT_MASTER),
        {
            "account_number": last_characters("src_account_number", ACCOUNT_KEY_LENGTH),
            "bsb": digits_to_number(col("src_bsb_number")),
            "sub_product_code": "src_sub_product_code",
        },
        to_utc_ntz("transaction_datetime"),
        *SPAN_COLUMNS,
    )
    join_keys = {
        "product_code": "src_product_code",
        "sub_product_code": "src_sub_product_code",
        "cost_centre": col("cost_centre").cast("string"),
    }
    return to_transaction_schema(
        lookup(with_cost_centre, build_portfolio_lookup(classification), join_keys)
    )


def find_corrections(
    td_postings: DataFrame, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Return the postings that were added, corrected or withdrawn between two record times."""

    def is_effective_at(as_of: datetime) -> Column:
        return timestamp_literal(as_of).between(
            col("rec_eff_from_ts"), col("rec_eff_to_ts")
        )

    version = struct("rec_eff_from_ts", posting_amount().alias("amount"))
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "withdrawn")
        .when(~equal_null("old.amount", "new.amount"), "corrected")
    )
    return (
        td_postings.filter(is_effective_at(old_time) | is_effective_at(new_time))
        .groupBy("posting_id")
        .agg(
            F.max(when(is_effective_at(old_time), version)).alias("old"),
            F.max(when(is_effective_at(new_time), version)).alias("new"),
        )
        .select(
            "posting_id",
            change_kind.alias("change_kind"),
            col("old.amount").alias("old_amount"),
            col("new.amount").alias("new_amount"),
        )
        .filter(isnotnull("change_kind"))
    )
