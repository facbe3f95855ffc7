"""Jobs that build the account mappings and normalize the ledgers to a common schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowledger.runs import DEFAULT_RUN, Run
from flowledger.session import resolve_output_folder
from flowledger.sources.ledgers import open_ledgers
from flowledger.staging.classification import LABEL_COLUMNS
from flowledger.staging.legs import CLASSIC, PLUS, filter_closed_days
from flowledger.staging.shape import LEG_COLUMNS
from flowledger.staging.term_deposits import (
    find_corrections,
    find_invalid_date_postings,
)
from flowledger.staging.transactions import Staging
from flowledger.storage.findings import report_findings


def product_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each product and cost centre with the portfolio and product group of every matching rule."""
    return Staging(open_ledgers(spark, source_dir)).classification.orderBy(
        *LABEL_COLUMNS
    )


def account_cost_centre_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map deposit, term-deposit and loan accounts to their cost centres over time."""
    return Staging(open_ledgers(spark, source_dir)).cost_centres


def account_marketing_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map accounts to their marketing codes."""
    return Staging(open_ledgers(spark, source_dir)).marketing_codes


def account_owner_flags(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Flag accounts with a legal owner who used this as their main bank as of the month end before the run."""
    return Staging(open_ledgers(spark, source_dir)).owner_flags(run)


def classic_legs_labelled(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Label the classic core's legs using their account's cost centre as of the transaction time."""
    return _get_labelled_legs(Staging(open_ledgers(spark, source_dir)), CLASSIC, run)


def plus_legs_labelled(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Label the plus core's legs using their branch and their account's marketing code."""
    return _get_labelled_legs(Staging(open_ledgers(spark, source_dir)), PLUS, run)


def deposit_transactions(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Pair payment legs across both cores, enriching each with its counterparty's product."""
    return Staging(open_ledgers(spark, source_dir)).deposits(run)


def build_deposit_transactions_null_safe(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Pair payment legs like `deposit_transactions`, without dropping any because of missing ids."""
    return Staging(open_ledgers(spark, source_dir)).deposits(
        run, keep_unidentified=True
    )


def build_term_deposit_transactions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize current term-deposit postings to the common schema, and report those with an invalid date."""
    ledgers = open_ledgers(spark, source_dir)
    report_findings(
        find_invalid_date_postings(ledgers["td_postings"]),
        f"{resolve_output_folder(spark, output_dir)}/invalid_posting_dates",
        "term-deposit postings have no valid date",
    )
    return Staging(ledgers).term_deposits


def build_term_deposit_corrections(
    spark: SparkSession,
    source_dir: str,
    old_time: datetime = datetime(2024, 5, 1),
    new_time: datetime = datetime(2024, 6, 1),
) -> DataFrame:
    """List the term-deposit postings that were added, corrected or withdrawn between two record times."""
    return find_corrections(
        open_ledgers(spark, source_dir)["td_postings"], old_time, new_time
    )


def build_card_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize posted card debits and credits to the common schema, converting cents to currency units."""
    return Staging(open_ledgers(spark, source_dir)).cards


def all_transactions(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Union deposit, term-deposit and card transactions, and register them as the temp view `all_transactions`."""
    transactions = Staging(open_ledgers(spark, source_dir)).transactions(run)
    transactions.createOrReplaceTempView("all_transactions")
    return transactions


def _get_labelled_legs(staging: Staging, core: str, run: Run) -> DataFrame:
    legs = filter_closed_days(staging.legs, run).filter(col("transaction_src") == core)
    return staging.label(legs, bulk=True).select(*LEG_COLUMNS)
