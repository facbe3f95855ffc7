"""Account reference data: cost centres, marketing codes and owners."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit, when

from flowledger.functions.text import last_characters
from flowledger.operators.intervals import get_bounding_spans
from flowledger.operators.joins import lookup, union_all, without_nulls

DEPOSIT_MASTER = "DDA"
TERM_DEPOSIT_MASTER = "CDA"
LOAN_MASTER = "HL"

# The product for which each account master is the system of record.
MASTER_PRODUCTS = {
    DEPOSIT_MASTER: "DDA",
    TERM_DEPOSIT_MASTER: "CDA",
    LOAN_MASTER: "ILS",
}

# Length of the account number suffix used as the join key between postings and account masters.
ACCOUNT_KEY_LENGTH = 9

ACCOUNT_PRODUCT_COLUMNS = ("account_number", "product_code", "sub_product_code")
VERSION_SPAN_COLUMNS = ("src_eff_from_dttm", "src_eff_to_dttm")
SPAN_COLUMNS = ("effective_from_datetime", "effective_to_datetime")


def build_cost_centre_map(account_versions: DataFrame) -> DataFrame:
    """Return the effective time span for each account and cost centre.

    A span runs from the first to the last version, including any gaps. Spans therefore overlap when
    an account leaves a cost centre and later returns to it.
    """
    master_product = create_map(
        *(lit(code) for pair in MASTER_PRODUCTS.items() for code in pair)
    )[col("acc_type")]
    key = col("account_key").cast("string")
    account_number = when(
        col("acc_type") == LOAN_MASTER, last_characters(key, ACCOUNT_KEY_LENGTH)
    ).otherwise(key)
    versions_df = (
        account_versions.filter(col("product_code") == master_product)
        .withColumn("account_number", account_number)
        .withColumnsRenamed(dict(zip(VERSION_SPAN_COLUMNS, SPAN_COLUMNS)))
    )
    return get_bounding_spans(
        versions_df,
        ["account_number", "bsb", "acc_type", "sub_product_code", "cost_centre"],
        *SPAN_COLUMNS,
    )


def marketing_codes(deposit_accounts: DataFrame) -> DataFrame:
    """Return the distinct marketing codes for each account."""
    return deposit_accounts.select("account_number", "marketing_code").distinct()


def filter_ownership_links(account_owners: DataFrame) -> DataFrame:
    """Filter customer-account links to legal owners, excluding agents."""
    return account_owners.filter(col("legal_owner_indicator") == "Y")


def get_legal_owners(account_owners: DataFrame) -> DataFrame:
    """Return distinct (account, legal owner) pairs, excluding null owner IDs."""
    return (
        without_nulls(filter_ownership_links(account_owners), "ocv_id")
        .select("account_number", "ocv_id")
        .distinct()
    )


def sum_customer_flags(customer_flags: DataFrame) -> DataFrame:
    """Sum flags into one `flag_total` per customer and summary date, since a customer may have multiple rows."""
    return customer_flags.groupBy("ocv_id", "summary_date").agg(
        F.sum("all_retail_mfi_flag").alias("flag_total")
    )


def to_yes_no_flag(flag_total: Column) -> Column:
    """Return Y if `flag_total` is positive and N otherwise, including when it is null."""
    return when(flag_total > 0, "Y").otherwise("N")


def owner_flags(
    deposit_accounts: DataFrame,
    account_owners: DataFrame,
    customer_flags: DataFrame,
    month_end: date,
) -> DataFrame:
    """Compute the Y/N main financial institution (MFI) flag per account and marketing code.

    The flag is Y if the bank was a legal owner's MFI at `month_end`. Accounts without a legal owner
    are excluded. Each table is reduced to one row per key before joining to prevent fan-out.
    """
    flag_totals_df = sum_customer_flags(
        customer_flags.filter(col("summary_date") == month_end)
    )
    account_flags_df = (
        lookup(filter_ownership_links(account_owners), flag_totals_df, ["ocv_id"])
        .groupBy(*ACCOUNT_PRODUCT_COLUMNS)
        .agg(to_yes_no_flag(F.sum("flag_total")).alias("all_retail_mfi_flag"))
    )
    return lookup(
        deposit_accounts.distinct(), account_flags_df, ACCOUNT_PRODUCT_COLUMNS, "inner"
    )


def combine_unambiguous_flags(flag_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Combine `owner_flags` results into Boolean columns named after the keys of `flag_dfs`.

    A flag is null unless the account has exactly one row in the corresponding DataFrame.
    """
    combined_df = union_all(
        df.select(
            *ACCOUNT_PRODUCT_COLUMNS, (col("all_retail_mfi_flag") == "Y").alias(name)
        )
        for name, df in flag_dfs.items()
    )
    unambiguous_flags = (
        when(count(name) == 1, F.max(name)).alias(name) for name in flag_dfs
    )
    return combined_df.groupBy(*ACCOUNT_PRODUCT_COLUMNS).agg(*unambiguous_flags)
