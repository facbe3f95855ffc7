"""Extract and aggregate the payments used to build account graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from flowledger.operators.joins import lookup
from flowledger.staging.legs import counterparty_account


def extract_payments(deposit_legs: DataFrame) -> DataFrame:
    """Return debits to other accounts as `payer`, `payee`, `paid_at` and a positive `amount`."""
    return deposit_legs.filter(
        (col("transaction_amount") < 0)
        & (col("account_number") != counterparty_account())
    ).select(
        col("account_number").alias("payer"),
        counterparty_account().alias("payee"),
        col("transaction_datetime").alias("paid_at"),
        (-col("transaction_amount")).alias("amount"),
    )


def aggregate_routes(payments: DataFrame) -> DataFrame:
    """Return the payment count and total amount for each (payer, payee) pair."""
    return payments.groupBy("payer", "payee").agg(
        count("*").alias("payment_count"), F.sum("amount").alias("amount")
    )


def filter_intrabank(df: DataFrame, deposit_accounts: DataFrame) -> DataFrame:
    """Filter to payments or routes whose payer and payee are both accounts at the bank."""
    accounts = deposit_accounts.select("account_number").distinct()
    for join_key in ("payee", "payer"):
        df = lookup(df, accounts, {"account_number": join_key}, "semi")
    return df
