"""Double-entry checks for internal (intra-bank) payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from flowledger.functions.money import sum_inflow, sum_outflow, total
from flowledger.functions.time import time_bucket, utc_date, within_tolerance
from flowledger.operators.joins import lookup, without_nulls
from flowledger.operators.versions import get_top_n_per_key
from flowledger.session import materialise
from flowledger.staging.legs import PAYMENT_ID_COLUMNS, counterparty_account, payment_id
from flowledger.staging.pairing import LEG_KEY, get_pairable_legs, get_unpaired_legs

# Join key shared by the debit and credit legs of a transfer.
TRANSFER = ("debit_account", "credit_account", "amount")


def find_leg_exceptions(
    deposit_legs_df: DataFrame, deposit_accounts_df: DataFrame
) -> DataFrame:
    """Return payments to internal accounts with missing, duplicate or unbalanced legs."""
    legs_df = deposit_legs_df.withColumn("transaction_puid", payment_id()).filter(
        col("transaction_puid") != ""
    )
    internal_accounts_df = deposit_accounts_df.select(
        "account_number", lit(True).alias("internal")
    ).distinct()
    payments_df = (
        lookup(
            legs_df, internal_accounts_df, {"account_number": counterparty_account()}
        )
        .groupBy("transaction_puid")
        .agg(
            count("internal").alias("internal_legs"),
            count("*").alias("leg_count"),
            count("transaction_id").alias("identified_legs"),
            count_distinct("core", "transaction_id").alias("identities"),
            (F.min("account_number") != F.max("account_number")).alias(
                "several_accounts"
            ),
            total().alias("net_amount"),
            F.min("transaction_datetime").alias("first_time"),
        )
    )
    problem = (
        when(col("leg_count") == 1, "single_leg")
        .when(col("identities") < col("identified_legs"), "repeated_leg")
        .when(~coalesce("several_accounts", lit(False)), "one_account")
        .when(col("net_amount") != 0, "unbalanced")
    )
    return payments_df.filter((col("internal_legs") > 0) & problem.isNotNull()).select(
        "transaction_puid",
        problem.alias("problem"),
        "leg_count",
        "net_amount",
        "first_time",
    )


def summarise_pairing_losses(labelled_legs_df: DataFrame) -> DataFrame:
    """Summarise labelled legs missing from both the paired and unpaired outputs, per core, day and reason."""
    pairable_df, paired_legs_have_ids = get_pairable_legs(labelled_legs_df)
    paired_ids_df = pairable_df.select(
        *LEG_KEY, lit(True).alias("id_is_paired")
    ).distinct()
    # `paired_identified` is null if no legs are paired, in which case none are dropped.
    reason = (
        when(col("id_is_paired"), "id_of_paired_leg")
        .when(isnull("transaction_id") & isnotnull("paired_identified"), "missing_id")
        .when(~col("paired_identified"), "paired_leg_without_id")
    )
    return (
        lookup(get_unpaired_legs(labelled_legs_df), paired_ids_df, LEG_KEY)
        .withColumn("paired_identified", paired_legs_have_ids)
        .withColumn("reason", reason)
        .filter(isnotnull("reason"))
        .groupBy(
            "transaction_src",
            utc_date("transaction_datetime").alias("transaction_date"),
            "reason",
        )
        .agg(count("*").alias("leg_count"), sum_inflow(), sum_outflow())
    )


def match_unkeyed_legs(
    deposit_legs_df: DataFrame, tolerance: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Match debits and credits without a payment ID by accounts, amount and time, keeping only one-to-one matches.

    Legs are grouped into time buckets as wide as the tolerance. The matches within a bucket always extend
    from one of its ends, so its two earliest and two latest legs are enough to distinguish zero, one and
    multiple matches. Each leg is therefore compared with at most twelve others, regardless of key skew.
    """
    legs_df = _get_unkeyed_legs(deposit_legs_df).withColumn(
        "block", time_bucket(unix_micros("leg.time"), tolerance)
    )
    bucket_keys = [*TRANSFER, "block", "is_debit"]
    candidates_df = materialise(
        get_top_n_per_key(legs_df, bucket_keys, [asc("leg")], 2)
        .union(get_top_n_per_key(legs_df, bucket_keys, [desc("leg")], 2))
        .distinct()
    )

    candidate_bucket = explode(sequence(col("block") - 1, col("block") + 1))
    debits_df = candidates_df.filter("is_debit").select(
        *TRANSFER, candidate_bucket.alias("block"), col("leg").alias("debit")
    )
    credits_df = candidates_df.filter(~col("is_debit")).select(
        *TRANSFER, "block", col("leg").alias("credit")
    )
    return (
        lookup(
            debits_df,
            credits_df,
            [*TRANSFER, "block"],
            "inner",
            where=within_tolerance("debit.time", "credit.time", tolerance),
        )
        .withColumn(
            "fitting_credits", count("*").over(Window.partitionBy(*TRANSFER, "debit"))
        )
        .withColumn(
            "fitting_debits", count("*").over(Window.partitionBy(*TRANSFER, "credit"))
        )
        .filter((col("fitting_credits") == 1) & (col("fitting_debits") == 1))
        .select(*_side_columns("debit"), *_side_columns("credit"), "amount")
    )


def _get_unkeyed_legs(deposit_legs_df: DataFrame) -> DataFrame:
    """Return the distinct legs that have no payment ID, with their derived transfer key."""
    account = col("account_number")
    amount = col("transaction_amount")
    leg = struct(
        col("transaction_datetime").alias("time"),
        "core",
        col("transaction_id").alias("id"),
    )
    return (
        without_nulls(deposit_legs_df, "transaction_id", "transaction_datetime")
        .filter(
            (concat_ws("", *PAYMENT_ID_COLUMNS) == "")
            & (account != counterparty_account())
            & (amount != 0)
        )
        .select(
            when(amount < 0, account)
            .otherwise(counterparty_account())
            .alias("debit_account"),
            when(amount < 0, counterparty_account())
            .otherwise(account)
            .alias("credit_account"),
            F.abs(amount).alias("amount"),
            (amount < 0).alias("is_debit"),
            leg.alias("leg"),
        )
        .distinct()
    )


def _side_columns(side: str) -> list[Column]:
    leg = col(side)
    return [
        leg["core"].alias(f"{side}_core"),
        leg["id"].alias(f"{side}_id"),
        col(f"{side}_account"),
        leg["time"].alias(f"{side}_time"),
    ]
