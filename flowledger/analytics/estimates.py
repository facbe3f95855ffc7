"""Approximate analytics using sketches and samples whose size is bounded regardless of ledger volume."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from flowledger.functions.money import direction
from flowledger.functions.text import fingerprint
from flowledger.functions.time import utc_date, utc_month
from flowledger.operators.joins import lookup, without_nulls
from flowledger.operators.versions import get_top_n_per_key
from flowledger.staging.legs import counterparty_account

# 2^14 HyperLogLog registers: 16 KB at most, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Exclusive upper bound on a leg's absolute amount for each size band.
SIZE_BANDS = {"small": 100, "medium": 10_000}


def build_daily_account_sketches(deposit_legs: DataFrame) -> DataFrame:
    """Count legs and build a HyperLogLog sketch of their accounts per core, product and day."""
    return (
        without_nulls(deposit_legs, "account_number", "transaction_datetime").groupBy(
            "core",
            "sub_product_code",
            utc_date("transaction_datetime").alias("transaction_date"),
        )
        # Hash the account number first, because the sketch ignores empty strings.
        .agg(
            count("*").alias("leg_count"),
            hll_sketch_agg(xxhash64("account_number"), HLL_LG_CONFIG_K).alias(
                "accounts"
            ),
        )
    )


def active_accounts(daily_sketches: DataFrame, window_days: int) -> DataFrame:
    """Count legs and estimate distinct accounts over the trailing `window_days`, using only the daily sketches."""
    rolling_window = (
        Window.partitionBy("core", "sub_product_code")
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_sketches = daily_sketches.withColumns(
        {
            "leg_count": F.sum("leg_count").over(rolling_window),
            "accounts": hll_union_agg("accounts").over(rolling_window),
        }
    )
    # Union the sketch with itself to remove its dependence on insertion order, so the estimate is deterministic.
    estimate = hll_sketch_estimate(hll_union("accounts", "accounts"))
    return rolling_sketches.withColumn("active_accounts", estimate).drop("accounts")


def estimate_amount_quantiles(deposit_legs: DataFrame) -> DataFrame:
    """Estimate quantiles of absolute amounts per month, transaction type and direction."""
    estimates = percentile_approx(
        F.abs("transaction_amount").cast("double"),
        list(QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return (
        without_nulls(deposit_legs, "transaction_datetime", "transaction_amount")
        .groupBy(
            utc_month("transaction_datetime").alias("month_start"),
            "transaction_type",
            direction().alias("flow_direction"),
        )
        .agg(
            count("*").alias("leg_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_counterparties(
    deposit_legs: DataFrame, min_share: float
) -> DataFrame:
    """Find all counterparties with at least `min_share` of a month's debits, and none with under half that share.

    Builds one frequent-items sketch per month in a single pass. Tracking 20 / min_share counterparties
    keeps the error below min_share / 4, so estimates are thresholded at 0.75 * min_share.
    """
    candidates = call_function(
        "approx_top_k",
        col("counterparty"),
        lit(math.ceil(2 / min_share)),
        lit(math.ceil(20 / min_share)),
    )
    return (
        deposit_legs.filter(col("transaction_amount") < 0)
        .select(
            utc_month("transaction_datetime").alias("month_start"),
            counterparty_account().alias("counterparty"),
        )
        .transform(without_nulls, "month_start", "counterparty")
        .groupBy("month_start")
        .agg(count("*").alias("month_debits"), candidates.alias("candidates"))
        .select(
            "month_start",
            "month_debits",
            inline("candidates").alias("counterparty", "estimated_debits"),
        )
        .filter(col("estimated_debits") >= 0.75 * min_share * col("month_debits"))
        .select("month_start", "counterparty", "month_debits", "estimated_debits")
    )


def draw_stratified_sample(
    deposit_legs: DataFrame, rows_per_stratum: int, seed: str
) -> DataFrame:
    """Sample the legs with the smallest hashes per (core, month, size band) stratum and add sampling weights."""
    leg_cols = ["core", "transaction_id", "transaction_datetime", "transaction_amount"]
    stratum_keys = ["core", "month_start", "size_band"]
    band_cases = (
        when(F.abs("transaction_amount") < upper_bound, name)
        for name, upper_bound in SIZE_BANDS.items()
    )
    legs = (
        without_nulls(deposit_legs.select(*leg_cols), *leg_cols)
        .distinct()
        .withColumns(
            {
                "month_start": utc_month("transaction_datetime"),
                "size_band": coalesce(*band_cases, lit("large")),
            }
        )
    )
    hashed_legs = legs.withColumn(
        "lot", fingerprint([lit(seed), col("transaction_id")])
    )
    sampled_legs = get_top_n_per_key(
        hashed_legs,
        stratum_keys,
        ["lot", "transaction_datetime", "transaction_amount"],
        rows_per_stratum,
    ).drop("lot")
    weights = legs.groupBy(*stratum_keys).agg(
        (count("*") / least(count("*"), lit(rows_per_stratum))).alias("weight")
    )
    return lookup(sampled_legs, weights, stratum_keys, "inner")
