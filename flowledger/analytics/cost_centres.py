"""Cost centres as recorded in the account masters, without the cost centre map's gap filling and overlaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from flowledger.functions.money import sum_inflow, sum_outflow
from flowledger.functions.text import last_characters
from flowledger.functions.time import utc_date
from flowledger.operators.intervals import merge_spans, point_in_time_lookup
from flowledger.operators.joins import without_nulls
from flowledger.session import materialise
from flowledger.staging.accounts import (
    ACCOUNT_KEY_LENGTH,
    DEPOSIT_MASTER,
    MASTER_PRODUCTS,
    VERSION_SPAN_COLUMNS,
)
from flowledger.staging.legs import CLASSIC

# In the account masters, a version ends one second before the next one starts.
MAX_VERSION_GAP = timedelta(seconds=1)


def merge_contiguous_periods(account_versions: DataFrame) -> DataFrame:
    """Merge account versions into contiguous periods per account and cost centre."""
    start_col, end_col = VERSION_SPAN_COLUMNS
    versions = account_versions.filter(col(start_col) <= col(end_col)).distinct()
    periods = merge_spans(
        versions,
        ["account_key", "acc_type", "cost_centre"],
        start_col,
        end_col,
        MAX_VERSION_GAP,
    )
    return periods.withColumnsRenamed(
        {start_col: "period_from", end_col: "period_to", "span_count": "version_count"}
    )


def aggregate_daily_flows(
    deposit_legs: DataFrame, account_versions: DataFrame
) -> DataFrame:
    """Aggregate classic legs by day and point-in-time cost centre. Each leg is counted exactly once."""
    account_key = last_characters("account_number", ACCOUNT_KEY_LENGTH)
    flows_by_timestamp = materialise(
        without_nulls(
            deposit_legs.filter(col("core") == CLASSIC), "transaction_datetime"
        )
        .groupBy(account_key.alias("account"), "transaction_datetime")
        .agg(count("*").alias("leg_count"), sum_inflow(), sum_outflow())
    )
    versions = account_versions.filter(
        (col("acc_type") == DEPOSIT_MASTER)
        & (col("product_code") == MASTER_PRODUCTS[DEPOSIT_MASTER])
    ).withColumn("account", col("account_key").cast("string"))
    return (
        point_in_time_lookup(
            flows_by_timestamp,
            versions,
            "account",
            "transaction_datetime",
            *VERSION_SPAN_COLUMNS,
            "cost_centre",
        )
        .groupBy(
            "cost_centre", utc_date("transaction_datetime").alias("transaction_date")
        )
        .agg(*(F.sum(name).alias(name) for name in ("leg_count", "inflow", "outflow")))
    )
