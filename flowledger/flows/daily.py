"""Daily flows in snapshot, long and wide layouts, all rolled up from a single aggregation of transactions.

Each layout is already clustered by day, so it can be written without shuffling its hash columns. Rows per day
are bounded by the number of product, institution and type combinations, regardless of transaction volume.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from flowledger.flows.dimensions import (
    LONG_DIMENSIONS,
    MEASURES,
    SNAPSHOT_DIMENSIONS,
    WIDE_DIMENSIONS,
)
from flowledger.flows.enrichment import enrich_transactions_for_run
from flowledger.flows.hashes import change_hash, row_key
from flowledger.functions.money import zero
from flowledger.operators.packing import PACKED_COLUMN, pack_strings, unpack_strings
from flowledger.runs import Run
from flowledger.staging.transactions import DayRange, Staging

# Transaction types pivoted into columns in the wide layout, in column order.
WIDE_TYPES = (
    "DIRECT_DEBIT",
    "BPAY",
    "SALARY",
    "TRANSFER",
    "PAYMENT",
    "BSB_ACC_NUM",
    "CARD",
    "FEE",
    "PAYID",
    "INTEREST",
    "PAYTO",
    "DEPOSIT_WITHDRAWAL",
)


def aggregate_flow_totals(enriched: DataFrame) -> DataFrame:
    """Sum and count enriched transactions at the finest grain that any layout needs."""
    date_column, *string_columns = SNAPSHOT_DIMENSIONS
    grouped = pack_strings(enriched, string_columns).groupBy(
        date_column, PACKED_COLUMN, "fully_matched"
    )
    amount = F.sum("transaction_amount").alias("transaction_amount")
    count = F.count("*").alias("transaction_count")
    # Sorted totals compress better, both when persisted and in each roll-up's shuffle.
    return unpack_strings(
        grouped.agg(amount, count).sortWithinPartitions(date_column, PACKED_COLUMN),
        string_columns,
    )


def aggregate_flow_totals_for_run(
    staging: Staging, run: Run, days: DayRange | None = None
) -> DataFrame:
    """Aggregate all ledger transactions visible to `run` into flow totals, optionally limited to `days`."""
    return aggregate_flow_totals(enrich_transactions_for_run(staging, run, days))


def build_snapshot_flows(totals: DataFrame) -> DataFrame:
    """Roll up totals by institution, portfolio, product, transaction type and owner flag."""
    return _roll_up(totals, SNAPSHOT_DIMENSIONS)


def long_flows(totals: DataFrame) -> DataFrame:
    """Roll up totals by institution, product, transaction type and owner flag."""
    return _roll_up(totals, LONG_DIMENSIONS)


def wide_flows(
    totals: DataFrame,
    hash_interest_amount: bool = False,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Pivot flows of owned accounts between listed institutions into a count and amount per transaction type.

    Existing change hashes use the interest count in place of the interest amount. Setting `hash_interest_amount`
    hashes the amount instead, which creates one new version of every stored flow.

    `keep` is an optional callback to persist the flows. It runs before the hash columns are added, since they
    would account for most of the storage.
    """
    measures = {"total_amount": F.sum("transaction_amount")}
    for name, condition in _wide_pivot_conditions().items():
        measures[f"{name}_transaction_count"] = F.sum(
            when(condition, col("transaction_count")).otherwise(0)
        )
        measures[f"{name}_transaction_amount"] = F.sum(
            when(condition, col("transaction_amount")).otherwise(zero())
        )
    hash_overrides = (
        {}
        if hash_interest_amount
        else {"interest_transaction_amount": "interest_transaction_count"}
    )
    flows = _aggregate_by_day(totals.filter("fully_matched"), WIDE_DIMENSIONS, measures)
    flows = keep(flows) if keep else flows
    return _with_hashes(
        flows, WIDE_DIMENSIONS, [hash_overrides.get(name, name) for name in measures]
    )


def _wide_pivot_conditions() -> dict[str, Column]:
    transaction_type = col("transaction_type")
    return {
        "mfi": col("all_retail_mfi_flag") == "Y",
        **{name.lower(): transaction_type == name for name in WIDE_TYPES},
        "unidentified": transaction_type.isNull(),
    }


def _roll_up(totals: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    flows = _aggregate_by_day(
        totals, dimensions, {name: F.sum(name) for name in MEASURES}
    )
    return _with_hashes(flows, dimensions, MEASURES)


def _aggregate_by_day(
    totals: DataFrame, dimensions: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate to one row per flow, sorted within partitions for better file and shuffle compression."""
    date_column, *string_columns = dimensions
    grouped = (
        pack_strings(totals, string_columns)
        .repartition(date_column)
        .groupBy(date_column, PACKED_COLUMN)
    )
    flows = grouped.agg(*(expr.alias(name) for name, expr in measures.items()))
    return unpack_strings(
        flows.sortWithinPartitions(date_column, PACKED_COLUMN), string_columns
    )


def _with_hashes(
    flows: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return flows.select(
        row_key(dimensions).alias("row_key"),
        change_hash(measures).alias("hash_diff"),
        "*",
    )
