"""Reconciliation of counts and amounts across datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from flowledger.flows.dimensions import DAY_AND_DIRECTION
from flowledger.functions.money import total
from flowledger.functions.time import utc_date
from flowledger.operators.joins import all_of, union_all


def reconcile_stages(
    source_df: DataFrame, staged_df: DataFrame, enriched_df: DataFrame
) -> DataFrame:
    """Reconcile staged and enriched transactions against the source postings, per ledger and date."""
    transaction_date = utc_date("transaction_datetime")
    stages = {
        "source": source_df.withColumn("transaction_date", transaction_date),
        "staged": staged_df.withColumn("transaction_date", transaction_date),
        "enriched": enriched_df,
    }
    totals_df = _pivot_measures(
        stages,
        ["transaction_src", "transaction_date"],
        {"count": count("*"), "amount": total()},
    )
    return totals_df.withColumn(
        "balanced",
        _totals_match("staged", "source") & _totals_match("enriched", "source"),
    )


def reconcile_histories(
    snapshot_df: DataFrame, merged_df: DataFrame, logged_df: DataFrame
) -> DataFrame:
    """Reconcile the current totals of both history tables against the latest snapshot, per date and direction."""
    totals_df = _pivot_measures(
        {"snapshot": snapshot_df, "merged": merged_df, "logged": logged_df},
        DAY_AND_DIRECTION,
        {"amount": total(), "count": F.sum("transaction_count")},
    )
    return totals_df.withColumns(
        {
            f"{name}_agrees": _totals_match(name, "snapshot")
            for name in ("merged", "logged")
        }
    )


def _pivot_measures(
    datasets: Mapping[str, DataFrame],
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by `keys` into `<dataset>_<measure>` columns, using zero where a dataset has no rows for a key."""
    aggregates = [expr.alias(name) for name, expr in measures.items()]
    combined_df = union_all(
        df.groupBy(*keys).agg(*aggregates).withColumn("set", lit(name))
        for name, df in datasets.items()
    )
    return combined_df.groupBy(*keys).agg(
        *(
            F.sum(when(col("set") == name, col(measure)).otherwise(0)).alias(
                f"{name}_{measure}"
            )
            for name in datasets
            for measure in measures
        )
    )


def _totals_match(left: str, right: str) -> Column:
    return all_of(
        col(f"{left}_{measure}") == col(f"{right}_{measure}")
        for measure in ("count", "amount")
    )
