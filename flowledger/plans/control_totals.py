"""Control totals (row counts and amounts) that operators use to validate a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from flowledger.functions.money import MONEY_TYPE

AMOUNT_COLUMNS = ("transaction_amount", "total_amount")


def compute_control_totals(
    model_name: str, df: DataFrame, *group_by: Column | str
) -> DataFrame:
    """Return a model's `row_count` and `total_amount` per group; the total is null if it has no amount column."""
    amount = next(
        (col(name) for name in AMOUNT_COLUMNS if name in df.columns),
        lit(None).cast(MONEY_TYPE),
    )
    totals_df = df.groupBy(*group_by).agg(
        count("*").alias("row_count"), F.sum(amount).alias("total_amount")
    )
    return totals_df.select(lit(model_name).alias("model"), "*")
