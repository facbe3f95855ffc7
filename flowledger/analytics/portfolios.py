"""Portfolio-level flow reports. Transactions are aggregated first, so window functions only process summary rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    lit,
    row_number,
    sequence,
    trunc,
    upper,
)

from flowledger.functions.money import sum_inflow, subtract_amounts, sum_outflow, total
from flowledger.functions.text import NOT_AVAILABLE, strip
from flowledger.functions.time import utc_date, utc_month
from flowledger.operators.joins import union_all, without_nulls
from flowledger.session import materialise

# Upper-case name prefix shared by the bank's own brands.
OWN_BANK = "HARROWMERE BANK"


def build_flow_matrix(deposit_transactions: DataFrame) -> DataFrame:
    """Break down each source portfolio's monthly outflow by destination portfolio."""
    flow_matrix = (
        deposit_transactions.filter(col("transaction_amount") < 0)
        .groupBy(
            utc_month("transaction_datetime").alias("month_start"),
            *(
                _fill_missing_label(name).alias(name)
                for name in ("src_portfolio", "dst_portfolio")
            ),
        )
        .agg(
            count("*").alias("transaction_count"),
            count_distinct("src_account_number").alias("account_count"),
            sum_outflow(),
        )
    )
    total_outflow = F.sum("outflow").over(
        Window.partitionBy("month_start", "src_portfolio")
    )
    return flow_matrix.withColumn(
        "outflow_share", col("outflow").cast("double") / total_outflow.cast("double")
    )


def rank_institutions_by_net_outflow(
    enriched_transactions: DataFrame, top_n: int, own_bank_prefix: str = OWN_BANK
) -> DataFrame:
    """Return the `top_n` external institutions by net outflow per month and portfolio. Names are case-insensitive."""
    institution = col("institution")
    rank_window = Window.partitionBy("month_start", "src_portfolio").orderBy(
        desc("net_outflow"), institution
    )
    return (
        without_nulls(enriched_transactions, "transaction_date", "transaction_amount")
        .withColumn("institution", upper(strip("dst_fi")))
        .filter((institution != "") & ~institution.startswith(own_bank_prefix))
        .groupBy(
            trunc("transaction_date", "month").alias("month_start"),
            "src_portfolio",
            institution,
        )
        .agg(sum_inflow(), sum_outflow())
        .withColumn("net_outflow", subtract_amounts("outflow", "inflow"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "month_start",
            "src_portfolio",
            "place",
            institution,
            "inflow",
            "outflow",
            "net_outflow",
        )
    )


def compute_flow_subtotals(transactions: DataFrame) -> DataFrame:
    """Roll up flows and active accounts by month, portfolio and product group, with subtotals and a grand total.

    Transactions are pre-aggregated per account before the rollup expands each row into four grouping sets.
    """
    dimensions = {
        "month_start": utc_month("transaction_datetime"),
        "portfolio": _fill_missing_label("src_portfolio"),
        "product_group": _fill_missing_label("src_product_group"),
    }
    return (
        without_nulls(transactions, "transaction_datetime")
        .withColumns(dimensions)
        .groupBy(*dimensions, "src_account_number")
        .agg(count("*").alias("transaction_count"), sum_inflow(), sum_outflow())
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            count_distinct("src_account_number").alias("account_count"),
            *(
                F.sum(name).alias(name)
                for name in ("transaction_count", "inflow", "outflow")
            ),
        )
        .select(
            "depth",
            *dimensions,
            "transaction_count",
            "account_count",
            "inflow",
            "outflow",
        )
        .withColumn("net_flow", subtract_amounts("inflow", "outflow"))
    )


def compute_running_position(transactions: DataFrame) -> DataFrame:
    """Compute each portfolio's daily, trailing 7-day and cumulative net flow, including days with no transactions."""
    daily_flows = materialise(
        without_nulls(transactions, "transaction_datetime", "transaction_amount")
        .groupBy(
            _fill_missing_label("src_portfolio").alias("portfolio"),
            utc_date("transaction_datetime").alias("transaction_date"),
        )
        .agg(total().alias("net_flow"))
    )
    date_range = daily_flows.agg(
        sequence(F.min("transaction_date"), F.max("transaction_date"))
    ).scalar()
    date_spine = (
        daily_flows.select("portfolio")
        .distinct()
        .withColumn("transaction_date", explode(date_range))
    )
    portfolio_window = Window.partitionBy("portfolio").orderBy("transaction_date")
    return (
        union_all([daily_flows, date_spine])
        .groupBy("portfolio", "transaction_date")
        .agg(total("net_flow").alias("net_flow"))
        .withColumn(
            "trailing_week_flow",
            F.sum("net_flow").over(portfolio_window.rowsBetween(-6, 0)),
        )
        .withColumn("cumulative_flow", F.sum("net_flow").over(portfolio_window))
    )


def compute_funding_concentration(transactions: DataFrame) -> DataFrame:
    """Measure inflow concentration across accounts per month and portfolio.

    `effective_accounts` is the inverse Herfindahl index: the number of accounts with equal inflow that
    would give the same concentration.
    """
    credits = without_nulls(
        transactions, "transaction_datetime", "src_account_number"
    ).filter(col("transaction_amount") > 0)
    account_inflow = col("inflow").cast("double")
    total_inflow = F.sum("inflow").cast("double")
    return (
        credits.withColumns(
            {
                "month_start": utc_month("transaction_datetime"),
                "portfolio": _fill_missing_label("src_portfolio"),
            }
        )
        .groupBy("month_start", "portfolio", "src_account_number")
        .agg(sum_inflow())
        .groupBy("month_start", "portfolio")
        .agg(
            count("*").alias("account_count"),
            F.sum("inflow").alias("inflow"),
            (F.max(account_inflow) / total_inflow).alias("largest_share"),
            (
                total_inflow * total_inflow / F.sum(account_inflow * account_inflow)
            ).alias("effective_accounts"),
        )
    )


def _fill_missing_label(label_col: str) -> Column:
    return coalesce(label_col, lit(NOT_AVAILABLE))
