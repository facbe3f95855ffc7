"""Jobs that report flows by portfolio, cost centre, account and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowledger.analytics import (
    accounts,
    cost_centres,
    customers,
    estimates,
    portfolios,
)
from flowledger.flows.enrichment import enrich_transactions_for_run
from flowledger.runs import DEFAULT_RUN, Run
from flowledger.session import resolve_output_folder
from flowledger.sources.ledgers import open_ledgers
from flowledger.staging.accounts import get_legal_owners
from flowledger.staging.pairing import get_pairable_legs, pair_legs
from flowledger.staging.transactions import Staging
from flowledger.storage.table import StoredTable


def portfolio_flow_matrix(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Break down each portfolio's monthly outflow by destination portfolio."""
    return portfolios.build_flow_matrix(
        Staging(open_ledgers(spark, source_dir)).deposits(run)
    )


def institution_net_outflow_ranking(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN, top_n: int = 10
) -> DataFrame:
    """Rank external institutions by the net outflow they receive from each portfolio per month."""
    return portfolios.rank_institutions_by_net_outflow(
        enrich_transactions_for_run(Staging(open_ledgers(spark, source_dir)), run),
        top_n,
    )


def portfolio_flow_subtotals(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report inflow, outflow and active accounts by month, portfolio and product group, with subtotals."""
    return portfolios.compute_flow_subtotals(
        Staging(open_ledgers(spark, source_dir)).transactions(run)
    )


def portfolio_running_position(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute each portfolio's daily, trailing 7-day and cumulative net flow."""
    return portfolios.compute_running_position(
        Staging(open_ledgers(spark, source_dir)).transactions(run)
    )


def portfolio_funding_concentration(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Measure how concentrated each portfolio's monthly inflow is across accounts."""
    return portfolios.compute_funding_concentration(
        Staging(open_ledgers(spark, source_dir)).transactions(run)
    )


def cost_centre_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge account versions into contiguous periods per cost centre, preserving real gaps."""
    return cost_centres.merge_contiguous_periods(
        open_ledgers(spark, source_dir)["account_versions"]
    )


def cost_centre_daily_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate classic legs by day, assigning each to the single cost centre in effect at its timestamp."""
    ledgers = open_ledgers(spark, source_dir)
    return cost_centres.aggregate_daily_flows(
        ledgers["deposit_legs"], ledgers["account_versions"]
    )


def account_monthly_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each account's monthly average, minimum and closing position from its postings."""
    return accounts.compute_monthly_positions(
        open_ledgers(spark, source_dir)["deposit_legs"]
    )


def salary_outflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure outflow to external institutions within three days of each salary credit."""
    return accounts.compute_salary_outflows(
        open_ledgers(spark, source_dir)["deposit_legs"]
    )


def recurring_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect weekly, fortnightly and monthly payments, such as wages and direct debits."""
    return accounts.detect_recurring_payments(
        open_ledgers(spark, source_dir)["deposit_legs"]
    )


def daily_outflow_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days on which a branch's outflow deviates sharply from its median for that weekday."""
    return accounts.detect_outflow_anomalies(
        open_ledgers(spark, source_dir)["deposit_legs"]
    )


def customer_monthly_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each customer's monthly inflow and outflow, splitting joint accounts among their legal owners."""
    ledgers = open_ledgers(spark, source_dir)
    return customers.aggregate_monthly_flows(
        ledgers["deposit_legs"], get_legal_owners(ledgers["account_owners"])
    )


def main_bank_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the customers who gained, kept or lost main-bank status each month, and sum their flows."""
    return customers.compute_status_transitions(
        open_ledgers(spark, source_dir)["customer_flags"],
        customer_monthly_flows(spark, source_dir),
    )


def flows_by_posting_month_flag(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Split daily flows by the main-bank flag as of the month end before each posting, rather than before the run."""
    ledgers = open_ledgers(spark, source_dir)
    flagged_month_ends = customers.collect_flagged_month_ends(
        ledgers["deposit_accounts"],
        ledgers["account_owners"],
        ledgers["customer_flags"],
    )
    return customers.aggregate_flows_by_posting_flag(
        Staging(ledgers).transactions(run), flagged_month_ends
    )


def own_account_switching(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Separate transfers between a customer's own accounts from payments to third parties."""
    ledgers = open_ledgers(spark, source_dir)
    pairable_legs, _ = get_pairable_legs(Staging(ledgers).labelled_legs(run))
    paired_legs = pair_legs(pairable_legs)
    return customers.aggregate_own_account_transfers(
        paired_legs, get_legal_owners(ledgers["account_owners"])
    )


def term_deposit_payout_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether each term-deposit payout has a matching credit in one of its owners' deposit accounts."""
    ledgers = open_ledgers(spark, source_dir)
    return customers.compute_payout_retention(
        ledgers["td_postings"],
        ledgers["deposit_legs"],
        get_legal_owners(ledgers["account_owners"]),
    )


def approx_active_accounts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    window_days: int = 30,
) -> DataFrame:
    """Write HyperLogLog sketches per product and day, and use them to estimate active accounts over a rolling window."""
    sketch_table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/account_sketches",
        day_column=None,
    )
    sketch_table.replace(
        estimates.build_daily_account_sketches(
            open_ledgers(spark, source_dir)["deposit_legs"]
        )
    )
    return estimates.active_accounts(sketch_table.read(), window_days)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of absolute transaction amounts per month, type and direction."""
    return estimates.estimate_amount_quantiles(
        open_ledgers(spark, source_dir)["deposit_legs"]
    )


def approx_frequent_counterparties(
    spark: SparkSession, source_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter counterparties by their estimated share of each month's debits."""
    return estimates.find_frequent_counterparties(
        open_ledgers(spark, source_dir)["deposit_legs"], min_share
    )


def stratified_audit_sample(
    spark: SparkSession,
    source_dir: str,
    rows_per_stratum: int = 50,
    seed: str = "audit",
) -> DataFrame:
    """Draw a deterministic sample of legs per core, month and size band, with weights for estimating totals."""
    return estimates.draw_stratified_sample(
        open_ledgers(spark, source_dir)["deposit_legs"], rows_per_stratum, seed
    )
