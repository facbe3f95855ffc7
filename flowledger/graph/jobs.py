"""Jobs that analyse the joint ownership and payment graphs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from flowledger.graph.communities import (
    describe_communities,
    find_communities,
    build_payment_edges,
)
from flowledger.graph.households import (
    aggregate_household_flows,
    build_household_links,
    get_household_members,
)
from flowledger.graph.payments import (
    filter_intrabank,
    extract_payments,
    aggregate_routes,
)
from flowledger.graph.rank import compute_flow_rank
from flowledger.graph.tracing import trace_payments
from flowledger.session import stage_to_parquet
from flowledger.sources.ledgers import open_ledgers
from flowledger.staging.accounts import get_legal_owners


def ownership_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customers connected directly or transitively by joint accounts into households."""
    return get_household_members(
        build_household_links(
            get_legal_owners(open_ledgers(spark, source_dir)["account_owners"])
        )
    )


def household_monthly_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each household's monthly external inflow and outflow, reporting internal transfers separately."""
    ledgers = open_ledgers(spark, source_dir)
    return aggregate_household_flows(
        ledgers["deposit_legs"],
        build_household_links(get_legal_owners(ledgers["account_owners"])),
    )


def account_flow_rank(
    spark: SparkSession, source_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score accounts with PageRank over intrabank payments, weighted by amount."""
    ledgers = open_ledgers(spark, source_dir)
    return compute_flow_rank(
        filter_intrabank(
            aggregate_routes(extract_payments(ledgers["deposit_legs"])),
            ledgers["deposit_accounts"],
        ),
        iterations,
        damping,
    )


def large_payment_tracing(
    spark: SparkSession,
    source_dir: str,
    start_amount: int = 50_000,
    onward_amount: int = 5_000,
    hours: int = 72,
) -> DataFrame:
    """Trace large intrabank payments across accounts in chronological order."""
    ledgers = open_ledgers(spark, source_dir)
    intrabank_payments = filter_intrabank(
        extract_payments(ledgers["deposit_legs"]), ledgers["deposit_accounts"]
    )
    return trace_payments(
        intrabank_payments, start_amount, onward_amount, timedelta(hours=hours)
    )


def payment_communities(
    spark: SparkSession, source_dir: str, tolerance: float = 1e-3
) -> DataFrame:
    """Detect communities of accounts that mostly pay one another and report the amount paid within each.

    The algorithm stops when moving accounts or merging communities improves modularity by less than `tolerance`.
    """
    ledgers = open_ledgers(spark, source_dir)
    all_routes = stage_to_parquet(
        aggregate_routes(extract_payments(ledgers["deposit_legs"]))
    )
    communities = find_communities(
        build_payment_edges(filter_intrabank(all_routes, ledgers["deposit_accounts"])),
        tolerance,
    )
    return describe_communities(communities, all_routes)
