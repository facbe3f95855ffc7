"""Households: groups of customers connected directly or transitively by joint accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, equal_null, when

from flowledger.functions.money import sum_inflow, sum_outflow
from flowledger.functions.time import utc_month
from flowledger.graph.components import connected_components
from flowledger.operators.joins import lookup, union_all, without_nulls
from flowledger.session import stage_to_parquet
from flowledger.staging.legs import counterparty_account


def build_household_links(owners: DataFrame) -> DataFrame:
    """Return (account, legal owner) pairs with a `group_id` shared by all owners connected through joint accounts.

    Edges connect each owner only to the account's first owner, rather than to every co-owner.
    """
    owners = stage_to_parquet(owners)
    first_owners = owners.groupBy("account_number").agg(
        F.min("ocv_id").alias("first_owner")
    )
    components = connected_components(
        lookup(owners, first_owners, ["account_number"], "inner").select(
            "ocv_id", "first_owner"
        )
    )
    return lookup(owners, components, {"node": "ocv_id"}).select(
        *owners.columns, coalesce("component", "ocv_id").alias("group_id")
    )


def get_household_members(links: DataFrame) -> DataFrame:
    """Return each customer from `build_household_links` with their household's customer and account counts."""
    members = links.select("ocv_id", "group_id").distinct()
    household_sizes = (
        union_all([members, links.select("account_number", "group_id").distinct()])
        .groupBy("group_id")
        .agg(
            count("ocv_id").alias("customer_count"),
            count("account_number").alias("account_count"),
        )
    )
    return lookup(members, household_sizes, ["group_id"], "inner")


def aggregate_household_flows(deposit_legs: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate monthly external flows and internal transfers for each household from `build_household_links`."""
    household_accounts = stage_to_parquet(
        links.select("account_number", "group_id").distinct()
    )
    household_legs = lookup(
        without_nulls(deposit_legs, "transaction_datetime"),
        household_accounts,
        ["account_number"],
        "inner",
    )
    enriched_legs = lookup(
        household_legs,
        household_accounts.withColumnRenamed("group_id", "other_group"),
        {"account_number": counterparty_account()},
    )
    is_internal = equal_null("group_id", "other_group")
    amount = col("transaction_amount")
    return enriched_legs.groupBy(
        "group_id", utc_month("transaction_datetime").alias("month_start")
    ).agg(
        count("*").alias("leg_count"),
        sum_inflow(when(~is_internal, amount)),
        sum_outflow(when(~is_internal, amount)),
        sum_outflow(when(is_internal, amount)).alias("moved_inside"),
    )
