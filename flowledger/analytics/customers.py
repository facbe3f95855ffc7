"""Customer-level flow reports. `owners` always holds distinct (account, legal owner) pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    explode,
    isnotnull,
    isnull,
    last_day,
    lit,
    sequence,
    struct,
    when,
)

from flowledger.functions.money import sum_inflow, sum_outflow, total
from flowledger.functions.time import (
    next_month_end,
    previous_month_end,
    utc_date,
    utc_month,
)
from flowledger.operators.joins import lookup, union_all, without_nulls
from flowledger.session import materialise
from flowledger.staging.accounts import (
    ACCOUNT_PRODUCT_COLUMNS,
    sum_customer_flags,
    filter_ownership_links,
    to_yes_no_flag,
)
from flowledger.staging.term_deposits import (
    get_current_postings,
    posting_account,
    posting_date,
)


def aggregate_monthly_flows(deposit_legs: DataFrame, owners: DataFrame) -> DataFrame:
    """Aggregate monthly inflow and outflow per customer, splitting joint accounts equally among owners."""
    account_flows = (
        without_nulls(deposit_legs, "transaction_datetime", "transaction_amount")
        .groupBy(
            "account_number", utc_month("transaction_datetime").alias("month_start")
        )
        .agg(count("*").alias("leg_count"), sum_inflow(), sum_outflow())
    )
    flows_with_owner_count = lookup(
        account_flows, _count_owners(owners), ["account_number"], "inner"
    )
    return (
        lookup(flows_with_owner_count, owners, ["account_number"], "inner")
        .groupBy("ocv_id", "month_start")
        .agg(
            count("*").alias("account_count"),
            F.sum("leg_count").alias("leg_count"),
            *(
                F.sum(col(name).cast("double") / col("owner_count")).alias(name)
                for name in ("inflow", "outflow")
            ),
        )
    )


def compute_status_transitions(
    customer_flags: DataFrame, monthly_flows: DataFrame
) -> DataFrame:
    """Aggregate customer counts and flows by previous and current main-bank status at each month end."""
    flags = customer_flags.filter(col("summary_date") == last_day("summary_date"))
    statuses = sum_customer_flags(flags).select(
        "ocv_id", "summary_date", to_yes_no_flag(col("flag_total"))
    )
    new_statuses = statuses.toDF("ocv_id", "month_end", "new_status")
    old_statuses = statuses.toDF("ocv_id", "month_end", "old_status").withColumn(
        "month_end", next_month_end("month_end")
    )
    flows = monthly_flows.select(
        "ocv_id", last_day("month_start").alias("month_end"), "inflow", "outflow"
    )

    snapshot_dates = flags.agg(collect_set("summary_date")).scalar()
    month_end = col("month_end")
    return (
        # Each input has at most one row per customer and month, so union + groupBy acts as a full outer join.
        union_all([new_statuses, old_statuses, flows])
        .groupBy("ocv_id", month_end)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("old_status", "new_status", "inflow", "outflow")
            )
        )
        .filter(
            array_contains(snapshot_dates, month_end)
            & array_contains(snapshot_dates, previous_month_end(month_end))
        )
        .dropna(how="all", subset=["old_status", "new_status"])
        .fillna(
            {
                "old_status": "absent",
                "new_status": "absent",
                "inflow": 0.0,
                "outflow": 0.0,
            }
        )
        .groupBy("month_end", "old_status", "new_status")
        .agg(
            count("*").alias("customer_count"),
            F.sum("inflow").alias("inflow"),
            F.sum("outflow").alias("outflow"),
        )
    )


def collect_flagged_month_ends(
    deposit_accounts: DataFrame, account_owners: DataFrame, customer_flags: DataFrame
) -> DataFrame:
    """For each owned account, collect the month ends where its owner flag is Y into a small `flagged_at` array."""
    flags = sum_customer_flags(
        customer_flags.filter(col("summary_date") == last_day("summary_date"))
    )
    accounts = deposit_accounts.select(*ACCOUNT_PRODUCT_COLUMNS).distinct()
    ownership_links = lookup(
        filter_ownership_links(account_owners),
        accounts,
        ACCOUNT_PRODUCT_COLUMNS,
        "semi",
    )
    return (
        lookup(ownership_links, flags, ["ocv_id"])
        .groupBy(*ACCOUNT_PRODUCT_COLUMNS, "summary_date")
        .agg(F.sum("flag_total").alias("flag_total"))
        .groupBy(*ACCOUNT_PRODUCT_COLUMNS)
        .agg(
            collect_list(when(col("flag_total") > 0, col("summary_date"))).alias(
                "flagged_at"
            )
        )
    )


def aggregate_flows_by_posting_flag(
    transactions: DataFrame, flagged_month_ends: DataFrame
) -> DataFrame:
    """Aggregate daily flows by the owner flag as of the month end before each posting, which is stable across runs."""
    transaction_date = utc_date("transaction_datetime")
    is_flagged = array_contains("flagged_at", previous_month_end(transaction_date))
    join_keys = {name: f"src_{name}" for name in ACCOUNT_PRODUCT_COLUMNS}
    return (
        lookup(
            without_nulls(transactions, "transaction_datetime"),
            flagged_month_ends,
            join_keys,
        )
        .withColumn("all_retail_mfi_flag", when(is_flagged, "Y").when(~is_flagged, "N"))
        .groupBy(
            transaction_date.alias("transaction_date"),
            "src_portfolio",
            "all_retail_mfi_flag",
        )
        .agg(count("*").alias("transaction_count"), sum_inflow(), sum_outflow())
    )


def aggregate_own_account_transfers(
    paired_legs: DataFrame, owners: DataFrame
) -> DataFrame:
    """Aggregate paired debits by month, cores and product groups, split by whether the accounts share an owner."""
    group_keys = [
        "month_start",
        "src_core",
        "dst_core",
        "src_product_group",
        "dst_product_group",
    ]
    account_pair_keys = ["src_account_number", "dst_account_number"]
    debits = materialise(
        paired_legs.filter(col("transaction_amount") < 0)
        .withColumns(
            {
                "month_start": utc_month("transaction_datetime"),
                "src_core": col("transaction_src"),
            }
        )
        .groupBy(*group_keys, *account_pair_keys)
        .agg(count("*").alias("payments"), sum_outflow())
    )
    own_account_pairs = _find_pairs_with_common_owner(
        debits.select(*account_pair_keys).distinct(), owners
    ).withColumn("is_switch", lit(True))

    def build_aggregates(prefix: str, condition: Column) -> list[Column]:
        return [
            F.sum(when(condition, col("payments")).otherwise(0)).alias(
                f"{prefix}_count"
            ),
            total(when(condition, col("outflow"))).alias(f"{prefix}_amount"),
        ]

    return (
        lookup(debits, own_account_pairs, account_pair_keys)
        .groupBy(*group_keys)
        .agg(
            *build_aggregates("switch", isnotnull("is_switch")),
            *build_aggregates("other", isnull("is_switch")),
        )
    )


def compute_payout_retention(
    td_postings: DataFrame,
    deposit_legs: DataFrame,
    owners: DataFrame,
    window_days: int = 3,
) -> DataFrame:
    """Match each term-deposit payout to the first equal credit to any of its owners' accounts within `window_days`.

    Credits are deduplicated to one per owner, amount and day before the join to payouts, so common
    amounts and owners with many accounts do not cause join fan-out.
    """
    payout_keys = ["acct_number", "payout_date", "payout_amount"]
    payouts = (
        get_current_postings(td_postings)
        .filter((col("tran_type") == "D") & (col("txn_amount") > 0))
        .select(
            "acct_number",
            posting_date().alias("payout_date"),
            col("txn_amount").alias("payout_amount"),
        )
        .transform(without_nulls, *payout_keys)
        .distinct()
    )
    exploded_payouts = payouts.withColumn(
        "day", explode(sequence("payout_date", date_add("payout_date", window_days)))
    )
    join_keys = ["payout_amount", "day"]
    credits = deposit_legs.filter(col("transaction_amount") > 0).select(
        "account_number",
        col("transaction_amount").alias("payout_amount"),
        utc_date("transaction_datetime").alias("day"),
        "transaction_datetime",
    )
    credits_by_account = (
        lookup(
            credits, exploded_payouts.select(*join_keys).distinct(), join_keys, "semi"
        )
        .groupBy("account_number", *join_keys)
        .agg(F.min("transaction_datetime").alias("credited_at"))
    )
    credits_by_owner = (
        lookup(credits_by_account, owners, ["account_number"], "inner")
        .groupBy("ocv_id", *join_keys)
        .agg(
            F.min(
                struct("credited_at", col("account_number").alias("credited_account"))
            ).alias("credit")
        )
    )
    return (
        lookup(
            lookup(exploded_payouts, owners, {"account_number": posting_account()}),
            credits_by_owner,
            ["ocv_id", *join_keys],
        )
        .groupBy(*payout_keys)
        .agg(F.min("credit").alias("credit"))
        .select(*payout_keys, isnotnull("credit").alias("retained"), "credit.*")
    )


def _count_owners(owners: DataFrame, output_col: str = "owner_count") -> DataFrame:
    return owners.groupBy("account_number").agg(count("*").alias(output_col))


def _find_pairs_with_common_owner(
    account_pairs: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return account pairs that share an owner, joining first on the account with fewer owners to limit fan-out."""
    left_col, right_col = account_pairs.columns
    pairs_with_counts = account_pairs
    for account_col in (left_col, right_col):
        pairs_with_counts = lookup(
            pairs_with_counts,
            _count_owners(owners, f"{account_col}_owners"),
            {"account_number": account_col},
            "inner",
        )
    left_has_fewer_owners = col(f"{left_col}_owners") <= col(f"{right_col}_owners")
    smaller_side = when(left_has_fewer_owners, col(left_col)).otherwise(col(right_col))
    larger_side = when(left_has_fewer_owners, col(right_col)).otherwise(col(left_col))
    candidates = lookup(
        pairs_with_counts, owners, {"account_number": smaller_side}, "inner"
    )
    matched_pairs = lookup(
        candidates, owners, {"account_number": larger_side, "ocv_id": "ocv_id"}, "semi"
    )
    return matched_pairs.select(left_col, right_col).distinct()
