"""Data quality jobs for the sources, lookups and stored history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowledger.flows.daily import aggregate_flow_totals_for_run, build_snapshot_flows
from flowledger.flows.enrichment import enrich_transactions, build_institution_lookup
from flowledger.functions.time import utc_date
from flowledger.operators.joins import union_all
from flowledger.plans.models import CHANGE_LOG, LONG_HISTORY, SNAPSHOT
from flowledger.plans.warehouse import Warehouse
from flowledger.quality import history, lookups, payments, postings, reconciliation
from flowledger.runs import DEFAULT_RUN, DEFAULT_SCHEDULE, Run
from flowledger.session import run_concurrently, resolve_output_folder
from flowledger.sources.ledgers import open_ledgers
from flowledger.staging.cards import standardise_card_postings
from flowledger.staging.legs import filter_closed_days
from flowledger.staging.term_deposits import normalize_term_deposits
from flowledger.staging.transactions import Staging
from flowledger.storage.table import StoredTable

POSTING_SOURCES = ("deposit_legs", "td_postings", "card_postings")


def posting_sources_profile(
    spark: SparkSession, source_dir: str, tables: Sequence[str] = POSTING_SOURCES
) -> DataFrame:
    """Profile every column of the posting sources, which declare no constraints."""
    ledgers = open_ledgers(spark, source_dir)
    return postings.profile_columns({name: ledgers[name] for name in tables})


def deposit_legs_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid deposit legs, quarantine invalid ones with a reason, and return the quarantined legs."""
    accepted_df, rejected_df = postings.validate_legs(
        open_ledgers(spark, source_dir)["deposit_legs"]
    )
    folder = resolve_output_folder(spark, output_dir)
    accepted_table = StoredTable(spark, f"{folder}/accepted_legs")
    quarantine_table = StoredTable(spark, f"{folder}/quarantined_legs", day_column=None)
    run_concurrently(
        spark,
        lambda: accepted_table.replace(
            accepted_df.withColumn("transaction_date", utc_date("transaction_datetime"))
        ),
        lambda: quarantine_table.replace(rejected_df),
    )
    return quarantine_table.read().select(
        "core", "transaction_id", "loaded_at", "reason"
    )


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the completeness of each day's legs by days of arrival delay, to help size the lookback window."""
    return postings.profile_arrival_delays(
        open_ledgers(spark, source_dir)["deposit_legs"]
    )


def card_feed_gaps(
    spark: SparkSession, source_dir: str, feeds: Sequence[int] = postings.CARD_FEEDS
) -> DataFrame:
    """Find date ranges in which a card feed delivered no data."""
    return postings.find_feed_gaps(
        open_ledgers(spark, source_dir)["card_postings"], feeds
    )


def payment_leg_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List internal payments with missing, duplicate or unbalanced legs."""
    ledgers = open_ledgers(spark, source_dir)
    return payments.find_leg_exceptions(
        ledgers["deposit_legs"], ledgers["deposit_accounts"]
    )


def unkeyed_leg_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match debit and credit legs that have no payment ID by accounts, amount and time."""
    return payments.match_unkeyed_legs(open_ledgers(spark, source_dir)["deposit_legs"])


def pairing_loss_report(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report the leg counts and amounts dropped during pairing due to missing or reused IDs, by reason."""
    return payments.summarise_pairing_losses(
        Staging(open_ledgers(spark, source_dir)).labelled_legs(run)
    )


def label_fanout_report(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find accounts whose legs fan out because of overlapping mappings or rules."""
    staging = Staging(open_ledgers(spark, source_dir))
    return lookups.find_label_fanout(
        filter_closed_days(staging.legs, run), staging.label
    )


def lookup_coverage_report(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report products with missing portfolio labels or unknown institutions, and the amount affected."""
    ledgers = open_ledgers(spark, source_dir)
    return lookups.compute_lookup_coverage(
        Staging(ledgers).transactions(run), ledgers["bsb_directory"]
    )


def cost_centre_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts mapped to two cost centres at the same time."""
    return lookups.find_overlapping_cost_centres(
        Staging(open_ledgers(spark, source_dir)).cost_centres
    )


def flow_key_collisions(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find distinct flows that share a row key. Reports can show only one flow per key."""
    return history.find_key_collisions(
        build_snapshot_flows(
            aggregate_flow_totals_for_run(Staging(open_ledgers(spark, source_dir)), run)
        )
    )


def flow_log_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the change log for hash mismatches, ambiguous versions and invalid version sequences."""
    return history.audit_change_log(open_ledgers(spark, source_dir)["flow_log"])


def source_to_flow_reconciliation(
    spark: SparkSession, source_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Reconcile each ledger's counts and amounts across staging and enrichment to detect dropped or duplicated rows."""
    ledgers = open_ledgers(spark, source_dir)
    staging = Staging(ledgers)
    source_dfs = [
        filter_closed_days(staging.legs, run),
        normalize_term_deposits(ledgers["td_postings"]),
        standardise_card_postings(ledgers["card_postings"]),
    ]
    staged_df = staging.transactions(run, flagged=True)
    enriched_df = enrich_transactions(
        staged_df,
        staging.staged_owner_flags(run),
        build_institution_lookup(ledgers["bsb_directory"]),
    )
    return reconciliation.reconcile_stages(
        union_all(source_dfs), staged_df, enriched_df
    )


def flow_history_reconciliation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Reconcile the current reports of the merged history and the change log against the latest snapshot."""
    compared_models = (SNAPSHOT, "flow_long_current_report", "flow_log_current_report")
    warehouse = Warehouse(
        Staging(open_ledgers(spark, source_dir)),
        resolve_output_folder(spark, output_dir),
    )
    model_dfs = warehouse.run(
        *runs, select=(LONG_HISTORY, CHANGE_LOG, *compared_models)
    )
    return reconciliation.reconcile_histories(
        *(model_dfs[name] for name in compared_models)
    )
