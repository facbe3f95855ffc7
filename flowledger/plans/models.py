"""Flow warehouse models, with their dependencies and build logic."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from flowledger.flows.daily import (
    aggregate_flow_totals,
    long_flows,
    build_snapshot_flows,
    wide_flows,
)
from flowledger.flows.enrichment import enrich_transactions, build_institution_lookup
from flowledger.history import reports
from flowledger.history.change_log import append_snapshot
from flowledger.history.merge import merge_flows
from flowledger.operators.joins import union_all
from flowledger.runs import Run
from flowledger.session import COMPACT_CODEC, stage_to_parquet
from flowledger.staging.transactions import Staging
from flowledger.storage.table import StoredTable

SNAPSHOT = "flow_snapshot_rebuild"
CHANGE_LOG = "flow_change_log_append"
LONG_HISTORY = "flow_long_merge"
WIDE_HISTORY = "flow_wide_merge"


@dataclass(frozen=True)
class Step:
    """A shared intermediate transformation. `define` takes the staging layer, the run and the inputs in `reads`."""

    name: str
    reads: tuple[str, ...]
    define: Callable[..., DataFrame]
    kind: ClassVar[str] = "step"


@dataclass(frozen=True)
class View(Step):
    """A model that is computed on read rather than materialised."""

    kind: ClassVar[str] = "view"


@dataclass(frozen=True)
class Report:
    """A view over the single stored table in `reads`, which can be served without the sources."""

    name: str
    reads: tuple[str]
    present: Callable[[DataFrame], DataFrame]
    kind: ClassVar[str] = "view"

    def define(self, staging: Staging, run: Run, table_df: DataFrame) -> DataFrame:
        return self.present(table_df)


@dataclass(frozen=True)
class Table:
    """A materialised model. `update` takes the target table, the input in `reads` and the run."""

    name: str
    reads: tuple[str]
    update: Callable[[StoredTable, DataFrame, Run], None]
    kind: ClassVar[str] = "table"


def _stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialise `rows` once. Parquet stores the repetitive flow codes far more compactly than a checkpoint."""
    return stage_to_parquet(rows, compression=COMPACT_CODEC)


def _build_flow_totals(
    staging: Staging, run: Run, transactions: DataFrame, owner_flags: DataFrame
) -> DataFrame:
    return _stage_as_parquet(
        aggregate_flow_totals(
            enrich_transactions(
                transactions,
                owner_flags,
                build_institution_lookup(staging.ledgers["bsb_directory"]),
            )
        )
    )


def _replace_snapshot(table: StoredTable, totals: DataFrame, run: Run) -> None:
    table.replace(build_snapshot_flows(totals), run.sequence, clustered=True)


_STAGING = (
    View("product_classification", (), lambda staging, run: staging.classification),
    View("account_cost_centre_map", (), lambda staging, run: staging.cost_centres),
    View("account_marketing_codes", (), lambda staging, run: staging.marketing_codes),
    View(
        "deposit_transactions",
        (
            "product_classification",
            "account_cost_centre_map",
            "account_marketing_codes",
        ),
        lambda staging, run, *lookups: staging.deposits(run, flagged=True),
    ),
    View(
        "term_deposit_transactions",
        ("product_classification", "account_cost_centre_map"),
        lambda staging, run, *lookups: staging.term_deposits,
    ),
    View(
        "card_transactions",
        ("product_classification",),
        lambda staging, run, *lookups: staging.cards,
    ),
    View(
        "all_transactions",
        ("deposit_transactions", "term_deposit_transactions", "card_transactions"),
        lambda staging, run, *ledgers: union_all(ledgers),
    ),
    Step("owner_flags", (), lambda staging, run: staging.staged_owner_flags(run)),
    Step("flow_totals", ("all_transactions", "owner_flags"), _build_flow_totals),
    Step(
        "long_flows", ("flow_totals",), lambda staging, run, totals: long_flows(totals)
    ),
    Step(
        "wide_flows",
        ("flow_totals",),
        lambda staging, run, totals: wide_flows(totals, keep=_stage_as_parquet),
    ),
)

TABLES = (
    Table(SNAPSHOT, ("flow_totals",), _replace_snapshot),
    Table(CHANGE_LOG, (SNAPSHOT,), append_snapshot),
    Table(LONG_HISTORY, ("long_flows",), merge_flows),
    Table(WIDE_HISTORY, ("wide_flows",), merge_flows),
)

REPORTS = (
    Report("flow_long_current_report", (LONG_HISTORY,), reports.merged_current),
    Report("flow_long_initial_report", (LONG_HISTORY,), reports.merged_initial),
    Report("flow_wide_current_report", (WIDE_HISTORY,), reports.merged_current),
    Report("flow_wide_initial_report", (WIDE_HISTORY,), reports.merged_initial),
    Report("flow_log_current_report", (CHANGE_LOG,), reports.log_current),
    Report("flow_log_initial_report", (CHANGE_LOG,), reports.log_initial),
    Report("flow_log_history_report", (CHANGE_LOG,), reports.log_history),
)

Model = Step | Table | Report

# Topological order: each model comes after its dependencies.
MODELS: tuple[Model, ...] = (*_STAGING, *TABLES, *REPORTS)
TABLE_NAMES = tuple(table.name for table in TABLES)
