"""Staging layer entry point for a set of ledgers."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when, xxhash64

from flowledger.functions.time import timestamp_literal
from flowledger.operators.joins import is_key_non_null, lookup, union_all, without_nulls
from flowledger.runs import Run
from flowledger.session import COMPACT_CODEC, run_concurrently, stage_to_parquet
from flowledger.sources.ledgers import Ledgers
from flowledger.staging import pairing
from flowledger.staging.accounts import (
    build_cost_centre_map,
    marketing_codes,
    owner_flags,
    combine_unambiguous_flags,
)
from flowledger.staging.cards import label_card_postings, standardise_card_postings
from flowledger.staging.classification import classify_products
from flowledger.staging.legs import (
    filter_closed_days,
    is_in_closed_day,
    label_legs,
    normalize_legs,
)
from flowledger.staging.shape import KNOWN_OWNER_FLAG_COLUMN
from flowledger.staging.term_deposits import (
    label_term_deposits,
    normalize_term_deposits,
)

# Source tables required for deposit transactions, all transactions and flows, respectively.
DEPOSIT_SOURCES = (
    "deposit_legs",
    "account_versions",
    "deposit_accounts",
    "product_mapping",
    "portfolio_rules",
)
TRANSACTION_SOURCES = (*DEPOSIT_SOURCES, "td_postings", "card_postings")
FLOW_SOURCES = (
    *TRANSACTION_SOURCES,
    "account_owners",
    "customer_flags",
    "bsb_directory",
)

# Inclusive (start, end) date range.
DayRange = tuple[date, date]


def _built_once(build: Callable[[Staging], DataFrame]) -> property:
    """Create a property that is computed on first access and then cached."""
    return property(
        lambda staging: staging._once(build.__name__, lambda: build(staging)),
        doc=build.__doc__,
    )


class Staging:
    """Lazily builds lookup tables and transactions from `ledgers`.

    DataFrames that do not depend on the run are built once and shared across runs.
    """

    def __init__(self, ledgers: Ledgers) -> None:
        self.ledgers = ledgers
        self._last_day = date.min
        self._replays = False
        self._flagged: dict[str, Run] = {}
        self._built: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    @_built_once
    def classification(self) -> DataFrame:
        """Product classification, staged so Spark knows its size and broadcasts it instead of shuffling transactions."""
        return stage_to_parquet(
            classify_products(
                self.ledgers["product_mapping"], self.ledgers["portfolio_rules"]
            )
        )

    @_built_once
    def cost_centres(self) -> DataFrame:
        return build_cost_centre_map(self.ledgers["account_versions"])

    @_built_once
    def marketing_codes(self) -> DataFrame:
        return marketing_codes(self.ledgers["deposit_accounts"])

    @_built_once
    def legs(self) -> DataFrame:
        """Normalized, unlabelled deposit legs."""
        return normalize_legs(self.ledgers["deposit_legs"])

    @_built_once
    def term_deposits(self) -> DataFrame:
        postings = normalize_term_deposits(self.ledgers["td_postings"])
        return label_term_deposits(postings, self.cost_centres, self.classification)

    @_built_once
    def cards(self) -> DataFrame:
        return label_card_postings(
            standardise_card_postings(self.ledgers["card_postings"]),
            self.classification,
        )

    def label(
        self, legs: DataFrame, bulk: bool = False, attributes: DataFrame | None = None
    ) -> DataFrame:
        return label_legs(
            legs,
            self.cost_centres,
            self.marketing_codes,
            self.classification,
            bulk,
            attributes,
        )

    def expect(self, run: Run) -> None:
        """Register an upcoming run so that earlier runs reuse its labelled legs instead of staging their own."""
        self._last_day = max(self._last_day, run.day)
        self._replays = self._replays or run.replayed

    def expect_flags(self, run: Run) -> None:
        """Register a run for enrichment so that its owner flags are joined to the legs during labelling."""
        self._flagged = {**self._flagged, _flag_column_name(run): run}

    def labelled_legs(self, run: Run) -> DataFrame:
        """Return the labelled legs of `run`, staged to Parquet because pairing runs three column-pruned scans.

        The account lookup tables grow with the bank, so labelling the full ledger always uses a shuffle join.
        """
        self.ledgers.check(DEPOSIT_SOURCES)
        latest_run = Run(max(self._last_day, run.day))
        legs = filter_closed_days(self.legs, latest_run)
        return filter_closed_days(
            self._once(
                f"legs before {latest_run.day}",
                lambda: stage_to_parquet(self.label(legs, bulk=True)),
            ),
            run,
        )

    def deposits(
        self, run: Run, keep_unidentified: bool = False, flagged: bool = False
    ) -> DataFrame:
        """Return the paired and unpaired legs of `run`. All runs share one shuffle by account and one by payment.

        If `flagged` is set and `expect_flags` was called first, include `KNOWN_OWNER_FLAG_COLUMN` for
        `enrich_transactions`.
        """
        self.ledgers.check(DEPOSIT_SOURCES)
        latest_run = Run(max(self._last_day, run.day))
        legs = filter_closed_days(self.legs, latest_run)
        duplicate_ids = self._once(
            f"repeated ids before {latest_run.day}",
            lambda: pairing.find_duplicate_ids(legs),
        )
        needs_load_times = self._needs_load_times(run)
        legs_to_link = (
            legs
            if needs_load_times
            else legs.withColumn("loaded_at", lit(None).cast("timestamp"))
        )
        linked_legs = self._once(
            self._links_name(run, needs_load_times),
            lambda: self._link(legs_to_link, legs, duplicate_ids),
        )
        run_legs = filter_closed_days(linked_legs, run).withColumn(
            "partner", when(is_in_closed_day(run, "partner"), col("partner"))
        )
        if flagged and _flag_column_name(run) in run_legs.columns:
            run_legs = run_legs.withColumnRenamed(
                _flag_column_name(run), KNOWN_OWNER_FLAG_COLUMN
            )
        return pairing.pair_transactions(run_legs, keep_unidentified, duplicate_ids)

    def deposits_within(self, run: Run, day_range: DayRange) -> DataFrame:
        """Return the rows of `deposits` within `day_range` without processing the full ledger.

        A payment outside the range affects the result only through a leg with a null or duplicate id. Only those
        payments and the ones overlapping the range are labelled and paired, unless all legs are already linked.
        """
        legs = filter_closed_days(self.legs, run)
        in_range = _in_day_range(day_range)
        if self._links_name(run, self._needs_load_times(run)) in self._built:
            return self.deposits(run).filter(in_range)
        self.ledgers.check(DEPOSIT_SOURCES)
        duplicate_ids = pairing.find_duplicate_ids(legs)
        relevant_legs = legs.filter(in_range | ~is_key_non_null(pairing.LEG_KEY)).union(
            pairing.filter_by_duplicate_ids(legs, duplicate_ids)
        )
        payment_hash = xxhash64(*pairing.PAYMENT_KEY)
        relevant_hashes = (
            without_nulls(relevant_legs, *pairing.PAYMENT_KEY)
            .select(payment_hash.alias("hash"))
            .distinct()
        )
        out_of_range_legs = without_nulls(legs.filter(~in_range), *pairing.PAYMENT_KEY)
        legs_to_link = legs.filter(in_range).union(
            lookup(
                out_of_range_legs,
                relevant_hashes.hint("merge"),
                {"hash": payment_hash},
                "semi",
            )
        )
        linked_legs = self._link(legs_to_link, legs, duplicate_ids)
        # Legs without an id are kept only if the full ledger has no pairs, which cannot be determined from a subset.
        if linked_legs.filter(isnotnull("partner")).isEmpty():
            return self.deposits(run).filter(in_range)
        return pairing.pair_transactions(linked_legs, repeated=duplicate_ids).filter(
            in_range
        )

    def transactions(
        self, run: Run, day_range: DayRange | None = None, flagged: bool = False
    ) -> DataFrame:
        """Return deposit, term-deposit and card transactions, optionally filtered to `day_range`.

        The run's cutoff applies to deposit legs only. If `flagged` is set and no range is given, include
        `KNOWN_OWNER_FLAG_COLUMN` so that `enrich_transactions` can avoid shuffling the legs.
        """
        self.ledgers.check(TRANSACTION_SOURCES)
        if flagged and not day_range:
            self.expect_flags(run)
        ledger_dfs = run_concurrently(
            self.ledgers.spark,
            lambda: (
                self.deposits_within(run, day_range)
                if day_range
                else self.deposits(run, flagged=flagged)
            ),
            lambda: self.term_deposits,
            lambda: self.cards,
        )
        return (
            union_all(ledger_dfs).filter(_in_day_range(day_range))
            if day_range
            else union_all(ledger_dfs)
        )

    def owner_flags(self, run: Run) -> DataFrame:
        tables = (
            self.ledgers[name]
            for name in ("deposit_accounts", "account_owners", "customer_flags")
        )
        return owner_flags(*tables, run.previous_month_end)

    def staged_owner_flags(self, run: Run) -> DataFrame:
        """Return `owner_flags`, staged once and shared by all runs in the same month."""
        return self._once(
            _flag_column_name(run),
            lambda: stage_to_parquet(self.owner_flags(run), compression=COMPACT_CODEC),
        )

    def _expected_flags(self) -> DataFrame | None:
        if not (runs_by_column := self._flagged):
            return None
        flag_dfs = run_concurrently(
            self.ledgers.spark,
            *(partial(self.staged_owner_flags, run) for run in runs_by_column.values()),
        )
        return combine_unambiguous_flags(dict(zip(runs_by_column, flag_dfs)))

    def _needs_load_times(self, run: Run) -> bool:
        """Return whether `run` shares its linked legs with a replayed run. Only replays need `loaded_at`."""
        return (
            run.replayed
            or self._replays
            or self._links_name(run, timed=True) in self._built
        )

    def _links_name(self, run: Run, timed: bool) -> str:
        return f"{'timed links' if timed else 'links'} before {max(self._last_day, run.day)}"

    def _link(
        self, legs: DataFrame, all_legs: DataFrame, duplicate_ids: DataFrame
    ) -> DataFrame:
        """Label and link `legs`, which must hold complete payments from `all_legs`, the source of `duplicate_ids`."""
        multi_leg_payments, flags, _ = run_concurrently(
            self.ledgers.spark,
            lambda: pairing.find_multi_leg_payments(all_legs),
            self._expected_flags,
            lambda: self.classification,
        )
        singleton_legs, candidate_legs = (
            self.label(df, bulk=True, attributes=flags)
            for df in pairing.split_singleton_legs(legs, multi_leg_payments)
        )
        return pairing.link_legs(
            candidate_legs,
            pairing.find_skewed_payments(all_legs, multi_leg_payments),
            duplicate_ids,
            singleton_legs,
        )

    def _once(self, cache_key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Memoize the result of `build` under `cache_key`. Concurrent callers block instead of rebuilding it."""
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._built:
                self._built[cache_key] = build()
            return self._built[cache_key]


def _flag_column_name(run: Run) -> str:
    return f"owner_flag_{run.previous_month_end:%Y%m}"


def _in_day_range(day_range: DayRange) -> Column:
    start_day, end_day = day_range
    return col("transaction_datetime").between(
        timestamp_literal(start_day),
        timestamp_literal(datetime.combine(end_day, time.max)),
    )
