"""Orchestration of model builds against a single output folder."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from flowledger.plans.journal import Journal
from flowledger.plans.models import MODELS, REPORTS, Model, Table
from flowledger.runs import Run
from flowledger.staging.shape import KNOWN_OWNER_FLAG_COLUMN
from flowledger.staging.transactions import FLOW_SOURCES, Staging
from flowledger.storage.table import StoredTable

log = logging.getLogger(__name__)


class RunFailedError(RuntimeError):
    """Raised when models fail. Models that do not depend on them still complete and are not rolled back."""

    def __init__(
        self, failed: dict[str, BaseException], skipped: Collection[str]
    ) -> None:
        causes = "; ".join(f"{name}: {error}" for name, error in failed.items())
        super().__init__(
            f"failed: {causes}. Skipped: {', '.join(sorted(skipped)) or 'nothing'}"
        )
        self.failed = failed
        self.skipped = set(skipped)


class _SkippedError(Exception):
    """Raised when a model is skipped because an upstream dependency was not built."""


def read_stored_report(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Return a report over its stored table and register it as a temp view. Reads no sources and writes nothing."""
    report = next((report for report in REPORTS if report.name == name), None)
    if report is None:
        raise ValueError(
            f"unknown report {name}; choose from {', '.join(report.name for report in REPORTS)}"
        )
    table = StoredTable(spark, f"{warehouse_dir.rstrip('/')}/{report.reads[0]}")
    if not table.exists:
        raise ValueError(
            f"{name} needs the table {table.path}, which has not been built"
        )
    report_df = report.present(table.read())
    report_df.createOrReplaceTempView(name)
    return report_df


class Warehouse:
    """Manages the flow tables stored in `folder` and their upstream and downstream views."""

    def __init__(
        self,
        staging: Staging,
        folder: str,
        models: Sequence[Model] = MODELS,
        threads: int = 8,
    ) -> None:
        self.staging = staging
        self.spark = staging.ledgers.spark
        self.folder = folder
        self.models = {model.name: model for model in models}
        self.threads = threads
        self.journal = Journal(self.spark, f"{folder}/journal")

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}")

    def selection(self, select: Collection[str] | None) -> list[str]:
        """Return the selected model names (all if None) in build order. Raise ValueError for unknown names."""
        known_models = [
            name for name, model in self.models.items() if model.kind != "step"
        ]
        unknown_models = set(select or ()) - set(known_models)
        if unknown_models:
            raise ValueError(
                f"unknown models: {', '.join(sorted(unknown_models))}; choose from {', '.join(known_models)}"
            )
        return [name for name in known_models if select is None or name in select]

    def run(
        self,
        *runs: Run,
        select: Collection[str] | None = None,
        full_refresh: bool = False,
    ) -> dict[str, DataFrame]:
        """Build the selected models (all by default) for each run in order and return them as of the last run.

        The models are also registered as temp views. With `full_refresh`, the selected tables are rebuilt
        from the first run and their history is discarded, which is required after a rule change.
        """
        return self.run_schedule(
            dict.fromkeys(runs, select), min(runs) if full_refresh else None
        )

    def run_schedule(
        self,
        schedule: Mapping[Run, Collection[str] | None],
        full_refresh_run: Run | None = None,
    ) -> dict[str, DataFrame]:
        """Like `run`, but with a separate model selection for each run.

        Unselected tables are read from storage and never written. A table that has already committed a
        run is not rebuilt, so an interrupted run can be resumed by resubmitting it. Independent models
        are submitted concurrently, including across runs.
        """
        selections = {run: self.selection(schedule[run]) for run in sorted(schedule)}
        for run, selected_models in selections.items():
            self._refuse_going_back(
                run, self._tables_among(selected_models), run == full_refresh_run
            )
        self.staging.ledgers.check(FLOW_SOURCES)
        last_run = max(selections)
        for run, selected_models in selections.items():
            self.staging.expect(run)
            if self._tables_among(selected_models):
                self.staging.expect_flags(run)
        futures_by_run: list[dict[str, Future]] = []
        with ThreadPoolExecutor(self.threads) as pool:
            for run, selected_models in selections.items():
                # Views reflect only the last run; earlier runs need them only as table inputs.
                targets = (
                    selected_models
                    if run == last_run
                    else self._tables_among(selected_models)
                )
                futures_by_run.append(
                    self._submit(
                        pool,
                        run,
                        targets,
                        ChainMap(*reversed(futures_by_run)),
                        run == full_refresh_run,
                    )
                )
        _raise_failures(futures_by_run)
        return {
            name: _drop_internal_columns(futures_by_run[-1][name].result())
            for name in selections[last_run]
        }

    def _tables_among(self, names: Sequence[str]) -> list[str]:
        return [name for name in names if isinstance(self.models[name], Table)]

    def _refuse_going_back(
        self, run: Run, tables: Sequence[str], full_refresh: bool
    ) -> None:
        for name in tables:
            if self.table(name).holds(run.sequence + 1) and (
                full_refresh or not self.journal.finished(run, name)
            ):
                raise ValueError(
                    f"{name} already holds a later run than that of {run.time}"
                )

    def _submit(
        self,
        pool: ThreadPoolExecutor,
        run: Run,
        targets: Sequence[str],
        previous_futures: Mapping[str, Future],
        full_refresh: bool,
    ) -> dict[str, Future]:
        """Submit the target models in dependency order, so that no thread blocks on work queued after it."""
        futures: dict[str, Future] = {}
        build_model = inheritable_thread_target(self.spark)(self._build_after)

        def submit(name: str) -> Future:
            if name not in futures:
                model = self.models[name]
                is_table = isinstance(model, Table)
                is_read_only = is_table and (
                    name not in targets
                    or not full_refresh
                    and self.table(name).holds(run.sequence)
                )
                input_futures = (
                    None
                    if is_read_only
                    else [submit(dependency) for dependency in model.reads]
                )
                previous_future = previous_futures.get(name) if is_table else None
                futures[name] = pool.submit(
                    build_model,
                    previous_future,
                    input_futures,
                    model,
                    run,
                    name in targets,
                    full_refresh,
                )
            return futures[name]

        for name in targets:
            submit(name)
        return futures

    def _build_after(
        self,
        previous_future: Future | None,
        input_futures: list[Future] | None,
        model: Model,
        run: Run,
        publish: bool,
        full_refresh: bool,
    ) -> DataFrame:
        """Build a model once its inputs and previous run complete. A table without inputs is read but not updated."""
        if any(
            future.exception()
            for future in (previous_future, *(input_futures or ()))
            if future
        ):
            raise _SkippedError
        input_dfs = [future.result() for future in input_futures or ()]
        if isinstance(model, Table):
            table = self.table(model.name)
            if input_dfs:
                table = table.afresh() if full_refresh else table
                model.update(table, *input_dfs, run)
            # Read as of this run so that a model being backfilled does not see data from later runs.
            result_df = table.as_of(run.sequence).read()
        else:
            result_df = model.define(self.staging, run, *input_dfs)
        if publish:
            _drop_internal_columns(result_df).createOrReplaceTempView(model.name)
            self.journal.record(run, model.name)
            log.info("finished %s for the run of %s", model.name, run.time)
        return result_df


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are only used by downstream models and should not be exposed to readers."""
    return df.drop(KNOWN_OWNER_FLAG_COLUMN)


def _raise_failures(futures_by_run: Sequence[dict[str, Future]]) -> None:
    errors = [
        (name, future.exception())
        for futures in futures_by_run
        for name, future in futures.items()
        if future.exception()
    ]
    failed = {
        name: error for name, error in errors if not isinstance(error, _SkippedError)
    }
    if failed:
        raise RunFailedError(
            failed, {name for name, _ in errors} - set(failed)
        ) from next(iter(failed.values()))
