"""Readers that load source tables by name from a folder of Parquet tables or from a catalog."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowledger.functions.time import timestamp_literal
from flowledger.runs import Run
from flowledger.session import run_concurrently
from flowledger.sources.schemas import SCHEMAS
from flowledger.storage.table import StoredTable

CATALOG_PREFIX = "catalog:"


class SourceError(ValueError):
    """Raised when an input cannot be read or does not match its declared schema."""


class Ledgers:
    """Reader for the source tables in a folder.

    Each table is either `<name>.parquet` (a file or a folder of files) or a `StoredTable` at `<name>`
    written by one of the loaders.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table's declared columns, reusing the DataFrame opened on first access.

        A missing column raises `SourceError`, so a renamed column is never silently read as nulls.
        """
        if name not in self._opened:
            self.check([name])
        return self._opened[name].selectExpr(*SCHEMAS[name].names)

    def check(self, names: Iterable[str]) -> None:
        """Open tables concurrently and validate their schemas.

        Raise a single `SourceError` listing every missing table, missing column and type mismatch.
        """
        errors_per_table = run_concurrently(
            self.spark, *(partial(self._open, name) for name in names)
        )
        errors = [error for table_errors in errors_per_table for error in table_errors]
        if errors:
            raise SourceError("; ".join(errors))

    def _open(self, name: str) -> list[str]:
        if name in self._opened:
            return []
        try:
            df = self._table(name)
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        actual_types = dict(df.dtypes)
        expected_types = {
            field.name: field.dataType.simpleString() for field in SCHEMAS[name]
        }
        errors = [
            f"{name}.{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in expected_types.items()
            if actual_types.get(column) != dtype
        ]
        if not errors:
            self._opened.setdefault(name, df)
        return errors

    def _table(self, name: str) -> DataFrame:
        table = StoredTable(self.spark, f"{self.location}/{name}")
        return (
            table.read()
            if table.exists
            else self.spark.read.parquet(f"{self.location}/{name}.parquet")
        )


class CatalogLedgers(Ledgers):
    """Reader for the source tables in a catalog namespace, such as `production.ledgers`."""

    def _table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.location}.{name}")


def open_ledgers(spark: SparkSession, source: str) -> Ledgers:
    """Return a reader for `source`, either a folder path or a namespace such as `catalog:production.ledgers`."""
    if source.startswith(CATALOG_PREFIX):
        return CatalogLedgers(spark, source.removeprefix(CATALOG_PREFIX))
    return Ledgers(spark, source)


def filter_visible_rows(df: DataFrame, run: Run) -> DataFrame:
    """For a replayed run, keep only the rows loaded before the run time. Otherwise return `df` unchanged."""
    return (
        df.filter(col("loaded_at") < timestamp_literal(run.time))
        if run.replayed
        else df
    )
