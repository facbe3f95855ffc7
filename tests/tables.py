"""Helpers for building small source tables in tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from flowledger.sources.schemas import SCHEMAS

Rows = Iterable[Mapping[str, Any]]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def leg(
    account: str | None,
    amount: int | str | None,
    time: str | None = "2024-03-01",
    **overrides: Any,
) -> dict:
    """Build a deposit leg row. Pass `to` for the counterparty account and `puid` for the payment id."""
    return {
        "transaction_id": f"{account}/{amount}/{time}",
        "core": "plus",
        "account_number": account,
        "transaction_amount": None if amount is None else Decimal(amount),
        "transaction_datetime": time and parse_utc(time),
        "loaded_at": parse_utc(time or "2024-03-01"),
        "transfer_destination_account_number": overrides.pop("to", None),
        "transfer_puid": overrides.pop("puid", None),
        **overrides,
    }


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the declared schema of `table_name`. Missing columns default to null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_source_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_ledgers(source_dir: Path, **tables: Rows) -> str:
    """Write all source tables to `source_dir` as Parquet and return its path. Unspecified tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            source_dir / f"{table_name}.parquet",
        )
    return str(source_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_parquet_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map each Parquet file under `directory` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }
