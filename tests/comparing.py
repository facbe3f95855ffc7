"""Assertion helpers that compare a DataFrame with the result of a reference SQL query."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flowledger.sources.schemas import SCHEMAS


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in `source_dir` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, source_dir: str) -> None:
    assert_same_table(actual_df.toArrow(), run_sql(sql, source_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual_rows, expected_rows = (
        Counter(_to_rows(table, exact_columns)) for table in (actual, expected)
    )
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not extra and not missing
    ), f"extra rows: {list(extra)[:3]}; missing rows: {list(missing)[:3]}"
    if float_columns:
        sorted_tables = (
            sorted(
                zip(
                    map(repr, _to_rows(table, exact_columns)),
                    _to_rows(table, float_columns),
                )
            )
            for table in (actual, expected)
        )
        for (key, actual_values), (_, expected_values) in zip(*sorted_tables):
            assert all(
                map(_close, actual_values, expected_values)
            ), f"{key}: {actual_values} instead of {expected_values}"


def _close(number: float | None, wanted: float | None) -> bool:
    if number is None or wanted is None:
        return number is wanted
    return math.isclose(number, wanted, rel_tol=1e-9, abs_tol=1e-12)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_rows(table: pa.Table, column_names: list[str]) -> list[tuple]:
    def get_values(column: pa.ChunkedArray) -> list:
        return (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()

    return list(zip(*(get_values(table[name]) for name in column_names)))
