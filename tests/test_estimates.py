"""Approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from flowledger.analytics import jobs
from flowledger.analytics.estimates import (
    QUANTILES,
    active_accounts,
    build_daily_account_sketches,
)
from flowledger.sources.ledgers import Ledgers
from flowledger.staging.sql import LEGS_SQL
from tests.comparing import run_sql
from tests.tables import collect_rows


@pytest.fixture(params=["large_dir", "odd_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_exact_results(
    sql: str, source_dir: str, num_key_columns: int
) -> dict[tuple, tuple]:
    statement = (
        f"WITH legs AS (FROM ({LEGS_SQL}) WHERE transaction_date IS NOT NULL) {sql}"
    )
    rows = (tuple(row.values()) for row in run_sql(statement, source_dir).to_pylist())
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_active_accounts(spark, source_dir):
    expected = get_exact_results(
        """
        SELECT core, sub_product_code, day, count(*), count(DISTINCT account_number)
        FROM (SELECT *, transaction_date + unnest(range(30))::INT AS day FROM legs WHERE account_number IS NOT NULL)
        GROUP BY ALL
        HAVING max(transaction_date) = day
        """,
        source_dir,
        3,
    )
    actual = {
        tuple(row[:3]): row
        for row in jobs.approx_active_accounts(spark, source_dir).collect()
    }
    assert set(actual) == set(expected)
    for key, (leg_count, account_count) in expected.items():
        assert actual[key].leg_count == leg_count
        assert abs(actual[key].active_accounts - account_count) <= 0.03 * account_count


def test_duplicates_and_row_order_do_not_change_active_accounts(spark, large_dir):
    legs_df = Ledgers(spark, large_dir)["deposit_legs"]
    baseline, with_duplicates = (
        collect_rows(
            active_accounts(build_daily_account_sketches(df), 30).drop("leg_count")
        )
        for df in (legs_df, legs_df.union(legs_df).repartition(5, "transaction_id"))
    )
    assert baseline == with_duplicates


def test_amount_quantiles(spark, source_dir):
    expected = get_exact_results(
        """
        SELECT month_start, transaction_type, flow_direction, list_sort(list(abs(transaction_amount)))
        FROM legs WHERE transaction_amount IS NOT NULL GROUP BY ALL
        """,
        source_dir,
        3,
    )
    actual = {
        tuple(row[:3]): row
        for row in jobs.approx_amount_quantiles(spark, source_dir).collect()
    }
    assert set(actual) == set(expected)
    for key, (amounts,) in expected.items():
        assert actual[key].leg_count == len(amounts)
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, actual[key][name], key=float) + 1
            max_rank = bisect_right(amounts, actual[key][name], key=float)
            rank_tolerance = 0.001 * len(amounts) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(amounts)
                <= max_rank + rank_tolerance
            )


@pytest.mark.parametrize("share", [0.002, 0.05])
def test_frequent_counterparties(spark, source_dir, share):
    expected = get_exact_results(
        """
        SELECT month_start, counterparty, count(*), (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT
        FROM legs WHERE transaction_amount < 0 AND counterparty IS NOT NULL GROUP BY month_start, counterparty
        """,
        source_dir,
        2,
    )
    actual = {
        tuple(row[:2]): row
        for row in jobs.approx_frequent_counterparties(
            spark, source_dir, share
        ).collect()
    }
    assert (
        set()
        < {
            key
            for key, (debits, month_debits) in expected.items()
            if debits >= share * month_debits
        }
        <= set(actual)
    )
    for key, row in actual.items():
        debits, month_debits = expected[key]
        assert row.month_debits == month_debits
        assert debits >= share / 2 * month_debits >= abs(row.estimated_debits - debits)
