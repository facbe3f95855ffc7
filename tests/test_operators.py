"""Test the relational operators against brute-force results on random rows with nulls, ties and duplicates."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import accumulate, combinations, groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length

from flowledger.operators import intervals, joins, sequences, versions
from tests.tables import sort_rows, collect_rows

START = datetime(2024, 3, 1)


@pytest.fixture(params=[1, 2])
def random(request) -> Random:
    return Random(request.param)


@pytest.fixture
def history(spark, random):
    """Return a DataFrame of (key, time, value) rows, and the same rows sorted and grouped by key."""
    rows = [
        (
            random.choice(["a", "a", "b", "", None]),
            random.randrange(12),
            random.choice([1, 2, None]),
        )
        for _ in range(150)
    ]
    rows_by_key = [list(group) for _, group in groupby(sort_rows(rows), itemgetter(0))]
    return spark.createDataFrame(rows, "key string, time int, value int"), rows_by_key


@pytest.fixture
def spans(spark, random):
    """Return distinct (key, start, end, value) rows as a DataFrame and a list. Some intervals end before they start."""

    def make_interval() -> tuple:
        start = START + timedelta(hours=12 * random.randrange(60))
        end = start + timedelta(
            hours=random.choice([-12, 0, 12, 12, 24, 200]), seconds=-random.randrange(3)
        )
        return random.choice("ab"), start, end, random.randrange(4)

    rows = sorted({make_interval() for _ in range(70)})
    return (
        spark.createDataFrame(
            rows, "key string, start timestamp_ntz, end timestamp_ntz, value int"
        ),
        rows,
    )


@pytest.mark.parametrize("others", [[], [1], [1, 1, 2], [1, None], [None]])
def test_not_in_matches_sql_semantics(spark, others):
    left_df = spark.createDataFrame([(1,), (3,), (3,), (None,)], "id int")
    right_df = spark.createDataFrame([(value,) for value in others], "id int")
    expected_df = spark.sql(
        "SELECT * FROM {left} WHERE id NOT IN (SELECT id FROM {right})",
        left=left_df,
        right=right_df,
    )
    assert collect_rows(joins.not_in(left_df, right_df, ["id"])) == collect_rows(
        expected_df
    )


def test_lookup_returns_all_matches_and_is_null_safe_only_when_enabled(spark):
    facts_df = spark.createDataFrame([("a",), ("",), (None,)], "code string")
    lookup_df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 3)], "code string, value int"
    )
    assert collect_rows(joins.lookup(facts_df, lookup_df, ["code"])) == [
        (None, None),
        ("", None),
        ("a", 1),
        ("a", 2),
    ]
    assert collect_rows(
        joins.lookup(facts_df, lookup_df, ["code"], "inner", nulls_match=True)
    ) == [(None, 3), ("a", 1), ("a", 2)]
    assert collect_rows(
        joins.lookup(facts_df, lookup_df, {"value": length("code")}, "anti")
    ) == [(None,), ("",)]


def test_selects_earliest_and_latest_record_per_key(history):
    df, rows_by_key = history
    assert collect_rows(
        versions.get_earliest_records(df, ["key"], ["time", "value"])
    ) == [rows[0] for rows in rows_by_key]
    assert collect_rows(versions.latest(df, ["key"], ["time", "value"])) == [
        rows[-1] for rows in rows_by_key
    ]


def test_mark_latest_flags_exactly_one_row_on_ties(history):
    df, rows_by_key = history
    expected = [
        (*row, row_number == len(rows))
        for rows in rows_by_key
        for row_number, row in enumerate(rows, 1)
    ]
    assert (
        collect_rows(versions.mark_latest(df, ["key"], ["time", "value"], "last"))
        == expected
    )


def test_with_next_time_adds_time_of_following_row(history):
    df, rows_by_key = history
    expected = [
        (*row, next_row[1])
        for rows in rows_by_key
        for row, next_row in zip(rows, [*rows[1:], (None, None)])
    ]
    assert collect_rows(
        versions.with_next_time(df, ["key"], ["time", "value"], "next")
    ) == sort_rows(expected)


def test_previous_row_is_found_across_buckets(history):
    df, rows_by_key = history
    expected = [
        (*row, *previous_row[1:])
        for rows in rows_by_key
        for row, previous_row in zip(rows, [(None, None, None), *rows])
    ]
    actual_df = sequences.with_previous(
        df, ["key"], floor(col("time") / 3), ["time", "value"], ["time", "value"]
    )
    assert collect_rows(actual_df, "key", "time", "value", "previous.*") == sort_rows(
        expected
    )


def test_running_sum_accumulates_across_buckets(history):
    df, rows_by_key = history
    expected = [
        (*row, running_sum)
        for rows in rows_by_key
        for row, running_sum in zip(rows, accumulate(row[1] for row in rows))
    ]
    actual_df = sequences.with_running_aggregate(
        df,
        ["key"],
        floor(col("time") / 3),
        ["time", "value"],
        F.sum,
        {"sum": col("time")},
    )
    assert collect_rows(actual_df) == sort_rows(expected)


def test_merge_spans_combines_overlapping_and_adjacent_intervals(spans):
    df, rows = spans
    tolerance, periods = timedelta(seconds=1), []
    for key, start, end, _ in (row for row in rows if row[1] <= row[2]):
        if periods and periods[-1][0] == key and start <= periods[-1][2] + tolerance:
            periods[-1][2:] = max(end, periods[-1][2]), periods[-1][3] + 1
        else:
            periods.append([key, start, end, 1])
    actual_df = intervals.merge_spans(
        df.filter("start <= end"), ["key"], "start", "end", tolerance
    )
    assert collect_rows(actual_df) == list(map(tuple, periods))


def test_find_overlapping_pairs_matches_brute_force(spans):
    df, rows = spans
    expected = [
        (*a, *b[1:])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and max(a[1], b[1]) <= min(a[2], b[2])
    ]
    assert (
        collect_rows(
            intervals.find_overlapping_pairs(df, ["key"], "start", "end"),
            "key",
            "first.*",
            "second.*",
        )
        == expected
    )


def test_point_in_time_lookup_uses_latest_containing_interval(spark, spans, random):
    intervals_df, rows = spans
    boundary_times = [
        boundary + timedelta(microseconds=offset)
        for row in rows
        for boundary in row[1:3]
        for offset in (-1, 0, 1)
    ]
    facts = [
        (fact_id, random.choice(["a", "b", "c", None]), timestamp)
        for fact_id, timestamp in enumerate(boundary_times)
    ]
    expected = [
        (
            fact_id,
            max(
                (
                    (start, value)
                    for interval_key, start, end, value in rows
                    if interval_key == key and start <= timestamp <= end
                ),
                default=(0, None),
            )[1],
        )
        for fact_id, key, timestamp in facts
    ]
    facts_df = spark.createDataFrame(
        [(*fact[:2], fact[2].replace(tzinfo=UTC)) for fact in facts],
        "number int, key string, moment timestamp",
    )
    actual_df = intervals.point_in_time_lookup(
        facts_df, intervals_df, "key", "moment", "start", "end", "value"
    )
    assert collect_rows(actual_df, "number", "value") == expected
