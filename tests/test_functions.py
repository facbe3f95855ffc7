"""Test column expressions against values computed by hand or in plain Python."""

from __future__ import annotations

import hashlib
import sys
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, unix_micros

from flowledger.functions import money, text, time
from flowledger.runs import Run
from tests.tables import parse_utc


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def money_literal(value: str | None):
    return lit(value).cast(money.MONEY_TYPE)


def test_strip_removes_only_surrounding_unicode_whitespace(evaluate):
    separators = "\x1c\x1d\x1e\x1f"
    padding = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    )
    zero_width = "\N{ZERO WIDTH SPACE}a\x1f"
    assert evaluate(
        text.strip(lit(f"{padding}a b{padding}")), text.strip(lit(zero_width))
    ) == ["a b", zero_width]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_format_plain_decimal_omits_exponent_and_trailing_zeros(
    evaluate, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    values = ["100", "-10.5", "0.25", "0", "0.000000001", "1" + "0" * 28, None]
    assert (
        evaluate(*(text.format_plain_decimal(money_literal(value)) for value in values))
        == values
    )


def test_digits_to_number_accepts_only_ascii_digits(evaluate):
    values = ["0210", "210\n", " 210", "+210", "2.1e2", "٢١٠", "", "9" * 40]
    assert (
        evaluate(*(text.digits_to_number(lit(value)) for value in values))
        == [210] + [None] * 7
    )


def test_last_characters_returns_short_strings_unchanged(evaluate):
    assert evaluate(
        *(text.last_characters(lit(value), 4) for value in ["021111", "11", ""])
    ) == ["1111", "11", ""]


def test_fingerprint_preserves_empty_strings_and_propagates_nulls(evaluate):
    hashes = evaluate(
        text.fingerprint([lit("é"), lit(""), lit("b")]),
        text.fingerprint([lit("a"), lit(None)]),
    )
    assert hashes == [hashlib.sha256("é||b".encode()).hexdigest(), None]


def test_date_and_month_are_extracted_in_utc(evaluate):
    month_end = time.timestamp_literal(parse_utc("2024-03-31T23:59:59.999999"))
    before_epoch = time.timestamp_literal(parse_utc("1969-12-31T23:59:59.5"))
    actual = evaluate(
        time.utc_date(month_end), time.utc_month(month_end), time.utc_date(before_epoch)
    )
    assert actual == [date(2024, 3, 31), date(2024, 3, 1), date(1969, 12, 31)]


@pytest.mark.parametrize(
    "moment",
    ["2024-04-06T15:30:00.000001", "2024-10-06T02:30:00", "1900-01-01", "9999-12-31"],
)
def test_ntz_timestamps_round_trip_across_dst_transitions(evaluate, moment):
    timestamp = time.timestamp_literal(parse_utc(moment))
    timestamp_ntz = time.to_utc_ntz(timestamp)
    assert evaluate(
        timestamp_ntz, time.ntz_to_micros(timestamp_ntz) == unix_micros(timestamp)
    ) == [datetime.fromisoformat(moment), True]


def test_time_bucket_rounds_down_before_epoch(evaluate):
    epoch_micros = [-1_000_001, -1, 0, 999_999, 1_000_000]
    assert evaluate(
        *(
            time.time_bucket(lit(micros), timedelta(seconds=1))
            for micros in epoch_micros
        )
    ) == [-2, -1, 0, 0, 1]


def test_date_from_digits_accepts_only_valid_yyyymmdd(evaluate):
    numbers = [20240229, 20230229, 20241301, 20240100, 2024031, 120240301, -2024031, 0]
    assert (
        evaluate(*(time.date_from_digits(lit(number)) for number in numbers))
        == [date(2024, 2, 29)] + [None] * 7
    )


def test_arithmetic_preserves_nine_decimal_places(evaluate):
    epsilon = money_literal("0.000000001")
    actual = evaluate(
        money.add_amounts(money_literal("1"), epsilon),
        money.subtract_amounts(money_literal("1"), epsilon),
        money.multiply_amount(epsilon, lit(31)),
    )
    assert actual == [
        Decimal("1.000000001"),
        Decimal("0.999999999"),
        Decimal("0.000000031"),
    ]


def test_from_cents_rounds_half_away_from_zero(evaluate):
    actual = evaluate(
        *(
            money.from_cents(money_literal(cents))
            for cents in ["1234", "0.00000005", "-0.00000005", "0.000000049"]
        )
    )
    assert actual == [Decimal("12.34"), Decimal("1e-9"), Decimal("-1e-9"), 0]


def test_direction_is_in_for_zero_and_out_for_negative_or_null(evaluate):
    assert evaluate(
        *(money.direction(money_literal(value)) for value in ["0", "-0.01", None])
    ) == ["IN", "OUT", "OUT"]


def test_signed_negates_amount_when_condition_is_null(evaluate):
    assert evaluate(money.signed(money_literal("5"), lit(None).cast("boolean"))) == [-5]


def test_run_normalizes_to_utc():
    run = Run(
        datetime(2024, 3, 1, 9, tzinfo=timezone(timedelta(hours=11))), replayed=True
    )
    assert (run.day, run.previous_month_end) == (date(2024, 2, 29), date(2024, 1, 31))
    assert Run.parse(str(run)) == run
    assert Run.parse("2024-02-29").sequence < run.sequence
