"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    concat_ws,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    last_day,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from flowledger.runs import as_utc

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86_400


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: date | datetime) -> Column:
    """Convert a date or datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(as_utc(value) - EPOCH)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of `day`."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + expr(
        "INTERVAL '0.000001' SECOND"
    ) * unix_micros(timestamp)


def ntz_to_micros(timestamp_ntz: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to microseconds since the epoch."""
    timestamp_ntz = (
        col(timestamp_ntz) if isinstance(timestamp_ntz, str) else timestamp_ntz
    )
    seconds = (timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def time_bucket(epoch_micros: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing `epoch_micros`, counted from the epoch."""
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def within_tolerance(
    left: Column | str, right: Column | str, tolerance: timedelta
) -> Column:
    """Check whether two timestamps differ by at most `tolerance` in either direction."""
    return F.abs(unix_micros(left) - unix_micros(right)) <= to_micros(tolerance)


def next_month_end(day: Column | str) -> Column:
    """Return the last day of the next month, relative to `day`."""
    return last_day(add_months(day, 1))


def previous_month_end(day: Column | str) -> Column:
    """Return the last day of the previous month, relative to `day`."""
    return date_sub(trunc(day, "month"), 1)


def date_from_digits(number: Column) -> Column:
    """Parse an eight-digit yyyyMMdd number as a date. Return null if it is invalid."""
    digits = number.cast("string")
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(number.between(10_000_000, 99_999_999), iso_date.try_cast("date"))
