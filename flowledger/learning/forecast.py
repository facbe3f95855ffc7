"""Forecast the daily inflow and outflow of each deposit product."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    greatest,
    last_day,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    unix_date,
    weekday,
    when,
)

from flowledger.functions.money import direction, total
from flowledger.functions.time import timestamp_literal, utc_date
from flowledger.operators.joins import lookup, without_nulls
from flowledger.session import materialise

SERIES_KEYS = ("sub_product_code", "flow_direction")

MIN_ACTIVE_DAYS = 28
LEVEL_WINDOW = timedelta(weeks=6)

# An effect of two standard errors is shrunk by half. The variance of a median of n values is about
# 2.5 / n times their squared mean absolute deviation, so the factor is 2^2 * 2.5.
SHRINKAGE_FACTOR = 10


def build_daily_series(
    deposit_legs: DataFrame, origin: date, horizon_days: int
) -> DataFrame:
    """Return zero-filled daily `actual_amount` from each series' first day to the horizon, if it has enough history."""
    end_date = origin + timedelta(days=horizon_days)
    daily_totals = materialise(
        without_nulls(deposit_legs, "sub_product_code", "transaction_amount")
        .filter(col("transaction_datetime") < timestamp_literal(end_date))
        .groupBy(
            "sub_product_code",
            direction().alias("flow_direction"),
            utc_date("transaction_datetime").alias("day"),
        )
        .agg(F.abs(total()).alias("actual_amount"))
    )
    date_range = sequence(F.min("day"), lit(end_date - timedelta(days=1)))
    date_spine = (
        daily_totals.filter(col("day") < origin)
        .groupBy(*SERIES_KEYS)
        .agg(count("*").alias("active_days"), date_range.alias("days"))
        .filter(col("active_days") >= MIN_ACTIVE_DAYS)
        .select(*SERIES_KEYS, explode("days").alias("day"))
    )
    return lookup(date_spine, daily_totals, [*SERIES_KEYS, "day"]).fillna(
        0, ["actual_amount"]
    )


def forecast(series: DataFrame, origin: date) -> DataFrame:
    """Forecast each day from `origin` on, with the same weekday of the last training week as a baseline.

    The model is a level plus day-of-week, day-of-fortnight and day-of-month effects,
    adjusted for the level of recent weeks. Each term is the median residual of the preceding
    terms, so it is robust to single large payments. All series are fitted in parallel.
    """
    day = col("day")
    training_amount = when(day < origin, col("actual_amount").cast("double"))
    seasons = (
        weekday(day),
        pmod(unix_date(day), 14),
        when(day == last_day(day), 0).otherwise(dayofmonth(day)),
        day >= origin - LEVEL_WINDOW,
    )
    fitted = series.withColumn(
        "fit", median(training_amount).over(Window.partitionBy(*SERIES_KEYS))
    )
    for season in seasons:
        fitted = _add_seasonal_effect(fitted, training_amount - col("fit"), season)
    last_week_amount = when(
        (day >= origin - timedelta(weeks=1)) & (day < origin), col("actual_amount")
    )
    return fitted.select(
        *SERIES_KEYS,
        day.alias("forecast_date"),
        "actual_amount",
        F.max(last_week_amount)
        .over(Window.partitionBy(*SERIES_KEYS, weekday(day)))
        .alias("baseline_amount"),
        greatest("fit", lit(0.0)).alias("forecast_amount"),
    ).filter(col("forecast_date") >= origin)


def compute_forecast_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the forecast and of the baseline."""
    errors = (
        F.sum(F.abs(col(f"{name}_amount").cast("double") - col("actual_amount"))).alias(
            f"{name}_error"
        )
        for name in ("forecast", "baseline")
    )
    return forecasts.agg(*errors).first().asDict()


def _add_seasonal_effect(
    fitted: DataFrame, residual: Column, season: Column
) -> DataFrame:
    """Add each season's median residual to `fit`, shrunk towards zero according to the series' noise."""
    season_window = Window.partitionBy(*SERIES_KEYS, season)
    effect = col("effect")
    repeats = col("repeats")
    noise = avg(when(repeats > 0, F.abs(residual - effect))).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    signal_strength = effect * effect * repeats
    shrunk_effect = effect * try_divide(
        signal_strength, signal_strength + SHRINKAGE_FACTOR * F.pow(noise, 2)
    )
    return (
        fitted.withColumns(
            {
                "effect": median(residual).over(season_window),
                "repeats": count(residual).over(season_window) - 1,
            }
        )
        .withColumn("fit", col("fit") + coalesce(shrunk_effect, lit(0.0)))
        .drop("effect", "repeats")
    )
