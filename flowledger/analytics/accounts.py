"""Time-series analytics for individual accounts and branches.

Legs are aggregated by day before window functions are applied, so even the busiest account has at most
one row per day in a window partition. Where exact timestamps matter, running sums use time buckets.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    trunc,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from flowledger.functions.money import (
    direction,
    subtract_amounts,
    zero_if_null,
    sum_outflow,
    add_amounts,
    signed,
    multiply_amount,
    total,
    zero,
)
from flowledger.functions.time import time_bucket, to_micros, utc_date, utc_month
from flowledger.operators.joins import union_all, without_nulls
from flowledger.operators.sequences import with_running_aggregate
from flowledger.session import materialise
from flowledger.staging.legs import counterparty_account, is_external_debit

# Minimum and maximum days between consecutive payments for each cadence.
CADENCE_DAY_RANGES = {"weekly": (6, 8), "fortnightly": (13, 15), "monthly": (28, 31)}


def filter_valid_legs(deposit_legs: DataFrame) -> DataFrame:
    """Return legs with a non-null account, timestamp and amount, regardless of status."""
    return without_nulls(
        deposit_legs, "account_number", "transaction_datetime", "transaction_amount"
    )


def compute_monthly_positions(deposit_legs: DataFrame) -> DataFrame:
    """Compute each account's average, minimum and closing position for every month since its first posting.

    Positions are weighted by their duration in days, which avoids generating rows for inactive days.
    """
    legs = filter_valid_legs(deposit_legs)
    last_month_end = legs.agg(
        last_day(utc_month(F.max("transaction_datetime")))
    ).scalar()
    account_window = Window.partitionBy("account_number").orderBy("day")
    position_intervals = (
        legs.groupBy("account_number", utc_date("transaction_datetime").alias("day"))
        .agg(total().alias("change"))
        .withColumns(
            {
                "position": F.sum("change").over(account_window),
                "until": date_sub(lead("day").over(account_window), 1),
                "is_first": row_number().over(account_window) == 1,
            }
        )
        .withColumn("until", coalesce("until", last_month_end))
        .withColumn(
            "month_start",
            explode(sequence(trunc("day", "month"), "until", expr("INTERVAL 1 MONTH"))),
        )
    )
    month_end = last_day("month_start")
    overlap_days = (
        datediff(least("until", month_end), greatest("day", "month_start")) + 1
    )
    weighted_sum = F.sum(multiply_amount("position", overlap_days, digits=2))
    starts_mid_month = col("is_first") & (col("day") > col("month_start"))
    return position_intervals.groupBy("account_number", "month_start").agg(
        weighted_sum.alias("position_day_sum"),
        (weighted_sum.cast("double") / dayofmonth(month_end)).alias("average_position"),
        F.min(least("position", when(starts_mid_month, zero()))).alias(
            "lowest_position"
        ),
        max_by("position", "day").alias("closing_position"),
    )


def compute_salary_outflows(
    deposit_legs: DataFrame, period: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Sum debits to other banks within `period` after each salary, flagging totals of at least half the salary.

    To avoid a range join between salaries and debits, the account's running total of external debits is
    evaluated at the start and end of each period, and the outflow is the difference.
    """
    legs = filter_valid_legs(deposit_legs).withColumn(
        "moment", unix_micros("transaction_datetime")
    )
    amount = col("transaction_amount")
    debits = (
        legs.filter(is_external_debit())
        .groupBy("account_number", "moment")
        .agg(F.count("*").alias("debit_count"), sum_outflow())
    )
    period_boundaries = (
        legs.filter((amount > 0) & (col("transaction_type") == "SALARY"))
        .groupBy("account_number", col("transaction_datetime").alias("salary_time"))
        .agg(total().alias("salary_amount"))
        .withColumn("at_end", explode(lit([False, True])))
        .withColumn(
            "moment",
            unix_micros("salary_time") + col("at_end").cast("long") * to_micros(period),
        )
    )
    running_totals = with_running_aggregate(
        materialise(union_all([debits, period_boundaries])),
        ["account_number"],
        time_bucket(col("moment"), timedelta(hours=1)),
        # Debits have a null `at_end`, so they sort before boundary rows with the same timestamp.
        ["moment", "at_end"],
        F.sum,
        {
            "debit_count": coalesce("debit_count", lit(0)),
            "outflow": zero_if_null("outflow"),
        },
    )
    return (
        running_totals.filter(isnotnull("at_end"))
        .groupBy("account_number", "salary_time", "salary_amount")
        .agg(
            *(
                F.sum(signed(name, col("at_end"))).alias(name)
                for name in ("debit_count", "outflow")
            )
        )
        .withColumn(
            "swept",
            multiply_amount("outflow", lit(2), digits=1) >= col("salary_amount"),
        )
    )


def detect_recurring_payments(
    deposit_legs: DataFrame, min_payment_days: int = 4
) -> DataFrame:
    """Find payment series between an account and a counterparty where at least 75% of gaps match one cadence."""
    series_keys = ["account_number", "counterparty", "flow_direction"]
    abs_amount = F.abs("transaction_amount")
    daily_payments = (
        filter_valid_legs(deposit_legs)
        .withColumns(
            {"counterparty": counterparty_account(), "flow_direction": direction()}
        )
        .filter(isnotnull("counterparty"))
        .groupBy(*series_keys, utc_date("transaction_datetime").alias("day"))
        .agg(
            F.min(abs_amount).alias("least_amount"),
            F.max(abs_amount).alias("greatest_amount"),
        )
        .withColumn(
            "gap",
            datediff(
                "day", lag("day").over(Window.partitionBy(*series_keys).orderBy("day"))
            ),
        )
    )
    cadence_cases = (
        when(4 * count_if(col("gap").between(*day_range)) >= 3 * F.count("gap"), name)
        for name, day_range in CADENCE_DAY_RANGES.items()
    )
    return (
        daily_payments.groupBy(*series_keys)
        .agg(
            coalesce(*cadence_cases).alias("cadence"),
            F.count("*").alias("day_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.min("least_amount").alias("least_amount"),
            F.max("greatest_amount").alias("greatest_amount"),
        )
        .filter((col("day_count") >= min_payment_days) & isnotnull("cadence"))
    )


def detect_outflow_anomalies(
    deposit_legs: DataFrame,
    lookback_weeks: int = 8,
    min_weeks: int = 4,
    mad_threshold: int = 5,
) -> DataFrame:
    """Flag outliers in each branch's daily outflow using the median absolute deviation (MAD).

    The baseline is the same weekday in preceding weeks. Medians are kept doubled so that the threshold
    comparison needs no division.
    """
    weekday_window = (
        Window.partitionBy("account_bsb", weekday("transaction_date"))
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(-7 * lookback_weeks, -1)
    )

    def doubled_abs_deviation(value: Column) -> Column:
        return F.abs(subtract_amounts(add_amounts(value, value), "twice_usual"))

    doubled_deviation = doubled_abs_deviation(col("outflow"))
    return (
        without_nulls(deposit_legs, "account_bsb", "transaction_datetime")
        .filter(col("transaction_amount") < 0)
        .groupBy(
            "account_bsb", utc_date("transaction_datetime").alias("transaction_date")
        )
        .agg(sum_outflow())
        .withColumn("history", collect_list("outflow").over(weekday_window))
        .filter(size("history") >= min_weeks)
        .withColumn("twice_usual", _doubled_median(col("history")))
        .withColumn(
            "four_deviations",
            _doubled_median(transform("history", doubled_abs_deviation)),
        )
        .select(
            "account_bsb",
            "transaction_date",
            "outflow",
            (col("twice_usual").cast("double") / 2).alias("usual_outflow"),
            (col("four_deviations").cast("double") / 4).alias("usual_deviation"),
            (
                add_amounts(doubled_deviation, doubled_deviation)
                > multiply_amount("four_deviations", lit(mad_threshold), digits=3)
            ).alias("unusual"),
        )
    )


def _doubled_median(amounts: Column) -> Column:
    sorted_amounts = sort_array(amounts)
    count = size(amounts)
    return add_amounts(
        get(sorted_amounts, shiftright(count - 1, 1)),
        get(sorted_amounts, shiftright(count, 1)),
    )
