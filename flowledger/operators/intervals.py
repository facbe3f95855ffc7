"""Time interval operators. Spans are closed intervals expressed in UTC wall-clock time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count,
    explode,
    isnull,
    lit,
    log2,
    sequence,
    struct,
    unix_micros,
    when,
)

from flowledger.functions.time import time_bucket, ntz_to_micros
from flowledger.operators.joins import lookup, union_all
from flowledger.operators.sequences import with_running_aggregate
from flowledger.session import materialise


def get_bounding_spans(
    spans: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return one span per key, from its earliest start to its latest end."""
    return spans.groupBy(*keys).agg(F.min(start).alias(start), F.max(end).alias(end))


def merge_spans(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, tolerance: timedelta
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `tolerance` apart, counting them in `span_count`.

    Uses gaps and islands: in start order, a span begins a new period if it starts more than `tolerance`
    after the latest end of all earlier spans.
    """
    day = col(start).cast("date")
    starts = spans.groupBy(*keys, start).agg(
        F.max(end).alias(end), count("*").alias("span_count")
    )
    with_max_end = with_running_aggregate(
        starts, keys, day, [start], F.max, {"_reach": col(end)}, include_own=False
    )
    is_new_period = isnull("_reach") | (col(start) - lit(tolerance) > col("_reach"))
    periods = with_running_aggregate(
        materialise(with_max_end),
        keys,
        day,
        [start],
        F.max,
        {"_period": when(is_new_period, col(start))},
    )
    return periods.groupBy(*keys, col("_period").alias(start)).agg(
        F.max(end).alias(end), F.sum("span_count").alias("span_count")
    )


def find_overlapping_pairs(
    spans: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return each key's pairs of overlapping spans as structs `first` and `second`, in start order.

    Spans are ranked by start. Among the spans ranked after it, a span overlaps exactly those that start
    at or before its end, so the cost scales with the output size instead of the number of possible pairs.
    Input rows must be distinct.
    """
    ranked = _rank_endpoints(spans, keys, start, end, count_ends=False)
    first_spans = ranked.filter(col("at_end") > col("at_start")).select(
        *keys,
        col("span").alias("first"),
        explode(sequence(col("at_start") + 1, "at_end")).alias("at_start"),
    )
    second_spans = ranked.select(*keys, "at_start", col("span").alias("second"))
    return lookup(
        first_spans, second_spans, [*keys, "at_start"], "inner", nulls_match=True
    ).drop("at_start")


def point_in_time_lookup(
    facts: DataFrame,
    spans: DataFrame,
    key: str,
    timestamp: str,
    start: str,
    end: str,
    value: str,
) -> DataFrame:
    """Add to each fact the `value` of the span in effect for its key at `timestamp`.

    If several spans apply, the latest start takes precedence, then the greatest value. Spans are first
    converted to change events, which are unioned with the facts and forward-filled in time order. This
    avoids joining facts to spans. Facts with the same key and timestamp go to a single task, so they
    should be pre-aggregated.
    """
    changes = _compute_value_changes(
        spans.select(key, start, end, value).distinct(), key, start, end, value
    )
    events = union_all(
        [
            changes,
            facts.withColumns({"_time": unix_micros(timestamp), "_is_fact": lit(True)}),
        ]
    )
    hour = time_bucket(col("_time"), timedelta(hours=1))
    forward_filled = with_running_aggregate(
        events, [key], hour, ["_time", "_is_fact"], F.max, {"_change": col("_change")}
    )
    return forward_filled.filter("_is_fact").select(*facts.columns, f"_change.{value}")


def _rank_endpoints(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, count_ends: bool
) -> DataFrame:
    """Rank both endpoints of each valid `span` by a per-key running count of starts, plus ends if `count_ends`."""
    span = struct(*(name for name in spans.columns if name not in keys))
    endpoints = (
        spans.filter(col(start) <= col(end))
        .withColumn("is_end", explode(lit([False, True])))
        .withColumns(
            {
                "moment": when(col("is_end"), col(end)).otherwise(col(start)),
                "span": span,
            }
        )
        .select(*keys, "moment", "is_end", "span")
    )
    increments = {"count": (lit(count_ends) | ~col("is_end")).cast("long")}
    return materialise(
        with_running_aggregate(
            endpoints,
            keys,
            col("moment").cast("date"),
            ["moment", "is_end", "span"],
            F.sum,
            increments,
        )
        .groupBy(*keys, "span")
        .agg(F.min("count").alias("at_start"), F.max("count").alias("at_end"))
    )


def _compute_value_changes(
    spans: DataFrame, key: str, start: str, end: str, value: str
) -> DataFrame:
    """Return each endpoint's `_time` and a `_change` struct with its rank and the value effective from that time.

    Each span covers a range of endpoint ranks. As in a segment tree, it is assigned to the first and last
    aligned group of 1, 2, 4, ... endpoints within that range. Each endpoint then takes the highest-priority
    entry among its groups. This uses O(n log n) rows for a key with n spans, regardless of overlap.
    """
    ranked = _rank_endpoints(spans, [key], start, end, count_ends=True)

    def explode_levels(size: Column) -> Column:
        return explode(sequence(lit(0), ceil(log2(size)).cast("int")))

    def get_group(rank: Column) -> Column:
        return call_function("shiftright", rank, col("level"))

    first_group = get_group(col("at_start") - 1) + 1
    last_group = get_group(col("at_end")) - 1
    entries = (
        ranked.withColumn("level", explode_levels(col("at_end") - col("at_start")))
        .filter(first_group <= last_group)
        .withColumn("group", explode(array(first_group, last_group)))
        .groupBy(key, "level", "group")
        .agg(F.max(struct(f"span.{start}", f"span.{value}")).alias("best"))
    )
    endpoints = union_all(
        ranked.select(key, col(rank_column).alias("edge"), time.alias("_time"))
        for rank_column, time in [
            ("at_start", ntz_to_micros(f"span.{start}")),
            ("at_end", ntz_to_micros(f"span.{end}") + 1),
        ]
    ).withColumn("level", explode_levels(col("edge")))
    return materialise(
        lookup(
            endpoints,
            entries,
            {key: key, "level": "level", "group": get_group(col("edge"))},
        )
        .groupBy(key, "edge", "_time")
        .agg(struct("edge", F.max("best")[value].alias(value)).alias("_change"))
        .drop("edge")
    )
