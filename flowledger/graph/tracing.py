"""Trace large payments across accounts in chronological order."""

from __future__ import annotations

from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from flowledger.functions.time import time_bucket, to_micros
from flowledger.operators.joins import lookup
from flowledger.session import stage_with_count


def trace_payments(
    payments: DataFrame, start_amount: int, onward_amount: int, max_delay: timedelta
) -> DataFrame:
    """Return the accounts reached by payment chains, with their minimum `hops` and `first_reached` timestamp.

    A chain starts with a payment of at least `start_amount` and continues with any later payment of
    at least `onward_amount` that leaves the receiving account within `max_delay`. This is a
    breadth-first search over payments that runs until the frontier is empty.
    """
    edges, frontier_size = stage_with_count(
        payments.filter(
            (col("amount") >= min(start_amount, onward_amount)) & isnotnull("paid_at")
        )
        .groupBy("payer", "payee", unix_micros("paid_at").alias("moment"))
        .agg(when(F.max("amount") >= start_amount, 1).alias("hops")),
        col("hops") == 1,
    )
    for hops in count(2):
        if not frontier_size:
            break
        edges, frontier_size = stage_with_count(
            _expand_frontier(edges, hops, max_delay), col("hops") == hops
        )
    return (
        edges.filter(isnotnull("hops"))
        .groupBy(col("payee").alias("account_number"))
        .agg(
            F.min("hops").alias("hops"),
            timestamp_micros(F.min("moment")).alias("first_reached"),
        )
    )


def _expand_frontier(edges: DataFrame, hops: int, max_delay: timedelta) -> DataFrame:
    """Assign `hops` to unvisited payments that continue a chain from the previous hop.

    Time is split into buckets of length `max_delay`. A payment continues a chain if it follows the first
    incoming payment in its own bucket, or is within `max_delay` of the last one in the previous bucket. Each
    payment therefore joins to at most one aggregated row, however many payments its account received.
    """
    paid_at_micros = col("moment")
    bucket = time_bucket(paid_at_micros, max_delay)
    frontier_bounds = (
        edges.filter(col("hops") == hops - 1)
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy(col("payee").alias("account"), (bucket + col("ahead")).alias("block"))
        .agg(
            F.min(when(col("ahead") == 0, paid_at_micros)).alias("open_after"),
            F.max(when(col("ahead") == 1, paid_at_micros + to_micros(max_delay))).alias(
                "open_until"
            ),
        )
    )
    continues_chain = (paid_at_micros > col("open_after")) | (
        paid_at_micros <= col("open_until")
    )
    return (
        lookup(edges, frontier_bounds, {"account": "payer", "block": bucket})
        .withColumn("hops", coalesce("hops", when(continues_chain, hops)))
        .select(*edges.columns)
    )
