"""Window functions for skewed keys with too many rows for a single task.

Each key's rows are split into ordered buckets that are processed independently. Only one or two rows
per bucket are shuffled to the per-key partition. `bucket` must be non-decreasing in `order_by` order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct, when

from flowledger.operators.joins import union_all


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with `columns` from the preceding row per key; null for the first row."""
    value = struct(*columns)
    bucket_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    df = df.withColumn("_block", struct(bucket)).withColumns(
        {
            "previous": lag(value).over(bucket_window),
            "_followed": lead(lit(1)).over(bucket_window),
        }
    )
    is_interior = col("previous").isNotNull() & col("_followed").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, when(is_interior, col("_block"))
    ).orderBy(*order_by)
    return df.withColumn(
        "previous", coalesce("previous", lag(value).over(boundary_window))
    ).drop("_block", "_followed")


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
    include_own: bool = True,
) -> DataFrame:
    """Add a running aggregate per key for each column in `values`.

    `agg_func` must be able to merge its own partial results, such as `F.sum` or `F.max`. The aggregate
    of all preceding buckets is prepended to each bucket as one carry-over row.
    """
    df = df.withColumns({**values, "_block": bucket, "_own": lit(True)})
    preceding_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        df.groupBy(*keys, "_block")
        .agg(*(agg_func(name).alias(name) for name in values))
        .withColumns(
            {
                **{
                    name: agg_func(name).over(preceding_buckets_window)
                    for name in values
                },
                "_own": lit(False),
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_own", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    return (
        union_all([df, carryover_df])
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .filter("_own")
        .drop("_block", "_own")
    )
