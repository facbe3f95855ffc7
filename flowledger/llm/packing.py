"""Pack document pieces into as few training sequences as possible."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from flowledger.llm.packing_plan import Pattern, plan_patterns
from flowledger.llm.skew import HotKeys
from flowledger.session import stage_to_parquet

# Each slot assigns the pieces of one `_length` with row numbers in [`_first`, `_stop`) to consecutive sequences
# starting at `_sequence`, with `_copies` pieces per sequence beginning at `_offset`.
_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("_length", "_first", "_stop", "_sequence", "_copies", "_offset")
)


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and a zero-based `offset`, leaving no gaps.

    Packing is planned globally from a histogram of `length`, so at most `capacity` counts are collected and
    the broadcast plan does not grow with the corpus. Pieces of equal length are interchangeable and are
    assigned in hash order, which also mixes the documents. Duplicate rows are packed separately. A length
    that is null, below 1 or above `capacity` raises an error. All columns pass through one shuffle, and
    any existing `sequence_id` or `offset` columns are replaced.
    """
    staged_pieces = stage_to_parquet(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            coalesce(col("length").cast("long"), lit(0)).alias("length"),
            xxhash64("doc_id", "piece").alias("draw"),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    length_counts = dict(
        staged_pieces.groupBy("length").count().limit(capacity + 1).collect()
    )
    slots = staged_pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(length_counts, capacity))
    )
    join_condition = expr("length = _length AND number >= _first AND number < _stop")
    assigned_pieces = _number_rows_by_length(staged_pieces).join(
        broadcast(slots), join_condition
    )
    return assigned_pieces.selectExpr(
        "row.*",
        "_sequence + (number - _first) DIV _copies AS sequence_id",
        "_offset + (number - _first) % _copies * length AS offset",
    )


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`, with concatenated `ids` plus `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _number_rows_by_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based row `number` within each `length`. Skewed lengths are salted to spread them across tasks."""
    salted_pieces = HotKeys(pieces, ["length"]).salted(pieces, col("row_id"))
    partition_keys = ["length", "_salt"]
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("_salt")
    ) - col("count")
    partition_offsets = (
        salted_pieces.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, preceding_count.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("draw", "row_id")
    )
    return salted_pieces.join(partition_offsets, partition_keys).withColumn(
        "number", col("before") + row_number - 1
    )


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in sorted(pattern.lengths.items(), reverse=True):
            start, assigned_counts[length] = (
                assigned_counts[length],
                assigned_counts[length] + copies * pattern.sequences,
            )
            slots.append(
                dict(
                    zip(
                        _SLOT_SCHEMA.names,
                        (
                            length,
                            start,
                            assigned_counts[length],
                            sequence_id,
                            copies,
                            offset,
                        ),
                    )
                )
            )
            offset += copies * length
        sequence_id += pattern.sequences
    return pa.Table.from_pylist(slots, _SLOT_SCHEMA)
