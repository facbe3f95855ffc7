"""Utilities for reading a corpus, sampling training examples and filtering to the rows an operator selected."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from flowledger.operators.joins import union_all
from flowledger.session import stage_to_parquet, stage_with_metric

MAX_LABEL_VALUES = 32

# Labels are broadcast up to this row count. Above it, both sides of the join are shuffled by id.
MAX_BROADCAST_LABELS = 2_000_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def stage_keys(docs: DataFrame, *keys: Column) -> DataFrame:
    """Scan the texts once and stage only `keys` and the row identifiers.

    The identifiers are `doc_id`, the `text_hash` that `select_docs_by_key` joins on, and a `row_id` that
    distinguishes duplicate rows. Materializing the row id keeps it stable across task retries.
    """
    row_id = monotonically_increasing_id()
    return stage_to_parquet(
        docs.select("doc_id", _text_hash(), row_id.alias("row_id"), *keys)
    )


def select_docs_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each of the distinct (`doc_id`, `text_hash`) keys in `keys_df`.

    Ids may be null or duplicated. Each task deduplicates locally, and the texts are then shuffled only once.
    """

    def build_join_key(text_hash: Column) -> Column:
        return concat_ws(" ", text_hash, "doc_id").alias("identity")

    keyed_df = docs.select(build_join_key(_text_hash()), struct("*").alias("row"))
    dedup_window = Window.partitionBy("identity").orderBy(
        xxhash64(to_json(col("row").dropFields("text")))
    )
    deduped_df = keyed_df.withColumn("place", row_number().over(dedup_window)).filter(
        "place = 1"
    )
    return deduped_df.join(
        keys_df.select(build_join_key(col("text_hash"))), "identity"
    ).select("row.*")


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (`text`, `label`, `draw`) for every labeled document, where `draw` is a hash of the id.

    Null ids and labels are ignored. If a document has multiple labels, the maximum is used.
    """
    labels_df, n_labels = stage_with_metric(_deduplicate_labels(labels), count("*"))
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    joined_df = texts_df.join(
        broadcast(labels_df) if n_labels <= MAX_BROADCAST_LABELS else labels_df,
        "doc_id",
    )
    return joined_df.select("text", "label", xxhash64("doc_id").alias("draw"))


def sample_by_label(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int | None = None
) -> DataFrame:
    """Return a staged stratified sample (`text`, `label`, `draw`) of at most `max_rows` documents per label.

    Texts are never truncated; `max_bytes`, if given, caps their total size per label. `draw` is a hash of
    the id, so the sample does not depend on partitioning. Null ids and labels are ignored. If an id has
    multiple labels or texts, the maximum label and the minimum text are used.
    """
    sample_key = xxhash64("doc_id").alias("draw")
    candidates_df = stage_to_parquet(
        _deduplicate_labels(labels)
        .join(docs.select("doc_id").distinct(), "doc_id")
        .select("*", sample_key)
    )
    label_values = [
        row.label
        for row in candidates_df.select("label")
        .distinct()
        .limit(MAX_LABEL_VALUES + 1)
        .collect()
    ]
    if len(label_values) > MAX_LABEL_VALUES:
        raise ValueError(f"labels may take at most {MAX_LABEL_VALUES} values")
    sampled_ids_df = union_all(
        candidates_df.filter(col("label") == value).sort("draw").limit(max_rows)
        for value in label_values or [0]
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_ids_df), "doc_id"
    )
    sample_df = stage_to_parquet(
        texts_df.groupBy("draw", "label").agg(F.min("text").alias("text"))
    )
    return (
        sample_df if max_bytes is None else _limit_bytes_per_label(sample_df, max_bytes)
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )


def _limit_bytes_per_label(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Scan the sample in `draw` order and drop any text that would put its label over `max_bytes`."""
    bytes_by_label, excluded_keys = Counter(), []
    for sample_key, label, size in sorted(
        sample_df.select("draw", "label", octet_length("text")).collect()
    ):
        if bytes_by_label[label] + size > max_bytes:
            excluded_keys.append(sample_key)
        else:
            bytes_by_label[label] += size
    return (
        sample_df.filter(f"draw NOT IN ({', '.join(map(str, excluded_keys))})")
        if excluded_keys
        else sample_df
    )


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")
