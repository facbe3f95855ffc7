"""Tests for batch slicing, salted joins and stratified sampling."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col, spark_partition_id

from flowledger.llm.batches import iter_slices
from flowledger.llm.corpus import sample_by_label
from flowledger.llm.skew import salted_lookup
from tests.llm.texts import make_documents_df, labels
from tests.tables import collect_rows


def test_slices_cover_all_values_without_splitting_oversized_ones():
    texts = pa.array(["ab", None, "cd", "far too long", "", "e"])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, 4)
    ] == [["ab", None, "cd"], ["far too long"], ["", "e"]]
    assert not list(iter_slices(texts[:0]))


def test_salted_lookup_distributes_skewed_key_without_aqe(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_lookup(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], col("id")
    )
    actual = joined_df.select("count", spark_partition_id()).collect()
    assert Counter(key_count for key_count, _ in actual) == {10_000: 10_000, 1: 20_000}
    assert max(
        Counter(partition_id for _, partition_id in actual).values()
    ) < 0.15 * len(actual)


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, f"text {doc_id:03}") for doc_id in range(100)]
    )
    labels_df = labels(
        spark, "grade", [(doc_id, int(doc_id < 3)) for doc_id in range(200)]
    )
    labels_df = labels_df.selectExpr("doc_id", "grade AS label")
    sample = collect_rows(
        sample_by_label(docs_df, labels_df, max_rows=10), "label", "text"
    )
    assert Counter(label for label, _ in sample) == {0: 10, 1: 3}
    byte_capped_sample = collect_rows(
        sample_by_label(docs_df.repartition(5), labels_df, max_rows=10, max_bytes=39),
        "label",
        "text",
    )
    assert Counter(label for label, _ in byte_capped_sample) == {0: 4, 1: 3} and set(
        byte_capped_sample
    ) < set(sample)


def test_sample_has_one_text_and_label_per_doc_id(spark):
    docs_df = make_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "unrated"), (None, "unnamed")]
    )
    labels_df = labels(
        spark, "grade", [(1, 0), (1, 2), (2, 1), (2, 1), (3, None), (None, 1)]
    )
    sample_df = sample_by_label(
        docs_df, labels_df.selectExpr("doc_id", "grade AS label"), max_rows=10
    )
    assert collect_rows(sample_df, "label", "text") == [(1, ""), (2, "a")]
