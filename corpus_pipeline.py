"""Pipeline from raw documents to a training sequence layout: two filters, two deduplication passes, packing.

Each stage reads the full output of the previous one. The first four return a subset of their input rows
and preserve all columns, regardless of name. Null text is treated as empty, and ids may be null or duplicated.
The filters evaluate each row independently, so duplicates are all kept or all dropped; deduplication keeps one.
Both filters train on the labelled documents in the source folder, because later stages no longer see
low-quality examples. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowledger.llm.corpus import select_docs_by_key, read_table
from flowledger.llm.digest_index import DigestIndex
from flowledger.llm.jobs import (
    learn_quality_rating,
    learn_quality_verdict,
    build_sequence_layout,
)
from flowledger.llm.simhash import group_near_duplicates
from flowledger.session import new_scratch_folder, stage_to_parquet


def drop_low_grades(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the ordinal classifier predicts are more likely than not to be well formed."""
    return docs.filter(learn_quality_rating(spark, sf_dir)["kept"])


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the boosted-tree model. Empty and short ones are dropped."""
    return docs.filter(learn_quality_verdict(spark, sf_dir)["kept"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    dedup_results = DigestIndex(spark, new_scratch_folder(spark)).add(docs, "documents")
    return select_docs_by_key(docs, dedup_results.filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return select_docs_by_key(
        docs,
        group_near_duplicates(docs, shingle_words=3, max_distance=2).filter("kept"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return build_sequence_layout(docs)


PIPELINE_STAGES = [
    ("quality_classifier", drop_low_grades),
    ("quality_rules", drop_rule_breakers),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, staging each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in PIPELINE_STAGES:
        docs = stage_to_parquet(stage_fn(spark, docs, sf_dir))
    return docs
