"""Jobs that run the corpus operators on files or on a source directory's `documents`, `labels` and `pages` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from flowledger.llm.byte_bpe import ByteBpe
from flowledger.llm.corpus import read_table
from flowledger.llm.derivatives import derive_records
from flowledger.llm.digest_index import DigestIndex
from flowledger.llm.licences import scan_licences
from flowledger.llm.ordinal import OrdinalModel
from flowledger.llm.packing import pack_sequences
from flowledger.llm.pieces import tokenize_into_pieces
from flowledger.llm.quality_rules import QualityRules
from flowledger.llm.simhash import group_near_duplicates
from flowledger.llm.toxicity import ToxicityModel
from flowledger.llm.warc import read_warc, write_warc
from flowledger.llm.wrappers import extract_main_text
from flowledger.session import resolve_output_folder, stage_to_parquet

JUNK, WELL_FORMED, WHOLESOME = range(3)
SEQUENCE_TOKENS = 2048


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(read_table(spark, source_dir, "pages"))


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quality signals and classify each document with fixed rules and decision trees trained on the labels."""
    return _select_document_fields(
        spark, source_dir, learn_quality_verdict(spark, source_dir)
    )


def quality_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade each document from `JUNK` to `WHOLESOME`, flagging those likely to be at least `WELL_FORMED` as `kept`."""
    return _select_document_fields(
        spark, source_dir, learn_quality_rating(spark, source_dir)
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document for toxicity. About 20% are `held_out` from training so that accuracy can be measured."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    train_labels = read_table(spark, source_dir, "labels").filter(~is_held_out)
    model = ToxicityModel.fit(read_table(spark, source_dir, "documents"), train_labels)
    scores = _select_document_fields(spark, source_dir, model.toxicity())
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "log_ratio"
    )


def exact_duplicates(
    spark: SparkSession,
    source_dir: str,
    index_path: str | None = None,
    batch: str = "documents",
) -> DataFrame:
    """Identify each document's canonical copy and add the batch to the digest index (a new index by default)."""
    index = DigestIndex(spark, resolve_output_folder(spark, index_path))
    return index.add(read_table(spark, source_dir, "documents"), batch).drop(
        "text_hash"
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests to verify the token ids and the decoded text."""
    tokenizer = ByteBpe.from_file(
        ranks_path or get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    return tokenizer.encode(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(tokenizer.serialise(col("ids")), 256).alias("ids_sha256"),
        sha2(tokenizer.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return build_sequence_layout(
        read_table(spark, source_dir, "documents"), tokenizer_path
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents into connected components by SimHash over 3-word shingles, with a max Hamming distance of 2."""
    groups = group_near_duplicates(
        read_table(spark, source_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def archive_derivatives(
    spark: SparkSession, warc_path: str, output_dir: str
) -> DataFrame:
    """Write a web archive's metadata and plain text to two WARC directories and return a listing of the records."""
    derived_records = stage_to_parquet(derive_records(read_warc(spark, warc_path)))
    for record_type in ("metadata", "conversion"):
        write_warc(
            derived_records.filter(col("record_type") == record_type),
            f"{output_dir.rstrip('/')}/{record_type}",
        )
    return derived_records.drop("record")


def file_licences(spark: SparkSession, files_path: str) -> DataFrame:
    """Detect the licence of each file in a Parquet table with columns `doc_id`, `repo`, `path` and `text`."""
    return scan_licences(spark.read.parquet(files_path))


def learn_quality_verdict(spark: SparkSession, source_dir: str) -> Column:
    """Fit quality rules on the labelled documents in `source_dir` and return their verdict column for `text`."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    return QualityRules.fit(docs, labels).verdict()


def learn_quality_rating(
    spark: SparkSession, source_dir: str, min_grade: int = WELL_FORMED
) -> Column:
    """Fit an ordinal classifier on the labelled documents in `source_dir` and return its rating column for `text`.

    The `quality` and `toxic` labels map to three grades: `JUNK`, `WELL_FORMED` (but toxic) and `WHOLESOME`.
    """
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    high_quality_grade = when(col("toxic") > 0, WELL_FORMED).otherwise(WHOLESOME)
    grade = when(col("quality") > 0, high_quality_grade).when(col("quality") <= 0, JUNK)
    return OrdinalModel.fit(docs, labels.select("doc_id", grade.alias("grade"))).rating(
        min_grade
    )


def build_sequence_layout(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each piece of `docs` in the packed sequences, with a checksum replacing its token ids."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path or get_tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"give the path of {filename}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _select_document_fields(
    spark: SparkSession, source_dir: str, struct_col: Column
) -> DataFrame:
    docs = read_table(spark, source_dir, "documents")
    return docs.select("doc_id", struct_col.alias("fields")).select(
        "doc_id", "fields.*"
    )
