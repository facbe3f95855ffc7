"""Tests for the jobs on the sample corpus and for the pipeline on a synthetic corpus with known bad documents."""

from __future__ import annotations

import hashlib
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from flowledger.llm import jobs
from flowledger.llm.corpus import read_table
from flowledger.llm.sql import EXACT_DUPLICATES_SQL
from flowledger.session import stage_to_parquet
from tests.comparing import assert_same_table
from tests.llm.texts import make_documents_df, junk, generate_prose
from tests.tables import collect_rows


def test_exact_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_table(jobs.exact_duplicates(spark, sample_dir).toArrow(), expected)


def test_bpe_round_trip_is_lossless(spark, sample_dir):
    texts = collect_rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    actual = collect_rows(
        jobs.bpe_round_trip(spark, sample_dir), "doc_id", "decoded_sha256"
    )
    assert actual == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]


def test_fingerprints_are_16_hex_digits_and_component_id_is_min_doc_id(
    spark, sample_dir
):
    rows_by_id = {
        row.doc_id: row for row in jobs.near_duplicates(spark, sample_dir).collect()
    }
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows_by_id.values()
    )
    assert all(
        rows_by_id[row.component_id].component_id == row.component_id <= row.doc_id
        for row in rows_by_id.values()
    )


def test_toxicity_is_predicted_for_held_out_documents(spark, large_dir):
    scores = (
        jobs.toxicity_scores(spark, large_dir)
        .join(read_table(spark, large_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    predicted_ids, toxic_ids = (
        {row.doc_id for row in scores if row.held_out and row[column]}
        for column in ("predicted", "toxic")
    )
    assert len(predicted_ids & toxic_ids) >= 0.9 * max(
        len(predicted_ids), len(toxic_ids)
    )


@pytest.mark.parametrize("job", [jobs.quality_grades, jobs.quality_rule_verdicts])
def test_quality_is_predicted_for_held_out_documents(spark, sample_dir, tmp_path, job):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    labels_df.filter("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    held_out_df = labels_df.filter("doc_id % 3 = 0").join(
        docs_df.filter("n_chars > 500"), "doc_id"
    )
    accuracy = avg((col("kept") == (col("quality") == 1)).cast("int"))
    assert (
        job(spark, str(tmp_path)).join(held_out_df, "doc_id").agg(accuracy).first()[0]
        >= 0.98
    )


def write_corpus(output_dir: Path, n_docs: int) -> str:
    """Write a labeled corpus in which every fifth document is low quality, and return its path."""
    ids = pa.array(range(n_docs), pa.int64())
    texts = pa.array(
        [
            generate_prose(doc_id) if doc_id % 5 else junk(doc_id)
            for doc_id in range(n_docs)
        ],
        pa.string(),
    )
    quality = pa.array([doc_id % 5 > 0 for doc_id in range(n_docs)], pa.bool_()).cast(
        pa.int32()
    )
    toxic = pa.array([0] * n_docs, pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), output_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": ids, "quality": quality, "toxic": toxic}),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path):
    source_dir = write_corpus(tmp_path, 200)
    long_text = generate_prose(500, 6_000)
    clean_rows = [
        (1, generate_prose(501)),
        (1, generate_prose(502)),
        (None, generate_prose(503)),
        (2, long_text),
        (4, generate_prose(504) + "\n\n"),
    ]
    removed_by_stage = {
        "quality_classifier": [(10, junk(600)), (11, junk(601)), (12, junk(602))],
        "quality_rules": [(20, generate_prose(505, 40))],
        "exact_dedup": [(3, generate_prose(504)), clean_rows[0]],
        "simhash_near_dedup": [
            (30, long_text + " Extra."),
            (31, generate_prose(502).lower()),
        ],
    }
    rows = clean_rows + [
        row for stage_rows in removed_by_stage.values() for row in stage_rows
    ]
    docs_df = input_df = make_documents_df(spark, rows)
    for stage_name, run_stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = stage_to_parquet(run_stage(spark, docs_df, source_dir))
        for row in removed_by_stage[stage_name]:
            rows.remove(row)
        assert docs_df.columns == input_df.columns
        assert sorted(map(repr, collect_rows(docs_df, "doc_id", "text"))) == sorted(
            map(repr, rows)
        ), stage_name
    layout_df = corpus_pipeline.pack_sequences(spark, docs_df, source_dir)
    assert collect_rows(layout_df.filter("piece = 0"), "doc_id") == [
        (None,),
        (1,),
        (1,),
        (2,),
        (4,),
    ]


def test_empty_corpus_returns_empty_layout(spark, tmp_path):
    layout_df = corpus_pipeline.run(spark, write_corpus(tmp_path, 0))
    assert layout_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert layout_df.isEmpty()
