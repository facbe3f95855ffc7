"""Tests for exact deduplication within and across batches."""

from __future__ import annotations

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from flowledger.llm.corpus import select_docs_by_key, stage_keys
from flowledger.llm.digest_index import DigestIndex
from flowledger.session import stage_to_parquet
from flowledger.storage.folder import Folder
from tests.llm.texts import make_documents_df, generate_prose
from tests.tables import get_parquet_mtimes, collect_rows

VERDICT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_dedup_keeps_one_row_by_longest_text_then_smallest_id(spark, tmp_path):
    long_text = generate_prose(1, 200_000)
    rows = [
        (1, "a b"),
        (3, "a\tb\n"),
        (2, " ab "),
        (None, "a  b"),
        (4, "a b"),
        (5, None),
        (6, ""),
        (6, ""),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *rows,
            (7, long_text),
            (7, long_text),
            (7, long_text + "."),
            (None, "unnamed"),
        ],
    )
    verdicts_df = DigestIndex(spark, str(tmp_path)).add(docs_df, "first")
    assert collect_rows(verdicts_df, *VERDICT_COLUMNS) == [
        (None, None, 1, True),
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 3, True),
        (6, 5, 3, False),
        (6, 5, 3, False),
        (7, 7, 1, True),
        (7, 7, 2, False),
        (7, 7, 2, True),
    ]
    assert collect_rows(verdicts_df.filter("doc_id = 3"), "text_sha256") == [
        (sha256(b"ab").hexdigest(),)
    ]
    deduplicated_df = select_docs_by_key(docs_df, verdicts_df.filter("kept"))
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "theirs") for doc_id in (None, 2, 4, 5, 7, 7)
    ]


def test_later_batch_is_deduplicated_against_index_idempotently(spark, tmp_path):
    DigestIndex(spark, str(tmp_path / "index"), buckets=3).add(
        make_documents_df(spark, [(9, "old")]), "monday"
    )
    # Move the index so its table is not registered in the catalog, simulating a new Spark application.
    path = str((tmp_path / "index").rename(tmp_path / "reopened"))
    second_batch_df = make_documents_df(spark, [(1, "o l d"), (2, "new"), (3, "new")])
    for _ in range(2):
        index = DigestIndex(spark, path)
        assert collect_rows(
            index.add(second_batch_df, "tuesday"), *VERDICT_COLUMNS
        ) == [(1, 9, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
        assert (index.buckets, collect_rows(index.entries(), "keep_id")) == (
            3,
            [(2,), (9,)],
        )
    with pytest.raises(ValueError, match="other documents"):
        index.add(make_documents_df(spark, [(4, "changed")]), "tuesday")


def test_uncommitted_append_is_ignored(spark, tmp_path, monkeypatch):
    index = DigestIndex(spark, str(tmp_path))
    docs_df = make_documents_df(spark, [(1, "text")])

    def fail_publish(*args):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "publish", fail_publish)
        index.add(docs_df, "monday")
    assert collect_rows(
        DigestIndex(spark, str(tmp_path)).add(docs_df, "monday"), *VERDICT_COLUMNS
    ) == [(1, 1, 1, True)]


def test_index_is_bucketed_sorted_and_not_shuffled_on_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(
        make_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(200)]),
        "numbers",
    )
    buckets = [
        pq.read_table(path)["digest"].to_pylist()
        for path in get_parquet_mtimes(tmp_path)
    ]
    assert len(buckets) == 4 and all(digests == sorted(digests) for digests in buckets)

    unseen_df = index.unseen(
        spark.range(190, 210).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    )
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and unseen_df.count() == 10


def test_select_docs_by_key_shuffles_text_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = stage_to_parquet(
        make_documents_df(spark, [(1, "text")]).select("doc_id", "text")
    )
    plan = (
        select_docs_by_key(docs_df, stage_keys(docs_df))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 2 and "WindowGroupLimit" in plan


def test_empty_batch_returns_no_rows(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path))
        .add(make_documents_df(spark, []), "nothing")
        .isEmpty()
    )
