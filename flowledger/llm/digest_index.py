"""Exact deduplication against a persistent index of text digests, using only DataFrame operations."""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from flowledger.llm.corpus import stage_keys, text_or_empty
from flowledger.llm.skew import salted_lookup, get_shuffle_partitions
from flowledger.session import stage_with_metric
from flowledger.storage.folder import Folder

WHITE_SPACE = " \t\n\v\f\r"

_LAYOUT_FILE = "layout.json"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of `text` with whitespace removed."""
    normalized = reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)
    return unhex(sha2(normalized, 256))


class DigestIndex:
    """A persistent index that maps the digest of every text seen so far to its retained document.

    The index is a Parquet table at `path`, bucketed and sorted by digest, so new batches are joined bucket
    by bucket without shuffling the index. `buckets` applies only when creating an index and defaults to the
    session's shuffle partition count. Each append writes its own partition, which becomes visible only once a
    commit file references it, so failed jobs have no effect. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        if not self._folder.has(_LAYOUT_FILE):
            self._folder.publish_json(
                _LAYOUT_FILE,
                {
                    "buckets": buckets or get_shuffle_partitions(spark),
                    "id": uuid.uuid4().hex,
                },
            )
        layout = self._folder.read_json(_LAYOUT_FILE)
        self.buckets = layout["buckets"]
        self._commits = [
            self._folder.read_json(f"commits/{name}")
            for name in self._folder.names("commits")
        ]
        self._table = (
            "digest_index_"
            + hashlib.sha256(f"{path} {layout['id']}".encode()).hexdigest()[:16]
        )
        self._register()

    def entries(self) -> DataFrame:
        """Return each committed `digest` with its `keep_id` and the `write` that added it."""
        return self.spark.table(self._table).filter(
            col("write").isin([entry["write"] for entry in self._commits])
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti join."""
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "anti"
        )

    def add(self, docs: DataFrame, batch_name: str) -> DataFrame:
        """Deduplicate (`doc_id`, `text`) rows within the batch and against the index, then append the new digests.

        Texts are duplicates if they match ignoring whitespace; null is treated as empty. An already indexed
        text keeps its original document. Otherwise the row with the most characters is kept, with ties broken
        by smallest id, nulls last. Among fully identical rows, exactly one is kept.

        Returns one row per input row: `doc_id`, `keep_id`, `group_size` (matching texts in this batch), `kept`,
        `text_sha256` and the `text_hash` for `corpus.select_docs_by_key`. The call is idempotent per `batch_name`:
        a rerun returns the same result and appends nothing, or raises an error if the texts have changed.
        """
        text = text_or_empty()
        keys_df = stage_keys(
            docs, text_digest(text).alias("digest"), length(text).alias("length")
        )
        sort_key = struct(-col("length"), isnull("doc_id"), "doc_id", "row_id")
        groups_df, checksum = stage_with_metric(
            keys_df.groupBy("digest")
            .agg(F.min(sort_key).alias("best"), count("*").alias("group_size"))
            .selectExpr(
                "digest",
                "group_size",
                "best.doc_id AS best_id",
                "best.row_id AS best_row",
            ),
            bit_xor(xxhash64("digest", "best_id")),
        )
        commit = next(
            (entry for entry in self._commits if entry["batch"] == batch_name), None
        )
        commit = commit or self._append(
            self.unseen(groups_df.select("digest", "best_id")), batch_name, checksum
        )
        if commit["checksum"] != checksum:
            raise ValueError(
                f"batch {batch_name!r} was added to {self._folder.path} with other documents"
            )

        indexed_groups_df = groups_df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest"
        )
        is_kept = (col("write") == commit["write"]) & (col("row_id") == col("best_row"))
        return salted_lookup(
            keys_df, indexed_groups_df, ["digest"], col("row_id"), "inner"
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "text_hash",
        )

    def _register(self) -> None:
        """Register the table in the session catalog, since Spark cannot infer bucketing from the files."""
        location = self._folder.uri("digests").replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT, write STRING) USING parquet "
            f"PARTITIONED BY (write) CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        if self._commits:
            partitions = " ".join(
                f"PARTITION (write = '{entry['write']}')" for entry in self._commits
            )
            self.spark.sql(f"ALTER TABLE {self._table} ADD IF NOT EXISTS {partitions}")

    def _append(
        self, new_digests_df: DataFrame, batch_name: str, checksum: int | None
    ) -> dict:
        commit = {
            "batch": batch_name,
            "write": f"w{uuid.uuid4().hex}",
            "checksum": checksum,
        }
        new_digests_df.withColumn("write", lit(commit["write"])).write.insertInto(
            self._table
        )
        self._folder.publish_json(f"commits/{len(self._commits) + 1:010d}.json", commit)
        self._commits.append(commit)
        return commit
