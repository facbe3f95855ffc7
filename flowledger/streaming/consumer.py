"""Base streaming consumer that reads Parquet files from an input directory and applies each batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from flowledger.operators.joins import lookup
from flowledger.session import resolve_output_folder, stage_to_parquet
from flowledger.sources.ledgers import Ledgers
from flowledger.sources.schemas import SCHEMAS
from flowledger.storage.folder import Folder
from flowledger.storage.table import StoredTable

# Spark ignores files that are more than `maxFileAge` (default: one week) older than the newest file.
NO_EXPIRY = "365000d"

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `stored_df` to `batch_df` on a hash of `keys`. Hash collisions can cause rare false positives.

    The hashes are staged so that Spark knows their size. For a typical batch it broadcasts them and
    filters out non-matching stored rows during the scan, which avoids a shuffle.
    """
    key_hash = xxhash64(*keys)
    batch_hashes = stage_to_parquet(
        batch_df.select(key_hash.alias("hashed")).distinct(), stored_df.sparkSession
    )
    return lookup(stored_df, batch_hashes, {"hashed": key_hash}, "semi")


class Consumer(ABC):
    """Incrementally updates the tables in `<output_dir>/<name>` from a single streaming `source`.

    On restart, Spark replays its last micro-batch. Every table write includes the batch id, so a table
    that has already committed the batch skips it. Batch ids are specific to one streaming query, so the
    output directory records that query's id and rejects any other query.
    """

    name: ClassVar[str]
    source: ClassVar[str]
    arrival_column: ClassVar[str] = "loaded_at"

    def __init__(self, ledgers: Ledgers, output_dir: str | None = None) -> None:
        self.ledgers = ledgers
        self.spark = ledgers.spark
        self.folder = f"{resolve_output_folder(self.spark, output_dir)}/{self.name}"
        self._tables: dict[str, StoredTable] = {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan. Aggregations emit only updated rows."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def table(
        self, name: str, day_column: str | None = "transaction_date"
    ) -> StoredTable:
        """Return the named table. The instance is cached because this consumer is its only writer."""
        if name not in self._tables:
            self._tables[name] = StoredTable(
                self.spark, f"{self.folder}/{name}", day_column
            )
        return self._tables[name]

    def start(self, stream_df: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start a query on any stream of source rows, resuming from the checkpoint.

        Keys are never evicted, so state is stored in RocksDB instead of on the heap, unless the session
        configures a state store provider.
        """
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._take)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger_options)
        )
        if self.spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        # A query copies the session config on start, so the setting can be unset afterwards.
        self.spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(STATE_STORE_PROVIDER_KEY)

    def read_inbox(
        self, input_dir: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream Parquet files recursively from `input_dir`, regardless of age, using the source's declared schema."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=NO_EXPIRY
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.schema(SCHEMAS[self.source]).parquet(input_dir)

    def drain(self, input_dir: str) -> None:
        """Process all files added to `input_dir` since the last checkpoint, then stop."""
        self.start(self.read_inbox(input_dir), availableNow=True).awaitTermination()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self._claim_folder()
        self.apply(batch_df, batch_id)
        # A checkpoint restored from an older backup has the same query id but reuses batch ids.
        for table in self._tables.values():
            if table.holds(batch_id + 1):
                raise RuntimeError(
                    f"{table.path} is ahead of the progress saved in {self.folder}"
                )

    def _claim_folder(self) -> None:
        """Record the query id in the output directory, or verify that it matches the recorded one.

        A query that loses its checkpoint gets a new id and restarts at batch 0, so the tables would skip its writes.
        """
        folder = Folder(self.spark, self.folder)
        query_id = folder.read_json("progress/metadata")["id"]
        if not folder.has("stream.json"):
            folder.publish_json("stream.json", {"id": query_id})
        elif folder.read_json("stream.json")["id"] != query_id:
            raise RuntimeError(
                f"the progress of the stream that wrote {self.folder} is lost; use a new folder"
            )
