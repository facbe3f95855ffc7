"""Backfill a streaming consumer's tables by replaying historical data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lpad, percentile_approx, unix_micros

from flowledger.session import stage_to_parquet
from flowledger.sources.ledgers import SourceError
from flowledger.storage.folder import Folder
from flowledger.streaming.consumer import Consumer


def replay(consumer: Consumer, num_deliveries: int) -> DataFrame:
    """Replay unprocessed source rows through a consumer in arrival order and return its result.

    Rows are split into `num_deliveries` roughly equal deliveries to bound the batch size. The stream stops
    after each one and restarts from its checkpoint once the next is in the inbox. An interrupted replay
    resumes where it left off. Raises `SourceError` if a delivered row was deleted or modified in the source.
    """
    folder = Folder(consumer.spark, consumer.folder)
    inbox_path = f"{folder.path}/inbox"
    source_df = consumer.ledgers[consumer.source]
    previous_runs = folder.names("outbox")
    new_df = source_df
    if previous_runs:
        _process_pending_deliveries(consumer, folder)
        delivered_df = consumer.spark.read.schema(source_df.schema).parquet(
            inbox_path, recursiveFileLookup=True
        )
        if not delivered_df.exceptAll(source_df).isEmpty():
            raise SourceError(
                f"{consumer.source} no longer has all rows that {folder.path} took in; use a new folder"
            )
        new_df = stage_to_parquet(source_df.exceptAll(delivered_df))
    if not previous_runs or not new_df.isEmpty():
        # Stage all deliveries before moving them to the outbox, so an interrupted write publishes nothing.
        staging_dir = f"drafts/{uuid.uuid4().hex}"
        deliveries_df = _assign_deliveries(
            new_df, consumer.arrival_column, num_deliveries
        )
        deliveries_df.write.partitionBy("delivery").parquet(
            f"{folder.path}/{staging_dir}"
        )
        folder.move(staging_dir, f"outbox/{len(previous_runs):06d}")
        _process_pending_deliveries(consumer, folder)
    return consumer.result()


def _process_pending_deliveries(consumer: Consumer, folder: Folder) -> None:
    inbox_path = f"{folder.path}/inbox"
    pending = [
        f"{run}/{delivery}"
        for run in folder.names("outbox")
        for delivery in folder.names(f"outbox/{run}")
    ]
    for delivery in pending:
        folder.move(f"outbox/{delivery}", f"inbox/{delivery}")
        consumer.drain(inbox_path)
    if not pending:
        # The last delivery may be partially processed, and an empty source needs one batch to create the tables.
        consumer.ledgers[consumer.source].limit(0).write.mode("ignore").parquet(
            inbox_path
        )
        consumer.drain(inbox_path)


def _assign_deliveries(
    df: DataFrame, arrival_column: str, num_deliveries: int
) -> DataFrame:
    arrival_micros = unix_micros(arrival_column)
    quantiles = [(i + 1) / num_deliveries for i in range(num_deliveries)]
    boundaries = df.agg(percentile_approx(arrival_micros, quantiles, 100)).first()[0]
    delivery_index = sum(
        ((arrival_micros > boundary).cast("int") for boundary in boundaries or ()),
        lit(0),
    )
    return df.withColumn("delivery", lpad(delivery_index.cast("string"), 6, "0"))
