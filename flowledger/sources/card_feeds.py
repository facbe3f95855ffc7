"""Ingestion of the card feeds, which share a column layout but use different column names."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from flowledger.functions.time import utc_date
from flowledger.operators.joins import union_all
from flowledger.session import run_concurrently
from flowledger.sources.ledgers import SourceError
from flowledger.sources.schemas import SCHEMAS
from flowledger.storage.table import StoredTable

# Expected feed columns and types, in order: the `card_postings` schema without the `feed` column.
FEED_COLUMNS = {
    field.name: field.dataType.simpleString()
    for field in SCHEMAS["card_postings"]
    if field.name != "feed"
}


def union_feeds(feeds: Mapping[int, DataFrame]) -> DataFrame:
    """Union feeds by column position, tagging rows with their feed ID. Raise `SourceError` on a schema mismatch."""
    expected_types = list(FEED_COLUMNS.values())
    for feed_id, df in feeds.items():
        actual_types = [dtype for _, dtype in df.dtypes]
        if actual_types != expected_types:
            raise SourceError(
                f"card feed {feed_id} has the column types {actual_types} instead of {expected_types}"
            )
    tagged_dfs = (
        df.toDF(*FEED_COLUMNS).withColumn("feed", lit(feed_id))
        for feed_id, df in feeds.items()
    )
    return union_all(tagged_dfs).select(*SCHEMAS["card_postings"].names)


def load_card_feeds(
    spark: SparkSession, feed_paths: Mapping[int, str], table_path: str
) -> DataFrame:
    """Overwrite the table with the combined Parquet feeds, partitioned by load date, and return it."""
    feeds = run_concurrently(
        spark, *(partial(spark.read.parquet, path) for path in feed_paths.values())
    )
    table = StoredTable(spark, table_path, day_column="load_date")
    table.replace(
        union_feeds(dict(zip(feed_paths, feeds))).withColumn(
            "load_date", utc_date("rec_eff_from_ts")
        )
    )
    return table.read()


def compute_feed_totals(card_postings: DataFrame) -> DataFrame:
    """Compute control totals per feed, load date and posting type, for reconciliation with the source system."""
    return card_postings.groupBy("feed", "load_date", "mt_type").agg(
        count("*").alias("posting_count"),
        count_distinct("card_account").alias("account_count"),
        F.sum("mt_amount").alias("amount_cents"),
    )
