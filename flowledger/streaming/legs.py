"""Streaming consumers that ingest transaction legs and match debits to credits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    sequence,
    struct,
    unix_micros,
    when,
)

from flowledger.functions.time import time_bucket, utc_date, within_tolerance
from flowledger.operators.joins import lookup, union_all, without_nulls
from flowledger.operators.versions import get_earliest_records
from flowledger.session import run_concurrently, stage_to_parquet
from flowledger.staging.legs import payment_id
from flowledger.storage.table import StoredTable, expand_days, collect_distinct_days
from flowledger.streaming.consumer import Consumer, filter_by_batch_keys


class LegIngest(Consumer):
    """Ingest each leg exactly once, quarantining rows with a null transaction ID or timestamp.

    Duplicates share a timestamp, so a batch is deduplicated only against the date partitions it touches.
    """

    name = "leg_ingest"
    source = "deposit_legs"
    identity = (
        "core",
        "transaction_id",
        "transaction_datetime",
        "account_number",
        "transaction_amount",
    )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table("legs")
        is_valid = isnotnull("transaction_id") & isnotnull("transaction_datetime")
        valid_df = batch_df.filter(is_valid).withColumn(
            "transaction_date", utc_date("transaction_datetime")
        )
        new_df = get_earliest_records(valid_df, self.identity, ["loaded_at"])
        if table.exists:
            existing_df = filter_by_batch_keys(
                table.read(collect_distinct_days(valid_df)).select(*self.identity),
                valid_df,
                self.identity,
            )
            new_df = lookup(
                new_df, existing_df, self.identity, "anti", nulls_match=True
            )
        run_concurrently(
            self.spark,
            lambda: table.append(new_df, batch_id),
            lambda: self.quarantine().append(batch_df.filter(~is_valid), batch_id),
        )

    def quarantine(self) -> StoredTable:
        return self.table("quarantine", day_column=None)

    def result(self) -> DataFrame:
        return self.table("legs").read().select(*self.identity, "transaction_date")


class LegPairing(Consumer):
    """Pair each debit with every credit of the same payment on a different account within `tolerance`.

    Legs are buffered in a table. A pair is appended by the micro-batch that contains its second leg.
    """

    name = "leg_pairing"
    source = "deposit_legs"
    tolerance = timedelta(days=2)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        legs_df = stream_df.select(
            payment_id().alias("transaction_puid"),
            col("account_number").alias("account"),
            col("transaction_datetime").alias("time"),
            col("transaction_amount").alias("amount"),
            utc_date("transaction_datetime").alias("transaction_date"),
        )
        return without_nulls(legs_df, "account", "time").filter(
            (col("transaction_puid") != "") & (col("amount") != 0)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        legs_table = self.table("legs")
        buffered_df = batch_df.limit(0)
        if legs_table.exists:
            in_range_df = legs_table.read(
                expand_days(
                    collect_distinct_days(batch_df),
                    self.tolerance.days,
                    self.tolerance.days,
                )
            )
            buffered_df = stage_to_parquet(
                filter_by_batch_keys(in_range_df, batch_df, ["transaction_puid"])
            )
        new_df = stage_to_parquet(
            lookup(batch_df.distinct(), buffered_df, batch_df.columns, "anti")
        )
        # Commit pairs first: once the legs are stored, a retried batch no longer treats them as new.
        self.table("pairs").append(self._pairs(new_df, buffered_df), batch_id)
        legs_table.append(new_df, batch_id)

    def result(self) -> DataFrame:
        return self.table("pairs").read().drop("transaction_date")

    def _pairs(self, new_df: DataFrame, buffered_df: DataFrame) -> DataFrame:
        """Join new legs to buffered legs, and new debits to new credits.

        Each leg is first joined to the other accounts with a leg of the same payment within the tolerance, then
        equi-joined to their legs. This avoids pairwise comparisons within large same-account or out-of-range groups.
        """
        is_debit = col("amount") < 0
        fields = ("account", "time", "amount")
        bucket = time_bucket(unix_micros("time"), self.tolerance)
        probe_df = new_df.select(
            "transaction_puid",
            explode(sequence(bucket - 1, bucket + 1)).alias("block"),
            is_debit.alias("is_debit"),
            struct(*fields).alias("own"),
        )
        candidates_df = union_all([buffered_df, new_df.filter(~is_debit)]).select(
            "transaction_puid",
            bucket.alias("block"),
            (~is_debit).alias("is_credit"),
            "account",
            struct(*fields).alias("other"),
        )
        join_keys = {
            "transaction_puid": "transaction_puid",
            "block": "block",
            "is_credit": "is_debit",
        }
        account_ranges_df = candidates_df.groupBy(*join_keys, "account").agg(
            F.min("other.time").alias("earliest"), F.max("other.time").alias("latest")
        )
        account_in_range = within_tolerance(
            "own.time", "earliest", self.tolerance
        ) | within_tolerance("own.time", "latest", self.tolerance)
        account_matches_df = lookup(
            probe_df,
            account_ranges_df,
            join_keys,
            "inner",
            where=(col("own.account") != col("account")) & account_in_range,
        )
        leg_in_range = within_tolerance("own.time", "other.time", self.tolerance)
        legs_by_side = {
            "debit": when(col("is_debit"), col("own")).otherwise(col("other")),
            "credit": when(col("is_debit"), col("other")).otherwise(col("own")),
        }
        return (
            lookup(
                account_matches_df,
                candidates_df,
                {**join_keys, "account": "account"},
                "inner",
                where=leg_in_range,
            )
            .select(
                "transaction_puid",
                *(
                    leg[field].alias(f"{side}_{field}")
                    for side, leg in legs_by_side.items()
                    for field in fields
                ),
            )
            .withColumn("transaction_date", utc_date("debit_time"))
        )
