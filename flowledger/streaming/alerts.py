"""Streaming alerts for large account outflows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from flowledger.functions.money import sum_inflow, subtract_amounts, sum_outflow
from flowledger.functions.time import utc_date
from flowledger.operators.joins import lookup, without_nulls
from flowledger.sources.ledgers import Ledgers
from flowledger.storage.table import expand_days, collect_distinct_days
from flowledger.streaming.consumer import Consumer, filter_by_batch_keys
from flowledger.streaming.upserts import apply_changes

SLOT_SECONDS = timedelta(hours=6).seconds
SLOTS_PER_PERIOD = 4


class OutflowAlerts(Consumer):
    """Alerts when an account's net outflow reaches `threshold` in a 24-hour window that slides every six hours.

    Each batch appends its totals per account and six-hour slot. A window can reach the threshold only if one
    of its slots has at least a quarter of it, so only windows containing such a slot are aggregated.
    Gross outflow never decreases, so these include every window whose alert may need to be retracted.
    """

    name = "outflow_alerts"
    source = "deposit_legs"

    def __init__(
        self, ledgers: Ledgers, output_dir: str | None = None, threshold: int = 20_000
    ) -> None:
        super().__init__(ledgers, output_dir)
        self.threshold = threshold

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return without_nulls(
            stream_df, "account_number", "transaction_datetime", "transaction_amount"
        ).select(
            "account_number",
            floor(unix_seconds("transaction_datetime") / SLOT_SECONDS).alias("slot"),
            utc_date("transaction_datetime").alias("transaction_date"),
            "transaction_amount",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        slots_table = self.table("slots")
        grouped_batch = batch_df.groupBy("account_number", "slot", "transaction_date")
        slots_table.append(
            grouped_batch.agg(
                count("*").alias("leg_count"), sum_inflow(), sum_outflow()
            ),
            batch_id,
        )

        start_days = expand_days(collect_distinct_days(batch_df), before=1, after=0)
        slot_totals = slots_table.read(expand_days(start_days, before=0, after=1))
        candidate_windows = self._busy_periods(
            filter_by_batch_keys(slot_totals, batch_df, ["account_number"])
        )
        changes = candidate_windows.filter(col("transaction_date").isin(start_days))
        meets_threshold = subtract_amounts("outflow", "inflow") >= self.threshold
        keys = ["account_number", "period_start", "transaction_date"]
        apply_changes(self.table("alerts"), changes, keys, meets_threshold, batch_id)

    def result(self) -> DataFrame:
        return self.table("alerts").read().drop("transaction_date")

    def _busy_periods(self, slot_totals: DataFrame) -> DataFrame:
        max_offset = SLOTS_PER_PERIOD - 1
        window_slots = (
            slot_totals.filter(col("outflow") > 0)
            .groupBy("account_number", "slot")
            .agg(F.sum("outflow").alias("outflow"))
            .filter(col("outflow") >= self.threshold // SLOTS_PER_PERIOD)
            .select(
                "account_number",
                explode(sequence(col("slot") - max_offset, "slot")).alias("first_slot"),
            )
            .distinct()
            .withColumn(
                "slot", explode(sequence("first_slot", col("first_slot") + max_offset))
            )
        )
        return (
            lookup(slot_totals, window_slots, ["account_number", "slot"], "inner")
            .groupBy(
                "account_number",
                timestamp_seconds(col("first_slot") * SLOT_SECONDS).alias(
                    "period_start"
                ),
            )
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("leg_count", "inflow", "outflow")
                )
            )
            .withColumn("transaction_date", utc_date("period_start"))
        )
