"""Streaming daily flow aggregates. Each batch is aggregated and then merged into the affected day partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from flowledger.flows.dimensions import DAY_AND_DIRECTION, MEASURES
from flowledger.functions.money import direction, signed
from flowledger.functions.time import utc_date
from flowledger.history.change_log import (
    KEY_COLUMNS,
    INSERT_TIME_COLUMN,
    is_live,
    diff_snapshot,
)
from flowledger.operators.joins import union_all, without_nulls
from flowledger.operators.versions import latest
from flowledger.session import stage_to_parquet
from flowledger.sources.ledgers import Ledgers
from flowledger.staging.legs import (
    LABEL_INPUT_COLUMNS,
    label_legs,
    payment_id,
    normalize_legs,
)
from flowledger.staging.transactions import Staging
from flowledger.storage.table import StoredTable, collect_distinct_days
from flowledger.streaming.consumer import Consumer, filter_by_batch_keys


class PortfolioFlows(Consumer):
    """Maintains daily flows per core system, portfolio and product group, labelling legs as the batch jobs do."""

    name = "portfolio_flows"
    source = "deposit_legs"
    flow = (
        "transaction_date",
        "transaction_src",
        "src_portfolio",
        "src_product_group",
        "flow_direction",
    )

    def __init__(self, ledgers: Ledgers, output_dir: str | None = None) -> None:
        super().__init__(ledgers, output_dir)
        staging = Staging(ledgers)
        # Stage the lookup tables once to avoid re-aggregating the account master tables in every batch.
        self.maps = (
            stage_to_parquet(staging.cost_centres),
            stage_to_parquet(staging.marketing_codes),
            staging.classification,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        transaction_date = utc_date("transaction_datetime").alias("transaction_date")
        return normalize_legs(stream_df).select(
            *LABEL_INPUT_COLUMNS,
            transaction_date,
            direction().alias("flow_direction"),
            "transaction_amount",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table("portfolio_flows")
        entries = (
            label_legs(batch_df, *self.maps)
            .withColumn("transaction_count", lit(1))
            .select(*self.flow, *MEASURES)
        )
        if table.exists:
            entries = entries.unionByName(table.read(collect_distinct_days(batch_df)))
        totals = entries.groupBy(*self.flow).agg(
            *(F.sum(name).alias(name) for name in MEASURES)
        )
        table.replace_days(totals, sequence=batch_id)

    def result(self) -> DataFrame:
        return self.table("portfolio_flows").read()


class FlowChangeLog(Consumer):
    """Maintains an append-only change log of daily flows between sub-products.

    Each leg is initially booked to the flow with an unknown counterparty. When its payment has exactly two
    legs on different accounts, it is rebooked to the flow with the other leg's sub-product; a third leg
    reverses the rebooking. The only state required per payment is a leg count and two legs.
    """

    name = "flow_change_log"
    source = "deposit_legs"
    flow = (*DAY_AND_DIRECTION, "src_sub_product_code", "dst_sub_product_code")
    # `amount_count` distinguishes a zero sum from a flow whose amounts are all null.
    measures = (*MEASURES, "amount_count")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        leg = struct(
            "account_number",
            utc_date("transaction_datetime").alias("transaction_date"),
            "sub_product_code",
            "transaction_amount",
        )
        return without_nulls(stream_df, "transaction_datetime").select(
            payment_id().alias("puid"), leg.alias("leg")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        log_table = self.table("flow_log")
        payments_table = self.table("payments", day_column=None)
        batch_payments = stage_to_parquet(
            batch_df.filter(col("puid") != "")
            .groupBy("puid")
            .agg(
                count("*").alias("legs"),
                F.min("leg").alias("first"),
                F.max("leg").alias("last"),
            )
        )
        existing_payments = batch_payments.limit(0)
        if payments_table.exists:
            existing_payments = filter_by_batch_keys(
                payments_table.read(), batch_payments, ["puid"]
            )
        bookings = union_all(
            [
                batch_df.select("leg", lit(1).alias("sign")),
                _build_rebookings(existing_payments, batch_payments),
            ]
        )
        versions = self._versions(
            log_table, stage_to_parquet(self._totals(_to_flow_deltas(bookings)))
        )
        audit_columns = {
            "_batch_id": lit(batch_id).cast("long"),
            INSERT_TIME_COLUMN: current_timestamp(),
        }
        # Commit the log first: a retried batch must see the payment state from before the batch.
        log_table.append(versions.withColumns(audit_columns), batch_id)
        payments_table.append(batch_payments, batch_id)

    def result(self) -> DataFrame:
        return _get_live_flows(self.table("flow_log").read()).select(
            *self.flow, *MEASURES
        )

    def _totals(self, flows: DataFrame) -> DataFrame:
        return flows.groupBy(*self.flow).agg(
            *(F.sum(name).alias(name) for name in self.measures)
        )

    def _versions(self, log_table: StoredTable, deltas: DataFrame) -> DataFrame:
        """Add `deltas` to the live flows and return the resulting change log rows for the affected days."""
        live_flows = (
            _get_live_flows(log_table.read(collect_distinct_days(deltas)))
            if log_table.exists
            else None
        )
        totals = (
            deltas
            if live_flows is None
            else self._totals(union_all([deltas, live_flows]))
        )
        snapshot = (
            totals.filter(col("transaction_count") > 0)
            .withColumn(
                "transaction_amount",
                when(col("amount_count") > 0, col("transaction_amount")),
            )
            .select(
                _null_safe_hash(self.flow).alias("row_key"),
                _null_safe_hash(self.measures).alias("hash_diff"),
                "*",
            )
        )
        return diff_snapshot(live_flows, snapshot)


def _get_live_flows(log_df: DataFrame) -> DataFrame:
    return latest(log_df, KEY_COLUMNS, ["_batch_id"]).filter(is_live())


def _null_safe_hash(columns: tuple[str, ...]) -> Column:
    """Hash `columns`, distinguishing between null, empty and whitespace-padded values."""
    return sha2(to_json(struct(*columns)), 256)


def _build_rebookings(
    existing_payments: DataFrame, batch_payments: DataFrame
) -> DataFrame:
    """Return bookings that reverse the affected payments' previous pairs and apply their current pairs."""
    # Sign -1 aggregates only a payment's legs from earlier batches; sign 1 aggregates all of its legs.
    payment_states = existing_payments.withColumn(
        "sign", explode(lit([-1, 1]))
    ).unionByName(batch_payments.withColumn("sign", lit(1)))
    pairs = (
        payment_states.groupBy("puid", "sign")
        .agg(
            F.sum("legs").alias("legs"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(
            (col("legs") == 2)
            & (col("first.account_number") != col("last.account_number"))
        )
    )

    def build_booking(
        leg: Column, dst_sub_product_code: Column, sign: Column
    ) -> Column:
        return struct(
            leg.alias("leg"),
            dst_sub_product_code.alias("dst_sub_product_code"),
            sign.alias("sign"),
        )

    first_leg = col("first")
    last_leg = col("last")
    sign = col("sign")
    unknown_sub_product = lit(None).cast("string")
    bookings = array(
        build_booking(first_leg, unknown_sub_product, -sign),
        build_booking(first_leg, last_leg["sub_product_code"], sign),
        build_booking(last_leg, unknown_sub_product, -sign),
        build_booking(last_leg, first_leg["sub_product_code"], sign),
    )
    return pairs.select(inline(bookings))


def _to_flow_deltas(bookings: DataFrame) -> DataFrame:
    """Convert each booking to a signed delta of its flow's measures."""
    amount = col("leg.transaction_amount")
    sign = col("sign")
    return bookings.select(
        "leg.transaction_date",
        direction(amount).alias("flow_direction"),
        col("leg.sub_product_code").alias("src_sub_product_code"),
        "dst_sub_product_code",
        signed(amount, sign > 0).alias("transaction_amount"),
        sign.alias("transaction_count"),
        when(amount.isNotNull(), sign).otherwise(0).alias("amount_count"),
    )
