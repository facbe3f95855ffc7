"""Jobs that replay a stored source as a stream, stopping and restarting the query after each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowledger.sources.ledgers import open_ledgers
from flowledger.streaming.alerts import OutflowAlerts
from flowledger.streaming.flows import FlowChangeLog, PortfolioFlows
from flowledger.streaming.legs import LegIngest, LegPairing
from flowledger.streaming.replay import replay
from flowledger.streaming.upserts import CurrentFlows, TransactionUpsert


def stream_leg_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Ingest deposit legs into a day-partitioned table exactly once, deduplicating redelivered legs."""
    return replay(LegIngest(open_ledgers(spark, source_dir), output_dir), deliveries)


def stream_leg_pairing(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Pair the debit and credit legs of incoming payments, regardless of arrival order."""
    return replay(LegPairing(open_ledgers(spark, source_dir), output_dir), deliveries)


def stream_portfolio_daily_flows(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Incrementally update daily flows per portfolio and product group as deposit legs arrive."""
    return replay(
        PortfolioFlows(open_ledgers(spark, source_dir), output_dir), deliveries
    )


def stream_flow_change_log(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Log daily flows from incoming legs, retracting a flow when a late second leg identifies its counterparty."""
    return replay(
        FlowChangeLog(open_ledgers(spark, source_dir), output_dir), deliveries
    )


def stream_transaction_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert a stream of transaction changes into a day-partitioned table holding the latest state of each key."""
    return replay(
        TransactionUpsert(open_ledgers(spark, source_dir), output_dir), deliveries
    )


def stream_current_flows_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Consume the change log as a stream and maintain a serving table of live flows."""
    return replay(CurrentFlows(open_ledgers(spark, source_dir), output_dir), deliveries)


def stream_outflow_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Alert on accounts with a large net outflow within 24 hours. A late credit can retract an alert."""
    return replay(
        OutflowAlerts(open_ledgers(spark, source_dir), output_dir), deliveries
    )
