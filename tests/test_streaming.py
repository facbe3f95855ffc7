"""Streams produce the same tables regardless of arrival order or a mid-batch failure and restart."""

from __future__ import annotations

import os
import time
from datetime import date, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowledger.sources.ledgers import Ledgers, SourceError
from flowledger.storage.folder import Folder
from flowledger.storage.table import StoredTable
from flowledger.streaming import jobs, sql
from flowledger.streaming.alerts import OutflowAlerts
from flowledger.streaming.flows import FlowChangeLog, PortfolioFlows
from flowledger.streaming.legs import LegIngest, LegPairing
from flowledger.streaming.upserts import CurrentFlows, TransactionUpsert
from tests.comparing import assert_matches_sql
from tests.tables import make_arrow_table, parse_utc, leg, collect_rows, write_ledgers

SQL_BY_CONSUMER = {
    LegIngest: sql.STREAM_LEG_INGEST_SQL,
    LegPairing: sql.STREAM_LEG_PAIRING_SQL,
    PortfolioFlows: sql.STREAM_PORTFOLIO_DAILY_FLOWS_SQL,
    FlowChangeLog: sql.STREAM_FLOW_CHANGE_LOG_SQL,
    TransactionUpsert: sql.STREAM_TRANSACTION_UPSERT_SQL,
    CurrentFlows: sql.STREAM_CURRENT_FLOWS_TABLE_SQL,
    OutflowAlerts: sql.STREAM_OUTFLOW_ALERTS_SQL,
}


@pytest.fixture
def deliver(spark, odd_dir, tmp_path):
    """Return a helper that writes rows to the inbox and ingests them with a new consumer using only on-disk state.

    Each file's modification time is a year earlier than the previous file's, to simulate late-arriving files.
    """
    inbox, file_counter = tmp_path / "inbox", count()
    inbox.mkdir()

    def ingest(consumer_cls, rows):
        if rows:
            file_index = next(file_counter)
            pq.write_table(
                make_arrow_table(consumer_cls.source, rows),
                inbox / f"{file_index}.parquet",
            )
            mtime = time.time() - file_index * timedelta(days=365).total_seconds()
            os.utime(inbox / f"{file_index}.parquet", (mtime, mtime))
        consumer = consumer_cls(Ledgers(spark, odd_dir), str(tmp_path / "out"))
        consumer.drain(str(inbox))
        return consumer

    return ingest


@pytest.mark.parametrize("kind", SQL_BY_CONSUMER, ids=lambda kind: kind.name)
def test_stream_matches_sql_after_out_of_order_arrival_and_mid_batch_failure(
    deliver, odd_dir, monkeypatch, kind
):
    rows = pq.read_table(Path(odd_dir, f"{kind.source}.parquet")).to_pylist()
    Random(5).shuffle(rows)
    original_commit = StoredTable._commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise OSError("power cut")

    deliver(kind, rows[::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StoredTable, "_commit", commit_then_fail)
        deliver(kind, rows[1::2])
    assert_matches_sql(deliver(kind, []).result(), SQL_BY_CONSUMER[kind], odd_dir)


def test_ingest_deduplicates_legs_and_quarantines_those_without_id(deliver):
    deliver(
        LegIngest,
        [leg(None, None, narrative="first"), leg("A", 1, transaction_id=None)],
    )
    consumer = deliver(
        LegIngest,
        [
            leg(None, None, narrative="again", loaded_at=parse_utc("2024-05-01")),
            leg("A", 2, None),
        ],
    )
    assert collect_rows(consumer.table("legs").read(), "narrative") == [("first",)]
    assert collect_rows(consumer.quarantine().read(), "transaction_amount") == [
        (1,),
        (2,),
    ]


def test_second_leg_restates_flow_and_third_leg_reverts_it(deliver):
    deliver(FlowChangeLog, [leg("A", -5, puid="p", sub_product_code="EV")])
    deliver(FlowChangeLog, [leg("B", 5, "2024-03-20", puid="p", sub_product_code="XP")])
    log = (
        deliver(FlowChangeLog, [leg("C", 1, "2024-04-01", puid="p")])
        .table("flow_log")
        .read([date(2024, 3, 1)])
    )
    assert collect_rows(log, "_batch_id", "dst_sub_product_code", "_deleted_flg") == [
        (0, None, 0),
        (1, None, 1),
        (1, "XP", 0),
        (2, None, 0),
        (2, "XP", 1),
    ]


def test_upsert_moves_key_between_partitions_without_rewriting_others(deliver):
    def make_update(key: str, transaction_day: int, updated_day: int) -> dict:
        return {
            "key_hash": key,
            "transaction_date": date(2024, 3, transaction_day),
            "last_updated_date": date(2024, 3, updated_day),
        }

    before = deliver(
        TransactionUpsert, [make_update("moves", 1, 1), make_update("stays", 2, 5)]
    ).table("transactions")
    after = deliver(
        TransactionUpsert, [make_update("moves", 3, 2), make_update("stays", 2, 4)]
    ).table("transactions")
    assert collect_rows(after.read(), "key_hash", "transaction_date") == [
        ("moves", date(2024, 3, 3)),
        ("stays", date(2024, 3, 2)),
    ]
    assert (
        after.read([date(2024, 3, 2)]).inputFiles()
        == before.read([date(2024, 3, 2)]).inputFiles()
    )


def test_late_credit_retracts_alerts_for_its_windows(deliver):
    assert (
        deliver(OutflowAlerts, [leg("A", -20_000, "2024-03-02T12:00")]).result().count()
        == 4
    )
    assert (
        deliver(OutflowAlerts, [leg("A", "0.000000001", "2024-03-02T05:59")])
        .result()
        .count()
        == 2
    )


def test_stream_with_lost_checkpoint_fails_instead_of_dropping_batches(
    spark, odd_dir, tmp_path, deliver
):
    ledgers = Ledgers(spark, odd_dir)
    consumer = TransactionUpsert(ledgers, str(tmp_path / "out"))
    consumer.apply(consumer.prepare(ledgers["transaction_updates"]), batch_id=7)
    with pytest.raises(StreamingQueryException, match="ahead of the progress"):
        deliver(TransactionUpsert, [{"key_hash": "new"}])


def test_checkpoint_loss_after_first_batch_is_detected(deliver, tmp_path):
    consumer = deliver(LegIngest, [leg("A", 1)])
    Path(consumer.folder, "progress").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="progress .* is lost"):
        deliver(LegIngest, [leg("A", 2)])


def test_keyed_state_is_stored_on_disk(deliver):
    consumer = deliver(CurrentFlows, [{"row_key": "k", "_deleted_flg": 0}])
    assert any(Path(consumer.folder, "progress", "state").rglob("*.zip"))


def test_replay_rewrites_input_files_after_interrupted_write(
    spark, tmp_path, monkeypatch
):
    source_dir = write_ledgers(tmp_path, deposit_legs=[leg("A", 1)])
    output_dir = str(tmp_path / "out")

    def fail_move(*args):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "move", fail_move)
        jobs.stream_leg_ingest(spark, source_dir, output_dir)
    assert collect_rows(
        jobs.stream_leg_ingest(spark, source_dir, output_dir), "transaction_amount"
    ) == [(1,)]


def test_replay_ingests_new_rows_and_requires_append_only_source(spark, tmp_path):
    def run_replay(*legs: dict) -> list[tuple]:
        source_dir = write_ledgers(tmp_path, deposit_legs=legs)
        flows = jobs.stream_portfolio_daily_flows(
            spark, source_dir, str(tmp_path / "out")
        )
        return collect_rows(flows, "transaction_amount", "transaction_count")

    assert run_replay(leg("A", 1)) == [(1, 1)]
    assert run_replay(leg("A", 1), leg("A", 1), leg("A", 5)) == [(7, 3)]
    with pytest.raises(SourceError, match="no longer has all rows"):
        run_replay(leg("A", 1), leg("A", 5))


def test_replay_of_empty_source_returns_empty_table(spark, tmp_path):
    assert jobs.stream_transaction_upsert(spark, write_ledgers(tmp_path)).isEmpty()


def test_rerunning_completed_replay_is_idempotent(spark, tmp_path):
    source_dir = write_ledgers(
        tmp_path, deposit_legs=[leg("A", 1), leg("A", 2, "2024-03-01T12:00")]
    )
    for _ in range(2):
        flows = jobs.stream_portfolio_daily_flows(
            spark, source_dir, str(tmp_path / "out")
        )
        assert collect_rows(flows, "transaction_amount", "transaction_count") == [
            (3, 2)
        ]
