"""Tests for source schemas and for loading the product sheet and card feeds."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowledger.sources.card_feeds import (
    union_feeds,
    compute_feed_totals,
    load_card_feeds,
)
from flowledger.sources.ledgers import CatalogLedgers, Ledgers, SourceError
from flowledger.sources.product_sheet import load_product_sheet
from flowledger.sources.schemas import SCHEMAS
from tests.tables import make_source_df, parse_utc, get_parquet_mtimes, collect_rows

CSV_HEADER = ",".join(SCHEMAS["product_mapping"].names)
CSV_ROW = "Personal,Deposits,Branches,Saving,N/A,SAV,111101,0220,EV"


def test_sample_tables_match_declared_schemas(spark, sample_dir):
    Ledgers(spark, sample_dir).check(SCHEMAS)


def test_check_reports_all_validation_errors_at_once(spark, tmp_path):
    pq.write_table(
        pa.table({"bsb_number": [21111]}), tmp_path / "bsb_directory.parquet"
    )
    with pytest.raises(SourceError) as exc_info:
        Ledgers(spark, str(tmp_path)).check(["bsb_directory", "flow_log"])
    for expected_message in (
        "bsb_number should be string but is bigint",
        "fi_name should be string but is missing",
        "flow_log cannot be read",
    ):
        assert expected_message in str(exc_info.value)


def test_tables_can_be_read_from_catalog(spark, odd_dir):
    bsb_directory = Ledgers(spark, odd_dir)["bsb_directory"]
    bsb_directory.selectExpr(
        "1 AS undeclared", "fi_name", "bsb_number"
    ).createOrReplaceGlobalTempView("bsb_directory")
    ledgers = CatalogLedgers(spark, "global_temp")
    ledgers.check(["bsb_directory"])
    assert collect_rows(ledgers["bsb_directory"]) == collect_rows(bsb_directory)


def test_reading_table_does_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Ledgers(session, odd_dir)["bsb_directory"].count()
    assert session.conf.getAll == original_conf


@pytest.fixture
def load_sheet(spark, tmp_path):
    def load(text: str):
        (tmp_path / "sheet.csv").write_bytes(text.encode())
        return load_product_sheet(
            spark, str(tmp_path / "sheet.csv"), str(tmp_path / "table")
        )

    return load


def test_sheet_text_is_preserved_verbatim(load_sheet):
    sheet = load_sheet(
        f'{CSV_HEADER}\n#one, padded\xa0,"a,""b""\nc\r\nd","",N/A,é\\,7,0220,\n,,,,,,,,\n'
    )
    assert collect_rows(sheet) == [
        (None,) * 9,
        ("#one", " padded\xa0", 'a,"b"\nc\r\nd', None, "N/A", "é\\", 7, "0220", None),
    ]


def test_loading_sheet_overwrites_existing_table(load_sheet):
    load_sheet(f"{CSV_HEADER}\n{CSV_ROW}\n{CSV_ROW}\n")
    assert collect_rows(
        load_sheet(f"{CSV_HEADER}\r\n{CSV_ROW}\r\n"), "deal_type", "deal_subtype"
    ) == [("0220", "EV")]


# Synthetic sheets, each with one deliberate error.
@pytest.mark.parametrize(
    "text",
    [
        "",
        f"{CSV_HEADER.replace('bu,', 'unit,')}\n{CSV_ROW}\n",
        f"{CSV_HEADER}\n{CSV_ROW}\n{CSV_ROW},extra\n",
        f"{CSV_HEADER}\n{CSV_ROW}\nPersonal,Deposits\n",
        f"{CSV_HEADER}\n{CSV_ROW.replace('111101', 'eleven')}\n",
        f'{CSV_HEADER}\n"un"closed{CSV_ROW}\n',
    ],
    ids=[
        "empty",
        "wrong header",
        "long line",
        "short line",
        "not a number",
        "stray quote",
    ],
)
def test_malformed_sheet_is_rejected_before_writing(load_sheet, tmp_path, text):
    with pytest.raises(SourceError):
        load_sheet(text)
    assert not (tmp_path / "table").exists()


def test_error_message_includes_invalid_value(load_sheet):
    with pytest.raises(SourceError, match="eleven"):
        load_sheet(f"{CSV_HEADER}\n{CSV_ROW}\n{CSV_ROW.replace('111101', 'eleven')}\n")


@pytest.fixture
def feed(spark):
    posting = {
        "card_account": "C1",
        "rec_eff_from_ts": parse_utc("2024-03-01T23:00"),
        "mt_type": "D",
        "mt_amount": Decimal(5),
    }
    return make_source_df(spark, "card_postings", [posting, posting]).drop("feed")


def test_feeds_are_unioned_by_position_not_column_name(spark, tmp_path, feed):
    paths = {1: str(tmp_path / "one"), 7: str(tmp_path / "seven")}
    feed.write.parquet(paths[1])
    feed.toDF(*reversed(feed.columns)).write.parquet(paths[7])
    totals = compute_feed_totals(load_card_feeds(spark, paths, str(tmp_path / "table")))
    assert collect_rows(totals) == [
        (feed_number, date(2024, 3, 1), "D", 2, 1, 10) for feed_number in paths
    ]
    assert {path.parent.name for path in get_parquet_mtimes(tmp_path / "table")} == {
        "load_date=2024-03-01"
    }


def test_loaded_tables_can_be_read_as_sources(spark, tmp_path, feed):
    (tmp_path / "sheet.csv").write_text(f"{CSV_HEADER}\n{CSV_ROW}\n")
    feed.write.parquet(str(tmp_path / "feed"))
    load_product_sheet(
        spark, str(tmp_path / "sheet.csv"), str(tmp_path / "product_mapping")
    )
    load_card_feeds(spark, {3: str(tmp_path / "feed")}, str(tmp_path / "card_postings"))
    ledgers = Ledgers(spark, str(tmp_path))
    ledgers.check(["product_mapping", "card_postings"])
    assert collect_rows(ledgers["product_mapping"], "deal_type") == [("0220",)]
    assert collect_rows(ledgers["card_postings"].drop("feed")) == collect_rows(feed)


def test_feed_with_mismatched_schema_is_rejected(feed):
    for invalid_feed in (
        feed.drop("posting_flag"),
        feed.withColumn("logo", feed.logo.cast("string")),
    ):
        with pytest.raises(SourceError, match="card feed 2"):
            union_feeds({1: feed, 2: invalid_feed})
