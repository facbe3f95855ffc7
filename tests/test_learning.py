"""Test that trained models beat their baselines on held-out data, without data leakage."""

from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from flowledger.learning import jobs
from flowledger.learning.segments import SHARE_COLUMNS
from tests.odd_ledgers import EdgeCaseLedgerGenerator
from tests.tables import parse_utc, leg, collect_rows, write_ledgers


def read_metrics(output_dir: Path) -> dict:
    (path,) = output_dir.rglob("metrics.json")
    return json.loads(path.read_text())


def test_type_classifier_beats_payment_system_baseline(spark, sample_dir, tmp_path):
    predictions_pdf = (
        jobs.transaction_type_classifier(spark, sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    holdout_pdf = predictions_pdf.dropna(subset="known_type")
    metrics = read_metrics(tmp_path)
    assert (holdout_pdf.transaction_datetime >= parse_utc("2024-06-01")).all()
    assert (
        holdout_pdf.predicted_type == holdout_pdf.known_type
    ).mean() == pytest.approx(metrics["accuracy"])
    assert metrics["accuracy"] > metrics["baseline_accuracy"] + 0.2
    assert (
        predictions_pdf.predicted_type.notna().all()
        and predictions_pdf.confidence.between(0, 1).all()
    )


def test_type_classifier_uses_full_narrative_without_label_leakage(spark, tmp_path):
    training_legs = [
        leg("A", 1, transaction_type=label, narrative=word)
        for label, word in [(" fee\xa0", "charge"), ("CARD", "shop")]
    ] * 3
    scoring_legs = [
        leg(
            "A",
            1,
            "2024-06-01",
            transaction_id="1",
            transaction_type="CARD",
            narrative="charge",
        ),
        leg(
            "A",
            1,
            "2024-06-01",
            transaction_id="2",
            transaction_type="NEW",
            narrative="x " * 3000 + "charge",
        ),
        leg(None, None, transaction_id="3", transaction_type=" ", narrative="SHOP"),
        leg("A", 1, None),
    ]
    predictions_df = jobs.transaction_type_classifier(
        spark, write_ledgers(tmp_path, deposit_legs=training_legs + scoring_legs)
    )
    assert collect_rows(
        predictions_df, "transaction_id", "known_type", "predicted_type"
    ) == [
        ("1", "CARD", "FEE"),
        ("2", "NEW", "FEE"),
        ("3", None, "CARD"),
    ]


def test_churned_customers_rank_above_retained_customers(spark, large_dir, tmp_path):
    predictions = jobs.main_bank_loss_model(spark, large_dir, str(tmp_path)).collect()
    churned_scores, retained_scores = (
        np.array([row.loss_probability for row in predictions if row.lost is label])
        for label in (True, False)
    )
    auc = (1 + np.sign(churned_scores[:, None] - retained_scores).mean()) / 2
    assert auc > 0.75
    assert read_metrics(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_loss_probabilities_do_not_depend_on_future_data(spark, odd_dir, tmp_path):
    tables = EdgeCaseLedgerGenerator(seed=1).tables()
    cutoff = parse_utc("2024-06-01")
    tables["customer_flags"] = [
        row for row in tables["customer_flags"] if row["summary_date"] < cutoff.date()
    ]
    tables["deposit_legs"] = [
        row
        for row in tables["deposit_legs"]
        if max(row["loaded_at"], row.get("transaction_datetime", cutoff)) < cutoff
    ]
    point_in_time_df = jobs.main_bank_loss_model(
        spark, write_ledgers(tmp_path, **tables)
    )
    full_data_scores = dict(
        collect_rows(
            jobs.main_bank_loss_model(spark, odd_dir), "ocv_id", "loss_probability"
        )
    )
    assert dict(
        collect_rows(point_in_time_df, "ocv_id", "loss_probability")
    ) == pytest.approx(full_data_scores)
    assert set(collect_rows(point_in_time_df, "lost")) == {(None,)}


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, sample_dir, tmp_path):
    forecast_pdf = (
        jobs.daily_flow_forecast(spark, sample_dir, str(tmp_path)).toArrow().to_pandas()
    )
    errors = {
        f"{name}_error": (
            forecast_pdf[f"{name}_amount"].astype(float)
            - forecast_pdf.actual_amount.astype(float)
        )
        .abs()
        .sum()
        for name in ("forecast", "baseline")
    }
    assert (
        forecast_pdf.groupby(["sub_product_code", "flow_direction"]).size() == 14
    ).all()
    assert (forecast_pdf.forecast_amount >= 0).all()
    assert errors["forecast_error"] < 0.9 * errors["baseline_error"]
    assert read_metrics(tmp_path) == pytest.approx(errors)


def test_forecast_learns_weekly_seasonality_from_past_data_only(spark, tmp_path):
    origin = date(2024, 6, 17)
    training_dates = [origin - timedelta(days=lag) for lag in range(1, 71)]
    legs = [
        leg("A", -100 if day.weekday() == 0 else -10, str(day), sub_product_code="EV")
        for day in training_dates
    ]
    short_series_legs = [
        leg("A", 1, str(day), sub_product_code="EV") for day in training_dates[:27]
    ]
    future_legs = [
        leg("A", -9_999, str(origin), sub_product_code="EV"),
        leg("A", None, str(origin), sub_product_code="EV"),
    ]
    forecast_rows = (
        jobs.daily_flow_forecast(
            spark,
            write_ledgers(
                tmp_path, deposit_legs=legs + short_series_legs + future_legs
            ),
        )
        .orderBy("forecast_date")
        .collect()
    )
    assert [
        (row.flow_direction, row.actual_amount, row.baseline_amount)
        for row in forecast_rows[:2]
    ] == [
        ("OUT", 9_999, 100),
        ("OUT", 0, 10),
    ]
    assert [row.forecast_amount for row in forecast_rows] == pytest.approx(
        ([100] + [10] * 6) * 2, rel=0.1
    )


def test_forecast_trains_on_full_history(spark, tmp_path):
    origin = date(2024, 6, 17)
    training_dates = [origin - timedelta(days=lag) for lag in range(1, 366)]
    # The monthly payment has been paused for four months, so it appears only in older rows.
    amounts = {
        day: -500 if day.day == 20 and day < date(2024, 2, 1) else -10
        for day in training_dates
    }
    legs = [
        leg("A", amount, str(day), sub_product_code="EV")
        for day, amount in amounts.items()
    ]
    forecast_df = jobs.daily_flow_forecast(
        spark, write_ledgers(tmp_path, deposit_legs=legs)
    )
    assert collect_rows(
        forecast_df.where("forecast_amount > 100"), "forecast_date"
    ) == [(date(2024, 6, 20),)]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_segments_are_compact_and_centroids_are_saved(spark, request, tmp_path, folder):
    accounts_pdf = (
        jobs.account_flow_segments(
            spark, request.getfixturevalue(folder), str(tmp_path)
        )
        .toArrow()
        .to_pandas()
    )
    features = accounts_pdf[list(SHARE_COLUMNS)].to_numpy()
    centroids_pdf = accounts_pdf.groupby("segment")[list(SHARE_COLUMNS)].mean()
    distances = np.linalg.norm(features[:, None] - centroids_pdf.to_numpy(), axis=2)
    assert accounts_pdf.distance.to_numpy() == pytest.approx(
        np.linalg.norm(
            features - centroids_pdf.loc[accounts_pdf.segment].to_numpy(), axis=1
        )
    )
    assert (accounts_pdf.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (accounts_pdf.distance**2).sum() <= 0.5 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    (segments_path,) = tmp_path.rglob("segments")
    assert sum(pq.read_table(segments_path)["account_count"].to_pylist()) == len(
        accounts_pdf
    )


def test_shares_include_all_legs_of_accounts_meeting_min_leg_count(spark, tmp_path):
    transactions = [
        ("CARD", -1),
        ("CARD", -1),
        ("card", -1),
        ("SALARY", 1),
        (None, None),
    ]
    legs = [
        leg(account, amount, transaction_type=txn_type)
        for account in ("A", "B", None)
        for txn_type, amount in transactions
    ] + [leg("few", 1)] * 4
    segments_df = jobs.account_flow_segments(
        spark, write_ledgers(tmp_path, deposit_legs=legs)
    )
    assert collect_rows(segments_df) == [
        (account, 5, 0.4, 0.2, 0.0, 0.2, 0, 0.0) for account in "AB"
    ]
