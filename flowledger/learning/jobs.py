"""Jobs that train a model, save it with its holdout metrics, and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from flowledger.functions.time import timestamp_literal
from flowledger.learning import forecast, main_bank_loss, segments, transaction_types
from flowledger.learning.model_store import ModelVersion
from flowledger.session import materialise, resolve_output_folder
from flowledger.sources.ledgers import open_ledgers
from flowledger.staging.accounts import get_legal_owners


def transaction_type_classifier(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    train_before: date = date(2024, 6, 1),
) -> DataFrame:
    """Train on labelled legs before `train_before`, and predict transaction types for unlabelled and later legs."""
    model_version = ModelVersion(
        spark, f"{resolve_output_folder(spark, output_dir)}/transaction_type_classifier"
    )
    legs = materialise(
        transaction_types.extract_leg_features(
            open_ledgers(spark, source_dir)["deposit_legs"]
        )
    )
    is_training = (
        col("transaction_datetime") < timestamp_literal(train_before)
    ) & isnotnull("known_type")
    training_legs = legs.filter(is_training)
    if training_legs.isEmpty():
        raise ValueError(
            f"there is no leg of known type before {train_before} to learn from"
        )
    model = model_version.store(transaction_types.train(training_legs))
    predictions = materialise(
        transaction_types.predict(model, legs.filter(~is_training))
    )
    model_version.report(
        transaction_types.evaluate_accuracy(predictions, training_legs)
    )
    return predictions.drop("id_pattern")


def main_bank_loss_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    month_end: date = date(2024, 5, 31),
    training_months: int = 2,
) -> DataFrame:
    """Predict from their recent flows which main-bank customers will lose that status by the next month end."""
    model_version = ModelVersion(
        spark, f"{resolve_output_folder(spark, output_dir)}/main_bank_loss_model"
    )
    ledgers = open_ledgers(spark, source_dir)
    examples = materialise(
        main_bank_loss.build_examples(
            ledgers["customer_flags"],
            get_legal_owners(ledgers["account_owners"]),
            ledgers["deposit_legs"],
            month_end,
            training_months,
        )
    )
    model = model_version.store(
        main_bank_loss.train(examples.filter(col("month_end") < month_end))
    )
    predictions = main_bank_loss.score(
        model, examples.filter(col("month_end") == month_end)
    )
    model_version.report(main_bank_loss.evaluate_ranking(predictions))
    return predictions


def daily_flow_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    origin: date = date(2024, 6, 17),
    days: int = 14,
) -> DataFrame:
    """Forecast daily inflow and outflow per deposit product from `origin` on, and compare with actuals."""
    model_version = ModelVersion(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_flow_forecast"
    )
    series = forecast.build_daily_series(
        open_ledgers(spark, source_dir)["deposit_legs"], origin, days
    )
    forecasts = model_version.store_table(
        "forecasts", forecast.forecast(series, origin)
    )
    model_version.report(forecast.compute_forecast_errors(forecasts))
    return forecasts


def account_flow_segments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    segment_count: int = 6,
) -> DataFrame:
    """Segment deposit accounts by transaction mix, and save each segment's centroid and size."""
    model_version = ModelVersion(
        spark, f"{resolve_output_folder(spark, output_dir)}/account_flow_segments"
    )
    accounts = materialise(
        segments.compute_transaction_mix(
            open_ledgers(spark, source_dir)["deposit_legs"]
        )
    )
    segmented = segments.assign_segments(accounts, segment_count)
    return segments.with_centroid_distance(
        segmented,
        model_version.store_table("segments", segments.compute_centroids(segmented)),
    )
