"""Predict churn: which main-bank customers will have lost that status by the next month end."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    last_day,
    lit,
    log1p,
    when,
)

from flowledger.functions.time import (
    timestamp_literal,
    next_month_end,
    previous_month_end,
    utc_date,
)
from flowledger.operators.joins import lookup, without_nulls
from flowledger.staging.accounts import sum_customer_flags
from flowledger.staging.legs import is_external_debit

log = logging.getLogger(__name__)


def build_examples(
    customer_flags: DataFrame,
    owners: DataFrame,
    deposit_legs: DataFrame,
    month_end: date,
    lookback_months: int,
) -> DataFrame:
    """Build `features` and the `lost` label for customers flagged at `month_end` or in the prior `lookback_months`.

    The features for a month end use only legs posted and loaded by the end of that day. `lost`
    is null for a customer who is not listed at the following month end.
    """
    month_ends = [month_end]
    for _ in range(lookback_months):
        month_ends.append(month_ends[-1].replace(day=1) - timedelta(days=1))
    customers = _label_flagged_customers(customer_flags, month_ends)
    customer_activity = lookup(
        customers,
        _aggregate_activity(deposit_legs, owners, month_ends),
        ["ocv_id", "month_end"],
    )
    return customer_activity.select(
        "ocv_id", "month_end", "lost", array(*_feature_columns()).alias("features")
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a ridge logistic regression. One all-zero example per class keeps it well defined with little history."""
    synthetic_examples = examples.sparkSession.range(0, 2, 1, 1).select(
        (col("id") == 1).alias("lost"),
        array_repeat(lit(0.0), len(_feature_columns())).alias("features"),
    )
    training_examples = (
        without_nulls(examples, "lost")
        .select("lost", "features")
        .union(synthetic_examples)
    )
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(
        training_examples.select(
            col("lost").cast("double").alias("label"),
            array_to_vector(col("features")).alias("features"),
        )
    )
    if model.summary.totalIterations >= model.getMaxIter():
        log.warning(
            "the loss model had not converged after %d iterations", model.getMaxIter()
        )
    return model


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return each customer's `loss_probability`, with the actual outcome if known."""
    predictions = model.transform(
        examples.withColumn("features", array_to_vector(col("features")))
    )
    return predictions.select(
        "ocv_id",
        "lost",
        vector_to_array(col("probability"))[1].alias("loss_probability"),
    )


def evaluate_ranking(predictions: DataFrame) -> dict[str, float | None]:
    """Return the class counts and, if both classes occur, the area under the ROC curve."""
    class_counts = (
        predictions.agg(
            count_if(col("lost")).alias("lost"), count_if(~col("lost")).alias("kept")
        )
        .first()
        .asDict()
    )
    labelled = without_nulls(predictions, "lost").select(
        col("lost").cast("double").alias("label"), "loss_probability"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="loss_probability")
    return {
        **class_counts,
        "area_under_roc": (
            evaluator.evaluate(labelled) if all(class_counts.values()) else None
        ),
    }


def _label_flagged_customers(
    customer_flags: DataFrame, month_ends: list[date]
) -> DataFrame:
    """Return customers flagged at each month end, marking those unflagged a month before (`is_new`) or after (`lost`)."""
    is_unflagged = coalesce("flag_total", lit(0)) <= 0
    status = sum_customer_flags(customer_flags).withColumnRenamed(
        "summary_date", "month_end"
    )
    customers = status.filter(~is_unflagged & col("month_end").isin(month_ends)).select(
        "ocv_id", "month_end"
    )
    for name, shift_month_end in (
        ("is_new", previous_month_end),
        ("lost", next_month_end),
    ):
        adjacent_status = status.select("ocv_id", "month_end", is_unflagged.alias(name))
        customers = lookup(
            customers,
            adjacent_status,
            {"ocv_id": "ocv_id", "month_end": shift_month_end("month_end")},
        )
    return customers


def _feature_columns() -> list[Column]:
    """Return the features: `is_new`, each log-scaled signal, and its change if the previous month was active."""
    features = [when(col("is_new"), 1.0).otherwise(0.0)]
    for name in _signal_columns():
        current, previous = (
            log1p(coalesce(f"{name}_{period}", lit(0.0)))
            for period in ("now", "before")
        )
        features += [
            current,
            when(col("legs_before") > 0, current - previous).otherwise(0.0),
        ]
    return features


def _signal_columns() -> dict[str, Column]:
    """Return the per-leg expressions that are summed into a customer's monthly signals."""
    transaction_type = col("transaction_type")
    amount = col("transaction_amount")
    return {
        "legs": lit(1),
        "salaries": (transaction_type == "SALARY") & (amount > 0),
        "purchases": transaction_type == "CARD",
        "transfers_away": (transaction_type == "TRANSFER") & is_external_debit(),
        "amount_away": when(is_external_debit(), -amount),
        "amount_in": when(amount > 0, amount),
    }


def _aggregate_activity(
    deposit_legs: DataFrame, owners: DataFrame, month_ends: list[date]
) -> DataFrame:
    """Sum each signal per customer and month end, over that month (`_now`) and the previous one (`_before`)."""
    posting_date = utc_date("transaction_datetime")
    is_current_month = col("month_end") == last_day(posting_date)
    measures = {
        f"{name}_{period}": when(in_period, signal.cast("double"))
        for name, signal in _signal_columns().items()
        for period, in_period in (
            ("now", is_current_month),
            ("before", ~is_current_month),
        )
    }
    account_activity = (
        deposit_legs.filter(
            col("transaction_datetime")
            < timestamp_literal(max(month_ends) + timedelta(days=1))
        )
        .withColumn(
            "month_end",
            explode(array(last_day(posting_date), next_month_end(posting_date))),
        )
        .filter(
            col("month_end").isin(month_ends)
            & (utc_date("loaded_at") <= col("month_end"))
        )
        .groupBy("account_number", "month_end")
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
    )
    return (
        lookup(account_activity, owners, ["account_number"], "inner")
        .groupBy("ocv_id", "month_end")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
