"""Predict a leg's transaction type from its narrative, payment system, amount and counterparty."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    floor,
    get,
    isnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    signum,
    substring,
    upper,
    when,
)

from flowledger.functions.text import empty_to_null, strip
from flowledger.operators.joins import lookup, without_nulls
from flowledger.operators.versions import get_top_n_per_key
from flowledger.staging.legs import PAYMENT_ID_COLUMNS, counterparty_bsb

FEATURE_COUNT = 1 << 14


def extract_leg_features(deposit_legs: DataFrame) -> DataFrame:
    """Return dated legs with their label (`known_type`), payment `id_pattern` and feature tokens (`clues`)."""
    id_pattern = concat(
        *(when(isnull(name), "-").otherwise("+") for name in PAYMENT_ID_COLUMNS)
    )
    words = regexp_extract_all(lower(coalesce("narrative", lit(""))), lit(r"\p{L}+"), 0)
    amount = col("transaction_amount").cast("double")

    def cross_features(name: str, *parts: Column | str) -> Column:
        return concat_ws(":", lit(name), *parts)

    # Naive Bayes assumes independent features, so those that interact are crossed into a single token.
    feature_crosses = array(
        cross_features(
            "route", "id_pattern", signum(amount), substring(counterparty_bsb(), 1, 1)
        ),
        cross_features("opening", "id_pattern", get("words", 0)),
        cross_features(
            "size", signum(amount), floor(log2(F.abs(amount))), floor(amount) == amount
        ),
        cross_features("product", "sub_product_code", signum(amount)),
    )
    return (
        without_nulls(deposit_legs, "transaction_datetime")
        .withColumns({"id_pattern": id_pattern, "words": words})
        .select(
            "core",
            "transaction_id",
            "transaction_datetime",
            empty_to_null(upper(strip("transaction_type"))).alias("known_type"),
            "id_pattern",
            array_union(feature_crosses, "words").alias("clues"),
        )
    )


def train(training_legs: DataFrame) -> PipelineModel:
    """Fit Naive Bayes on hashed feature tokens. Training is a single aggregation, and the model size is fixed."""
    stages = [
        StringIndexer(
            inputCol="known_type", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(inputCol="clues", outputCol="features", numFeatures=FEATURE_COUNT),
        NaiveBayes(smoothing=0.05),
    ]
    return Pipeline(stages=stages).fit(training_legs)


def predict(model: PipelineModel, legs: DataFrame) -> DataFrame:
    """Add `predicted_type` and `confidence` to legs with extracted features. Their known type is never used."""
    indexer, hashing_tf, classifier = model.stages
    return classifier.transform(hashing_tf.transform(legs)).select(
        *legs.drop("clues").columns,
        get(lit(indexer.labels), col("prediction").cast("int")).alias("predicted_type"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def evaluate_accuracy(
    predictions: DataFrame, training_legs: DataFrame
) -> dict[str, float | None]:
    """Return accuracy on labelled legs for the model and for a majority-class baseline per payment-id pattern."""
    class_counts = training_legs.groupBy(
        "id_pattern", col("known_type").alias("guess")
    ).agg(count("*").alias("legs"))
    frequency_order = [desc("legs"), "guess"]
    majority_class = (
        class_counts.groupBy("guess")
        .agg(F.sum("legs").alias("legs"))
        .orderBy(*frequency_order)
        .limit(1)
        .select("guess")
    )
    confusion_counts = (
        without_nulls(predictions, "known_type")
        .groupBy("id_pattern", "known_type", "predicted_type")
        .count()
    )

    def compute_accuracy(prediction: Column) -> Column:
        return F.sum(
            when(prediction == col("known_type"), col("count")).otherwise(0)
        ) / F.sum("count")

    return (
        lookup(
            confusion_counts,
            get_top_n_per_key(class_counts, ["id_pattern"], frequency_order),
            ["id_pattern"],
        )
        .withColumn("guess", coalesce("guess", majority_class.scalar()))
        .agg(
            F.sum("count").alias("held_out_legs"),
            compute_accuracy(col("predicted_type")).alias("accuracy"),
            compute_accuracy(col("guess")).alias("baseline_accuracy"),
        )
        .first()
        .asDict()
    )
