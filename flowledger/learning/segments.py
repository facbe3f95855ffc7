"""Cluster accounts into segments with a similar transaction mix."""

from __future__ import annotations

import logging
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, sqrt

from flowledger.operators.joins import lookup, without_nulls

log = logging.getLogger(__name__)

SHARE_COLUMNS = ("card_share", "salary_share", "transfer_share", "credit_share")
MIN_LEGS = 5


def compute_transaction_mix(deposit_legs: DataFrame) -> DataFrame:
    """Compute the shares of card payments, salaries, transfers and credits among each active account's legs."""
    transaction_type = col("transaction_type")
    conditions = (
        transaction_type == "CARD",
        transaction_type == "SALARY",
        transaction_type == "TRANSFER",
        col("transaction_amount") > 0,
    )
    return (
        without_nulls(deposit_legs, "account_number")
        .groupBy("account_number")
        .agg(
            count("*").alias("leg_count"),
            *(
                (count_if(condition) / count("*")).alias(name)
                for name, condition in zip(SHARE_COLUMNS, conditions)
            ),
        )
        .filter(col("leg_count") >= MIN_LEGS)
    )


def assign_segments(
    accounts: DataFrame, segment_count: int, seed: int = 1
) -> DataFrame:
    """Assign each account a `segment` by k-means clustering on its shares."""
    if accounts.isEmpty():
        return accounts.withColumn("segment", lit(0))
    account_features = accounts.withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=segment_count,
        seed=seed,
        solver="row",
        maxIter=60,
        tol=1e-3,
        predictionCol="segment",
    ).fit(account_features)
    if model.summary.numIter >= model.getMaxIter():
        log.warning(
            "the segments were still moving after %d iterations", model.getMaxIter()
        )
    return model.transform(account_features).drop("features")


def compute_centroids(segmented: DataFrame) -> DataFrame:
    """Compute the size and centroid of each segment."""
    return segmented.groupBy("segment").agg(
        count("*").alias("account_count"),
        *(avg(name).alias(f"mean_{name}") for name in SHARE_COLUMNS),
    )


def with_centroid_distance(segmented: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each account's Euclidean `distance` from the centroid of its segment."""
    squared_diffs = (
        F.pow(col(name) - col(f"mean_{name}"), 2) for name in SHARE_COLUMNS
    )
    return lookup(segmented, centroids, ["segment"], "inner").select(
        *segmented.columns, sqrt(reduce(add, squared_diffs)).alias("distance")
    )
