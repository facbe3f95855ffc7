"""Versioned storage for trained models and their evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from flowledger.storage.folder import Folder

log = logging.getLogger(__name__)


class ModelVersion:
    """A new model version, stored in the next numbered folder under `path`. Earlier versions are left unchanged."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        version_number = 1 + max(map(int, Folder(spark, path).names()), default=0)
        self._folder = Folder(spark, f"{path}/{version_number:04d}")

    def store(self, model: Model) -> Model:
        """Save a model and return the reloaded copy, so that scoring uses the persisted model."""
        model.save(f"{self._folder.path}/model")
        return type(model).load(f"{self._folder.path}/model")

    def store_table(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self._folder.path}/{name}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def report(self, metrics: dict[str, float | None]) -> None:
        self._folder.publish_json("metrics.json", metrics)
        log.info("%s: %s", self._folder.path, metrics)
