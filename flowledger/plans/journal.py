"""Persistent record of the models completed by each run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from flowledger.runs import Run
from flowledger.storage.folder import Folder


class Journal:
    """Tracks completion with one marker file per run and model.

    The entry is written after the model's data, so a run can fail between the two writes. The table's
    commit still identifies the run in that case, and resuming only adds the missing entry.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def finished(self, run: Run, model_name: str) -> bool:
        return self._folder.has(_entry_path(run, model_name))

    def record(self, run: Run, model_name: str) -> None:
        if not self.finished(run, model_name):
            self._folder.publish_json(
                _entry_path(run, model_name),
                {"model": model_name, "run_time": run.time.isoformat()},
            )

    def last_run(self, model_name: str) -> datetime | None:
        """Return the time of the latest run that completed the model, or None if there is none."""
        entries = self._folder.names(model_name)
        if not entries:
            return None
        return datetime.fromisoformat(
            self._folder.read_json(f"{model_name}/{entries[-1]}")["run_time"]
        )


def _entry_path(run: Run, model_name: str) -> str:
    return f"{model_name}/{run.sequence}.json"
