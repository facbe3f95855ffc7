"""Data quality reporting for rows that need review but should not fail the job."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

log = logging.getLogger(__name__)


def report_findings(df: DataFrame, report_dir: str, description: str) -> int:
    """Write `df` to a new report under `report_dir`, log a warning if it is non-empty, and return the row count."""
    path = f"{report_dir}/report={uuid.uuid4().hex}"
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.parquet(path)
    row_count = observation.get["rows"]
    if row_count:
        log.warning("%d %s; they are listed in %s", row_count, description, path)
    return row_count
