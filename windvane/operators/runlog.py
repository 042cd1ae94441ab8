"""The daily job log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_status(run_log: DataFrame) -> DataFrame:
    """Per job and day: latest state (by start, then log id), entries, any success."""
    return run_log.groupBy("job", "obs_day").agg(
        F.max_by("state", F.struct("started_at", "log_id")).alias("latest_state"),
        F.count(F.lit(1)).alias("n_entries"),
        F.max(F.col("state") == "success").alias("ever_success"),
    )
