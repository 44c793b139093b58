"""Flood model run records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_COLUMNS = ["run_id", "grid_id", "basin_id", "rain_mm_h", "date_begin", "date_end", "step_minutes",
               "file_naming", "status", "submitted_at"]


def current_runs(model_runs: DataFrame) -> DataFrame:
    """One row per run_id: the distinct row with the latest ``submitted_at``."""
    r = model_runs.select(*RUN_COLUMNS).distinct()
    picked = r.groupBy("run_id").agg(
        F.max_by(F.struct(*[c for c in RUN_COLUMNS if c != "run_id"]), F.struct("submitted_at", "status")).alias("r")
    )
    out = picked.select("run_id", "r.*")
    for c in ("date_begin", "date_end", "submitted_at"):
        out = out.withColumn(c, F.col(c).cast("timestamp_ntz"))
    return out


def finished_runs(model_runs: DataFrame) -> DataFrame:
    return current_runs(model_runs).where(F.lower(F.trim(F.col("status"))) == "finished")
