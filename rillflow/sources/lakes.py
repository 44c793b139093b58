"""Lake polygon rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import bbox

LAKE_COLUMNS = ["lake_id", "lake_name", "lake_area", "geom", "updated_at"]


def distinct_lakes(lakes: DataFrame) -> DataFrame:
    """Distinct lake rows (exact repeats once), timestamps as timestamp_ntz."""
    return lakes.select(*LAKE_COLUMNS).distinct().withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))


def filter_by_area(lakes: DataFrame, area: float) -> DataFrame:
    """Lakes with ``lake_area > area`` strictly; NULL and NaN never pass."""
    a = F.col("lake_area")
    return lakes.where(a.isNotNull() & ~F.isnan(a) & (a > F.lit(float(area))))


def with_bbox(lakes: DataFrame) -> DataFrame:
    return lakes.withColumn("bbox", bbox(F.col("geom"))).where(F.col("bbox.xmin").isNotNull())


def latest_area(lakes: DataFrame) -> DataFrame:
    """lake_id -> lake_area of its latest row."""
    return lakes.groupBy("lake_id").agg(F.max_by("lake_area", F.struct("updated_at", "lake_area")).alias("lake_area"))
