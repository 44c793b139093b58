"""Uploaded point CSV lines to (name, lat, lon) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split on commas that are outside double quotes.
_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _strip(field):
    return F.regexp_replace(field, r"^\s+|\s+$", "")


def _unquote(field):
    f = _strip(field)
    return F.when(f.rlike(r'^".*"$'), F.regexp_replace(f, r'^"(.*)"$', "$1")).otherwise(field)


def parse_lines(query_points: DataFrame) -> DataFrame:
    """Every non-header line with its parse and a reject reason (NULL when valid).

    Columns: batch_id, line_no, line, name, lat, lon, reason.
    """
    lines = query_points.dropDuplicates(["batch_id", "line_no"]).where(F.col("line_no") > 0)
    f = F.split(F.col("line"), _SPLIT)
    lat_s = _strip(_unquote(f[1]))
    lon_s = _strip(_unquote(f[2]))
    p = lines.select(
        "batch_id", "line_no", "line",
        F.size(f).alias("n"),
        _strip(_unquote(f[0])).alias("name0"),
        F.when(F.size(f) >= 3, lat_s).alias("lat_s"),
        F.when(F.size(f) >= 3, lon_s).alias("lon_s"),
    )
    lat_ok = F.col("lat_s").rlike(_NUMBER)
    lon_ok = F.col("lon_s").rlike(_NUMBER)
    lat = F.when(lat_ok, F.col("lat_s").cast("double"))
    lon = F.when(lon_ok, F.col("lon_s").cast("double"))
    p = p.withColumn("lat", lat).withColumn("lon", lon)
    reason = (
        F.when(F.col("n") != 3, F.lit("expected 3 fields"))
        .when(F.col("lat").isNull(), F.lit("latitude is not a number"))
        .when(F.col("lon").isNull(), F.lit("longitude is not a number"))
        .when((F.col("lat") < -90) | (F.col("lat") > 90), F.lit("latitude out of range"))
        .when((F.col("lon") < -180) | (F.col("lon") > 180), F.lit("longitude out of range"))
    )
    return p.withColumn("reason", reason).select(
        "batch_id", "line_no", "line",
        F.when(F.col("reason").isNull(), F.col("name0")).alias("name"),
        F.when(F.col("reason").isNull(), F.col("lat")).alias("lat"),
        F.when(F.col("reason").isNull(), F.col("lon")).alias("lon"),
        "reason",
    )


def read_points(query_points: DataFrame) -> DataFrame:
    """Valid points: batch_id, line_no, name, lat, lon."""
    return parse_lines(query_points).where(F.col("reason").isNull()).select("batch_id", "line_no", "name", "lat",
                                                                            "lon")


def rejected_lines(query_points: DataFrame) -> DataFrame:
    """Quarantine: batch_id, line_no, line, reason."""
    return parse_lines(query_points).where(F.col("reason").isNotNull()).select("batch_id", "line_no", "line",
                                                                               "reason")
