"""Flood-model water-depth files (ESRI ASCII grids) to cell rows.

Each file is one row with its whole text; its values are split and exploded
on the executor that holds the row, one frame per task slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HEADER_KEYS = ["ncols", "nrows", "xllcorner", "yllcorner", "cellsize", "NODATA_value"]
_INT = r"^[+-]?\d+$"
_NUM = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def latest_files(depth_files: DataFrame) -> DataFrame:
    """One row per (run_id, file_name): the body of the latest ``received_at``."""
    return depth_files.groupBy("run_id", "file_name").agg(
        F.max_by(F.struct("body", "received_at"), F.struct("received_at", "body")).alias("r")
    ).select("run_id", "file_name", "r.body", F.col("r.received_at").cast("timestamp_ntz").alias("received_at"))


def _header_value(header, key):
    return F.regexp_extract(header, rf"(?im)^\s*{key}\s+(\S+)\s*$", 1)


def parse_files(depth_files: DataFrame) -> DataFrame:
    """Latest '.wd' files with header fields, value list and a reject reason.

    Columns: run_id, file_name, ncols, nrows, xll, yll, cellsize, nodata,
    vals (array<string>), reason (NULL when the file is readable).
    """
    files = latest_files(depth_files.where(F.col("file_name").endswith(".wd")))
    lines = F.split(F.col("body"), r"\r?\n")
    header = F.array_join(F.slice(lines, 1, 6), "\n")
    data = F.array_join(F.slice(lines, 7, F.greatest(F.size(lines) - 6, F.lit(1))), " ")
    p = files.select(
        "run_id", "file_name",
        *[_header_value(header, k).alias(k) for k in _HEADER_KEYS],
        F.filter(F.split(F.trim(data), r"\s+"), lambda v: v != "").alias("vals"),
        (F.size(lines) > 6).alias("has_data"),
    )
    ok_header = F.col("ncols").rlike(_INT) & F.col("nrows").rlike(_INT)
    for k in _HEADER_KEYS[2:]:
        ok_header = ok_header & F.col(k).rlike(_NUM)
    n = F.when(ok_header, F.col("ncols").cast("long") * F.col("nrows").cast("long"))
    reason = (
        F.when(~ok_header, F.lit("unreadable header"))
        .when((F.col("ncols").cast("long") <= 0) | (F.col("nrows").cast("long") <= 0), F.lit("empty grid"))
        .when(~F.col("has_data") | (F.size("vals") != n), F.lit("value count differs from ncols*nrows"))
        .when(~F.forall("vals", lambda v: v.rlike(_NUM)), F.lit("unreadable value"))
    )
    return p.select(
        "run_id", "file_name",
        F.when(ok_header, F.col("ncols").cast("long")).alias("ncols"),
        F.when(ok_header, F.col("nrows").cast("long")).alias("nrows"),
        F.when(ok_header, F.col("xllcorner").cast("double")).alias("xll"),
        F.when(ok_header, F.col("yllcorner").cast("double")).alias("yll"),
        F.when(ok_header, F.col("cellsize").cast("double")).alias("cellsize"),
        F.when(ok_header, F.col("NODATA_value").cast("double")).alias("nodata"),
        "vals",
        reason.alias("reason"),
    )


def rejected_files(depth_files: DataFrame) -> DataFrame:
    """Depth files that give no cells, with the reason."""
    return parse_files(depth_files).where(F.col("reason").isNotNull()).select("run_id", "file_name", "reason")


def read_depth_frames(depth_files: DataFrame) -> DataFrame:
    """One row per valid cell of each readable frame file.

    Columns: run_id, file_name, col, row, lon, lat, depth.
    """
    ok = parse_files(depth_files).where(F.col("reason").isNull())
    cells = ok.select(
        "run_id", "file_name", "ncols", "nrows", "xll", "yll", "cellsize", "nodata",
        F.posexplode("vals").alias("pos", "v"),
    ).withColumn("depth", F.col("v").cast("double"))
    col = (F.col("pos") % F.col("ncols")).cast("long")
    row = F.floor(F.col("pos") / F.col("ncols")).cast("long")
    return cells.where(F.col("depth") != F.col("nodata")).select(
        "run_id", "file_name",
        col.alias("col"),
        row.alias("row"),
        (F.col("xll") + (col + 0.5) * F.col("cellsize")).alias("lon"),
        (F.col("yll") + (F.col("nrows") - row - 0.5) * F.col("cellsize")).alias("lat"),
        "depth",
    )
