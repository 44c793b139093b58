"""Flood-model jobs: rain forcing and the water-depth frame series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import frames as frame_ops
from ..operators.spatial import points_in_polygons
from ..session import cut_lineage
from ..sources import frames as frame_src
from ..sources import runs as run_src
from .workspace import Workspace


def rain_forcing(spark: SparkSession, folder: str, step_minutes: int = 30) -> DataFrame:
    ws = Workspace(spark, folder)
    return frame_ops.rain_forcing(ws.runs, step_minutes)


def read_depth_frames(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return ws.frames


def timestamp_frames(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return frame_ops.timestamp_frames(ws.t.depth_files, ws.runs)


def stack_frames(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return frame_ops.stack_frames(ws.frames)


def series(ws: Workspace) -> DataFrame:
    fin = run_src.finished_runs(ws.t.model_runs)
    return frame_ops.depth_series(ws.frames, ws.t.depth_files, fin)


def build_depth_series(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return series(ws)


def write_depth_series(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the series by run and frame and list rejected files.

    Partitions are (run_id, frame); dynamic overwrite rewrites only frames
    present in this load, so a rerun adds nothing twice and a late file
    replaces only its own frame.
    """
    ws = Workspace(spark, folder)
    s = series(ws).withColumn("frame", F.date_format("ts", frame_ops.STAMP_FORMAT))
    s.repartition("run_id", "frame").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "frame").parquet(f"{out}/series")
    frame_src.rejected_files(ws.t.depth_files).write.mode("overwrite").parquet(f"{out}/rejected")
    frame_ops.overfull_runs(ws.t.depth_files, ws.runs).write.mode("overwrite").parquet(f"{out}/overfull_runs")
    return spark.read.parquet(f"{out}/series").drop("frame")


def slice_frames(spark: SparkSession, folder: str, run_id: str | None = None, ts=None,
                 lon_min: float = -180.0, lon_max: float = 180.0, lat_min: float = -90.0,
                 lat_max: float = 90.0) -> DataFrame:
    """Depth grid of one run at one time inside a box.

    Without a run, the smallest run id that has a frame (at ``ts``, if given)
    is served; without a time, its earliest frame.
    """
    ws = Workspace(spark, folder)
    files = ws.t.depth_files
    if run_id is not None:
        files = files.where(F.col("run_id") == run_id)
    stacked = frame_ops.stack_frames(frame_src.read_depth_frames(files))
    if run_id is None or ts is None:
        at = stacked if ts is None else stacked.where(F.col("ts") == F.lit(ts).cast("timestamp_ntz"))
        first = at.groupBy("run_id").agg(F.min("ts").alias("ts")).orderBy("run_id").first()
        if first is None:
            return stacked.select("col", "row", "lon", "lat", "depth").limit(0)
        run_id, ts = first["run_id"], first["ts"]
        stacked = stacked.where(F.col("run_id") == run_id)
    return frame_ops.slice_frames(stacked, ts, lon_min, lon_max, lat_min, lat_max)


def depth_classes(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return frame_ops.depth_classes(ws.frames)


def flood_extent_series(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return frame_ops.flood_extent_series(series(ws))


def peak_depth_map(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return frame_ops.peak_depth_map(series(ws))


def approx_depth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return frame_ops.approx_depth_quantiles(series(ws))


def in_terrain_grid(ws: Workspace, frames: DataFrame) -> DataFrame:
    """Add grid_id, x, y and in_grid, the frame cell's place in its run's terrain grid, and the run's rain."""
    r = ws.runs.select("run_id", "grid_id", "rain_mm_h")
    f = frames.join(r, "run_id").join(ws.grid_defs.select("grid_id", "gw", "gh", "transform"), "grid_id")
    t = F.col("transform")
    x = F.floor((F.col("lon") - t[0]) / t[1]).cast("long")
    y = F.floor((F.col("lat") - t[3]) / t[5]).cast("long")
    f = f.withColumns({"x": x, "y": y})
    inside = (F.col("x") >= 0) & (F.col("x") < F.col("gw")) & (F.col("y") >= 0) & (F.col("y") < F.col("gh"))
    return f.withColumn("in_grid", inside).drop("gw", "gh", "transform")


def align_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Frame cells located in their run's terrain grid, with ground elevation when inside."""
    ws = Workspace(spark, folder)
    f = in_terrain_grid(ws, ws.frames)
    dem = ws.cells.select("grid_id", "x", "y", "dem", F.lit(True).alias("in_grid"))
    j = f.join(dem, ["grid_id", "x", "y", "in_grid"], "left")
    return j.select("run_id", "file_name", "col", "row", "grid_id", "x", "y", "in_grid", "dem")


def flood_hazard_map(spark: SparkSession, folder: str, min_depth: float = 0.3) -> DataFrame:
    """Per terrain cell over all finished runs: how many flood it, how deep, and from how little rain.

    A run floods a cell when its depth exceeds ``min_depth`` at any time.
    """
    ws = Workspace(spark, folder)
    placed = in_terrain_grid(ws, series(ws)).where("in_grid AND depth IS NOT NULL")
    per_run = placed.groupBy("grid_id", "x", "y", "run_id").agg(F.max("depth").alias("deepest"), F.first("rain_mm_h").alias("rain"))
    wet = F.col("deepest") > min_depth
    return per_run.groupBy("grid_id", "x", "y").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(wet, 1)).alias("wet_runs"), F.max("deepest").alias("max_depth"),
        F.min_by("run_id", F.struct(-F.col("deepest"), F.col("run_id"))).alias("worst_run"),
        F.min(F.when(wet & ~F.isnan("rain"), F.col("rain"))).alias("least_rain"))


def basin_flood_impact(spark: SparkSession, folder: str, level: int = 12, min_depth: float = 0.3) -> DataFrame:
    """Per finished run and basin it covers: flooded share, greatest depth, and when the water comes, peaks and goes.

    Runs share most cell positions, so every distinct position is located once.
    """
    ws = Workspace(spark, folder)
    s = cut_lineage(series(ws).where("depth IS NOT NULL"))
    places = s.select("lon", "lat").distinct().select(F.struct("lon", "lat").alias("place"), "lon", "lat")
    found = points_in_polygons(places, ws.basins(level), ["place"], ["basin_id"], edges_count=False)
    rows = s.join(found.select("place.lon", "place.lat", "basin_id"), ["lon", "lat"])
    key = ["run_id", "basin_id"]
    wet = F.col("depth") > min_depth
    per_cell = rows.groupBy(*key, "col", "row").agg(
        F.max("depth").alias("deepest"), F.min(F.when(wet, F.col("ts"))).alias("first"), F.max(F.when(wet, F.col("ts"))).alias("last"))
    total = per_cell.groupBy(*key).agg(
        F.count(F.lit(1)).alias("cells"), F.count("first").alias("wet_cells"), F.max("deepest").alias("max_depth"),
        F.min("first").alias("first_wet"), F.max("last").alias("last_wet"))
    peak = rows.where(wet).groupBy(*key, "ts").agg(F.count_distinct("col", "row").alias("n")).groupBy(*key).agg(
        F.min_by("ts", F.struct(-F.col("n"), F.col("ts"))).alias("peak_ts"))
    return total.join(peak, key, "left").select(
        "run_id", F.lit(level).cast("int").alias("level"), "basin_id", "cells", "wet_cells",
        (F.col("wet_cells") / F.col("cells")).alias("share"), "max_depth", "first_wet", "last_wet", "peak_ts")
