"""Basin and lake area jobs: clipping cells to polygons, burning lakes,
lake cover per basin, extents and masks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.grid import corner_lat, corner_lon, in_grid
from ..operators.spatial import bbox_pairs, cells_in_spans, row_spans, shared_spans
from ..sources import lakes as lake_src
from .workspace import Workspace

# Lake area (km²) a basin's lake must exceed, by basin level.
LAKE_AREA_BY_LEVEL = {1: 1000000.0, 2: 1000000.0, 3: 1000000.0, 4: 1000.0, 5: 250.0, 6: 250.0,
                      7: 10.0, 8: 10.0, 9: 10.0, 10: 2.0, 11: 2.0, 12: 2.0}

TILE = 256


def basin_spans(ws: Workspace, level: int) -> DataFrame:
    """Runs of cells in a row that lie in a basin of ``level``: grid_id, y, x0, x1, level, basin_id."""
    return row_spans(ws.basins(level), ws.grid_defs, ["level", "basin_id"])


def basin_cells(ws: Workspace, level: int) -> DataFrame:
    """Grid cells (present or not) whose centre lies inside a basin of ``level``:
    grid_id, x, y, level, basin_id."""
    return basin_spans(ws, level).select("grid_id", F.explode(F.sequence("x0", "x1")).alias("x"), "y", "level", "basin_id")


def clipped(ws: Workspace, level: int) -> DataFrame:
    """Current cells inside each basin: level, basin_id, grid_id, x, y, cell, dem."""
    return cells_in_spans(ws.cells.select("grid_id", "x", "y", "cell", "dem"), basin_spans(ws, level))


def clip_raster(spark: SparkSession, folder: str, level: int = 7) -> DataFrame:
    ws = Workspace(spark, folder)
    return clipped(ws, level).select("level", "basin_id", "grid_id", "x", "y", "dem")


def basin_elevation_stats(spark: SparkSession, folder: str, level: int = 7) -> DataFrame:
    ws = Workspace(spark, folder)
    c = clipped(ws, level).where(F.col("dem").isNotNull())
    return c.groupBy("level", "basin_id").agg(
        F.count(F.lit(1)).alias("cells"), F.min("dem").alias("min_dem"), F.max("dem").alias("max_dem"),
        F.avg("dem").alias("mean_dem"))


def basin_layers(spark: SparkSession, folder: str, level: int = 7) -> DataFrame:
    """Clipped elevation, raw and recoded direction and whole-grid accumulation per basin cell."""
    ws = Workspace(spark, folder)
    bc = basin_cells(ws, level)
    cells = ws.cells_ck.select("grid_id", "x", "y", "cell", "dem", "dir_raw", "dir", "terminal_kind")
    j = bc.join(cells, ["grid_id", "x", "y"]).join(ws.acc.select("grid_id", "cell", "acc"), ["grid_id", "cell"], "left")
    return j.select("level", "basin_id", "grid_id", "x", "y", "dem", "dir_raw", "dir", "terminal_kind", "acc")


def basin_layer_extents(layers: DataFrame) -> DataFrame:
    """Per basin: cell count and extent of its clipped layers."""
    return layers.groupBy("level", "basin_id").agg(
        F.count(F.lit(1)).alias("cells"), F.min("x").alias("xmin"), F.max("x").alias("xmax"),
        F.min("y").alias("ymin"), F.max("y").alias("ymax"))


def scan_layers(spark: SparkSession, folder: str, level: int = 7) -> DataFrame:
    """Cells of the grid tiles touching each basin's bbox, with count and extent per basin.

    Basins meet grids by a bucket join on bounding boxes; each (basin, grid)
    index window is cut into 256-cell tiles and joined to the cells by
    (grid_id, tile), so a large grid never lands in one task.
    """
    ws = Workspace(spark, folder)
    b = ws.basins(level).select("basin_id", "bbox")
    t = F.col("transform")
    g = ws.grid_defs.withColumn("gbox", F.struct(
        F.least(t[0], t[0] + F.col("gw") * t[1]).alias("xmin"), F.least(t[3], t[3] + F.col("gh") * t[5]).alias("ymin"),
        F.greatest(t[0], t[0] + F.col("gw") * t[1]).alias("xmax"),
        F.greatest(t[3], t[3] + F.col("gh") * t[5]).alias("ymax")))
    pairs = bbox_pairs(b, g, "bbox", "gbox")
    bx = F.col("bbox")
    x_lo = F.greatest(F.floor((bx["xmin"] - t[0]) / t[1]) - 1, F.lit(0))
    x_hi = F.least(F.floor((bx["xmax"] - t[0]) / t[1]) + 1, F.col("gw") - 1)
    y_lo = F.greatest(F.floor((bx["ymax"] - t[3]) / t[5]) - 1, F.lit(0))
    y_hi = F.least(F.floor((bx["ymin"] - t[3]) / t[5]) + 1, F.col("gh") - 1)
    win = pairs.select("basin_id", "grid_id", "transform", "bbox", x_lo.cast("long").alias("x_lo"),
                       x_hi.cast("long").alias("x_hi"), y_lo.cast("long").alias("y_lo"),
                       y_hi.cast("long").alias("y_hi")).where((F.col("x_lo") <= F.col("x_hi")) & (
                           F.col("y_lo") <= F.col("y_hi")))
    tiles = win.withColumn("tile_x", F.explode(F.sequence(F.floor(F.col("x_lo") / TILE), F.floor(F.col("x_hi") / TILE))))
    tiles = tiles.withColumn("tile_y", F.explode(F.sequence(F.floor(F.col("y_lo") / TILE), F.floor(F.col("y_hi") / TILE))))
    cells = ws.cells.select("grid_id", "x", "y", "dem", F.floor(F.col("x") / TILE).alias("tile_x"),
                            F.floor(F.col("y") / TILE).alias("tile_y"))
    j = tiles.join(cells, ["grid_id", "tile_x", "tile_y"]).where(
        F.col("x").between(F.col("x_lo"), F.col("x_hi")) & F.col("y").between(F.col("y_lo"), F.col("y_hi")))
    x, y = F.col("x"), F.col("y")
    west, east = t[0] + x * t[1], t[0] + (x + 1) * t[1]
    north, south = t[3] + y * t[5], t[3] + (y + 1) * t[5]
    touches = (F.least(west, east) <= bx["xmax"]) & (F.greatest(west, east) >= bx["xmin"]) & (
        F.least(north, south) <= bx["ymax"]) & (F.greatest(north, south) >= bx["ymin"])
    sel = j.where(touches)
    return sel.groupBy("basin_id").agg(
        F.count("dem").alias("cells"), F.countDistinct("grid_id").cast("int").alias("grids"),
        F.min("x").alias("xmin"), F.max("x").alias("xmax"), F.min("y").alias("ymin"), F.max("y").alias("ymax"),
    ).select(F.lit(level).cast("int").alias("level"), "basin_id", "cells", "grids", "xmin", "xmax", "ymin", "ymax")


def filter_lakes_by_area(spark: SparkSession, folder: str, area: float = 10.0) -> DataFrame:
    ws = Workspace(spark, folder)
    return lake_src.filter_by_area(ws.lakes, area).select(*lake_src.LAKE_COLUMNS)


def rasterize_polygons(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return ws.lake_cover_all.select("grid_id", "x", "y", "lake_id")


def snap_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Lake bounds over each grid snapped outward to the grid's cells."""
    ws = Workspace(spark, folder)
    lk = lake_src.with_bbox(ws.lakes).select("lake_id", "bbox")
    t = F.col("transform")
    g = ws.grid_defs.withColumn("gbox", F.struct(
        F.least(t[0], t[0] + F.col("gw") * t[1]).alias("xmin"), F.least(t[3], t[3] + F.col("gh") * t[5]).alias("ymin"),
        F.greatest(t[0], t[0] + F.col("gw") * t[1]).alias("xmax"),
        F.greatest(t[3], t[3] + F.col("gh") * t[5]).alias("ymax")))
    pairs = bbox_pairs(lk, g, "bbox", "gbox")
    agg = pairs.groupBy("grid_id").agg(
        F.first("transform").alias("transform"),
        F.min("bbox.xmin").alias("xmin"), F.max("bbox.xmax").alias("xmax"),
        F.min("bbox.ymin").alias("ymin"), F.max("bbox.ymax").alias("ymax"),
        F.countDistinct("lake_id").cast("int").alias("lakes"))
    col0 = F.floor((F.col("xmin") - t[0]) / t[1])
    row0 = F.floor((F.col("ymax") - t[3]) / t[5])
    return agg.select(
        "grid_id", col0.cast("long").alias("col0"), row0.cast("long").alias("row0"),
        (F.ceil((F.col("xmax") - t[0]) / t[1]) - col0).cast("long").alias("cols"),
        (F.ceil((F.col("ymin") - t[3]) / t[5]) - row0).cast("long").alias("rows"),
        "lakes")


def erase_by_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Every current cell; elevation, direction and width blanked under lakes."""
    ws = Workspace(spark, folder)
    mask = ws.lake_cover_all.select("grid_id", "x", "y").distinct().withColumn("masked", F.lit(True))
    j = ws.cells.select("grid_id", "x", "y", "dem", "dir", "width").join(mask, ["grid_id", "x", "y"], "left")
    m = F.coalesce(F.col("masked"), F.lit(False))
    return j.select("grid_id", "x", "y", m.alias("masked"),
                    F.when(~m, F.col("dem")).alias("dem"), F.when(~m, F.col("dir")).alias("dir"),
                    F.when(~m, F.col("width")).alias("width"))


def lake_parts(ws: Workspace, level: int, area: float | None) -> DataFrame:
    """Per (basin, lake): lake cells whose centre is inside the basin, with the lake's latest area."""
    inside = shared_spans(ws.lake_spans(area), basin_spans(ws, level))
    parts = inside.groupBy("level", "basin_id", "lake_id").agg(F.sum(F.col("x1") - F.col("x0") + 1).alias("cells"))
    return parts.join(lake_src.latest_area(ws.lakes), "lake_id").select("level", "basin_id", "lake_id", "cells",
                                                                       "lake_area")


def clip_lakes(spark: SparkSession, folder: str, level: int = 7, area: float | None = 0.1) -> DataFrame:
    ws = Workspace(spark, folder)
    return lake_parts(ws, level, area)


def basins_with_lakes(spark: SparkSession, folder: str, level: int = 7) -> DataFrame:
    """Basins of a level split by whether they hold a lake above the level's area threshold."""
    ws = Workspace(spark, folder)
    th = LAKE_AREA_BY_LEVEL.get(int(level))
    if th is None:
        raise ValueError(f"no lake area threshold for level {level}")
    parts = lake_parts(ws, level, 0.0).where(F.col("lake_area") > F.lit(th))
    n = parts.groupBy("basin_id").agg(F.countDistinct("lake_id").cast("int").alias("lakes"))
    b = ws.basins(level).select("basin_id").join(n, "basin_id", "left")
    lakes = F.coalesce(F.col("lakes"), F.lit(0)).cast("int")
    return b.select(F.lit(level).cast("int").alias("level"), "basin_id", (lakes > 0).alias("has_lake"),
                    lakes.alias("lakes"))


def basin_lake_cover(spark: SparkSession, folder: str, level: int = 7) -> DataFrame:
    ws = Workspace(spark, folder)
    c = clipped(ws, level).join(ws.labels.select("grid_id", "x", "y", "lake"), ["grid_id", "x", "y"], "left")
    agg = c.groupBy("level", "basin_id").agg(
        F.count(F.lit(1)).alias("cells"), F.count("lake").alias("lake_cells"),
        F.count_distinct(F.when(F.col("lake").isNotNull(), F.struct("grid_id", "lake"))).cast("int").alias("lakes"))
    return agg.select("level", "basin_id", "cells", "lake_cells", "lakes",
                      (F.col("lake_cells") / F.col("cells")).alias("share"))


def nearest_cell_corners(spark: SparkSession, folder: str) -> DataFrame:
    """For each valid point, the nearest cell corner (smallest grid_id) and that corner's coordinates."""
    ws = Workspace(spark, folder)
    pts = ws.points.withColumn("pbox", F.struct(F.col("lon").alias("xmin"), F.col("lat").alias("ymin"),
                                                F.col("lon").alias("xmax"), F.col("lat").alias("ymax")))
    t = F.col("transform")
    # A corner is nearest up to half a cell outside the grid; one cell of margin covers that.
    ends = lambda start, step, n: (start - F.abs(step), start + n * step + F.signum(step) * F.abs(step), start + F.abs(step))
    span = lambda start, step, n: (F.least(*ends(start, step, n)), F.greatest(*ends(start, step, n)))
    (x0, x1), (y0, y1) = span(t[0], t[1], F.col("gw")), span(t[3], t[5], F.col("gh"))
    g = ws.grid_defs.withColumn("gbox", F.struct(x0.alias("xmin"), y0.alias("ymin"), x1.alias("xmax"), y1.alias("ymax")))
    pairs = bbox_pairs(pts, g, "pbox", "gbox")
    x = F.floor((F.col("lon") - t[0]) / t[1] + 0.5).cast("long")
    y = F.floor((F.col("lat") - t[3]) / t[5] + 0.5).cast("long")
    near = pairs.select("batch_id", "line_no", "grid_id", x.alias("x"), y.alias("y"), "gw", "gh", "transform").where(
        in_grid(F.col("x"), F.col("y"), F.col("gw"), F.col("gh")))
    found = near.select("batch_id", "line_no", "grid_id", "x", "y", corner_lon(F.col("x"), F.col("y")).alias("corner_lon"),
                        corner_lat(F.col("x"), F.col("y")).alias("corner_lat"))
    best = found.groupBy("batch_id", "line_no").agg(
        F.min_by(F.struct("grid_id", "x", "y", "corner_lon", "corner_lat"), "grid_id").alias("c"))
    return best.select("batch_id", "line_no", "c.*")


def point_cells(ws: Workspace) -> DataFrame:
    """For each valid point, the grid cell it falls in (smallest grid_id): batch_id, line_no, grid_id, x, y."""
    pts = ws.points.withColumn("pbox", F.struct(F.col("lon").alias("xmin"), F.col("lat").alias("ymin"),
                                                F.col("lon").alias("xmax"), F.col("lat").alias("ymax")))
    t = F.col("transform")
    g = ws.grid_defs.withColumn("gbox", F.struct(
        F.least(t[0], t[0] + F.col("gw") * t[1]).alias("xmin"), F.least(t[3], t[3] + F.col("gh") * t[5]).alias("ymin"),
        F.greatest(t[0], t[0] + F.col("gw") * t[1]).alias("xmax"),
        F.greatest(t[3], t[3] + F.col("gh") * t[5]).alias("ymax")))
    pairs = bbox_pairs(pts, g, "pbox", "gbox")
    x = F.floor((F.col("lon") - t[0]) / t[1]).cast("long")
    y = F.floor((F.col("lat") - t[3]) / t[5]).cast("long")
    cand = pairs.select("batch_id", "line_no", "grid_id", x.alias("x"), y.alias("y"), "gw", "gh").where(
        in_grid(F.col("x"), F.col("y"), F.col("gw"), F.col("gh")))
    best = cand.groupBy("batch_id", "line_no").agg(F.min_by(F.struct("grid_id", "x", "y"), "grid_id").alias("c"))
    return best.select("batch_id", "line_no", "c.grid_id", "c.x", "c.y")


def point_upstream_area(spark: SparkSession, folder: str) -> DataFrame:
    """For each valid point, its grid cell and that cell's acc."""
    ws = Workspace(spark, folder)
    j = point_cells(ws).join(
        ws.acc.select("grid_id", "x", "y", "acc"), ["grid_id", "x", "y"], "left")
    return j.select("batch_id", "line_no", "grid_id", "x", "y", "acc")
