"""Terrain jobs: current cells, per-cell layers, flow, accumulation and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.grid import centre_lat, centre_lon
from ..operators import cells as cell_ops
from ..operators import flow, network
from ..sources import terrain
from .workspace import Workspace


def ingest_raster_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Current cell table: latest delivery per cell, nodata as NULL, directions recoded."""
    ws = Workspace(spark, folder)
    return terrain.ingest_output(ws.cells)


def terrain_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per grid: rows, exact repeats, cells, corrected cells, nodata, out-of-grid and missing cells."""
    ws = Workspace(spark, folder)
    return terrain.quality_report(ws.t.terrain_cells, ws.grids)


def write_raster_tiles(spark: SparkSession, folder: str, tile: int = 256) -> DataFrame:
    """Dense tiles of elevation with nodata filled (see ``terrain.write_raster_tiles`` to persist)."""
    ws = Workspace(spark, folder)
    return terrain.raster_tiles(ws.cells, tile)


def recode_flow_direction(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return ws.cells.select("grid_id", "x", "y", "dir_raw", "dir", "terminal_kind")


def reclassify_values(spark: SparkSession, folder: str, layer: str = "dir",
                      rule_set: str = "landcover_merge") -> DataFrame:
    ws = Workspace(spark, folder)
    return cell_ops.reclassify_values(ws.cells, ws.t.value_rules, rule_set, layer)


def reclassify_ranges(spark: SparkSession, folder: str, layer: str = "dem", rule_set: str = "elev_zone") -> DataFrame:
    ws = Workspace(spark, folder)
    return cell_ops.reclassify_ranges(ws.cells, ws.t.value_rules, rule_set, layer)


def channel_depth(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return cell_ops.channel_depth(ws.cells)


def georeference_cells(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return cell_ops.georeference(ws.cells)


def flow_edges(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return cell_ops.flow_edges(ws.cells)


def directions_between_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Direction codes of every flow link and of every two links in a row, judged by the cells' positions.

    Two links in a row rarely end at a neighbour; they show where a route
    cannot be written back as one direction.
    """
    edges = cell_ops.flow_edges(Workspace(spark, folder).cells_ck).where("down_exists")
    one = edges.select("grid_id", F.col("x").alias("from_x"), F.col("y").alias("from_y"), F.col("down_x").alias("to_x"),
                       F.col("down_y").alias("to_y"))
    ahead = one.select("grid_id", F.col("from_x").alias("mid_x"), F.col("from_y").alias("mid_y"), "to_x", "to_y")
    two = one.select("grid_id", "from_x", "from_y", F.col("to_x").alias("mid_x"), F.col("to_y").alias("mid_y")).join(
        ahead, ["grid_id", "mid_x", "mid_y"]).drop("mid_x", "mid_y")
    return cell_ops.directions_between(one.unionByName(two).distinct())


def cell_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return cell_ops.neighbour_pairs(ws.cells_ck).select("grid_id", "x", "y", "nx", "ny", "nb_order")


def flow_accumulation(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return ws.acc.select("grid_id", "x", "y", "acc")


def edge_checked_accumulation(spark: SparkSession, folder: str) -> DataFrame:
    """Upstream cell counts that can be trusted: NULL where water may also come from beyond the edge of the data."""
    return flow.edge_checked_accumulation(Workspace(spark, folder).graph).select("grid_id", "x", "y", "acc")


def extract_streams(spark: SparkSession, folder: str, threshold: float = 100) -> DataFrame:
    ws = Workspace(spark, folder)
    every = ws.cells_ck.select("grid_id", "x", "y").join(ws.acc.select("grid_id", "x", "y", "acc"), ["grid_id", "x", "y"], "left")
    return every.withColumn("is_stream", F.col("acc") >= F.lit(threshold))


def list_stream_cells(spark: SparkSession, folder: str, threshold: float = 100) -> DataFrame:
    ws = Workspace(spark, folder)
    return ws.stream_cells(threshold).select("grid_id", "x", "y", "acc")


def export_stream_cells(streams: DataFrame, path: str) -> None:
    """Write stream cell lists one folder per grid, rows sorted by y then x."""
    streams.repartition("grid_id").sortWithinPartitions("grid_id", "y", "x").write.mode("overwrite").partitionBy(
        "grid_id").option("header", True).csv(path)


def split_drainage_basins(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return ws.basins_graph.select("grid_id", "x", "y", "outlet_x", "outlet_y", "basin_cells")


def write_drainage_basins(spark: SparkSession, folder: str, path: str, threshold: float = 500) -> None:
    """Write each drainage basin's cell layers and its stream links, partitioned by outlet."""
    ws = Workspace(spark, folder)
    b = ws.basins_graph.where(F.col("outlet").isNotNull())
    layers = b.join(ws.cells_ck.select("grid_id", "cell", "dem", "dir", "width"), ["grid_id", "cell"]).join(
        ws.acc.select("grid_id", "cell", "acc"), ["grid_id", "cell"], "left")
    layers.repartition("grid_id", "outlet").write.mode("overwrite").partitionBy("grid_id", "outlet").parquet(
        f"{path}/cells")
    links, _ = _links(ws, threshold)
    out = links.join(b.select("grid_id", F.col("cell").alias("head"), "outlet"), ["grid_id", "head"])
    out.repartition("grid_id", "outlet").write.mode("overwrite").partitionBy("grid_id", "outlet").parquet(
        f"{path}/links")


def grid_network(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return flow.grid_network(ws.graph).select("grid_id", "x", "y", "plen", "tlen", "strahler")


def attach_sinks(spark: SparkSession, folder: str, threshold: float | None = None) -> DataFrame:
    ws = Workspace(spark, folder)
    return flow.attach_sinks(ws.cells_ck, ws.acc if threshold is not None else None, threshold)


def trace_start_points(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return flow.trace_start_points(ws.cells)


def _links(ws: Workspace, threshold: float):
    dem = ws.cells_ck.select("grid_id", "cell", "dem")
    return network.stream_links(ws.graph, ws.acc, dem, threshold=threshold)


def stream_links(spark: SparkSession, folder: str, threshold: float = 100) -> DataFrame:
    ws = Workspace(spark, folder)
    links, _ = _links(ws, threshold)
    return links.drop("head")


def river_lines(spark: SparkSession, folder: str, threshold: float = 100) -> DataFrame:
    """The river network as map lines: each link's points in flow order, with its length, drop and slope."""
    ws = Workspace(spark, folder)
    links, members = _links(ws, threshold)
    x, y = F.col("x"), F.col("y")
    centres = ws.cells_ck.select("grid_id", "cell", "x", "y", centre_lon(x, y).alias("lon"), centre_lat(x, y).alias("lat"), "dem")
    return network.river_lines(links, members, centres).select(
        "grid_id", "head_x", "head_y", "down_head_x", "down_head_y", "strahler", "length_m", "drop", "slope", "points")


def write_river_lines(lines: DataFrame, path: str) -> None:
    """Write river lines as GeoJSON features, one per line of text, in a folder per grid."""
    coords = F.transform("points", lambda p: F.array(p["x"], p["y"]))
    # A line has two positions at least; a single cell without a link below is a point.
    alone = F.size("points") == 1
    geometry = F.when(alone, F.to_json(F.struct(F.lit("Point").alias("type"), F.get(coords, F.lit(0)).alias("coordinates")))).otherwise(
        F.to_json(F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates"))))
    properties = F.to_json(F.struct(*[c for c in lines.columns if c not in ("grid_id", "points")]))
    doc = F.concat(F.lit('{"type":"Feature","geometry":'), geometry, F.lit(',"properties":'), properties, F.lit("}"))
    lines.select("grid_id", doc.alias("doc")).repartition("grid_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("grid_id").text(path)


def subbasins(spark: SparkSession, folder: str, threshold: float = 100) -> DataFrame:
    ws = Workspace(spark, folder)
    _, members = _links(ws, threshold)
    return network.subbasins(ws.graph, members).select("grid_id", "x", "y", "head_x", "head_y")


def stream_order_summary(spark: SparkSession, folder: str, threshold: float = 100) -> DataFrame:
    ws = Workspace(spark, folder)
    links, _ = _links(ws, threshold)
    return network.order_summary(links)


# Reference SQL (DuckDB dialect) over the raw tables, stating independently of
# the DataFrame code what the current-cell jobs return.  Tests compare the jobs
# with it.  The current row of a cell is the latest delivery; equal times go to
# the smallest valid height, then the largest width and raw direction.
CURRENT_CELLS_SQL = """
WITH g AS (SELECT grid_id, width AS gw, height AS gh, transform, nodata FROM grids),
d AS (
  SELECT DISTINCT t.grid_id, t.tile_x, t.tile_y, t.x, t.y, t.dem, t.dir_raw, t.width, t.ingested_at
  FROM terrain_cells t JOIN g ON t.grid_id = g.grid_id
  WHERE t.x >= 0 AND t.x < g.gw AND t.y >= 0 AND t.y < g.gh),
r AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY grid_id, x, y ORDER BY ingested_at DESC,
      (dem IS NOT NULL AND NOT isnan(dem)) DESC,
      CASE WHEN dem IS NOT NULL AND NOT isnan(dem) THEN dem END ASC,
      (dem IS NULL) ASC, width DESC NULLS LAST, dir_raw DESC) AS rn,
    COUNT(*) OVER (PARTITION BY grid_id, x, y) AS versions
  FROM d)
SELECT r.grid_id, r.x, r.y,
  CASE WHEN r.dem IS NULL OR isnan(r.dem) OR r.dem = g.nodata THEN NULL ELSE r.dem END AS dem,
  CASE WHEN r.width IS NULL OR isnan(r.width) OR r.width = g.nodata THEN NULL ELSE r.width END AS width,
  r.dir_raw,
  CASE r.dir_raw WHEN 1 THEN 1 WHEN 128 THEN 2 WHEN 64 THEN 3 WHEN 32 THEN 4
                 WHEN 16 THEN 5 WHEN 8 THEN 6 WHEN 4 THEN 7 WHEN 2 THEN 8 END AS dir,
  CASE WHEN r.dir_raw IN (1, 2, 4, 8, 16, 32, 64, 128) THEN NULL
       WHEN r.dir_raw = 0 THEN 'mouth' WHEN r.dir_raw = 255 THEN 'sink' ELSE 'nodata' END AS terminal_kind,
  r.ingested_at, CAST(r.versions AS INTEGER) AS versions, g.transform
FROM r JOIN g ON r.grid_id = g.grid_id
WHERE r.rn = 1
"""

CURRENT_CELL_TABLE_SQL = f"""
SELECT grid_id, x, y, dem, width, dir, terminal_kind, ingested_at, versions
FROM ({CURRENT_CELLS_SQL}) c
"""

RECODED_DIRECTIONS_SQL = f"""
SELECT grid_id, x, y, dir_raw, dir, terminal_kind FROM ({CURRENT_CELLS_SQL}) c
"""

CELL_COORDINATES_SQL = f"""
SELECT grid_id, x, y,
  transform[1] + x * transform[2] + y * transform[3] AS lon,
  transform[4] + x * transform[5] + y * transform[6] AS lat,
  transform[1] + (x + 0.5) * transform[2] + (y + 0.5) * transform[3] AS clon,
  transform[4] + (x + 0.5) * transform[5] + (y + 0.5) * transform[6] AS clat
FROM ({CURRENT_CELLS_SQL}) c
"""

CHANNEL_DEPTHS_SQL = f"""
SELECT grid_id, x, y, width, 0.12 * pow(width, 0.78) AS depth
FROM ({CURRENT_CELLS_SQL}) c WHERE width IS NOT NULL AND width > 0
"""

TERRAIN_QUALITY_SQL = f"""
WITH per_row AS (
  SELECT grid_id, tile_x, tile_y, x, y, dem, dir_raw, width, ingested_at, COUNT(*) AS n
  FROM terrain_cells GROUP BY grid_id, tile_x, tile_y, x, y, dem, dir_raw, width, ingested_at),
per_cell AS (SELECT grid_id, x, y, SUM(n) AS n_rows, COUNT(*) AS n_distinct FROM per_row GROUP BY grid_id, x, y),
g AS (SELECT grid_id, width AS gw, height AS gh FROM grids),
c AS (
  SELECT p.*, COALESCE(p.x >= 0 AND p.x < g.gw AND p.y >= 0 AND p.y < g.gh, FALSE) AS inside
  FROM per_cell p LEFT JOIN g ON p.grid_id = g.grid_id),
by_grid AS (
  SELECT grid_id, SUM(n_rows) AS n_rows, SUM(n_distinct) AS n_distinct, COUNT(*) AS cells,
    COUNT(*) FILTER (WHERE n_distinct > 1) AS corrected,
    COUNT(*) FILTER (WHERE NOT inside) AS out_of_grid,
    COUNT(*) FILTER (WHERE inside) AS in_grid_cells
  FROM c GROUP BY grid_id),
cur AS (SELECT grid_id, COUNT(*) FILTER (WHERE dem IS NULL) AS nodata FROM ({CURRENT_CELLS_SQL}) k GROUP BY grid_id),
ids AS (SELECT grid_id FROM grids UNION SELECT grid_id FROM terrain_cells)
SELECT ids.grid_id,
  CAST(COALESCE(b.n_rows, 0) AS BIGINT) AS "rows",
  CAST(COALESCE(b.n_rows - b.n_distinct, 0) AS BIGINT) AS repeats,
  CAST(COALESCE(b.cells, 0) AS BIGINT) AS cells,
  CAST(COALESCE(b.corrected, 0) AS BIGINT) AS corrected,
  CAST(COALESCE(cur.nodata, 0) AS BIGINT) AS nodata,
  CAST(COALESCE(b.out_of_grid, 0) AS BIGINT) AS out_of_grid,
  CAST(g.gw * g.gh - COALESCE(b.in_grid_cells, 0) AS BIGINT) AS missing
FROM ids LEFT JOIN by_grid b ON ids.grid_id = b.grid_id
  LEFT JOIN cur ON ids.grid_id = cur.grid_id
  LEFT JOIN g ON ids.grid_id = g.grid_id
"""
