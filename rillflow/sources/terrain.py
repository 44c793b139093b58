"""Terrain tile deliveries to one current cell table.

Raw deliveries repeat rows and re-deliver cells with corrected values; the
latest delivery of a cell is current.  The current table is keyed by
``(grid_id, x, y)`` and carries the grid size so that operators can build
row-major cell ids without another join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.grid import grid_defs, in_grid

RAW_COLUMNS = ["grid_id", "tile_x", "tile_y", "x", "y", "dem", "dir_raw", "width", "ingested_at"]
CELL_KEY = ["grid_id", "x", "y"]
SQUARE = 256
_DECODED = [pa.string()] * 4 + [pa.int64()] * 2 + [pa.float64()]


@dataclass
class RasterTile:
    """One layer's values in a rectangle of a grid: rows from (x0, y0) southward, NaN where there is no value."""

    grid_id: str
    layer: str
    x0: int
    y0: int
    values: np.ndarray



def _clean(value, nodata):
    """NULL for NULL, NaN and the grid's nodata value."""
    return F.when(value.isNull() | F.isnan(value) | (value == nodata), None).otherwise(value)


def in_grid_deliveries(raw: DataFrame, grids: DataFrame) -> DataFrame:
    """Delivered rows whose grid is known and whose cell lies inside it.

    A grid has one row for its thousands of cells, so the grid table goes to
    the cells and these are not shuffled for it.
    """
    g = F.broadcast(grid_defs(grids))
    return raw.select(*RAW_COLUMNS).join(g, "grid_id").where(in_grid(F.col("x"), F.col("y"), F.col("gw"), F.col("gh")))


def rejected_deliveries(raw: DataFrame, grids: DataFrame) -> DataFrame:
    """Quarantine: delivered rows with an unknown grid or a cell outside it, with the reason."""
    g = grid_defs(grids).select("grid_id", "gw", "gh")
    j = raw.select(*RAW_COLUMNS).join(g, "grid_id", "left")
    reason = (
        F.when(F.col("gw").isNull(), F.lit("unknown grid"))
        .when(~in_grid(F.col("x"), F.col("y"), F.col("gw"), F.col("gh")), F.lit("cell outside grid"))
    )
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("gw", "gh")


def current_cells(raw: DataFrame, grids: DataFrame) -> DataFrame:
    """One row per delivered in-grid cell with its current values.

    The current row has the latest ``ingested_at``; ties go to the smallest
    ``dem`` (NULL last).  ``versions`` counts distinct delivered rows.  One
    shuffle by squares of cells: the exact-repeat removal and the per-cell pick
    both run on the same partitioning, and cells that lie together stay
    together, so this shuffle and all that follow compress well.

    Columns: grid_id, x, y, dem, width, dir_raw, dir, terminal_kind,
    ingested_at (timestamp_ntz), versions, gw, gh, transform, cell.
    """
    rows = in_grid_deliveries(raw, grids).select(
        "grid_id", F.floor(F.col("x") / SQUARE).alias("sx"), F.floor(F.col("y") / SQUARE).alias("sy"), *RAW_COLUMNS[1:])
    # Cell key first, so the per-cell pick reuses the sort of the repeat removal.
    square = ["grid_id", "sx", "sy"]
    key = [*square, "y", "x"]
    distinct_rows = rows.repartition(*square).dropDuplicates(key + [c for c in RAW_COLUMNS if c not in key])
    dem_ok = F.col("dem").isNotNull() & ~F.isnan("dem")
    pick = F.struct(
        F.col("ingested_at").alias("t"),
        dem_ok.alias("has_dem"),
        F.when(dem_ok, -F.col("dem")).alias("neg_dem"),
        F.col("dem").alias("dem"),
        F.col("width").alias("width"),
        F.col("dir_raw").alias("dir_raw"),
    )
    cur = distinct_rows.groupBy(*key).agg(
        F.max(pick).alias("c"), F.count(F.lit(1)).cast("int").alias("versions")
    ).join(F.broadcast(grid_defs(grids)), "grid_id")
    code = codes.recode_direction(F.col("c.dir_raw"))
    return cur.select(
        *CELL_KEY,
        _clean(F.col("c.dem"), F.col("nodata")).alias("dem"),
        _clean(F.col("c.width"), F.col("nodata")).alias("width"),
        F.col("c.dir_raw").alias("dir_raw"),
        code.alias("dir"),
        codes.terminal_kind(F.col("c.dir_raw"), code).alias("terminal_kind"),
        F.col("c.t").cast("timestamp_ntz").alias("ingested_at"),
        "versions",
        "gw",
        "gh",
        "transform",
        (F.col("y") * F.col("gw") + F.col("x")).alias("cell"),
    )


def ingest_output(cells: DataFrame) -> DataFrame:
    return cells.select("grid_id", "x", "y", "dem", "width", "dir", "terminal_kind", "ingested_at", "versions")


def write_current_cells(cells: DataFrame, path: str, tile: int = 256) -> None:
    """Persist (or upsert) the current cell table partitioned by grid and tile.

    Dynamic partition overwrite replaces only the (grid, tile) partitions
    whose rows changed against the table already at ``path``; a rerun on the
    same deliveries, or a restart after a failed write, leaves the same table.
    """
    spark = cells.sparkSession
    out = ingest_output(cells).withColumn("tile_x", F.floor(F.col("x") / tile).cast("int")).withColumn(
        "tile_y", F.floor(F.col("y") / tile).cast("int")
    )
    part = ["grid_id", "tile_y", "tile_x"]
    try:
        existing = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None
    if existing is not None:
        cols = out.columns
        changed_rows = out.select(*cols).exceptAll(existing.select(*cols)).unionByName(
            existing.select(*cols).exceptAll(out.select(*cols))
        )
        changed = changed_rows.select(*part).distinct()
        out = out.join(changed, part, "left_semi")
    out.repartition(*part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*part).parquet(path)


def quality_report(raw: DataFrame, grids: DataFrame) -> DataFrame:
    """Per grid: delivered rows, exact repeats, distinct cells, corrected cells,
    nodata cells, out-of-grid cells and missing cells."""
    g = grid_defs(grids).select("grid_id", "gw", "gh")
    base = raw.select(*RAW_COLUMNS)
    per_row = base.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_cell = per_row.groupBy(*CELL_KEY).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    with_grid = per_cell.join(g, "grid_id", "left")
    inside = F.col("gw").isNotNull() & in_grid(F.col("x"), F.col("y"), F.col("gw"), F.col("gh"))
    by_grid = with_grid.groupBy("grid_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("distinct_rows") > 1, 1)).alias("corrected"),
        F.count(F.when(~inside, 1)).alias("out_of_grid"),
        F.count(F.when(inside, 1)).alias("in_grid_cells"),
    )
    cur = current_cells(raw, grids).groupBy("grid_id").agg(F.count(F.when(F.col("dem").isNull(), 1)).alias("nodata"))
    rep = g.join(by_grid, "grid_id", "full").join(cur, "grid_id", "left")
    return rep.select(
        "grid_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).cast("long").alias("repeats"),
        F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
        F.coalesce("corrected", F.lit(0)).cast("long").alias("corrected"),
        F.coalesce("nodata", F.lit(0)).cast("long").alias("nodata"),
        F.coalesce("out_of_grid", F.lit(0)).cast("long").alias("out_of_grid"),
        (F.col("gw") * F.col("gh") - F.coalesce("in_grid_cells", F.lit(0))).cast("long").alias("missing"),
    )


def raster_tiles(cells: DataFrame, tile: int = 256, nodata: float = -9999.0, layer: str = "dem") -> DataFrame:
    """Dense T*T tiles of a layer in row-major order, gaps filled with nodata.

    Each tile is assembled from its own cells only (one group per tile, at
    most T*T values), so the work is bounded per task whatever the grid size.
    """
    c = cells.select(
        "grid_id",
        F.floor(F.col("x") / tile).cast("int").alias("tile_x"),
        F.floor(F.col("y") / tile).cast("int").alias("tile_y"),
        ((F.col("y") % tile) * tile + (F.col("x") % tile)).cast("int").alias("pos"),
        F.col(layer).alias("dem"),
    )
    grouped = c.groupBy("grid_id", "tile_x", "tile_y").agg(
        F.sort_array(F.collect_list(F.struct("pos", "dem"))).alias("cells"),
        F.count("dem").cast("int").alias("valid_cells"),
    )
    # Each cell is followed by the gap up to the next one, so a tile takes one pass over its cells.
    fill = F.lit(float(nodata))
    gap = lambda i, e: F.array_repeat(fill, F.coalesce(F.get("cells", i + 1)["pos"], F.lit(tile * tile)) - e["pos"] - 1)
    runs = F.transform("cells", lambda e, i: F.concat(F.array(F.coalesce(e["dem"], fill)), gap(i, e)))
    values = F.concat(F.array_repeat(fill, F.get("cells", F.lit(0))["pos"]), F.flatten(runs))
    return grouped.select("grid_id", "tile_x", "tile_y", values.alias("values"), "valid_cells")


def write_raster_tiles(tiles: DataFrame, grids: DataFrame, path: str) -> None:
    """Persist tiles with their grid definition, zstd-compressed, by grid."""
    tiles.join(grid_defs(grids), "grid_id").write.mode("overwrite").option("compression", "zstd").partitionBy(
        "grid_id"
    ).parquet(path)


def decode_tile_files(files: DataFrame, decode: Callable[[bytes], RasterTile]) -> DataFrame:
    """Cells of binary raster files in any format: path, reason, grid_id, layer, x, y, value.

    ``files`` has path and content, as Spark's ``binaryFile`` reader gives
    them.  ``decode`` turns one file's bytes into a ``RasterTile``; a file that
    makes it fail is one row with the reason and no cell.  A task holds one
    file at a time.
    """
    layout = "path string, reason string, grid_id string, layer string, x long, y long, value double"
    names = [part.split()[0] for part in layout.split(", ")]

    def unpack(file: pa.Table) -> pa.Table:
        path = file.column("path")[0].as_py()
        try:
            tile = decode(file.column("content")[0].as_py())
            values = np.asarray(tile.values, float)
            y, x = np.nonzero(~np.isnan(values))
        except Exception as e:
            return pa.table([pa.array([v], t) for v, t in zip([path, f"{type(e).__name__}: {e}", *[None] * 5], _DECODED)], names)
        same = lambda text: pa.array([text], pa.string()).take(pa.array(np.zeros(len(x), np.int64)))
        return pa.table([same(path), same(None), same(tile.grid_id), same(tile.layer), pa.array(x + tile.x0), pa.array(y + tile.y0), pa.array(values[y, x])], names)

    return files.select("path", "content").groupBy("path").applyInArrow(unpack, layout)


def tile_file_cells(decoded: DataFrame, layers: Sequence[str]) -> DataFrame:
    """One row per cell with a value in at least one layer; of files that overlap, the largest value counts."""
    return decoded.where(F.col("reason").isNull() & F.col("layer").isin(*layers)).groupBy(*CELL_KEY).agg(
        *[F.max(F.when(F.col("layer") == name, F.col("value"))).alias(name) for name in layers])


def rejected_tile_files(decoded: DataFrame) -> DataFrame:
    """Files that could not be decoded: path, reason."""
    return decoded.where(F.col("reason").isNotNull()).select("path", "reason")
