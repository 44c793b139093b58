"""Elevation tiles with a one-cell halo, and values that settle across tile borders.

Each tile is one row holding its heights, so a task's memory is bounded by the
tile size.  Rounds exchange border values only; cells become rows again once,
when the borders no longer change.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..session import cut_lineage, release

KEY = ["grid_id", "tx", "ty"]
SIDE = 256


def tile_of(cell, tile: int):
    return F.floor(cell / tile).cast("long")


def halo_copies(cells: DataFrame, tile: int) -> DataFrame:
    """Border cells once per other tile that touches them, with that tile's tx and ty."""
    near = F.array_distinct(F.transform(codes.neighbour_offsets(), lambda o: F.struct(
        tile_of(F.col("x") + o["dx"], tile).alias("tx"), tile_of(F.col("y") + o["dy"], tile).alias("ty"))))
    copies = cells.where(on_border(tile)).withColumn("near", F.explode(near))
    other = (F.col("near.tx") != tile_of(F.col("x"), tile)) | (F.col("near.ty") != tile_of(F.col("y"), tile))
    return copies.where(other).withColumns({"tx": F.col("near.tx"), "ty": F.col("near.ty")}).drop("near")


def with_neighbours(cells: DataFrame, solve: Callable[[pa.Table, np.ndarray, np.ndarray], dict], layout: str, tile: int = SIDE) -> DataFrame:
    """New columns that depend on which cells lie next to each other, found tile by tile.

    ``solve(rows, there, at)`` gets the cells of one tile, a flat array that
    tells for each place of the tile and its halo whether there is a cell, and
    the places of the rows in it; a place's neighbours are ``tile + 2`` apart
    from row to row.  Returns the columns of ``cells`` and those of ``layout``.
    """
    own = cells.withColumns({"tx": tile_of(F.col("x"), tile), "ty": tile_of(F.col("y"), tile), "own": F.lit(True)})
    lone = halo_copies(cells.select("grid_id", "x", "y"), tile).withColumn("own", F.lit(False))
    names = cells.columns

    def look(rows: pa.Table) -> pa.Table:
        x, y, tx, ty = (rows.column(c).to_numpy() for c in ("x", "y", "tx", "ty"))
        at = (y - ty * tile + 1) * (tile + 2) + x - tx * tile + 1
        there = np.zeros((tile + 2) ** 2, bool)
        there[at] = True
        mine = rows.column("own").to_numpy()
        rows = rows.filter(pa.array(mine))
        found = solve(rows, there, at[mine])
        return pa.table({**{c: rows.column(c) for c in names}, **found})

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cells.schema)
    return own.unionByName(lone, allowMissingColumns=True).groupBy(*KEY).applyInArrow(look, f"{kinds}, {layout}")


def border_pairs(border: DataFrame, tile: int, diagonal: bool = True) -> DataFrame:
    """Each pair of neighbouring cells that lie in different tiles, once.

    ``border`` holds the border cells of all tiles (grid_id, x, y and more);
    the second cell's columns get the prefix ``n_``.
    """
    later = [(1, 0), (0, 1)] + ([(-1, 1), (1, 1)] if diagonal else [])
    steps = F.explode(F.array(*[F.struct((F.col("x") + dx).alias("n_x"), (F.col("y") + dy).alias("n_y")) for dx, dy in later]))
    here = border.withColumn("next", steps).select("*", "next.*").drop("next")
    here = here.where((tile_of(F.col("x"), tile) != tile_of(F.col("n_x"), tile)) | (tile_of(F.col("y"), tile) != tile_of(F.col("n_y"), tile)))
    return here.join(border.withColumnsRenamed({c: f"n_{c}" for c in border.columns if c != "grid_id"}), ["grid_id", "n_x", "n_y"])


def on_border(tile: int):
    """Whether a cell touches another tile."""
    return (F.col("x") % tile).isin(0, tile - 1) | (F.col("y") % tile).isin(0, tile - 1)


def places(rows: pd.DataFrame, tx: int, ty: int, tile: int) -> np.ndarray:
    """Index of each row's cell in the flat array of its tile and halo."""
    return (rows["y"].to_numpy() - ty * tile + 1) * (tile + 2) + rows["x"].to_numpy() - tx * tile + 1


def inner_cells(heights: np.ndarray) -> np.ndarray:
    """Which places of a square array hold cells of the tile itself, not of its halo."""
    inner = ~np.isnan(heights)
    inner[[0, -1], :] = False
    inner[:, [0, -1]] = False
    return inner


def settle(cells: DataFrame, solve: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]], names: list[str],
           tile: int) -> DataFrame:
    """Values that depend on neighbouring cells' values, for grids of any size.

    ``solve(heights, known)`` gets square arrays of a tile with its halo: heights
    (NaN where there is no cell) and the halo's values so far (infinite where
    unknown).  It returns arrays of that shape: ``value``, which may only fall
    as halo values fall, and the columns ``names``.  Tiles are solved again
    while a value in their halo falls.  Returns grid_id, x, y and ``names``.
    """
    side = tile + 2

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        heights = np.full(side * side, np.nan)
        heights[places(rows, first["tx"], first["ty"], tile)] = rows["dem"].to_numpy(dtype=float)
        packed = pd.DataFrame({**{k: np.array([first[k]], object) for k in KEY}, "heights": [heights.tobytes()]})
        return packed if inner_cells(heights.reshape(side, side)).any() else packed.iloc[:0]

    def solved(tiles: pd.DataFrame, halo: pd.DataFrame, border_only: bool, columns: list[str]) -> pd.DataFrame:
        if tiles.empty:
            return pd.DataFrame(columns=["grid_id", "x", "y", *columns], dtype=object)
        row = tiles.iloc[0]
        heights = np.frombuffer(row["heights"]).reshape(side, side)
        known = np.full(side * side, np.inf)
        known[places(halo, row["tx"], row["ty"], tile)] = halo["value"].to_numpy(dtype=float)
        found = solve(heights, known.reshape(side, side))
        wanted = inner_cells(heights)
        if border_only:
            wanted &= np.isfinite(found["value"])
            wanted[2:-2, 2:-2] = False
        y, x = np.nonzero(wanted)
        return pd.DataFrame({"grid_id": np.full(len(x), row["grid_id"], object), "x": x + row["tx"] * tile - 1, "y": y + row["ty"] * tile - 1,
                             **{c: found[c][wanted] for c in columns}})

    def borders(tiles: pd.DataFrame, halo: pd.DataFrame) -> pd.DataFrame:
        return solved(tiles, halo, True, ["value"])

    def everything(tiles: pd.DataFrame, halo: pd.DataFrame) -> pd.DataFrame:
        return solved(tiles, halo, False, names)

    spark = cells.sparkSession
    rows = cells.select("grid_id", "x", "y", "dem")
    own = rows.withColumns({"tx": tile_of(F.col("x"), tile), "ty": tile_of(F.col("y"), tile)})
    tiles = cut_lineage(own.unionByName(halo_copies(rows, tile)).groupBy(*KEY).applyInPandas(
        pack, "grid_id string, tx long, ty long, heights binary"))
    border_schema = "grid_id string, x long, y long, value double"
    known = spark.createDataFrame([], border_schema)
    written, todo = None, tiles
    while True:
        halo = halo_copies(known, tile)
        if written is not None:
            halo = halo.join(changed, KEY, "left_semi")
        found = todo.groupBy(*KEY).cogroup(halo.groupBy(*KEY)).applyInPandas(borders, border_schema)
        both = found.withColumn("fresh", F.col("value")).unionByName(known.withColumn("fresh", F.lit(None).cast("double")))
        old = F.min(F.when(F.col("fresh").isNull(), F.col("value")))
        merged = cut_lineage(both.groupBy("grid_id", "x", "y").agg(
            F.min("value").alias("value"), F.coalesce(F.min("fresh") < old, old.isNull()).alias("fell")))
        release(spark, written)
        known, written = merged.select("grid_id", "x", "y", "value"), merged
        changed = halo_copies(merged.where("fell"), tile).select(*KEY).distinct()
        todo = tiles.join(changed, KEY, "left_semi")
        if todo.isEmpty():
            break
    schema = "grid_id string, x long, y long, " + ", ".join(f"{n} double" for n in names)
    return tiles.groupBy(*KEY).cogroup(halo_copies(known, tile).groupBy(*KEY)).applyInPandas(everything, schema)
