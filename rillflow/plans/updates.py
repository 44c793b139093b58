"""Which basins must be delineated again after new deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.spatial import cells_in_spans, row_spans
from ..session import cut_lineage
from ..tables import TableSet
from .delineation import CATALOG_LEVELS, DEFAULT_LAKES_AREA
from .workspace import Workspace

CELL = ["grid_id", "x", "y"]
# When a row of each table arrived.
ARRIVAL = {"terrain_cells": "ingested_at", "lakes": "updated_at", "basin_files": "modified_at"}


class TablesAsOf(TableSet):
    """The raw tables as they were at some time."""

    def __init__(self, spark: SparkSession, folder: str, until: dt.datetime):
        super().__init__(spark, folder)
        self.until = until

    def read(self, name: str) -> DataFrame:
        rows = super().read(name)
        return rows.where(F.col(ARRIVAL[name]).cast("timestamp_ntz") <= F.lit(self.until).cast("timestamp_ntz")) if name in ARRIVAL else rows


def _state(ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Elevation, direction and accumulation of every current cell, and the cells that lakes cover."""
    lakes = ws.lake_spans(DEFAULT_LAKES_AREA).select("grid_id", F.explode(F.sequence("x0", "x1")).alias("x"), "y").distinct()
    return ws.cells_ck.select(*CELL, "dem", "dir").join(ws.acc.select(*CELL, "acc"), CELL, "left"), lakes.withColumn("wet", F.lit(True))


def basins_to_redo(spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2025, 3, 20)) -> DataFrame:
    """Basins of levels 7 to 12 whose delineation is out of date since ``since``, and why.

    Counts the basin's current cells whose elevation or direction changed,
    that a lake now covers or no longer covers, and whose accumulation changed
    through changes anywhere upstream.  Returns level, basin_id, new_shape,
    changed_terrain, changed_lake and changed_acc.
    """
    now, then = Workspace(spark, folder), Workspace(spark, folder)
    then.t = TablesAsOf(spark, folder, since)
    (cells, lakes), (old_cells, old_lakes) = _state(now), _state(then)
    before = old_cells.select(*CELL, *[F.col(c).alias(f"old_{c}") for c in ("dem", "dir", "acc")])
    both = cells.join(before, CELL, "left").join(lakes, CELL, "left").join(old_lakes.withColumnRenamed("wet", "old_wet"), CELL, "left")
    same = lambda c: F.col(c).eqNullSafe(F.col(f"old_{c}"))
    changes = both.select(*CELL, (~(same("dem") & same("dir"))).alias("terrain"), (~same("wet")).alias("lake"), (~same("acc")).alias("acc"))
    changes = cut_lineage(changes.where("terrain OR lake OR acc"))
    level = F.col("level").between(min(CATALOG_LEVELS), max(CATALOG_LEVELS))
    basins = cut_lineage(now.basins(None).where(level).select("level", "basin_id", "geom", "bbox"))
    spans = row_spans(basins, now.grid_defs, ["level", "basin_id"])
    counts = cells_in_spans(changes, spans).groupBy("level", "basin_id").agg(
        *[F.count_if(c).alias(f"changed_{c}") for c in ("terrain", "lake", "acc")])
    shapes = then.basins(None).where(level).select("level", "basin_id", F.col("geom").alias("old_geom"))
    rows = basins.join(shapes, ["level", "basin_id"], "left").join(counts, ["level", "basin_id"], "left")
    rows = rows.select("level", "basin_id", (~same("geom")).alias("new_shape"),
                       *[F.coalesce(f"changed_{c}", F.lit(0)).alias(f"changed_{c}") for c in ("terrain", "lake", "acc")])
    return rows.where("new_shape OR changed_terrain + changed_lake + changed_acc > 0")
