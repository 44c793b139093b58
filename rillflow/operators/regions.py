"""Connected groups of grid cells, labelled inside tiles and joined at tile borders.

Neighbours inside a tile are joined in numpy.  Only parts of groups that meet
across a tile border become a graph for the distributed component search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .components import connected_components
from .tiles import border_pairs, on_border, tile_of

TILE = 256


def _parts(x: np.ndarray, y: np.ndarray, value: np.ndarray, diagonal: bool) -> np.ndarray:
    """For every cell, the first row of its group of neighbours with equal values."""
    x, y = x - x.min() + 1, y - y.min()
    at = np.full((y.max() + 2, x.max() + 2), -1)
    at[y, x] = np.arange(len(x))
    pairs = []
    for dx, dy in [(1, 0), (0, 1)] + ([(-1, 1), (1, 1)] if diagonal else []):
        other = at[y + dy, x + dx]
        near = np.flatnonzero(other >= 0)
        near = near[value[near] == value[other[near]]]
        pairs.append((near, other[near]))
    a, b = map(np.concatenate, zip(*pairs))
    root = np.arange(len(x))
    while True:
        one, two = root[a], root[b]
        apart = one != two
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while (root[root] != root).any():
            root = root[root]


def connected_regions(cells: DataFrame, diagonal: bool, tile: int = TILE) -> DataFrame:
    """Add ``region`` to every cell: the smallest cell id in its group of neighbours with equal ``value``.

    ``cells``: grid_id, x, y, cell (row-major id), value and more; each cell
    once, no nulls in these.  ``diagonal`` also joins cells that touch at a corner.
    """
    def label(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("cell")
        x, y, value, cell = (rows.column(c).to_numpy() for c in ("x", "y", "value", "cell"))
        return rows.drop_columns(["tx", "ty"]).append_column("part", pa.array(cell[_parts(x, y, value, diagonal)]))

    keyed = cells.withColumns({"tx": tile_of(F.col("x"), tile), "ty": tile_of(F.col("y"), tile)})
    parts = cut_lineage(keyed.groupBy("grid_id", "tx", "ty").applyInArrow(label, T.StructType([*cells.schema, T.StructField("part", T.LongType())])))
    meeting = border_pairs(parts.where(on_border(tile)).select("grid_id", "x", "y", "value", "part"), tile, diagonal)
    links = cut_lineage(meeting.where("value = n_value").select("grid_id", F.col("part").alias("a"), F.col("n_part").alias("b")).distinct())
    ends = links.select("grid_id", F.explode(F.array("a", "b")).alias("id")).distinct()
    joined = connected_components(ends, links, ["grid_id"]).withColumnRenamed("id", "part")
    return parts.join(joined, ["grid_id", "part"], "left").select(*cells.columns, F.coalesce("comp", "part").alias("region"))
