"""Flow graph operators: accumulation, drainage basins, upstream lengths,
Strahler order, inland sinks and trace start points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..session import cut_lineage
from . import jump, paths, tiles
from .cells import flow_steps, neighbour_pairs

# (dx, dy) by direction code; code 0 stands for none.
_STEPS = np.array([(0, 0), *(codes.CODE_OFFSETS[c] for c in sorted(codes.CODE_OFFSETS))])


def counted_cells(cells: DataFrame) -> DataFrame:
    """Cells that take part in flow: every current cell not marked nodata."""
    return cells.where(F.coalesce(F.col("terminal_kind"), F.lit("")) != "nodata")


def flow_graph(cells: DataFrame) -> DataFrame:
    """(grid_id, cell, x, y, gw, down, step) over counted cells.

    ``down`` is the down cell's id when it is a counted cell of the grid,
    else NULL (the path ends).  ``step`` is the step length to it (0 at ends).
    """
    def follow(rows: pa.Table, there: np.ndarray, at: np.ndarray) -> dict[str, pa.Array]:
        code = pc.fill_null(rows.column("dir"), 0).to_numpy()
        dx, dy = _STEPS[code].T
        onto = (code > 0) & there[at + dy * (tiles.SIDE + 2) + dx]
        x, y, gw = (rows.column(c).to_numpy() for c in ("x", "y", "gw"))
        cell = y * gw + x
        down = cell + dy * gw + dx
        return {"cell": cell, "down": pa.array(down, mask=~onto), "step": pa.array(np.where(onto, np.hypot(dx, dy), 0.0))}

    counted = counted_cells(cells).select("grid_id", "x", "y", F.col("gw").cast("long").alias("gw"), F.col("dir").cast("int").alias("dir"))
    return tiles.with_neighbours(counted, follow, "cell long, down long, step double").select("grid_id", "cell", "x", "y", "gw", "down", "step")


def flow_accumulation(graph: DataFrame) -> DataFrame:
    """Upstream cell count per counted cell (NULL on or below a cycle).

    Columns: grid_id, cell, x, y, acc.
    """
    return paths.upstream_totals(graph.withColumn("one", F.lit(1.0)), {"acc": "one"}).withColumn("acc", F.col("acc").cast("long"))


def edge_checked_accumulation(graph: DataFrame) -> DataFrame:
    """Upstream cell counts, NULL wherever water may also come from beyond the data.

    An edge cell lacks one of its eight neighbours among the counted cells.
    Its count, and those of all cells its path passes, cannot be trusted.
    Columns: grid_id, cell, x, y, acc.
    """
    def missing(rows: pa.Table, there: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        around = sum(there[at + dy * (tiles.SIDE + 2) + dx].astype(int) for dx, dy in codes.NEIGHBOUR_OFFSETS)
        return {"edge": (around < 8).astype(float)}

    marked = tiles.with_neighbours(graph.select("grid_id", "cell", "x", "y", "down"), missing, "edge double").withColumn("one", F.lit(1.0))
    found = paths.upstream_totals(marked, {"acc": "one", "edges": "edge"})
    return found.select("grid_id", "cell", "x", "y", F.when(F.col("edges") == 0, F.col("acc")).cast("long").alias("acc"))


def drainage_basins(graph: DataFrame) -> DataFrame:
    """Outlet (last cell of the path) and basin size of every counted cell.

    Columns: grid_id, cell, x, y, outlet, outlet_x, outlet_y, basin_cells.
    """
    ends = graph.withColumn("is_end", F.col("down").isNull())
    hit = cut_lineage(paths.first_marked(ends, "is_end").select("grid_id", "cell", "x", "y", F.col("hit").alias("outlet")))
    outlets = ends.where("is_end").select("grid_id", F.col("cell").alias("outlet"), F.col("x").alias("outlet_x"), F.col("y").alias("outlet_y"))
    sizes = hit.where(F.col("outlet").isNotNull()).groupBy("grid_id", "outlet").agg(F.count(F.lit(1)).alias("basin_cells"))
    return hit.join(sizes.join(outlets, ["grid_id", "outlet"]), ["grid_id", "outlet"], "left").select(
        "grid_id", "cell", "x", "y", "outlet", "outlet_x", "outlet_y", "basin_cells")


def _higher_orders(nodes: DataFrame) -> DataFrame:
    """Strahler order (grid_id, cell, strahler) of the nodes above order 1; no path may run in a circle.

    Order k+1 holds every cell at or below a cell with two inflows of order
    >= k.  Each order is one downstream closure run on the cells of the
    previous order only, which shrink quickly with k.  Cells with x and y are
    followed tile by tile, other nodes by jumping.
    """
    key = ["grid_id", "cell"]
    higher = nodes.where(F.lit(False)).select(*key, F.lit(1).alias("strahler"))
    k = 1
    while True:
        inflows = nodes.where(F.col("down").isNotNull()).groupBy("grid_id", F.col("down").alias("cell")).agg(
            F.count(F.lit(1)).alias("n"))
        marks = inflows.where(F.col("n") >= 2).select(*key, F.lit(1.0).alias("m"))
        if marks.limit(1).count() == 0:
            break
        g = nodes.join(marks, key, "left").withColumn("m", F.coalesce("m", F.lit(0.0)))
        if "x" in nodes.columns:
            reach = paths.upstream_totals(g, {"r": "m"}, with_down=True)
        else:
            reach = jump.upstream_totals(g, {"r": "m"}).join(nodes, key)
        k += 1
        # The closure is downward closed, so down pointers stay inside it.
        nodes = cut_lineage(reach.where(F.col("r") > 0).select(*nodes.columns))
        higher = higher.unionByName(nodes.select(*key, F.lit(k).alias("strahler")))
    return higher.groupBy(*key).agg(F.max("strahler").alias("strahler"))


def strahler_order(graph: DataFrame, valid: DataFrame) -> DataFrame:
    """Strahler order of every acyclic counted cell: (grid_id, cell, strahler)."""
    key = ["grid_id", "cell"]
    nodes = cut_lineage(graph.join(valid.select(*key), key, "left_semi").select(*key, "down", *(["x", "y"] if "x" in graph.columns else [])))
    return nodes.select(*key).join(_higher_orders(nodes), key, "left").withColumn("strahler", F.coalesce("strahler", F.lit(1)))


def grid_network(graph: DataFrame, with_strahler: bool = True) -> DataFrame:
    """Longest upstream path, total upstream length and Strahler order per cell.

    Columns: grid_id, cell, x, y, plen, tlen, strahler.
    """
    found = cut_lineage(paths.upstream_totals(graph.withColumn("one", F.lit(1.0)), {"acc": "one", "tlen": "step"}, longest="step",
                                              above=["tlen"], with_down=True))
    order = F.lit(None)
    if with_strahler:
        higher = _higher_orders(found.where(F.col("acc").isNotNull()).select("grid_id", "cell", "down", "x", "y"))
        found = found.join(higher, ["grid_id", "cell"], "left")
        order = F.when(F.col("acc").isNotNull(), F.coalesce("strahler", F.lit(1)))
    return found.select("grid_id", "cell", "x", "y", "plen", "tlen", order.cast("int").alias("strahler"))


def attach_sinks(cells: DataFrame, acc: DataFrame | None = None, threshold: float | None = None) -> DataFrame:
    """Inland sinks made into stream cells with a virtual outflow direction.

    Without a threshold every sink points east.  With one, a sink points at
    its lowest-acc neighbour (ties by neighbour order) and is attached when
    that acc is below the threshold.  Columns: grid_id, x, y, attached, virtual_dir.
    """
    sinks = cells.where(F.col("terminal_kind") == "sink")
    if threshold is None:
        return sinks.select("grid_id", "x", "y", F.lit(True).alias("attached"), F.lit(1).alias("virtual_dir"))
    a = acc.select("grid_id", "x", "y", "acc").where(F.col("acc").isNotNull())
    nb = neighbour_pairs(sinks, a, ["acc"]).withColumnRenamed("n_acc", "acc")
    best = nb.groupBy("grid_id", "x", "y").agg(F.min_by(F.struct("acc", "code"), F.struct("acc", "nb_order")).alias("b"))
    j = sinks.select("grid_id", "x", "y").join(best, ["grid_id", "x", "y"], "left")
    return j.select(
        "grid_id", "x", "y",
        F.when(F.col("b").isNull(), F.lit(True)).otherwise(F.col("b.acc") < F.lit(threshold)).alias("attached"),
        F.col("b.code").cast("int").alias("virtual_dir"),
    )


def trace_start_points(cells: DataFrame) -> DataFrame:
    """Mouths once per inflowing neighbour, and every inland sink."""
    steps = flow_steps(cells).select("grid_id", F.col("x").alias("from_x"), F.col("y").alias("from_y"),
                                     F.col("down_x").alias("x"), F.col("down_y").alias("y"))
    mouths = cells.where(F.col("terminal_kind") == "mouth").select("grid_id", "x", "y")
    m = steps.join(mouths, ["grid_id", "x", "y"]).select("grid_id", "from_x", "from_y", "x", "y",
                                                        F.lit("mouth").alias("kind"))
    s = cells.where(F.col("terminal_kind") == "sink").select(
        "grid_id", F.col("x").alias("from_x"), F.col("y").alias("from_y"), "x", "y", F.lit("sink").alias("kind"))
    return m.unionByName(s)
