"""Lake operators: water cells, lake labels, outlines, outlets, ranks,
lake growth along streams, inflow cells, inflow groups, hillslopes and
outlet flow paths.

Water comes from burning lake polygons onto the grids; every rule below is
a join keyed by (grid_id, x, y) or (grid_id, cell), so grids of any size and
any number of lakes run in one job.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.grid import grid_defs
from ..session import cut_lineage, release
from . import paths, tiles
from .cells import flow_steps, neighbour_pairs
from .components import connected_components
from .regions import connected_regions


def water_cells(lake_cover: DataFrame, grids: DataFrame) -> DataFrame:
    """Distinct water cells with grid size: grid_id, x, y, gw, gh, cell."""
    g = grid_defs(grids).select("grid_id", "gw", "gh")
    return lake_cover.select("grid_id", "x", "y").distinct().join(g, "grid_id").withColumn(
        "cell", F.col("y") * F.col("gw") + F.col("x"))


def label_lakes(water: DataFrame) -> DataFrame:
    """8-connected water groups; lake = smallest cell id.  Columns: grid_id, x, y, cell, lake."""
    cells = water.select("grid_id", "x", "y", "cell", F.lit(1).alias("value"))
    return connected_regions(cells, diagonal=True).drop("value").withColumnRenamed("region", "lake")


def lake_outline(labels: DataFrame, cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Current non-water cells that touch a lake (8-neighbours), once per lake.

    Columns: grid_id, lake, x, y, cell.
    """
    g = grid_defs(grids).select("grid_id", "gw", "gh")
    src = labels.join(g, "grid_id")
    nb = neighbour_pairs(src, cells.select("grid_id", "x", "y", "cell"), ["cell"])
    nb = nb.join(labels.select("grid_id", "x", "y", "lake"), ["grid_id", "x", "y"])
    out = nb.select("grid_id", "lake", F.col("nx").alias("x"), F.col("ny").alias("y"), F.col("n_cell").alias("cell"))
    return out.join(labels.select("grid_id", "x", "y"), ["grid_id", "x", "y"], "left_anti").distinct()


def lake_outflow_cells(labels: DataFrame, cells: DataFrame) -> DataFrame:
    """Current cells that water cells flow into, with the number of such water cells."""
    water_dirs = cells.join(labels.select("grid_id", "x", "y"), ["grid_id", "x", "y"], "left_semi")
    steps = flow_steps(water_dirs).select("grid_id", F.col("down_x").alias("x"), F.col("down_y").alias("y"))
    tgt = cells.select("grid_id", "x", "y")
    return steps.join(tgt, ["grid_id", "x", "y"], "left_semi").groupBy("grid_id", "x", "y").agg(
        F.count(F.lit(1)).cast("int").alias("inflows"))


def lake_outlets(outline: DataFrame, acc: DataFrame) -> DataFrame:
    """Per lake the outline cell with the greatest acc (ties: smallest cell id)."""
    o = outline.join(acc.select("grid_id", "x", "y", "acc"), ["grid_id", "x", "y"]).where(F.col("acc").isNotNull())
    best = o.groupBy("grid_id", "lake").agg(
        F.max_by(F.struct("x", "y", "acc", "cell"), F.struct(F.col("acc"), -F.col("cell"))).alias("b"))
    return best.select("grid_id", "lake", "b.x", "b.y", "b.acc", "b.cell")


def rank_lakes(outlets: DataFrame) -> DataFrame:
    """Lakes of each grid ranked by outlet acc, then lake label."""
    w = Window.partitionBy("grid_id").orderBy("acc", "lake")
    return outlets.select("grid_id", "lake", "acc", F.row_number().over(w).cast("int").alias("rank"))


def _flanks(dx: int, dy: int) -> list[tuple[int, int]]:
    """The two cells beside a flow step: across it for straight steps, the corners for diagonals."""
    if dx and dy:
        return [(0, dy), (dx, 0)]
    return [(-dy, -dx), (dy, dx)]


# (dx, dy) of the down cell and of both flanks by direction code; code 0 stands for water.
_AROUND = np.array([[(0, 0)] * 3, *([codes.CODE_OFFSETS[c], *_flanks(*codes.CODE_OFFSETS[c])] for c in sorted(codes.CODE_OFFSETS))])


def revise_lakes(water: DataFrame, streams: DataFrame, tile: int = tiles.SIDE) -> DataFrame:
    """Grow water up stream cells whose down cell and one flank are water.

    ``water``: grid_id, x, y.  ``streams``: stream cells with dir (grid_id, x,
    y, dir).  Water grows inside a tile until nothing changes there; another
    round is needed only for tiles that new water of another tile touches.
    Returns grid_id, x, y, added.
    """
    side = tile + 2
    layout = "grid_id string, x long, y long"
    empty = pa.table({"grid_id": pa.array([], pa.string()), "x": pa.array([], pa.int64()), "y": pa.array([], pa.int64())})

    def grow(rows: pa.Table, grown: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return empty
        left, top = (rows.column(c)[0].as_py() * tile - 1 for c in ("tx", "ty"))
        places = lambda t: (t.column("y").to_numpy() - top) * side + t.column("x").to_numpy() - left
        at, code = places(rows), rows.column("code").to_numpy()
        wet = np.zeros(side * side, bool)
        wet[at[code == 0]] = True
        wet[places(grown)] = True
        dry = ~wet[at]
        at, around = at[dry], at[dry, None] + _AROUND[code[dry]] @ (1, side)
        new = [at[:0]]
        while True:
            down, one, other = wet[around].T
            now = down & (one | other)
            if not now.any():
                break
            new.append(at[now])
            wet[at[now]] = True
            at, around = at[~now], around[~now]
        y, x = np.divmod(np.concatenate(new), side)
        return pa.table({"grid_id": pa.array([rows.column("grid_id")[0].as_py()] * len(x), pa.string()), "x": x + left, "y": y + top})

    def by_tile(cells: DataFrame, seen: DataFrame) -> DataFrame:
        """``cells`` in their own tiles, and those ``seen`` by other tiles in these."""
        own = cells.withColumns({"tx": tiles.tile_of(F.col("x"), tile), "ty": tiles.tile_of(F.col("y"), tile)})
        return own.unionByName(tiles.halo_copies(seen, tile))

    spark = water.sparkSession
    wet = water.select("grid_id", "x", "y", F.lit(0).alias("code"))
    running = streams.where(F.col("dir").isNotNull()).select("grid_id", "x", "y", F.col("dir").cast("int").alias("code"))
    cells = wet.unionByName(running).groupBy("grid_id", "x", "y").agg(F.min("code").alias("code"))
    cells = cut_lineage(cells)
    rows = cut_lineage(by_tile(cells, cells.where("code = 0")))
    grown, todo = spark.createDataFrame([], f"{layout}, fresh boolean"), rows
    while True:
        known = grown.select("grid_id", "x", "y")
        known = by_tile(known, known).withColumnsRenamed({k: f"of_{k}" for k in tiles.KEY})
        new = todo.groupBy(*tiles.KEY).cogroup(known.groupBy(*[f"of_{k}" for k in tiles.KEY])).applyInArrow(grow, layout)
        old, grown = grown, cut_lineage(grown.withColumn("fresh", F.lit(False)).unionByName(new.withColumn("fresh", F.lit(True))))
        release(spark, old)
        reached = tiles.halo_copies(grown.where("fresh"), tile).select(*tiles.KEY).distinct()
        if reached.isEmpty():
            break
        todo = rows.join(reached, tiles.KEY, "left_semi")
    release(spark, rows)
    return cells.where("code = 0").select("grid_id", "x", "y", F.lit(False).alias("added")).unionByName(
        grown.select("grid_id", "x", "y", F.lit(True).alias("added")))


def inflow_cells(outline: DataFrame, acc: DataFrame, graph: DataFrame, water: DataFrame, cells: DataFrame,
                 slope_th: float) -> DataFrame:
    """Outline cells that drain into a lake outside a channel: grid_id, lake, x, y, cell, kind.

    ``cells`` has the directions: a step may lead into water that lies on
    nodata or missing terrain, which the flow graph does not hold.
    """
    wet = water.select("grid_id", F.col("x").alias("down_x"), F.col("y").alias("down_y"))
    into = flow_steps(cells.select("grid_id", "x", "y", "dir")).join(wet, ["grid_id", "down_x", "down_y"], "left_semi").select(
        "grid_id", "x", "y", F.lit(True).alias("into_water"))
    o = outline.join(acc.select("grid_id", "x", "y", "acc"), ["grid_id", "x", "y"], "left").join(
        into, ["grid_id", "x", "y"], "left")
    is_direct = F.coalesce((F.col("acc") < F.lit(slope_th)) & F.col("into_water"), F.lit(False))
    o = cut_lineage(o.withColumn("direct", is_direct))
    direct = o.where("direct").select("grid_id", "lake", "x", "y", "cell")
    # Paths lead through land: those that meet water first end there, and no direct cell is water.
    marks = direct.select("grid_id", "cell", "x", "y").unionByName(water.select("grid_id", "cell", "x", "y"))
    # A non-direct cell is never marked itself, so its first hit lies downstream.
    hit = paths.first_marked(graph, marks.withColumn("label", F.col("cell"))).select("grid_id", "cell", "hit")
    ind = o.where(~F.col("direct")).join(hit, ["grid_id", "cell"]).join(
        direct.select("grid_id", "lake", F.col("cell").alias("hit")), ["grid_id", "lake", "hit"], "left_semi")
    return direct.withColumn("kind", F.lit("direct")).unionByName(
        ind.select("grid_id", "lake", "x", "y", "cell").withColumn("kind", F.lit("indirect")))


def group_inflows(inflows: DataFrame, acc_cells: DataFrame, grids: DataFrame, slope_th: float) -> DataFrame:
    """Per lake, components of inflow cells linked by sides, or by corners when
    both shared side cells exist with acc < slope_th.  grp = smallest cell id."""
    g = grid_defs(grids).select("grid_id", "gw", "gh")
    src = inflows.select("grid_id", "lake", "x", "y", "cell").join(g, "grid_id")
    offs = F.array(*[F.struct(F.lit(dx).cast("long").alias("dx"), F.lit(dy).cast("long").alias("dy"))
                     for dx, dy in [(1, 0), (0, 1), (1, 1), (-1, 1)]])
    pairs = src.select("grid_id", "lake", "x", "y", "cell", "gw", F.explode(offs).alias("o")).select(
        "grid_id", "lake", "x", "y", "cell", "gw", (F.col("x") + F.col("o.dx")).alias("nx"),
        (F.col("y") + F.col("o.dy")).alias("ny"), ((F.col("o.dx") != 0) & (F.col("o.dy") != 0)).alias("diag"))
    tgt = inflows.select("grid_id", "lake", F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("cell").alias("ncell"))
    p = pairs.join(tgt, ["grid_id", "lake", "nx", "ny"])
    low = acc_cells.where(F.col("acc") < F.lit(slope_th)).select("grid_id", "x", "y")
    c1 = low.select("grid_id", F.col("x").alias("nx"), F.col("y").alias("y"), F.lit(True).alias("c1"))
    c2 = low.select("grid_id", F.col("x").alias("x"), F.col("y").alias("ny"), F.lit(True).alias("c2"))
    p = p.join(c1, ["grid_id", "nx", "y"], "left").join(c2, ["grid_id", "x", "ny"], "left")
    linked = p.where(~F.col("diag") | (F.col("c1") & F.col("c2")))
    edges = linked.select("grid_id", "lake", F.col("cell").alias("a"), F.col("ncell").alias("b"))
    comp = connected_components(inflows.select("grid_id", "lake", F.col("cell").alias("id")), edges,
                                ["grid_id", "lake"])
    return inflows.select("grid_id", "lake", "x", "y", "cell").join(
        comp.withColumnRenamed("id", "cell"), ["grid_id", "lake", "cell"]).select(
        "grid_id", "lake", "x", "y", "cell", F.col("comp").alias("grp"))


def hillslope_ids(groups: DataFrame, ranks: DataFrame) -> DataFrame:
    """Hillslope id of every inflow cell: groups numbered per grid by lake rank, then grp.

    A cell in groups of two lakes takes the later-ranked lake's id.
    """
    gr = groups.join(ranks.select("grid_id", "lake", "rank"), ["grid_id", "lake"])
    ids = gr.select("grid_id", "rank", "grp").distinct().withColumn(
        "hillslope_id", F.dense_rank().over(Window.partitionBy("grid_id").orderBy("rank", "grp")).cast("long"))
    cells = gr.join(ids, ["grid_id", "rank", "grp"])
    return cells.groupBy("grid_id", "cell", "x", "y").agg(F.max_by("hillslope_id", "rank").alias("hillslope_id"))


def hillslopes(graph: DataFrame, water: DataFrame, inflow_ids: DataFrame) -> DataFrame:
    """Every non-water counted cell takes the id of the first inflow cell on its land path.

    Returns grid_id, cell, x, y, hillslope_id.
    """
    # Ids start at 1; water, where land paths end, takes 0.
    marks = inflow_ids.select("grid_id", "cell", "x", "y", F.col("hillslope_id").alias("label")).unionByName(
        water.select("grid_id", "cell", "x", "y", F.lit(0).cast("long").alias("label")))
    return paths.first_marked(graph, marks).where("hit > 0").select("grid_id", "cell", "x", "y", F.col("hit").alias("hillslope_id"))


def lake_flow_paths(outlets: DataFrame, graph: DataFrame, water: DataFrame, acc: DataFrame, slope_th: float) -> DataFrame:
    """From each outlet, cells in flow order while not water and acc < slope_th.

    Routes double in length every round: the cells a route has lead to as many
    new ones by hops as long as the route.  acc is NULL on and below cycles,
    so no route meets a cell twice.  Returns grid_id, lake, seq, x, y.
    """
    ok = cut_lineage(graph.join(acc.select("grid_id", "cell", "acc"), ["grid_id", "cell"]).where(
        F.col("acc") < F.lit(slope_th)).join(water.select("grid_id", "cell"), ["grid_id", "cell"], "left_anti").select(
        "grid_id", "cell", "x", "y", "down"))
    hop = cut_lineage(ok.select("grid_id", "cell", "down").join(
        ok.select("grid_id", F.col("cell").alias("down")), ["grid_id", "down"], "left_semi"))
    route = cut_lineage(outlets.select("grid_id", "lake", "cell", F.lit(0).alias("seq")).join(
        ok.select("grid_id", "cell"), ["grid_id", "cell"], "left_semi"))
    length = 1
    while True:
        new = cut_lineage(route.join(hop, ["grid_id", "cell"]).select(
            "grid_id", "lake", F.col("down").alias("cell"), (F.col("seq") + length).alias("seq")))
        if new.isEmpty():
            break
        route = route.unionByName(new)
        onward = hop.select("grid_id", F.col("cell").alias("down"), F.col("down").alias("further"))
        old, hop = hop, cut_lineage(hop.join(onward, ["grid_id", "down"]).select("grid_id", "cell", F.col("further").alias("down")))
        release(hop.sparkSession, old)
        length *= 2
    return route.join(ok.select("grid_id", "cell", "x", "y"), ["grid_id", "cell"]).select("grid_id", "lake", "seq", "x", "y")
