"""Flow paths over whole grids, solved inside tiles and joined at tile borders.

Water leaves a tile only into cells on another tile's rim.  Inside a tile all
paths are followed at once in numpy; what is left of the grid is a small graph
of rim cells, each pointing to the rim cell its path enters next.  Pointer
jumping runs on that graph alone, and a second pass over the tiles fills in
the inner cells.  However long a river is, each cell is shuffled once and
solved twice, and a task holds one tile.

Graphs are DataFrames ``(grid_id, cell, x, y, down, ...)``: ``down`` is the next
cell of the same grid, and has a row of its own, or NULL at the end of a path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, release
from . import jump

TILE = 256
KEY = ["grid_id", "tx", "ty"]
_KEY_TYPE = "grid_id string, tx long, ty long"
# Stands for the distance to the next cell where there is none in the tile.
_NOWHERE = 1 << 40


class Tile:
    """Cells of one tile: ``down`` is the place of the next cell among them, or -1; ``target`` the next cell's id in another tile, or -1."""

    def __init__(self, cells, x, y, down, target, layers):
        self.cells, self.x, self.y, self.down, self.target, self.layers = cells, x, y, down, target, layers

    @classmethod
    def of_rows(cls, rows: pa.Table, layers: list[str]) -> Tile:
        rows = rows.sort_by("cell")
        cells, x, y = (rows.column(c).to_numpy() for c in ("cell", "x", "y"))
        down = pc.fill_null(rows.column("down"), -1).to_numpy()
        at = np.minimum(np.searchsorted(cells, down), len(cells) - 1)
        inside = cells[at] == down
        return cls(cells, x, y, np.where(inside, at, -1), np.where(inside, -1, down), {c: rows.column(c).to_numpy().astype(float) for c in layers})

    def packed(self) -> dict:
        """All arrays as bytes; places are kept as distances from the cell before, which are small and compress well."""
        near = {name: np.diff(values, prepend=0) for name, values in (("cells", self.cells), ("x", self.x), ("y", self.y))}
        whole = {**near, "down": np.where(self.down < 0, _NOWHERE, self.down - np.arange(len(self.down))), "target": self.target, **self.layers}
        return {name: values.tobytes() for name, values in whole.items()}

    @classmethod
    def of_packed(cls, row: dict, layers: list[str]) -> Tile:
        cells, x, y = (np.cumsum(np.frombuffer(row[c], np.int64)) for c in ("cells", "x", "y"))
        step = np.frombuffer(row["down"], np.int64)
        down = np.where(step == _NOWHERE, -1, step + np.arange(len(step)))
        return cls(cells, x, y, down, np.frombuffer(row["target"], np.int64), {c: np.frombuffer(row[c]) for c in layers})

    def ends(self, stop: np.ndarray | None = None, step: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Last cell of every path inside the tile (or the first with ``stop``), the length up to it, and which paths run in a circle."""
        halted = self.down < 0 if stop is None else (self.down < 0) | stop
        last = np.where(halted, np.arange(len(self.cells)), self.down)
        length = np.where(halted, 0.0, 1.0 if step is None else step)
        for _ in range(len(self.cells).bit_length()):
            length = length + length[last]
            last = last[last]
        return last, length, ~halted[last]

    def totals(self, own: list[np.ndarray], reach: np.ndarray | None = None, step: np.ndarray | None = None):
        """Sums of ``own`` over all cells upstream, and the longest way down to each cell when ``reach`` holds those known at its start."""
        sums, pointer = [a.astype(float) for a in own], self.down.copy()
        span = None if step is None else step.copy()
        far = None if reach is None else reach.copy()
        for _ in range(len(self.cells).bit_length()):
            moving = np.flatnonzero(pointer >= 0)
            if not len(moving):
                break
            onto = pointer[moving]
            sums = [s + np.bincount(onto, s[moving], len(s)) for s in sums]
            if far is not None:
                longer = far.copy()
                np.maximum.at(longer, onto, far[moving] + span[moving])
                far = longer
                span[moving] += span[onto]
            pointer[moving] = pointer[onto]
        return sums, far

    def rim(self, tile: int) -> np.ndarray:
        return np.flatnonzero(np.isin(self.x % tile, (0, tile - 1)) | np.isin(self.y % tile, (0, tile - 1)))


def _ids(values: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    return pa.array(values, pa.int64(), mask=values < 0 if missing is None else missing)


def structs(**columns: pa.Array) -> pa.Array:
    """One list holding all rows of the given columns."""
    rows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)


def _empty(layout: str) -> pa.Table:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(layout)).empty_table()


def _tiles(graph: DataFrame, layers: dict[str, str], border: Callable[[Tile], dict[str, pa.Array]], border_type: str, tile: int,
           marks: DataFrame | None = None) -> DataFrame:
    """One row per tile: its packed cells, and what ``border`` makes of it.

    ``marks`` (grid_id, cell, x, y, label) go to the tiles with the cells and
    set the layer ``marked`` there, so the graph need not be joined with them.
    """
    names, marked = list(layers), marks is not None
    # Of these, only x and hop differ between most neighbours in a row, so the shuffled rows compress well.
    rows = graph.select("grid_id", F.floor(F.col("x") / tile).alias("tx"), F.floor(F.col("y") / tile).alias("ty"), "x", "y",
                        (F.col("cell") - F.col("x")).alias("row"), (F.col("down") - F.col("cell")).alias("hop"),
                        *[F.col(column).cast("double").alias(name) for name, column in layers.items()])
    if marked:
        of_marks = marks.select("grid_id", F.floor(F.col("x") / tile).alias("tx"), F.floor(F.col("y") / tile).alias("ty"), "x", "y",
                                (F.col("cell") - F.col("x")).alias("row"), F.col("label").cast("double").alias("marked"))
        rows = rows.withColumn("of_graph", F.lit(True)).unionByName(of_marks, allowMissingColumns=True)

    def pack(rows: pa.Table) -> pa.Table:
        cell = pc.add(rows.column("row"), rows.column("x"))
        rows = rows.append_column("cell", cell).append_column("down", pc.add(cell, rows.column("hop")))
        if marked:
            given, rows = rows.filter(pc.is_null(rows.column("of_graph"))), rows.filter(pc.is_valid(rows.column("of_graph")))
            if not rows.num_rows:
                return _empty(layout)
        found = Tile.of_rows(rows, names)
        if marked:
            cell = given.column("cell").to_numpy()
            at = np.minimum(np.searchsorted(found.cells, cell), len(found.cells) - 1)
            there = found.cells[at] == cell
            found.layers["marked"] = found.layers["marked"].copy()
            found.layers["marked"][at[there]] = given.column("marked").to_numpy()[there]
        return pa.table({**{k: rows.column(k).slice(0, 1) for k in KEY}, **{k: pa.array([v], pa.binary()) for k, v in found.packed().items()}, **border(found)})

    binaries = ", ".join(f"{c} binary" for c in ["cells", "x", "y", "down", "target", *names])
    layout = f"{_KEY_TYPE}, {binaries}, {border_type}"
    return cut_lineage(rows.groupBy(*KEY).applyInArrow(pack, layout))


def _finish(tiles: DataFrame, known: DataFrame, names: list[str], solve: Callable[[Tile, pa.Table], dict[str, pa.Array]], out_type: str) -> DataFrame:
    """Cells of all tiles with the columns that ``solve`` finds from a tile and the rows ``known`` about its border."""
    def fill(packed: pa.Table, known: pa.Table) -> pa.Table:
        if not packed.num_rows:
            return empty
        found = Tile.of_packed(packed.to_pylist()[0], names)
        grid = pa.DictionaryArray.from_arrays(pa.array(np.zeros(len(found.cells), np.int32)), packed.column("grid_id").combine_chunks()).dictionary_decode()
        return pa.table({"grid_id": grid, "cell": found.cells, "x": found.x, "y": found.y, **solve(found, known)})

    layout = f"grid_id string, cell long, x long, y long, {out_type}"
    empty = _empty(layout)
    packed = tiles.select(*KEY, "cells", "x", "y", "down", "target", *names)
    # Both sides may stem from the same tiles, so the keys of one get names of their own.
    known = known.withColumnsRenamed({k: f"of_{k}" for k in KEY})
    return packed.groupBy(*KEY).cogroup(known.groupBy(*[f"of_{k}" for k in KEY])).applyInArrow(fill, layout)


def _of_target(tile: Tile, last: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in the sorted ``targets`` each path goes on after it leaves the tile, and whether it is there."""
    goes_to = tile.target[last]
    if not len(targets):
        return np.zeros(len(last), np.int64), np.zeros(len(last), bool)
    at = np.minimum(np.searchsorted(targets, goes_to), len(targets) - 1)
    return at, (goes_to >= 0) & (targets[at] == goes_to)


def upstream_totals(graph: DataFrame, sums: dict[str, str], longest: str | None = None, tile: int = TILE,
                    above: Sequence[str] = (), with_down: bool = False) -> DataFrame:
    """For every cell, totals over all cells whose path reaches it (itself included).

    ``sums`` maps an output name to a weight column; the totals named in
    ``above`` leave the cell itself out.  With ``longest`` (a step-length
    column), ``plen`` is the longest upstream path.  Cells whose
    path runs in a circle get NULL everywhere.  Returns grid_id, cell, x, y
    and the totals, and ``down`` if asked for, so that the graph need not be
    joined again.
    """
    names = list(sums)
    weights = {f"w{i}": column for i, column in enumerate(sums.values())}
    layers = {**weights, **({"step": longest} if longest else {})}

    def border(t: Tile) -> dict[str, pa.Array]:
        step = t.layers.get("step")
        found, far = t.totals([t.layers[w] for w in weights], None if step is None else np.zeros(len(t.cells)), step)
        last, length, loops = t.ends(step=step)
        leaving, rim = np.flatnonzero(t.target >= 0), t.rim(tile)
        onward = np.where(loops[rim], -1, t.target[last[rim]])
        beyond = 0 if step is None else step
        return {
            "out": structs(target=_ids(t.target[leaving]), **{w: pa.array(s[leaving]) for w, s in zip(weights, found)},
                            far=pa.array(np.zeros(len(leaving)) if far is None else (far + beyond)[leaving])),
            "rim": structs(cell=_ids(t.cells[rim]), next=_ids(onward), dist=pa.array((length + (0 if step is None else step[last]))[rim]), loops=pa.array(loops[rim])),
        }

    sum_type = "".join(f"{w}:double," for w in weights)
    tiles = _tiles(graph, layers, border, f"out array<struct<target:bigint,{sum_type}far:double>>, "
                                          "rim array<struct<cell:bigint,next:bigint,dist:double,loops:boolean>>", tile)
    arrived = tiles.select("grid_id", F.inline("out")).groupBy("grid_id", F.col("target").alias("cell")).agg(
        *[F.sum(w).alias(w) for w in weights], F.max("far").alias("far"))
    # A rim cell on a circle inside its tile points to itself, so jumping never ends there.
    onward = F.when(F.col("loops"), F.col("cell")).otherwise(F.col("next")).alias("down")
    nodes = cut_lineage(tiles.select(*KEY, F.inline("rim")).select(*KEY, "cell", onward, "dist").join(arrived, ["grid_id", "cell"]))
    solved = jump.upstream_totals(nodes, {w: w for w in weights}, longest="dist" if longest else None, longest_start="far")
    solved = cut_lineage(solved.join(nodes.select(*KEY, "cell"), ["grid_id", "cell"]))
    release(graph.sparkSession, nodes)
    first = next(iter(weights))
    lost = solved.where(F.col(first).isNull()).select("grid_id", F.col("cell").alias("target"))
    lost = tiles.select(*KEY, F.inline("out")).select(*KEY, "target").join(lost, ["grid_id", "target"], "left_semi").distinct()
    known = solved.where(F.col(first).isNotNull()).unionByName(lost.withColumnRenamed("target", "cell"), allowMissingColumns=True)

    def solve(t: Tile, known: pa.Table) -> dict[str, pa.Array]:
        cell = known.column("cell").to_numpy()
        dead = pc.is_null(known.column(first)).to_numpy()
        at = np.searchsorted(t.cells, cell[~dead])
        step = t.layers.get("step")
        own = []
        for w in weights:
            value = t.layers[w].copy()
            value[at] += known.column(w).to_numpy()[~dead]
            own.append(value)
        reach = None
        if step is not None:
            reach = np.zeros(len(t.cells))
            reach[at] = known.column("plen").to_numpy()[~dead]
        found, far = t.totals(own, reach, step)
        last, _, loops = t.ends()
        missing = loops | _of_target(t, last, np.sort(cell[dead]))[1]
        found = [s - t.layers[w] if n in above else s for n, w, s in zip(names, weights, found)]
        return {**{n: pa.array(s, mask=missing) for n, s in zip(names, found)}, **({} if far is None else {"plen": pa.array(far, mask=missing)}),
                **({"down": _ids(np.where(t.down < 0, t.target, t.cells[t.down]))} if with_down else {})}

    out_type = ", ".join([f"{n} double" for n in [*names, *(["plen"] if longest else [])]] + ["down long"] * with_down)
    return _finish(tiles, known, list(layers), solve, out_type)


def first_marked(graph: DataFrame, marked: str | DataFrame, length: str | None = None, tile: int = TILE) -> DataFrame:
    """For every cell, the first cell on its path (itself first) with ``marked`` true.

    ``marked`` names a column, or is a table of the marked cells: grid_id,
    cell, x, y and ``label``, a number from 0.

    Returns grid_id, cell, x, y, hit and distance; ``hit`` is the marked
    cell's label if it has one, else its id, and NULL when the path ends or
    runs in a circle without meeting a marked cell.  ``distance`` is the path's
    length up to that cell in ``length`` (a step-length column), or in cells.
    """
    layers = {"marked": "__label", "step": "__step"}
    by_column = isinstance(marked, str)
    # Labels from 0 stand for marked cells.
    label = F.when(F.col(marked), F.col("cell")).otherwise(-1) if by_column else F.lit(-1)
    graph = graph.withColumns({"__label": label, "__step": F.col(length) if length else F.lit(1.0)})

    def border(t: Tile) -> dict[str, pa.Array]:
        stop, step = t.layers["marked"] >= 0, t.layers["step"]
        last, way, loops = t.ends(stop, step)
        rim = t.rim(tile)
        end = last[rim]
        hit = np.where(stop[end] & ~loops[rim], t.layers["marked"][end], -1).astype(np.int64)
        onward = np.where(stop[end] | loops[rim], -1, t.target[end])
        return {
            "out": structs(target=_ids(np.unique(t.target[(t.target >= 0) & ~stop]))),
            "rim": structs(cell=_ids(t.cells[rim]), next=_ids(onward), found=_ids(hit), dist=pa.array(way[rim] + np.where(onward >= 0, step[end], 0.0))),
        }

    tiles = _tiles(graph, layers, border, "out array<struct<target:bigint>>, rim array<struct<cell:bigint,next:bigint,found:bigint,dist:double>>", tile,
                   None if by_column else marked)
    entered = tiles.select("grid_id", F.inline("out")).select("grid_id", F.col("target").alias("cell")).distinct()
    nodes = tiles.select("grid_id", F.inline("rim")).join(entered, ["grid_id", "cell"], "left_semi").select(
        "grid_id", "cell", F.col("next").alias("down"), "found", "dist", F.col("found").isNotNull().alias("ends"))
    solved = jump.first_marked(nodes, "ends", "dist", found="found").where(F.col("hit").isNotNull())
    known = tiles.select(*KEY, F.inline("out")).join(solved.withColumnRenamed("cell", "target"), ["grid_id", "target"])

    def solve(t: Tile, known: pa.Table) -> dict[str, pa.Array]:
        known = known.sort_by("target")
        stop, step = t.layers["marked"] >= 0, t.layers["step"]
        last, way, loops = t.ends(stop, step)
        at, goes_on = _of_target(t, last, known.column("target").to_numpy())
        local, goes_on = stop[last] & ~loops, goes_on & ~stop[last] & ~loops
        hit = np.where(local, t.layers["marked"][last], -1).astype(np.int64)
        hit[goes_on] = known.column("hit").to_numpy()[at[goes_on]]
        way[goes_on] += step[last[goes_on]] + known.column("distance").to_numpy()[at[goes_on]]
        return {"hit": _ids(hit), "distance": pa.array(way, mask=hit < 0)}

    return _finish(tiles, known, list(layers), solve, "hit long, distance double")
