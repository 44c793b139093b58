"""Drainage basins, upstream lengths, Strahler order, stream links and
sub-basins against brute-force Python on random direction grids (with
cycles, gaps, mouths, sinks and nodata)."""

from __future__ import annotations

import math
import random

import pytest

from raw_tables import cell_rows, grid_row
from rillflow.plans import terrain
from test_surface import POW2, brute_accumulation, random_dirs

W, H = 9, 7


class Graph:
    def __init__(self, dirs, dem):
        self.dirs, self.dem = dirs, dem
        self.counted = {(x, y) for y in range(H) for x in range(W) if dirs[y][x] is not None and dirs[y][x] != 247}
        self.acc = brute_accumulation(dirs)

    def down(self, c):
        off = POW2.get(self.dirs[c[1]][c[0]])
        if off is None:
            return None
        n = (c[0] + off[0], c[1] + off[1])
        return n if n in self.counted else None

    def step(self, c):
        off = POW2[self.dirs[c[1]][c[0]]]
        return 1.0 if 0 in off else math.sqrt(2)

    def inflows(self, c):
        return [u for u in self.counted if self.down(u) == c]

    def ok(self, c):
        return self.acc[c] is not None


def order_of(orders):
    if not orders:
        return 1
    k = max(orders)
    return k + 1 if orders.count(k) >= 2 else k


def brute_network(g):
    memo = {}

    def rec(c):
        if c not in memo:
            ups = g.inflows(c)
            parts = [(rec(u), g.step(u)) for u in ups]
            memo[c] = (max([p[0] + s for p, s in parts], default=0.0), sum(p[1] + s for p, s in parts),
                       order_of([p[2] for p, _ in parts]))
        return memo[c]

    return {c: rec(c) if g.ok(c) else (None, None, None) for c in g.counted}


def brute_links(g, th):
    stream = {c for c in g.counted if g.ok(c) and g.acc[c] >= th}
    s_in = {c: [u for u in stream if g.down(u) == c] for c in stream}
    heads = {c for c in stream if len(s_in[c]) != 1}
    link_of, links = {}, {}
    for h in heads:
        cells, cur = [h], h
        while True:
            n = g.down(cur)
            if n is None or n not in stream or n in heads:
                break
            cells.append(n)
            cur = n
        for c in cells:
            link_of[c] = h
        links[h] = cells
    out = {}
    for h, cells in links.items():
        o = cells[-1]
        nd = g.down(o)
        out[h] = {"outlet": o, "down": link_of.get(nd) if nd in stream else None, "cells": len(cells),
                  "length": sum(g.step(c) for c in cells[:-1]), "drop": g.dem[h[1]][h[0]] - g.dem[o[1]][o[0]],
                  "source": not s_in[h]}
    memo = {}

    def rec(h):
        if h not in memo:
            ups = [u for u, v in out.items() if v["down"] == h]
            sub = [rec(u) for u in ups]
            memo[h] = (order_of([s[0] for s in sub]) if ups else 1,
                       (1 if out[h]["source"] else 0) + sum(s[1] for s in sub))
        return memo[h]

    for h in out:
        out[h]["strahler"], out[h]["magnitude"] = rec(h)
    labels = {}
    for c in g.counted:
        seen, cur, hit = set(), c, None
        while cur is not None and cur not in seen:
            if cur in stream:
                hit = link_of[cur]
                break
            seen.add(cur)
            cur = g.down(cur)
        labels[c] = hit
    return out, labels


@pytest.fixture(params=[11, 12])
def grid(request, spark, folder):
    rnd = random.Random(request.param)
    dirs = random_dirs(request.param, W, H)
    dem = [[None if d is None else float(rnd.randint(0, 50)) for d in row] for row in dirs]
    f = folder(grids=[grid_row("g", W, H)], terrain_cells=cell_rows("g", dem=dem, dirs=dirs))
    return f, Graph(dirs, dem)


def test_grid_network_and_basins(spark, grid):
    f, g = grid
    got = {(r["x"], r["y"]): (r["plen"], r["tlen"], r["strahler"]) for r in terrain.grid_network(spark, f).collect()}
    want = brute_network(g)
    assert set(got) == set(want)
    for c, (p, t, o) in want.items():
        assert got[c][2] == o, c
        assert got[c][0] == pytest.approx(p) if p is not None else got[c][0] is None
        assert got[c][1] == pytest.approx(t) if t is not None else got[c][1] is None
    basins = {(r["x"], r["y"]): (r["outlet_x"], r["outlet_y"], r["basin_cells"])
              for r in terrain.split_drainage_basins(spark, f).collect()}
    for c in g.counted:
        if not g.ok(c):
            assert basins[c][:2] == (None, None)
            continue
        cur = c
        while g.down(cur) is not None:
            cur = g.down(cur)
        assert basins[c] == (cur[0], cur[1], g.acc[cur])


def test_stream_links_and_subbasins(spark, grid):
    f, g = grid
    th = 3
    links, labels = brute_links(g, th)
    got = {}
    for r in terrain.stream_links(spark, f, threshold=th).collect():
        dh = None if r["down_head_x"] is None else (r["down_head_x"], r["down_head_y"])
        got[(r["head_x"], r["head_y"])] = {
            "outlet": (r["outlet_x"], r["outlet_y"]), "down": dh, "cells": r["cells"], "length": r["length"],
            "drop": r["drop"], "strahler": r["strahler"], "magnitude": r["magnitude"]}
    assert set(got) == set(links)
    for h, want in links.items():
        have = got[h]
        for k in ("outlet", "down", "cells", "strahler", "magnitude"):
            assert have[k] == want[k], (h, k)
        assert have["length"] == pytest.approx(want["length"])
        assert have["drop"] == pytest.approx(want["drop"])
    sub = {(r["x"], r["y"]): None if r["head_x"] is None else (r["head_x"], r["head_y"])
           for r in terrain.subbasins(spark, f, threshold=th).collect()}
    assert sub == labels


def test_orders_do_not_rewrite_all_cells(spark):
    """A tree with 5 orders: the cells above an order are written, not every cell once per order."""
    from pathlib import Path

    from rillflow.operators.flow import strahler_order
    from rillflow.session import checkpoint_dir

    tree = spark.createDataFrame([("g", c, c // 2 or None) for c in range(1, 32)], "grid_id string, cell long, down long").localCheckpoint()
    tables = lambda: set(Path(checkpoint_dir(spark).removeprefix("file:")).glob("rillflow-*"))
    before = tables()
    got = {r["cell"]: r["strahler"] for r in strahler_order(tree, tree).collect()}
    assert got == {c: 6 - c.bit_length() for c in range(1, 32)}
    assert sum(spark.read.parquet(str(t)).count() == 31 for t in tables() - before) <= 2
