"""Lake rules on a hand-worked 7 x 7 valley: a lake beside a river.

Columns 0-2 flow east, columns 4-6 flow west and column 3 flows south to a
mouth at (3, 6), so accumulation is 1, 2, 3 toward the river and 7 * (y + 1)
on it.
"""

from __future__ import annotations

import random

import pytest

from raw_tables import T0, cell_rows, cell_square, grid_row
from rillflow.functions import codes
from rillflow.operators import lakes as lake_ops
from rillflow.plans import terrain
from rillflow.session import cut_lineage

W = H = 7
ORIGINAL = [(2, 1), (2, 2), (2, 3), (3, 3), (4, 3)]
REVISED = ORIGINAL + [(3, 2), (3, 1)]


def valley_dirs():
    rows = []
    for y in range(H):
        row = []
        for x in range(W):
            if x < 3:
                row.append(1)
            elif x > 3:
                row.append(16)
            else:
                row.append(0 if y == H - 1 else 4)
        rows.append(row)
    return rows


def valley(folder, lake_cells):
    dem = [[float(10 * (H - 1 - y) + 10 * abs(x - 3)) for x in range(W)] for y in range(H)]
    lake = {"lake_id": 1, "lake_name": "valley", "lake_area": 1.0, "updated_at": T0,
            "geom": [cell_square(x, y) for x, y in lake_cells]}
    return folder(grids=[grid_row("v", W, H)], terrain_cells=cell_rows("v", dem=dem, dirs=valley_dirs()),
                  lakes=[lake])


def xy(df):
    return sorted((r["x"], r["y"]) for r in df.collect())


def test_accumulation_of_the_valley(spark, folder):
    f = valley(folder, ORIGINAL)
    acc = {(r["x"], r["y"]): r["acc"] for r in terrain.flow_accumulation(spark, f).collect()}
    assert [acc[(x, 2)] for x in range(W)] == [1, 2, 3, 21, 3, 2, 1]
    assert acc[(3, 6)] == 49


def grown(water, streams):
    """Water after growing cell by cell until nothing changes."""
    wet = set(water)
    while True:
        new = set()
        for (x, y), code in streams.items():
            dx, dy = codes.CODE_OFFSETS[code]
            flanks = [(x, y + dy), (x + dx, y)] if dx and dy else [(x - 1, y), (x + 1, y)] if dy else [(x, y - 1), (x, y + 1)]
            if (x, y) not in wet and (x + dx, y + dy) in wet and wet & set(flanks):
                new.add((x, y))
        if not new:
            return wet
        wet |= new


@pytest.mark.parametrize("seed", [1, 2])
def test_lakes_grow_across_tiles_like_cell_by_cell(spark, seed):
    rnd = random.Random(seed)
    every = [(x, y) for x in range(19) for y in range(17)]
    water = {c for c in every if rnd.random() < 0.2}
    streams = {c: rnd.randint(1, 8) for c in every if rnd.random() < 0.8}
    got = lake_ops.revise_lakes(spark.createDataFrame([("g", *c) for c in water], "grid_id string, x long, y long"),
                                spark.createDataFrame([("g", *c, d) for c, d in streams.items()], "grid_id string, x long, y long, dir int"), tile=5).collect()
    assert len(got) == len({(r["x"], r["y"]) for r in got})
    assert {(r["x"], r["y"]) for r in got if not r["added"]} == water
    assert {(r["x"], r["y"]) for r in got} == grown(water, streams)


def test_lakes_that_grow_cell_by_cell_take_a_round_per_tile(spark, monkeypatch):
    """Each cell beside a shore becomes water only once the one before it has."""
    written = []
    monkeypatch.setattr(lake_ops, "cut_lineage", lambda df: written.append(df) or cut_lineage(df))
    water = spark.createDataFrame([("g", 0, 1), *[("g", x, 0) for x in range(40)]], "grid_id string, x long, y long")
    streams = spark.createDataFrame([("g", x, 1, 3) for x in range(1, 40)], "grid_id string, x long, y long, dir int")
    assert lake_ops.revise_lakes(water, streams, tile=20).where("added").count() == 39
    assert len(written) < 8
