"""Groups of neighbouring cells with equal values, against a plain search."""

from __future__ import annotations

import random

import pytest

from rillflow.operators.regions import connected_regions


def searched(value, diagonal):
    steps = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx or dy) and (diagonal or not (dx and dy))]
    found = {}
    for start in sorted(value, key=lambda c: (c[1], c[0])):
        todo = [] if start in found else [start]
        while todo:
            c = todo.pop()
            if c not in found:
                found[c] = start[1] * 100 + start[0]
                todo += [n for n in ((c[0] + dx, c[1] + dy) for dx, dy in steps) if value.get(n) == value[c]]
    return found


@pytest.mark.parametrize("diagonal", [False, True])
def test_regions_match_a_search_across_tiles(spark, diagonal):
    rnd = random.Random(5)
    value = {(x, y): float(rnd.random() < 0.6) for x in range(17) for y in range(14) if rnd.random() < 0.95}
    # A comb of one value joins its teeth only at the far end.
    value |= {(x, y): 2.0 for x in range(20, 31, 2) for y in range(13)} | {(x, 12): 2.0 for x in range(20, 31)}
    cells = spark.createDataFrame([("g", x, y, y * 100 + x, v, "kept") for (x, y), v in value.items()],
                                  "grid_id string, x long, y long, cell long, value double, note string")
    rows = connected_regions(cells, diagonal, tile=3).collect()
    assert {(r["x"], r["y"]): r["region"] for r in rows} == searched(value, diagonal)
    assert len(rows) == len(value) and {r["note"] for r in rows} == {"kept"}


def test_no_cells_have_no_regions(spark):
    none = spark.createDataFrame([], "grid_id string, x long, y long, cell long, value double")
    assert connected_regions(none, True).count() == 0
