"""Edge cases of the raw tables and of connected groups, each on small hand-made rows."""

from __future__ import annotations

import json
import random

import pytest

from raw_tables import T0, cell_rows, cell_square, grid_row
from rillflow.operators.components import connected_components
from rillflow.plans import areas, terrain


def test_unmapped_direction_codes_are_nodata(spark, folder):
    rows = cell_rows("g", dirs=[[1, 3, 0, 255, 247, 99]])
    rows.append({**rows[0], "x": 6, "dir_raw": None})
    got = {r.x: (r.dir, r.terminal_kind) for r in terrain.recode_flow_direction(
        spark, folder(terrain_cells=rows, grids=[grid_row("g", 7, 1)])).collect()}
    assert got == {0: (1, None), 1: (None, "nodata"), 2: (None, "mouth"), 3: (None, "sink"), 4: (None, "nodata"),
                   5: (None, "nodata"), 6: (None, "nodata")}


def test_streams_list_every_current_cell(spark, folder):
    rows = cell_rows("g", dirs=[[1, 1, 0, 247]])
    got = terrain.extract_streams(spark, folder(terrain_cells=rows, grids=[grid_row("g", 4, 1)]), threshold=1).collect()
    assert {r.x: r.is_stream for r in got}.keys() == {0, 1, 2, 3}
    assert {r.is_stream for r in got if r.x == 3} == {None}


def test_tiles_are_in_row_major_order_with_gaps_filled(spark, folder):
    rows = cell_rows("g", dem=[[1, 2, 3], [None, 5, 6], [7, None, None]])
    got = {(r.tile_x, r.tile_y): (r["values"], r.valid_cells) for r in terrain.write_raster_tiles(
        spark, folder(terrain_cells=rows, grids=[grid_row("g", 3, 3)]), 2).collect()}
    gap = -9999.0
    assert got == {(0, 0): ([1.0, 2.0, gap, 5.0], 3), (1, 0): ([3.0, gap, 6.0, gap], 2), (0, 1): ([7.0, gap, gap, gap], 1)}


def test_a_lake_with_two_shapes_burns_both(spark, folder):
    lakes = [{"lake_id": 1, "lake_area": 1.0, "geom": [cell_square(x, 0)], "updated_at": T0} for x in (0, 2, 2)]
    got = areas.rasterize_polygons(spark, folder(lakes=lakes, grids=[grid_row("g", 4, 1)])).collect()
    assert sorted((r.x, r.lake_id) for r in got) == [(0, 1), (2, 1)]


def test_nearest_corners_give_back_their_position(spark, folder):
    lines = ["name,lat,lon", "inside,9.976,0.014", "west edge,9.97,-0.004", "half-way,9.97,0.005", "too far,9.97,-0.02"]
    points = [{"batch_id": "b", "line_no": i, "line": t, "uploaded_at": T0} for i, t in enumerate(lines)]
    got = {r.line_no: r for r in areas.nearest_cell_corners(
        spark, folder(query_points=points, grids=[grid_row("h", 9, 9), grid_row("g", 9, 9)])).collect()}
    assert {k: (r.grid_id, r.x, r.y) for k, r in got.items()} == {1: ("g", 1, 2), 2: ("g", 0, 3), 3: ("g", 1, 3)}
    assert (got[1].corner_lon, got[1].corner_lat) == pytest.approx((0.01, 9.98))


def test_directions_between_cells(spark, folder):
    # East, then south-west, then out of the grid: the second link ends straight below the first cell.
    got = terrain.directions_between_cells(spark, folder(
        terrain_cells=cell_rows("g", dirs=[[1, 8], [4, 0]]), grids=[grid_row("g", 2, 2)])).collect()
    assert {(r.from_x, r.from_y, r.to_x, r.to_y): (r.dir, r.dir_raw) for r in got} == {
        (0, 0, 1, 0): (1, 1), (1, 0, 0, 1): (6, 8), (0, 0, 0, 1): (7, 4)}


def test_range_rules_of_any_number(spark, folder):
    rules = [{"rule_set": "s", "priority": i, "minimum": float(i), "maximum": i + 0.5, "new_value": i + 100.0} for i in range(2000)]
    got = terrain.reclassify_ranges(spark, folder(terrain_cells=cell_rows("g", dem=[[3, 1999.2, 7.7]]), grids=[grid_row("g", 3, 1)],
                                                  value_rules=rules), rule_set="s").collect()
    assert {r.value: r.new_value for r in got} == {3.0: 103.0, 1999.2: 2099.0, 7.7: 7.7}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    edges, want = [], {}
    for part in range(150):
        cells = [c for c in range(36) if rng.random() < 0.6]
        root = {c: c for c in cells}
        for a in cells:
            for b in (a + 1, a + 6):
                if b in root and (b == a + 6 or b % 6):
                    edges.append((part, a, b))
        changed = True
        while changed:
            changed = False
            for p, a, b in edges:
                if p == part and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
        want |= {(part, c): r for c, r in root.items()}
    nodes = spark.createDataFrame(list(want), "part int, id long")
    got = connected_components(nodes, spark.createDataFrame(edges, "part int, a long, b long"), ["part"])
    assert {(r.part, r.id): r.comp for r in got.collect()} == want


def plain_codes(down, acc, least, level):
    """Pfafstetter codes of one forest of cells, region by region."""
    code = {}

    def split(cells, outlet, prefix, depth):
        into = {c: [u for u in cells if down.get(u) == c] for c in cells}
        stem = [outlet]
        while into[stem[-1]]:
            stem.append(max(into[stem[-1]], key=lambda c: (acc[c], -c)))
        side = sorted((u for s in stem for u in into[s] if u not in stem and acc[u] >= least), key=lambda c: (-acc[c], c))[:4]
        side.sort(key=lambda c: (stem.index(down[c]), -acc[c], c))
        if not side:
            return
        regions = {}
        for c in cells:
            at = c
            while at not in side and at not in stem:
                at = down[at]
            digit = 2 * side.index(at) + 2 if at in side else 1 + 2 * sum(stem.index(down[t]) < stem.index(at) for t in side)
            regions.setdefault(digit, []).append(c)
        for digit, own in regions.items():
            code.update({c: f"{prefix}{digit}" for c in own})
            if depth > 1:
                code.update({c: None for c in own})
                split(own, next(c for c in own if down.get(c) not in own), f"{prefix}{digit}", depth - 1)
    for end in [c for c in acc if down.get(c) is None]:
        inside = [c for c in acc if _end(c, down) == end]
        split(inside, end, "", level)
    return {c: code.get(c) for c in acc}


def _end(c, down):
    while down.get(c) is not None:
        c = down[c]
    return c
