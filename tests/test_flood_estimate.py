"""Estimated flood depths against plain Python that raises each link's water step by step."""

from __future__ import annotations

import math

import pytest

from raw_tables import CELL, LAT0, T0, cell_rows, grid_row
from rillflow.plans import flood_estimate, terrain
from test_drainage import basin_file, walk
from test_network import H, W, Graph
from test_surface import random_dirs

STREAM = 3
RAIN = {"drizzle": 0.5, "storm": 60.0, "flood": 4000.0, "dry": 0.0, "unknown": None}


def area(y):
    top, bottom = (math.radians(LAT0 - k * CELL) for k in (y, y + 1))
    return 6_371_000 ** 2 * math.radians(CELL) * (math.sin(top) - math.sin(bottom))


def test_levels_match_a_step_by_step_rise(spark, folder):
    dirs = random_dirs(21, W, H)
    dem = [[None if d is None else 0.37 * ((7 * x + 5 * y) % 23) for x, d in enumerate(row)] for y, row in enumerate(dirs)]
    runs = [{"run_id": r, "grid_id": "g", "basin_id": "1", "rain_mm_h": mm, "date_begin": T0, "date_end": T0, "step_minutes": 30,
             "file_naming": "stamped", "status": "failed", "submitted_at": T0} for r, mm in RAIN.items()]
    f = folder(grids=[grid_row("g", W, H)], terrain_cells=cell_rows("g", dem=dem, dirs=dirs), model_runs=runs,
               basin_files=[basin_file(7, "1", 0, 7, 0, H)])
    g = Graph(dirs, dem)
    stream = {c for c in g.counted if g.acc[c] is not None and g.acc[c] >= STREAM}
    lines = {(r.head_x, r.head_y): r for r in terrain.river_lines(spark, f, STREAM).collect()}
    head = {(r.x, r.y): (r.head_x, r.head_y) for r in terrain.subbasins(spark, f, STREAM).collect() if r.head_x is not None}
    z = lambda c: dem[c[1]][c[0]]
    height = {c: z(c) - z(next(n for n in walk(g, c) if n in stream)) for c in head}
    want = {}
    for link, line in lines.items():
        cells = [c for c in head if head[c] == link]
        outlet = max((c for c in cells if c in stream), key=lambda c: g.acc[c])
        upstream = sum(area(c[1]) for c in g.counted if outlet in walk(g, c))
        for run, rain in RAIN.items():
            if not rain or line.slope is None:
                continue
            k, flow = 0, -1.0
            while flow < rain / 1000 / 3600 * upstream:
                k += 1
                wet = [c for c in cells if height[c] < k / 10]
                v, b = sum((k / 10 - height[c]) * area(c[1]) for c in wet), sum(area(c[1]) for c in wet)
                flow = v / line.length_m * (v / b) ** (2 / 3) * math.sqrt(max(line.slope, 0.0001)) / 0.05 if wet else -1.0
            want |= {(run, *c): pytest.approx(k / 10 - height[c]) for c in wet if c[0] < 7}
    rows = flood_estimate.quick_flood_map(spark, f, STREAM).collect()
    assert {(r.run_id, r.x, r.y): r.depth for r in rows} == want
    assert len(rows) == len(want) and {r.run_id for r in rows} == {"drizzle", "storm", "flood"}
