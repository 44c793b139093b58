"""Channel heights, gauges and basin exits against plain walks along the flow, and flood summaries on a worked example."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from raw_tables import CELL, LAT0, T0, cell_rows, cell_square, grid_row
from rillflow.plans import flood
from test_network import H, W, Graph
from test_surface import random_dirs

STREAM = 3
# Basin: columns and rows it covers, ends excluded; column 4 lies in none, "3" overlaps "2".
BASINS = {"1": (0, 4, 0, H), "2": (5, W, 0, H), "3": (5, W, 0, 3)}
# Lake cells apart from each other, so that paths leave a lake and come back.
LAKES = {7: [(1, 1), (3, 2), (5, 4)], 8: [(2, 3), (5, 4)]}


def basin_file(level, basin_id, x0, x1, y0, y1):
    ring = [[x * CELL, LAT0 - y * CELL] for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]
    body = {"type": "Feature", "properties": {}, "geometry": {"type": "Polygon", "coordinates": [ring]}}
    return {"path": f"lv{level}/{basin_id}.geojson", "body": json.dumps(body), "modified_at": T0}


def walk(g, c):
    path = []
    while c is not None and c not in path:
        path.append(c)
        c = g.down(c)
    return path


@pytest.fixture(params=[11, 12])
def grid(request, folder):
    dirs = random_dirs(request.param, W, H)
    dem = [[None if d is None else float((7 * x + 5 * y) % 23) for x, d in enumerate(row)] for y, row in enumerate(dirs)]
    places = [(x, y) for x in range(0, W, 2) for y in range(0, H, 3)] + [(0, 0)]
    lines = ["name,lat,lon"] + [f"p,{LAT0 - (y + 0.5) * CELL},{(x + 0.5) * CELL}" for x, y in places]
    points = [{"batch_id": "b", "line_no": i, "line": t, "uploaded_at": T0} for i, t in enumerate(lines)]
    lakes = [{"lake_id": i, "lake_area": 1.0, "geom": [cell_square(*c) for c in cells], "updated_at": T0} for i, cells in LAKES.items()]
    f = folder(grids=[grid_row("g", W, H)], terrain_cells=cell_rows("g", dem=dem, dirs=dirs), query_points=points, lakes=lakes,
               basin_files=[basin_file(7, b, *box) for b, box in BASINS.items()])
    return f, Graph(dirs, dem), places


def is_stream(g, c):
    return g.acc[c] is not None and g.acc[c] >= STREAM


def test_flood_summaries(spark, folder):
    later = T0 + dt.timedelta(minutes=30)
    run = lambda name, rain: {"run_id": name, "grid_id": "g", "basin_id": "1", "rain_mm_h": rain, "date_begin": T0, "date_end": later,
                              "step_minutes": 30, "file_naming": "stamped", "status": "finished", "submitted_at": T0}
    head = f"ncols 2\nnrows 1\nxllcorner 0\nyllcorner {LAT0 - CELL}\ncellsize {CELL}\nNODATA_value -9999\n"
    frame = lambda name, ts, depths: {"run_id": name, "file_name": f"{ts:%Y%m%d%H%M%S}_depth.wd", "body": head + depths, "received_at": later}
    f = folder(grids=[grid_row("g", 2, 1)], model_runs=[run("r1", 5.0), run("r2", 3.0)], basin_files=[basin_file(12, "1", 0, 2, 0, 1)],
               depth_files=[frame("r1", T0, "0.1 0.5"), frame("r1", later, "0.2 0.9"), frame("r2", T0, "0.4 0.3")])
    assert sorted(map(tuple, flood.flood_hazard_map(spark, f).collect())) == [
        ("g", 0, 0, 2, 1, 0.4, "r2", 3.0), ("g", 1, 0, 2, 1, 0.9, "r1", 5.0)]
    assert sorted(map(tuple, flood.basin_flood_impact(spark, f).collect())) == [
        ("r1", 12, "1", 2, 1, 0.5, 0.9, T0, later, T0), ("r2", 12, "1", 2, 1, 0.5, 0.4, T0, T0, T0)]
