"""River lines, the basin catalog's links, redo lists, sinks beside lakes and flood-model inputs on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from raw_tables import CELL, LAT0, cell_rows, grid_row
from rillflow.plans import  hierarchy, terrain


def metres(a, b):
    (lon1, lat1), (lon2, lat2) = ([math.radians(v) for v in p] for p in (a, b))
    cos = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lon1 - lon2)
    return 6_371_000 * math.acos(min(1.0, cos))


def test_lines_join_and_slope_down(spark, folder, tmp_path):
    """Two streams meet in (1, 1) and leave by (1, 2); heights fall by 10 a row."""
    dirs = [[2, 4, 8], [247, 4, 247], [247, 0, 247]]
    f = folder(grids=[grid_row("g", 3, 3)], terrain_cells=cell_rows("g", dem=[[30, 31, 30], [20, 20, 20], [10, 10, 10]], dirs=dirs))
    lines = terrain.river_lines(spark, f, threshold=1)
    got = {(r["head_x"], r["head_y"]): r for r in lines.collect()}
    centre = lambda x, y: ((x + 0.5) * CELL, LAT0 - (y + 0.5) * CELL)
    courses = {(0, 0): [(0, 0), (1, 1)], (1, 0): [(1, 0), (1, 1)], (2, 0): [(2, 0), (1, 1)], (1, 1): [(1, 1), (1, 2)]}
    assert set(got) == set(courses)
    for head, course in courses.items():
        r, places = got[head], [centre(*c) for c in course]
        assert [(round(p["x"], 9), round(p["y"], 9)) for p in r["points"]] == [(round(x, 9), round(y, 9)) for x, y in places]
        assert math.isclose(r["length_m"], metres(*places), rel_tol=1e-4)
        assert r["drop"] == (11 if head == (1, 0) else 10) and math.isclose(r["slope"], r["drop"] / r["length_m"])
    terrain.write_river_lines(lines, str(tmp_path / "lines"))
    features = [json.loads(r["value"]) for r in spark.read.text(str(tmp_path / "lines")).select("value").collect()]
    assert len(features) == 4 and {f["geometry"]["type"] for f in features} == {"LineString"}


def test_catalog_links_match_plain_walks(spark):
    rng = random.Random(8)
    down = {("7", f"b{i}"): f"b{rng.randrange(40)}" if rng.random() < 0.85 else rng.choice(["0", "gone", None]) for i in range(40)}
    down |= {("8", f"b{i}"): f"b{i + 1}" for i in range(20)}
    props = lambda k, d: {"area_km2": rng.choice(["2.5", "NaN", "many"]) if k[1] == "b3" else "1.5", **({} if d is None else {"next_down": d})}
    rows = [(int(k[0]), k[1], props(k, d)) for k, d in down.items()]
    areas = {(str(lv), b): 1.5 if b != "b3" else {"2.5": 2.5}.get(p["area_km2"], 0.0) for lv, b, p in rows}
    chains = {}
    for k in down:
        chain = [k]
        while (nxt := (k[0], down[chain[-1]])) in down and nxt not in chain:
            chain.append(nxt)
        chains[k] = chain, nxt in down
    got = hierarchy.follow_catalog(spark.createDataFrame(rows, "level int, basin_id string, properties map<string,string>")).collect()
    assert len(got) == len(down)
    for r in got:
        k = str(r["level"]), r["basin_id"]
        chain, endless = chains[k]
        above = [o for o, (c, _) in chains.items() if k in c]
        assert r["down_basin_id"] == (down[k] if (k[0], down[k]) in down else None)
        assert (r["outlet_basin_id"], r["steps"]) == ((None, None) if endless else (chain[-1][1], len(chain) - 1))
        assert r["up_basins"] == len(above) and math.isclose(r["up_area_km2"], sum(areas[o] for o in above))
