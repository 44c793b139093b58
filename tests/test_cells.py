"""Cell-table rules: current-row choice, direction codes, reclassification,
hydraulic depth and lake area filtering, on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest

from raw_tables import T0, cell_rows, grid_row, square
from rillflow.functions.codes import NEIGHBOUR_OFFSETS
from rillflow.operators.cells import neighbour_pairs
from rillflow.plans import areas, terrain


def rows_by_xy(df, *cols):
    return {(r["x"], r["y"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_direction_codes_and_terminals(spark, folder):
    raw = [1, 2, 4, 8, 16, 32, 64, 128, 0, 247, 255]
    f = folder(grids=[grid_row("g", len(raw), 1)], terrain_cells=cell_rows("g", dem=[[1.0] * len(raw)], dirs=[raw]))
    got = rows_by_xy(terrain.recode_flow_direction(spark, f), "dir", "terminal_kind")
    assert [got[(x, 0)][0] for x in range(len(raw))] == [1, 8, 7, 6, 5, 4, 3, 2, None, None, None]
    assert [got[(x, 0)][1] for x in range(8, 11)] == ["mouth", "nodata", "sink"]


def test_current_row_latest_delivery_and_nodata(spark, folder):
    later = T0 + dt.timedelta(days=3)
    rows = cell_rows("g", dem=[[5.0, 6.0, -9999.0]], dirs=[[1, 1, 247]])
    # A re-delivery of (1, 0) with a corrected height, an exact repeat of (0, 0),
    # two rows of (0, 0)'s later time that differ only in height, and a row outside the grid.
    rows += [dict(rows[1], dem=7.5, ingested_at=later), dict(rows[0])]
    rows += [dict(rows[0], dem=4.0, ingested_at=later), dict(rows[0], dem=3.0, ingested_at=later)]
    rows += [dict(rows[0], x=9)]
    f = folder(grids=[grid_row("g", 3, 1)], terrain_cells=rows)
    got = rows_by_xy(terrain.ingest_raster_tiles(spark, f), "dem", "versions")
    assert got == {(0, 0): (3.0, 3), (1, 0): (7.5, 2), (2, 0): (None, 1)}


def test_reclassify_first_matching_list_wins(spark, folder):
    rules = [
        {"rule_set": "r", "priority": 1, "match_values": [1.0, 2.0], "new_value": 9.0},
        {"rule_set": "r", "priority": 2, "match_values": [2.0, 3.0], "new_value": 8.0},
    ]
    f = folder(grids=[grid_row("g", 4, 1)], terrain_cells=cell_rows("g", dem=[[1, 2, 3, 4]], dirs=[[1, 1, 1, 1]]),
               value_rules=rules)
    got = rows_by_xy(terrain.reclassify_values(spark, f, layer="dem", rule_set="r"), "new_value")
    assert [got[(x, 0)][0] for x in range(4)] == [9.0, 9.0, 8.0, 4.0]


def test_reclassify_ranges_inclusive_first_wins_zero_is_nodata(spark, folder):
    rules = [
        {"rule_set": "z", "priority": 1, "minimum": 0.0, "maximum": 10.0, "new_value": 1.0},
        {"rule_set": "z", "priority": 2, "minimum": 10.0, "maximum": 20.0, "new_value": 2.0},
        {"rule_set": "z", "priority": 3, "minimum": 30.0, "maximum": 40.0, "new_value": 0.0},
    ]
    f = folder(grids=[grid_row("g", 5, 1)],
               terrain_cells=cell_rows("g", dem=[[0, 10, 15, 35, 25]], dirs=[[1] * 5]), value_rules=rules)
    got = rows_by_xy(terrain.reclassify_ranges(spark, f, layer="dem", rule_set="z"), "new_value")
    assert [got[(x, 0)][0] for x in range(5)] == [1.0, 1.0, 2.0, None, 25.0]


def test_channel_depth_hydraulic_geometry(spark, folder):
    f = folder(grids=[grid_row("g", 3, 1)],
               terrain_cells=cell_rows("g", dem=[[1, 1, 1]], dirs=[[1, 1, 1]], width=[[100.0, -9999.0, 0.0]]))
    got = rows_by_xy(terrain.channel_depth(spark, f), "depth")
    assert list(got) == [(0, 0)]
    assert got[(0, 0)][0] == pytest.approx(4.356937, abs=1e-6)


def test_lake_area_filter_is_strict(spark, folder):
    lakes = [{"lake_id": i, "lake_area": a, "geom": [square(0.1 * i, 1.0, 0.01)], "updated_at": T0}
             for i, a in enumerate([9.9, 10.0, 10.1, None])]
    f = folder(lakes=lakes + [dict(lakes[2])])
    got = [r["lake_id"] for r in areas.filter_lakes_by_area(spark, f, 10.0).collect()]
    assert got == [2]


def test_neighbours_meet_across_squares_in_one_shuffle_of_the_cells(spark):
    places = [(x, y) for x in (254, 255, 256, 257) for y in (255, 256) if (x, y) != (256, 256)]
    cells = spark.createDataFrame([("g", x, y) for x, y in places], "grid_id string, x long, y long")
    pairs = neighbour_pairs(cells.selectExpr("*", "300L AS gw", "300L AS gh"))
    want = {(x, y, x + dx, y + dy, i + 1) for x, y in places for i, (dx, dy) in enumerate(NEIGHBOUR_OFFSETS) if (x + dx, y + dy) in places}
    got = [(r.x, r.y, r.nx, r.ny, r.nb_order) for r in pairs.collect()]
    assert len(got) == len(want) and set(got) == want
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
