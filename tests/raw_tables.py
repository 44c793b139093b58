"""Raw tables built from small hand-made rows, shared by the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

RAW_SCHEMAS = {
    "terrain_cells": pa.schema([("grid_id", pa.string()), ("tile_x", pa.int32()), ("tile_y", pa.int32()),
                                ("x", pa.int64()), ("y", pa.int64()), ("dem", pa.float64()),
                                ("dir_raw", pa.int32()), ("width", pa.float64()), ("ingested_at", pa.timestamp("us"))]),
    "grids": pa.schema([("grid_id", pa.string()), ("width", pa.int64()), ("height", pa.int64()),
                        ("transform", pa.list_(pa.float64())), ("crs", pa.string()), ("nodata", pa.float64())]),
    "lakes": pa.schema([("lake_id", pa.int64()), ("lake_name", pa.string()), ("lake_area", pa.float64()),
                        ("geom", pa.list_(pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))))),
                        ("updated_at", pa.timestamp("us"))]),
    "basin_files": pa.schema([("path", pa.string()), ("body", pa.string()), ("modified_at", pa.timestamp("us"))]),
    "query_points": pa.schema([("batch_id", pa.string()), ("line_no", pa.int32()), ("line", pa.string()),
                               ("uploaded_at", pa.timestamp("us"))]),
    "model_runs": pa.schema([("run_id", pa.string()), ("grid_id", pa.string()), ("basin_id", pa.string()),
                             ("rain_mm_h", pa.float64()), ("date_begin", pa.timestamp("us")),
                             ("date_end", pa.timestamp("us")), ("step_minutes", pa.int32()),
                             ("file_naming", pa.string()), ("status", pa.string()), ("submitted_at", pa.timestamp("us"))]),
    "depth_files": pa.schema([("run_id", pa.string()), ("file_name", pa.string()), ("body", pa.string()),
                              ("received_at", pa.timestamp("us"))]),
    "value_rules": pa.schema([("rule_set", pa.string()), ("priority", pa.int32()), ("minimum", pa.float64()),
                              ("maximum", pa.float64()), ("match_values", pa.list_(pa.float64())),
                              ("new_value", pa.float64())]),
}

T0 = dt.datetime(2025, 3, 1, 0, 0)
CELL = 0.01
LAT0 = 10.0


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write raw tables (lists of row dicts) as ``<folder>/<name>.parquet``.

    Tables not given are written empty, so every job finds its inputs.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), folder / f"{name}.parquet")
    return str(folder)


def grid_row(grid_id: str, w: int, h: int) -> dict:
    return {"grid_id": grid_id, "width": w, "height": h, "transform": [0.0, CELL, 0.0, LAT0, 0.0, -CELL],
            "crs": "EPSG:4326", "nodata": -9999.0}


def cell_rows(grid_id: str, dem=None, dirs=None, width=None, when=T0) -> list[dict]:
    """Terrain rows from row-major lists of lists (``None`` cells are left out)."""
    base = dem if dem is not None else dirs
    rows = []
    for y, line in enumerate(base):
        for x, _ in enumerate(line):
            d = dem[y][x] if dem is not None else 0.0
            r = dirs[y][x] if dirs is not None else 0
            if d is None or r is None:
                continue
            rows.append({"grid_id": grid_id, "tile_x": x // 256, "tile_y": y // 256, "x": x, "y": y,
                         "dem": float(d), "dir_raw": int(r),
                         "width": None if width is None else width[y][x], "ingested_at": when})
    return rows


def square(cx: float, cy: float, r: float) -> list[list[dict]]:
    """A polygon (one ring) of a square around a map point."""
    ring = [(cx - r, cy - r), (cx + r, cy - r), (cx + r, cy + r), (cx - r, cy + r), (cx - r, cy - r)]
    return [[{"x": a, "y": b} for a, b in ring]]


def cell_square(x: int, y: int) -> list[list[dict]]:
    """A small square around the centre of grid cell (x, y)."""
    return square((x + 0.5) * CELL, LAT0 - (y + 0.5) * CELL, 0.4 * CELL)
