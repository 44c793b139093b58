"""Current-cell jobs against their reference SQL, run by DuckDB over the same
raw tables, on the generated tables and on the copy with odd rows."""

from __future__ import annotations

import math

import duckdb
import pytest

from rillflow.plans import terrain

RAW = ["terrain_cells", "grids", "basin_files", "lakes", "query_points", "model_runs", "depth_files", "value_rules"]

CASES = [
    (terrain.ingest_raster_tiles, terrain.CURRENT_CELL_TABLE_SQL),
    (terrain.recode_flow_direction, terrain.RECODED_DIRECTIONS_SQL),
    (terrain.georeference_cells, terrain.CELL_COORDINATES_SQL),
    (terrain.channel_depth, terrain.CHANNEL_DEPTHS_SQL),
    (terrain.terrain_quality_report, terrain.TERRAIN_QUALITY_SQL),
]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def same(a, b):
    return sorted(tuple(map(norm, r)) for r in a) == sorted(tuple(map(norm, r)) for r in b)


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, sub, job, sql):
    folder = str(data_dir / sub)
    got = [tuple(r) for r in job(spark, folder).collect()]
    want = duck_rows(folder, sql)
    assert len(got) == len(want)
    assert same(got, want)
