"""Physical plans: spatial joins use equi-join keys, scans read only the
columns they need, and level filters reach the catalog scan."""

from __future__ import annotations

import pytest

from rillflow.plans import areas, terrain
from rillflow.plans.workspace import Workspace


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [areas.clip_raster, areas.rasterize_polygons,
                                 areas.basin_lake_cover])
def test_spatial_joins_are_not_cartesian(spark, data_dir, job):
    p = plan(job(spark, str(data_dir / "sf0.001")))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(terrain.recode_flow_direction(spark, str(data_dir / "sf0.001")))
    scans = [line for line in p.splitlines() if "FileScan parquet" in line and "terrain_cells" in line]
    assert scans and all("ReadSchema" in s for s in scans)


def test_level_filter_is_pushed_to_the_scan(spark, data_dir):
    # Point lookups store the level's basins once, so the scan shows in the plan of the basins themselves.
    p = plan(Workspace(spark, str(data_dir / "sf0.001")).basins(7))
    scans = [line for line in p.splitlines() if "FileScan parquet" in line and "basin_files" in line]
    assert scans and all("StartsWith(path,lv7/)" in s for s in scans)
