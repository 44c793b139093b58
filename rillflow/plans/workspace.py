"""Shared intermediate tables of one job, computed once and reused.

A job asks the workspace for what it needs (current cells, the flow graph,
accumulation, lake water, ...).  Results reused several times are written to
the shared checkpoint folder, which cuts lineage and makes later stages
restart from them after an executor loss.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.grid import grid_defs
from ..operators import flow, lakes as lake_ops
from ..operators.spatial import row_spans
from ..session import cut_lineage, expect_cell_tables
from ..sources import basins, lakes as lake_src, points, runs, terrain
from ..sources import frames as frame_src
from ..tables import TableSet


class Workspace:
    def __init__(self, spark: SparkSession, folder: str):
        expect_cell_tables(spark)
        self.spark = spark
        self.t = TableSet(spark, folder)

    # -- terrain -------------------------------------------------------------
    @cached_property
    def grids(self) -> DataFrame:
        return self.t.grids

    @cached_property
    def grid_defs(self) -> DataFrame:
        return grid_defs(self.grids)

    @cached_property
    def cells(self) -> DataFrame:
        """Current cells (not materialised; for single-pass jobs)."""
        return terrain.current_cells(self.t.terrain_cells, self.grids)

    @cached_property
    def cells_ck(self) -> DataFrame:
        """Current cells materialised once for jobs that read them repeatedly."""
        return cut_lineage(self.cells)

    @cached_property
    def graph(self) -> DataFrame:
        return cut_lineage(flow.flow_graph(self.cells_ck))

    @cached_property
    def acc(self) -> DataFrame:
        """grid_id, cell, x, y, acc over counted cells."""
        return cut_lineage(flow.flow_accumulation(self.graph))

    @cached_property
    def basins_graph(self) -> DataFrame:
        return cut_lineage(flow.drainage_basins(self.graph))

    def stream_cells(self, threshold: float) -> DataFrame:
        return self.acc.where(F.col("acc") >= F.lit(threshold))

    # -- lakes ---------------------------------------------------------------
    @cached_property
    def lakes(self) -> DataFrame:
        return lake_src.distinct_lakes(self.t.lakes)

    def lake_spans(self, area: float | None = None) -> DataFrame:
        """Runs of cells in a row that lie in a lake: grid_id, y, x0, x1, lake_id."""
        lk = self.lakes if area is None else lake_src.filter_by_area(self.lakes, area)
        return row_spans(lake_src.with_bbox(lk), self.grid_defs, ["lake_id"])

    @cached_property
    def lake_cover_all(self) -> DataFrame:
        return cut_lineage(self.lake_spans().select("grid_id", F.explode(F.sequence("x0", "x1")).alias("x"), "y", "lake_id"))

    @cached_property
    def water(self) -> DataFrame:
        return cut_lineage(lake_ops.water_cells(self.lake_cover_all, self.grids))

    @cached_property
    def labels(self) -> DataFrame:
        return cut_lineage(lake_ops.label_lakes(self.water))

    @cached_property
    def outline(self) -> DataFrame:
        return cut_lineage(lake_ops.lake_outline(self.labels, self.cells_ck, self.grids))

    @cached_property
    def outlets(self) -> DataFrame:
        return cut_lineage(lake_ops.lake_outlets(self.outline, self.acc))

    @cached_property
    def ranks(self) -> DataFrame:
        return lake_ops.rank_lakes(self.outlets)

    def inflows(self, slope_th: float) -> DataFrame:
        return cut_lineage(lake_ops.inflow_cells(self.outline, self.acc, self.graph, self.water, self.cells_ck, slope_th))

    def groups(self, slope_th: float) -> DataFrame:
        return cut_lineage(lake_ops.group_inflows(self.inflows(slope_th), self.acc, self.grids, slope_th))

    def hillslopes(self, slope_th: float) -> DataFrame:
        ids = lake_ops.hillslope_ids(self.groups(slope_th), self.ranks)
        return cut_lineage(lake_ops.hillslopes(self.graph, self.water, ids))

    def growth_streams(self, threshold: float) -> DataFrame:
        """Cells that lakes may grow along, with their direction."""
        return self.cells_ck.join(self.stream_cells(threshold).select("grid_id", "cell"), ["grid_id", "cell"], "left_semi").select(
            "grid_id", "x", "y", "dir")

    def revised_water(self, threshold: float) -> DataFrame:
        return lake_ops.revise_lakes(self.water, self.growth_streams(threshold))

    # -- basins and points ----------------------------------------------------
    def basins(self, level: int | None) -> DataFrame:
        return basins.basin_catalog(self.t.basin_files, level)

    @cached_property
    def points(self) -> DataFrame:
        return points.read_points(self.t.query_points)

    # -- runs and frames -----------------------------------------------------
    @cached_property
    def runs(self) -> DataFrame:
        return runs.current_runs(self.t.model_runs)

    @cached_property
    def frames(self) -> DataFrame:
        return frame_src.read_depth_frames(self.t.depth_files)
