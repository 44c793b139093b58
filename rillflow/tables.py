"""Access to the raw input tables of one data folder.

Every table is a Parquet dataset ``<folder>/<name>.parquet``.  Jobs name the
columns they need so that Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "terrain_cells",
    "grids",
    "basin_files",
    "lakes",
    "query_points",
    "model_runs",
    "depth_files",
    "value_rules",
)


class TableSet:
    """Lazily opened raw tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.read(name)
        raise AttributeError(name)
