"""Grid addressing: cell ids, bounds and the six-term affine transform.

A grid's transform is ``[lon0, dlon, rot1, lat0, rot2, -dlat]``; cell ``(x, y)``
has its top-left corner at ``(t0 + x*t1 + y*t2, t3 + x*t4 + y*t5)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def t(i: int, transform: str = "transform") -> Column:
    return F.col(transform)[i]


def corner_lon(x: Column, y: Column, transform: str = "transform") -> Column:
    return t(0, transform) + x * t(1, transform) + y * t(2, transform)


def corner_lat(x: Column, y: Column, transform: str = "transform") -> Column:
    return t(3, transform) + x * t(4, transform) + y * t(5, transform)


def centre_lon(x: Column, y: Column, transform: str = "transform") -> Column:
    return t(0, transform) + (x + 0.5) * t(1, transform) + (y + 0.5) * t(2, transform)


def centre_lat(x: Column, y: Column, transform: str = "transform") -> Column:
    return t(3, transform) + (x + 0.5) * t(4, transform) + (y + 0.5) * t(5, transform)


def cell_id(x: Column, y: Column, width: Column) -> Column:
    """Row-major id ``y * width + x`` of an in-grid cell."""
    return y * width + x


def in_grid(x: Column, y: Column, width: Column, height: Column) -> Column:
    return (x >= 0) & (x < width) & (y >= 0) & (y < height)


def grid_defs(grids):
    """One row per grid with the columns the operators use (gw, gh, transform)."""
    return grids.select(
        "grid_id",
        F.col("width").cast("long").alias("gw"),
        F.col("height").cast("long").alias("gh"),
        "transform",
        F.col("nodata").cast("double").alias("nodata"),
    )
