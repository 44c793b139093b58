"""Planar polygon geometry as column expressions.

Geometries are ``array<array<array<struct<x double, y double>>>>``: polygons,
rings, vertices (x longitude, y latitude).  Rings are closed implicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GEOM_TYPE = "array<array<array<struct<x:double,y:double>>>>"
BBOX_TYPE = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"


def _all_vertices(geom: Column) -> Column:
    return F.flatten(F.flatten(geom))


def bbox(geom: Column) -> Column:
    """Bounding box over every vertex of every ring."""
    v = _all_vertices(geom)
    return F.struct(
        F.array_min(F.transform(v, lambda p: p["x"])).alias("xmin"),
        F.array_min(F.transform(v, lambda p: p["y"])).alias("ymin"),
        F.array_max(F.transform(v, lambda p: p["x"])).alias("xmax"),
        F.array_max(F.transform(v, lambda p: p["y"])).alias("ymax"),
    )


def vertex_count(geom: Column) -> Column:
    return F.size(_all_vertices(geom))


def coords_to_geom(coords: Column) -> Column:
    """``[[[[lon, lat], ...]]]`` number arrays to the struct geometry."""
    return F.transform(
        coords,
        lambda poly: F.transform(
            poly, lambda ring: F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))
        ),
    )


def explode_edges(df: DataFrame, geom: str = "geom", keep: list[str] | None = None) -> DataFrame:
    """One row per ring edge: keep..., poly_no, ring_no, x1, y1, x2, y2.

    The closing edge from the last vertex back to the first is always added;
    for rings that are already closed it has zero length and never counts.
    """
    keep = keep or []
    polys = df.select(*keep, F.posexplode(geom).alias("poly_no", "poly"))
    rings = polys.select(*keep, "poly_no", F.posexplode("poly").alias("ring_no", "ring")).where(F.size("ring") >= 2)
    n = F.size("ring")
    edges = rings.select(
        *keep,
        "poly_no",
        "ring_no",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), n - 1),
                lambda i: F.struct(
                    F.col("ring")[i]["x"].alias("x1"),
                    F.col("ring")[i]["y"].alias("y1"),
                    F.col("ring")[F.pmod(i + 1, n)]["x"].alias("x2"),
                    F.col("ring")[F.pmod(i + 1, n)]["y"].alias("y2"),
                ),
            )
        ).alias("e"),
    )
    return edges.select(*keep, "poly_no", "ring_no", "e.x1", "e.y1", "e.x2", "e.y2")
