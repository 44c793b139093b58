"""Spatial joins, spans and basin documents: hand-made shapes against plain geometry."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from raw_tables import CELL, LAT0, T0, grid_row, square
from rillflow.operators import spatial
from rillflow.plans import areas
from rillflow.sources import basins

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def ring(x0, y0, x1, y1):
    return [{"x": float(x), "y": float(y)} for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1))]


def boxes(spark, name, rows):
    return spark.createDataFrame([(f"{name}{i}", r) for i, r in enumerate(rows)], f"{name} string, {name}box struct<xmin:double,ymin:double,xmax:double,ymax:double>")


def test_boxes_of_all_sizes_meet_once(spark):
    rng = random.Random(4)

    def some(n):
        for _ in range(n):
            side = 10.0 ** rng.uniform(-5, 1.5)
            x, y = rng.uniform(-20, 20), rng.uniform(-20, 20)
            yield x, y, x + side, y + side * rng.random()

    a, b = [(0.0, 0.0, 0.0, 0.0), (-180.0, -90.0, 180.0, 90.0), *some(60)], [(0.0, 0.0, 1.0, 1.0), (-1.0, -1.0, 0.0, 0.0), *some(60)]
    got = sorted((r["a"], r["b"]) for r in spatial.bbox_pairs(boxes(spark, "a", a), boxes(spark, "b", b), "abox", "bbox").collect())
    assert got == sorted((f"a{i}", f"b{k}") for i, p in enumerate(a) for k, q in enumerate(b)
                         if p[0] <= q[2] and q[0] <= p[2] and p[1] <= q[3] and q[1] <= p[3])


def test_points_in_overlapping_holes_are_out(spark):
    """A continent with two overlapping holes, and a pond in one table."""
    shapes = [("land", [[ring(0, 0, 40, 40), ring(10, 10, 20, 20), ring(15, 15, 25, 25)]]), ("pond", [[ring(17, 17, 17.001, 17.001)]])]
    polys = spark.createDataFrame(shapes, f"basin_id string, geom {GEOM}")
    polys = polys.withColumn("bbox", basins.bbox(F.col("geom")))
    places = {"both holes": (17.5, 17.5), "one hole": (11, 11), "hole edge": (10, 12), "land": (5, 5), "corner": (0, 0), "pond": (17.0005, 17.0005), "sea": (41, 5)}
    pts = spark.createDataFrame([(n, float(x), float(y)) for n, (x, y) in places.items()], "name string, lon double, lat double")
    got = spatial.points_in_polygons(pts, polys, ["name"], ["basin_id"]).collect()
    assert sorted(map(tuple, got)) == [("corner", "land"), ("hole edge", "land"), ("land", "land"), ("pond", "pond")]


def test_spans_join_parts_of_one_feature(spark):
    """Parts that overlap or touch make one span; a hole splits it."""
    shapes = [("a", [[ring(0, 0, 3, 2)], [ring(2, 0, 5, 1)]]), ("b", [[ring(0, 0, 600, 3), ring(300, 0, 301, 3)]])]
    features = spark.createDataFrame(shapes, f"k string, geom {GEOM}").withColumn("bbox", basins.bbox(F.col("geom")))
    grids = spark.createDataFrame([("g", 500, 4, [0.0, 1.0, 0.0, 4.0, 0.0, -1.0])], "grid_id string, gw long, gh long, transform array<double>")
    spans = spatial.row_spans(features, grids, ["k"])
    rows = sorted((r["k"], r["y"], r["x0"], r["x1"]) for r in spans.collect())
    assert rows == [("a", 2, 0, 2), ("a", 3, 0, 4), *[("b", y, *x) for y in (1, 2, 3) for x in ((0, 299), (301, 499))]]
    shared = spatial.shared_spans(spans.where("k = 'b'").withColumnRenamed("k", "j"), spans)
    assert shared.where("k = 'b'").agg(F.sum(F.col("x1") - F.col("x0") + 1)).first()[0] == 3 * 499
    cells = spark.range(500).select(F.lit("g").alias("grid_id"), F.col("id").alias("x"), F.lit(3).cast("long").alias("y"))
    assert spatial.cells_in_spans(cells, spans).count() == 5 + 499


def document(features):
    return {"path": "lv7/70.geojson", "body": json.dumps({"type": "FeatureCollection", "features": features}), "modified_at": T0}


def feature(lon, lat, r=0.02):
    return {"type": "Feature", "properties": {"area": 1}, "geometry": {"type": "Polygon", "coordinates": [[[p["x"], p["y"]] for p in square(lon, lat, r)[0]]]}}


def test_very_long_documents_are_read(spark):
    """A body of 60 million characters, far beyond what a variant value holds."""
    text = json.dumps(feature(1, 1)).replace('"area": 1', '"note": "@"').split("@")
    files = spark.range(1).select(F.lit("lv7/70.geojson").alias("path"), F.concat(F.lit(text[0]), F.repeat(F.lit("x"), F.col("id").cast("int") + 60_000_000), F.lit(text[1])).alias("body"),
                                  F.lit(T0).alias("modified_at"))
    assert basins.catalog_with_rejects(files).select("basin_id", "reason").first() == ("70", None)


def upload(*lines):
    return [{"batch_id": "b", "line_no": i, "line": line, "uploaded_at": T0} for i, line in enumerate(["name,lat,lon", *lines])]


def test_lake_parts_count_cells(spark, folder):
    """A lake of 2 x 1 cells, half of it in the basin."""
    lake = {"lake_id": 1, "lake_area": 5.0, "geom": [[ring(0, LAT0 - CELL, 2 * CELL, LAT0)]], "updated_at": T0 + dt.timedelta(1)}
    basin = document([feature(CELL / 2, LAT0 - CELL / 2, CELL / 2)])
    got = areas.clip_lakes(spark, folder(grids=[grid_row("g", 4, 4)], lakes=[lake], basin_files=[basin])).collect()
    assert [(r["basin_id"], r["lake_id"], r["cells"]) for r in got] == [("70", 1, 1)]
