"""Spatial joins without a spatial library: key equi-joins plus exact tests.

Catalyst cannot derive spatial join keys, so every spatial join here first
maps both sides onto squares of a quadtree (an equi-join key), then applies
the exact planar predicate.  A box lies on squares about as large as itself,
so a continent and a pond in one table have at most four keys each.  Polygons
meet grids as spans of cells in a row, never as lists of cells.  No join is a
cartesian product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import explode_edges
from ..session import cut_lineage

# Squares of depth d have sides of 2^-d degrees: from half the globe to far below a millimetre.
DEPTHS = (-9, 30)
# Cells and spans of a row meet in pieces of this many columns.
SPAN_PIECE = 256


def _depth(box: Column) -> Column:
    """Depth of the squares that a box of this size is laid on."""
    side = F.greatest(box["xmax"] - box["xmin"], box["ymax"] - box["ymin"], F.lit(2.0 ** -DEPTHS[1]))
    return F.greatest(F.floor(-F.log2(side)), F.lit(DEPTHS[0])).cast("int")


def _squares(df: DataFrame, box: str, depths: Column, prefix: str) -> DataFrame:
    """One row for every square of the given depths that the box touches."""
    b, scale = F.col(box), F.pow(F.lit(2.0), F.col(f"{prefix}d"))
    side = lambda lo, hi: F.explode(F.sequence(F.floor(lo * scale), F.floor(hi * scale)))
    found = df.withColumn(f"{prefix}d", F.explode(depths))
    return found.withColumn(f"{prefix}x", side(b["xmin"], b["xmax"])).withColumn(f"{prefix}y", side(b["ymin"], b["ymax"]))


def _depths_of(df: DataFrame, box: str) -> Column:
    """The depths in use, of which there are at most a few dozen whatever the table's size."""
    found = sorted(r[0] for r in df.select(_depth(F.col(box))).distinct().collect() if r[0] is not None)
    return F.array(*[F.lit(d) for d in found]) if found else F.array().cast("array<int>")


def bbox_pairs(left: DataFrame, right: DataFrame, lbox: str, rbox: str) -> DataFrame:
    """Pairs of rows whose bounding boxes intersect, edges included.

    The smaller box of a pair is looked up on the squares of the larger one.  A
    pair is kept only in the square holding the lower-left corner of the
    intersection, so no distinct is needed.
    """
    lb, rb = F.col(lbox), F.col(rbox)
    overlap = (lb["xmin"] <= rb["xmax"]) & (rb["xmin"] <= lb["xmax"]) & (lb["ymin"] <= rb["ymax"]) & (rb["ymin"] <= lb["ymax"])
    scale = F.pow(F.lit(2.0), F.col("_ld"))
    owner = (F.floor(F.greatest(lb["xmin"], rb["xmin"]) * scale) == F.col("_lx")) & (
        F.floor(F.greatest(lb["ymin"], rb["ymin"]) * scale) == F.col("_ly"))
    same = (F.col("_ld") == F.col("_rd")) & (F.col("_lx") == F.col("_rx")) & (F.col("_ly") == F.col("_ry"))

    def met(ldepths: Column, rdepths: Column) -> DataFrame:
        joined = _squares(left, lbox, ldepths, "_l").join(_squares(right, rbox, rdepths, "_r"), same)
        return joined.where(overlap & owner).drop("_ld", "_lx", "_ly", "_rd", "_rx", "_ry")

    larger_right = met(F.filter(_depths_of(right, rbox), lambda d: d <= _depth(lb)), F.array(_depth(rb)))
    larger_left = met(F.array(_depth(lb)), F.filter(_depths_of(left, lbox), lambda d: d < _depth(rb)))
    return larger_right.unionByName(larger_left)


def points_in_polygons(points: DataFrame, polys: DataFrame, point_key: list[str], poly_key: list[str],
                       edges_count: bool = True) -> DataFrame:
    """All (point, polygon feature) pairs where the point is inside or, with ``edges_count``, on the boundary.

    ``points`` has point_key + lon, lat; ``polys`` has poly_key + geom, bbox.
    With ``edges_count`` a point is in a polygon when it is inside or on the
    outer ring and not strictly inside any hole; otherwise it must lie off
    all edges and inside by the even-odd rule over all rings.  Candidates come
    from a join of bounding boxes; the exact test joins each candidate only
    with the edges in its own slab of the polygon's height.
    """
    box = F.col("bbox")
    polys = cut_lineage(polys.select(*poly_key, "geom", "bbox", F.greatest(F.ceil(F.sqrt(F.size(F.flatten(F.flatten("geom"))))), F.lit(1)).alias("slabs")))
    slab_of = lambda y: F.when(box["ymax"] > box["ymin"], F.floor((y - box["ymin"]) / (box["ymax"] - box["ymin"]) * F.col("slabs"))).otherwise(F.lit(0))
    pts = points.select(*point_key, "lon", "lat", F.struct(F.col("lon").alias("xmin"), F.col("lat").alias("ymin"), F.col("lon").alias("xmax"),
                                                           F.col("lat").alias("ymax")).alias("pbox"))
    cands = bbox_pairs(pts, polys.select(*poly_key, "bbox", "slabs"), "pbox", "bbox").select(
        *point_key, *poly_key, "lon", "lat", slab_of(F.col("lat")).alias("slab"))
    edges = explode_edges(polys, "geom", [*poly_key, "bbox", "slabs"]).withColumn(
        "slab", F.explode(F.sequence(slab_of(F.least("y1", "y2")), slab_of(F.greatest("y1", "y2"))))).drop("bbox", "slabs")
    j = cands.join(edges, poly_key + ["slab"])
    px, py = F.col("lon"), F.col("lat")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    on_edge = (
        ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0)
        & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
        & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    )
    straddles = (y1 > py) != (y2 > py)
    crosses = straddles & (px < x1 + (py - y1) * (x2 - x1) / F.when(straddles, y2 - y1))
    rings = j.groupBy(*point_key, *poly_key, "poly_no", "ring_no").agg(
        F.bool_or(on_edge).alias("touch"), (F.count(F.when(crosses, 1)) % 2 == 1).alias("odd"))
    outer, touch, odd = F.col("ring_no") == 0, F.col("touch"), F.col("odd")
    if edges_count:
        found = F.bool_or(outer & (touch | odd)) & ~F.bool_or(~outer & odd & ~touch)
    else:
        found = ~F.bool_or(touch) & (F.count_if(odd) % 2 == 1)
    inside = rings.groupBy(*point_key, *poly_key, "poly_no").agg(found.alias("inside")).where("inside")
    return inside.select(*point_key, *poly_key).distinct()


def _merged(spans: Column) -> Column:
    """Sorted spans with those that overlap or touch made one."""
    def add(done, span):
        last = F.element_at(done, -1)
        return F.when(span["x0"] <= last["x1"] + 1, F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["x0"].alias("x0"), F.greatest(last["x1"], span["x1"]).alias("x1"))))).otherwise(
            F.concat(done, F.array(span)))
    return F.when(F.size(spans) == 1, spans).otherwise(F.aggregate(F.slice(spans, 2, F.size(spans)), F.slice(spans, 1, 1), add))


def row_spans(features: DataFrame, grids: DataFrame, key: list[str]) -> DataFrame:
    """Runs of cells in a grid row whose centres lie strictly inside a feature: grid_id, y, x0, x1, key...

    ``features`` has key + geom + bbox; ``grids`` has grid_id, gw, gh,
    transform (north-up: t2 = t4 = 0).  Scanline fill: every polygon edge is
    exploded onto the cell rows whose centre line it crosses (half-open in
    y), and the sorted crossings of a (feature, polygon, row) are paired.
    Work is proportional to the edges' rows, never to cells.  Features that
    share a key but differ in shape are filled on their own; spans of one key
    never overlap.
    """
    named, key = key, [*key, "shape_key"]
    features = features.withColumn("shape_key", F.xxhash64("geom")).dropDuplicates(key)
    g = grids.select("grid_id", "gw", "gh", "transform").withColumn(
        "gbox",
        F.struct(
            F.least(F.col("transform")[0], F.col("transform")[0] + F.col("gw") * F.col("transform")[1]).alias("xmin"),
            F.least(F.col("transform")[3], F.col("transform")[3] + F.col("gh") * F.col("transform")[5]).alias("ymin"),
            F.greatest(F.col("transform")[0], F.col("transform")[0] + F.col("gw") * F.col("transform")[1]).alias("xmax"),
            F.greatest(F.col("transform")[3], F.col("transform")[3] + F.col("gh") * F.col("transform")[5]).alias("ymax"),
        ),
    )
    pairs = bbox_pairs(features.select(*key, "bbox"), g, "bbox", "gbox").select(*key, "grid_id", "gw", "gh", "transform")
    edges = explode_edges(features, "geom", key).join(pairs, key)
    t = F.col("transform")
    fx1 = (F.col("x1") - t[0]) / t[1]
    fx2 = (F.col("x2") - t[0]) / t[1]
    fy1 = (F.col("y1") - t[3]) / t[5]
    fy2 = (F.col("y2") - t[3]) / t[5]
    e = edges.select(*key, "grid_id", "gw", "gh", "poly_no", fx1.alias("fx1"), fy1.alias("fy1"), fx2.alias("fx2"),
                     fy2.alias("fy2"))
    lo = F.greatest(F.ceil(F.least("fy1", "fy2") - 0.5), F.lit(0)).cast("long")
    hi = F.least(F.ceil(F.greatest("fy1", "fy2") - 0.5) - 1, F.col("gh") - 1).cast("long")
    rows = e.where((F.col("fy1") != F.col("fy2")) & (lo <= hi)).withColumn("y", F.explode(F.sequence(lo, hi)))
    c = F.col("y") + 0.5
    xc = F.col("fx1") + (c - F.col("fy1")) * (F.col("fx2") - F.col("fx1")) / (F.col("fy2") - F.col("fy1"))
    crossings = rows.groupBy(*key, "grid_id", "gw", "poly_no", "y").agg(F.array_sort(F.collect_list(xc)).alias("xs"))
    spans = crossings.where(F.size("xs") >= 2).select(
        *key, "grid_id", "gw", "y",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.floor(F.size("xs") / 2).cast("int") - 1),
                lambda i: F.struct(F.col("xs")[2 * i].alias("a"), F.col("xs")[2 * i + 1].alias("b")),
            )
        ).alias("s"),
    )
    x_lo = F.greatest(F.floor(F.col("s.a") - 0.5) + 1, F.lit(0)).cast("long")
    x_hi = F.least(F.ceil(F.col("s.b") - 0.5) - 1, F.col("gw") - 1).cast("long")
    rows = spans.where(x_lo <= x_hi).groupBy("grid_id", "y", *named).agg(
        F.array_sort(F.collect_list(F.struct(x_lo.alias("x0"), x_hi.alias("x1")))).alias("spans"))
    return rows.select("grid_id", "y", *named, F.inline(_merged(F.col("spans"))))


def _pieces(lo: Column, hi: Column) -> Column:
    return F.explode(F.sequence(F.floor(lo / SPAN_PIECE), F.floor(hi / SPAN_PIECE)))


def cells_in_spans(cells: DataFrame, spans: DataFrame) -> DataFrame:
    """Cells that lie in a span, once for each, with the span's other columns."""
    near = spans.withColumn("piece", _pieces(F.col("x0"), F.col("x1")))
    return cells.withColumn("piece", F.floor(F.col("x") / SPAN_PIECE)).join(near, ["grid_id", "y", "piece"]).where(
        F.col("x").between(F.col("x0"), F.col("x1"))).drop("piece", "x0", "x1")


def shared_spans(left: DataFrame, right: DataFrame) -> DataFrame:
    """The common part of every two spans that overlap: grid_id, y, x0, x1 and the other columns of both."""
    other = right.withColumnsRenamed({"x0": "_x0", "x1": "_x1"}).withColumn("piece", _pieces(F.col("_x0"), F.col("_x1")))
    joined = left.withColumn("piece", _pieces(F.col("x0"), F.col("x1"))).join(other, ["grid_id", "y", "piece"])
    joined = joined.withColumns({"x0": F.greatest("x0", "_x0"), "x1": F.least("x1", "_x1")})
    # Spans may meet in several pieces; the one where their common part begins counts.
    return joined.where((F.col("x0") <= F.col("x1")) & (F.floor(F.col("x0") / SPAN_PIECE) == F.col("piece"))).drop("piece", "_x0", "_x1")
