"""Per-cell operators: reclassification, georeferencing, neighbours, flow steps."""

from __future__ import annotations

import json
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.grid import centre_lat, centre_lon, corner_lat, corner_lon, in_grid
from . import tiles

# Hydraulic geometry depth = r * width ** p.
DEPTH_R = 0.12
DEPTH_P = 0.78


def layer_value(cells: DataFrame, layer: str):
    if layer not in ("dem", "width", "dir"):
        raise ValueError(f"unknown layer {layer!r}")
    return F.col(layer).cast("double")


def reclassify_values(cells: DataFrame, rules: DataFrame, rule_set: str, layer: str = "dir") -> DataFrame:
    """First list rule (by priority) containing the value gives the new value.

    The rule lists are exploded to (value -> new_value of the lowest
    priority) and equi-joined to the cells; Spark picks the join by the
    lookup's size.
    """
    r = rules.where((F.col("rule_set") == rule_set) & F.col("match_values").isNotNull()).dropDuplicates(
        ["rule_set", "priority"]
    )
    lookup = r.select("priority", "new_value", F.explode("match_values").alias("match")).groupBy("match").agg(
        F.min_by("new_value", "priority").alias("mapped")
    )
    c = cells.select("grid_id", "x", "y", layer_value(cells, layer).alias("value"))
    j = c.join(lookup, c["value"] == lookup["match"], "left")
    return j.select("grid_id", "x", "y", "value",
                    F.when(F.col("value").isNull(), None).otherwise(F.coalesce("mapped", "value")).alias("new_value"))


def reclassify_ranges(cells: DataFrame, rules: DataFrame, rule_set: str, layer: str = "dem") -> DataFrame:
    """First range rule (by priority) with ``minimum <= v <= maximum`` gives the class; 0 becomes NULL."""
    r = rules.where(
        (F.col("rule_set") == rule_set) & F.col("minimum").isNotNull() & F.col("maximum").isNotNull()
    ).dropDuplicates(["rule_set", "priority"]).orderBy("priority").select("minimum", "maximum", "new_value")
    v = layer_value(cells, layer)
    # One constant list of rules, whatever their number; a cell takes the first that holds its value.
    listed = F.from_json(F.lit(json.dumps([row.asDict() for row in r.collect()])),
                         "array<struct<minimum:double,maximum:double,new_value:double>>")
    hit = F.get(F.filter(listed, lambda rule: (v >= rule["minimum"]) & (v <= rule["maximum"])), F.lit(0))
    expr = F.when(hit.isNull(), v).otherwise(hit["new_value"])
    new = F.when(v.isNull(), None).otherwise(expr)
    return cells.select("grid_id", "x", "y", v.alias("value"), F.when(new != 0, new).alias("new_value"))


def channel_depth(cells: DataFrame, r: float = DEPTH_R, p: float = DEPTH_P) -> DataFrame:
    w = F.col("width")
    return cells.where(w.isNotNull() & (w > 0)).select("grid_id", "x", "y", "width",
                                                       (F.lit(r) * F.pow(w, F.lit(p))).alias("depth"))


def georeference(cells: DataFrame) -> DataFrame:
    x, y = F.col("x"), F.col("y")
    return cells.select(
        "grid_id", "x", "y",
        corner_lon(x, y).alias("lon"), corner_lat(x, y).alias("lat"),
        centre_lon(x, y).alias("clon"), centre_lat(x, y).alias("clat"),
    )


def flow_steps(cells: DataFrame) -> DataFrame:
    """Cells with a direction and the coordinates of their down cell."""
    d = F.col("dir")
    return cells.where(d.isNotNull()).select(
        "*",
        (F.col("x") + codes.code_dx(d)).alias("down_x"),
        (F.col("y") + codes.code_dy(d)).alias("down_y"),
        codes.step_length(d).alias("step_len"),
    )


def flow_edges(cells: DataFrame) -> DataFrame:
    """Each directed cell's down cell, whether it exists, and the elevation drop."""
    s = flow_steps(cells).select("grid_id", "x", "y", "dir", "dem", "down_x", "down_y", "step_len")
    tgt = cells.select("grid_id", F.col("x").alias("down_x"), F.col("y").alias("down_y"),
                       F.col("dem").alias("down_dem"), F.lit(True).alias("down_exists"))
    j = s.join(tgt, ["grid_id", "down_x", "down_y"], "left")
    return j.select(
        "grid_id", "x", "y", "dir", "down_x", "down_y", "step_len",
        F.coalesce("down_exists", F.lit(False)).alias("down_exists"),
        (F.col("dem") - F.col("down_dem")).alias("drop"),
    )


def directions_between(pairs: DataFrame) -> DataFrame:
    """Add dir and dir_raw, the flow direction codes from (from_x, from_y) to (to_x, to_y), to pairs of cells."""
    code = codes.code_between(F.col("to_x") - F.col("from_x"), F.col("to_y") - F.col("from_y"))
    return pairs.withColumn("dir", code).withColumn("dir_raw", codes.raw_direction(F.col("dir")))


def _pairs_by_square(cells: DataFrame) -> DataFrame:
    def look(rows: pa.Table, there: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        return {"around": sum(there[at + dy * (tiles.SIDE + 2) + dx].astype(np.int32) << i for i, (dx, dy) in enumerate(codes.NEIGHBOUR_OFFSETS))}

    # Bit i of ``around`` tells whether the neighbour of order i + 1 is there.
    found = tiles.with_neighbours(cells, look, "around int")
    near = F.filter(codes.neighbour_offsets(), lambda o: F.col("around").bitwiseAND(F.pow(F.lit(2), o["nb_order"] - 1).cast("int")) != 0)
    return found.select("grid_id", "x", "y", F.explode(near).alias("o")).select(
        "grid_id", (F.col("x") + F.col("o.dx")).alias("nx"), (F.col("y") + F.col("o.dy")).alias("ny"), "x", "y",
        F.col("o.nb_order").alias("nb_order"), F.col("o.code").alias("code"))


def neighbour_pairs(cells: DataFrame, targets: DataFrame | None = None, carry: list[str] | None = None) -> DataFrame:
    """In-grid 8-neighbour pairs: grid_id, x, y, nx, ny, nb_order, code.

    Pairs run from ``cells`` (which carry gw, gh) to ``targets`` (default the
    same cells).  ``carry`` names target columns to bring along as ``n_<name>``.
    Pairs of the same cells are found square by square, so that each cell is
    shuffled once.  Otherwise each cell is exploded to its 8 offsets and
    equi-joined to the targets.
    """
    carry = carry or []
    if targets is None and not carry:
        return _pairs_by_square(cells.select("grid_id", "x", "y"))
    a = cells.select("grid_id", "x", "y", "gw", "gh", F.explode(codes.neighbour_offsets()).alias("o")).select(
        "grid_id", "x", "y", F.col("o.nb_order").alias("nb_order"), F.col("o.code").alias("code"),
        (F.col("x") + F.col("o.dx")).alias("nx"), (F.col("y") + F.col("o.dy")).alias("ny"), "gw", "gh",
    ).where(in_grid(F.col("nx"), F.col("ny"), F.col("gw"), F.col("gh")))
    targets = cells if targets is None else targets
    b = targets.select("grid_id", F.col("x").alias("nx"), F.col("y").alias("ny"),
                     *[F.col(c).alias(f"n_{c}") for c in carry])
    return a.join(b, ["grid_id", "nx", "ny"]).drop("gw", "gh")


def union_all(dfs):
    return reduce(lambda a, b: a.unionByName(b), dfs)
