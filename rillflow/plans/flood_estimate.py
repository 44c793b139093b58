"""First flood maps from terrain and rain alone, before or without a simulation.

Each stream link carries the rain that falls on everything upstream of it.  Its
water level is the lowest, in steps of 10 cm above the channel, at which the
link's cross-section carries that much by Manning's formula.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.grid import centre_lat, centre_lon, corner_lat
from ..operators import network, paths
from ..session import cut_lineage
from . import areas
from .workspace import Workspace

KEY = ["grid_id", "cell"]
ROUGHNESS = 0.05
LEAST_SLOPE = 0.0001
STEPS_PER_M = 10


def cell_area() -> Column:
    """Area of cell (x, y) in square metres."""
    bands = F.sin(F.radians(corner_lat(F.col("x"), F.col("y")))) - F.sin(F.radians(corner_lat(F.col("x"), F.col("y") + 1)))
    return F.abs(bands * F.radians(F.col("transform")[1])) * F.lit(float(network.EARTH_RADIUS_M) ** 2)


def carried(step: Column, area: Column, load: Column, length: Column, slope: Column) -> Column:
    """Discharge in m3/s at a water level of ``step``, where cells of ``area`` are wet and ``load`` is the sum of their height times area."""
    volume = F.greatest(step / STEPS_PER_M * area - load, F.lit(0.0))
    return volume / length * F.pow(volume / area, 2 / 3) * F.sqrt(slope) / ROUGHNESS


def link_stages(cells: DataFrame, lines: DataFrame) -> DataFrame:
    """What each link carries as the water rises.

    ``cells``: grid_id, head, height, area.  ``lines``: grid_id, head, length_m,
    slope.  Returns the lines with ``stages``: for each step at which more
    cells get wet, the wet cells' area and load, the last step before the next
    cells get wet, and the discharge there.
    """
    step = F.floor(F.col("height") * STEPS_PER_M) + 1
    # The product may be rounded across a step, so the level itself decides.
    step = F.when(F.col("height") < (step - 1) / STEPS_PER_M, step - 1).when(F.col("height") >= step / STEPS_PER_M, step + 1).otherwise(step)
    rising = cells.groupBy("grid_id", "head", F.greatest(step, F.lit(1)).alias("step")).agg(
        F.sum("area").alias("area"), F.sum(F.col("height") * F.col("area")).alias("load"))
    upward = Window.partitionBy("grid_id", "head").orderBy("step")
    stages = rising.select("grid_id", "head", "step", (F.lead("step").over(upward) - 1).alias("last"),
                           F.sum("area").over(upward).alias("area"), F.sum("load").over(upward).alias("load"))
    sloping = lines.where("slope IS NOT NULL").select("grid_id", "head", "length_m", F.greatest("slope", F.lit(LEAST_SLOPE)).alias("slope"))
    # Above the highest cell the water may rise without end.
    most = F.when(F.col("last").isNull(), float("inf")).otherwise(carried(F.col("last"), F.col("area"), F.col("load"), F.col("length_m"), F.col("slope")))
    return stages.join(sloping, ["grid_id", "head"]).groupBy("grid_id", "head", "length_m", "slope").agg(
        F.array_sort(F.collect_list(F.struct("step", "last", "area", "load", most.alias("most")))).alias("stages"))


def water_level(discharge: Column) -> Column:
    """Lowest level in metres at which a link with ``stages`` carries the discharge."""
    length, slope = F.col("length_m"), F.col("slope")
    stage = F.get(F.filter("stages", lambda s: s["most"] >= discharge), F.lit(0))
    # Within a stage the wet area stays, so the formula can be solved for the level; its neighbours make up for rounding.
    volume = F.pow(discharge * ROUGHNESS / F.sqrt(slope) * length * F.pow(stage["area"], 2 / 3), 3 / 5)
    near = F.ceil((volume + stage["load"]) / stage["area"] * STEPS_PER_M)
    first = F.greatest(stage["step"], near - 1)
    tried = F.sequence(first, F.greatest(first, F.least(near + 1, stage["last"])))
    return F.get(F.filter(tried, lambda k: carried(k, stage["area"], stage["load"], length, slope) >= discharge), F.lit(0)) / STEPS_PER_M


def quick_flood_map(spark: SparkSession, folder: str, threshold: float = 500, level: int = 7) -> DataFrame:
    """Estimated water depth of every wet cell in each model run's basin of ``level``, from the run's hourly rain.

    Streams start at ``threshold`` upstream cells.  Runs of any status count,
    without rain they flood nothing; nor do links without a slope.
    """
    ws = Workspace(spark, folder)
    cells = ws.cells_ck.select(*KEY, "x", "y", "dem", "transform")
    links, members = network.stream_links(ws.graph, ws.acc, cells.select(*KEY, "dem"), threshold=threshold)
    centres = cells.select(*KEY, "x", "y", centre_lon(F.col("x"), F.col("y")).alias("lon"), centre_lat(F.col("x"), F.col("y")).alias("lat"), "dem")
    lines = cut_lineage(network.river_lines(links, members, centres).select("grid_id", "head", "outlet_x", "outlet_y", "length_m", "slope"))

    sized = cut_lineage(ws.graph.join(cells.select(*KEY, "dem", cell_area().alias("area")), KEY))
    marked = sized.join(members.select(*KEY, F.lit(True).alias("mark")), KEY, "left")
    channel = members.join(cells.select(*KEY, F.col("dem").alias("channel_dem")), KEY).select("grid_id", F.col("cell").alias("hit"), "head", "channel_dem")
    above = paths.first_marked(marked, "mark").select(*KEY, "hit").join(channel, ["grid_id", "hit"]).join(sized.select(*KEY, "x", "y", "dem", "area"), KEY)
    above = cut_lineage(above.select("grid_id", "x", "y", "head", (F.col("dem") - F.col("channel_dem")).alias("height"), "area").where("height IS NOT NULL"))
    upstream = paths.upstream_totals(sized, {"upstream_m2": "area"}).select(
        "grid_id", F.col("x").alias("outlet_x"), F.col("y").alias("outlet_y"), "upstream_m2")
    stages = link_stages(above, lines).join(lines.join(upstream, ["grid_id", "outlet_x", "outlet_y"]).select("grid_id", "head", "upstream_m2"), ["grid_id", "head"])

    runs = ws.runs.where("rain_mm_h > 0").select("run_id", "grid_id", "basin_id", "rain_mm_h")
    inside = cut_lineage(areas.basin_cells(ws, level).join(runs.select("grid_id", "basin_id").distinct(), ["grid_id", "basin_id"], "left_semi").select(
        "grid_id", "basin_id", "x", "y").join(above, ["grid_id", "x", "y"]))
    reached = inside.select("grid_id", "basin_id", "head").distinct().join(runs, ["grid_id", "basin_id"]).join(stages, ["grid_id", "head"])
    levels = reached.select("run_id", "grid_id", "basin_id", "head", water_level(F.col("rain_mm_h") / 3.6e6 * F.col("upstream_m2")).alias("level"))
    return inside.join(levels, ["grid_id", "basin_id", "head"]).where("height < level").select(
        "run_id", "grid_id", "x", "y", (F.col("level") - F.col("height")).alias("depth"))
