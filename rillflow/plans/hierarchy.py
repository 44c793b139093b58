"""The basin catalog's own downstream links, followed from basin to basin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import jump
from ..session import cut_lineage
from .workspace import Workspace

KEY = ["grid_id", "cell"]


def follow_catalog(basins: DataFrame) -> DataFrame:
    """Where each basin drains to, and all that drains to it.

    ``basins``: level, basin_id and properties, whose ``next_down`` names the
    next basin of the level.  A basin on a circle of links has every basin of
    the circle upstream, itself included; chains that run into a circle have no
    outlet.  Returns level, basin_id, down_basin_id, outlet_basin_id, steps,
    up_basins and up_area_km2.
    """
    area = F.try_element_at("properties", F.lit("area_km2")).try_cast("double")
    finite = area.isNotNull() & ~F.isnan(area) & (F.abs(area) < float("inf"))
    rows = basins.select(F.col("level").cast("string").alias("grid_id"), F.col("basin_id").alias("cell"),
                         F.try_element_at("properties", F.lit("next_down")).alias("next"), F.when(finite, area).otherwise(0.0).alias("area"))
    there = rows.select("grid_id", F.col("cell").alias("next"), F.col("cell").alias("down"))
    chain = cut_lineage(rows.join(there.where("next <> '0'"), ["grid_id", "next"], "left").select(*KEY, "down", "area", F.lit(1.0).alias("one")))
    round_trips = cut_lineage(jump.circles(chain))
    # A circle is opened at its smallest basin, which then collects all of it.
    opened = chain.join(round_trips, KEY, "left").withColumn("down", F.when(F.col("first").isNull() | (F.col("first") != F.col("cell")), F.col("down")))
    totals = cut_lineage(jump.upstream_totals(opened.drop("first"), {"basins": "one", "km2": "area"}))
    shared = round_trips.join(totals.withColumnRenamed("cell", "first"), ["grid_id", "first"]).select(
        *KEY, F.col("basins").alias("all_basins"), F.col("km2").alias("all_km2"))
    ends = jump.first_marked(chain.withColumns({"ends": F.col("down").isNull()}), "ends", "one")
    found = chain.select(*KEY, "down").join(totals, KEY).join(shared, KEY, "left").join(ends, KEY)
    return found.select(
        F.col("grid_id").cast("int").alias("level"), F.col("cell").alias("basin_id"), F.col("down").alias("down_basin_id"),
        F.col("hit").alias("outlet_basin_id"), F.col("distance").cast("int").alias("steps"),
        F.coalesce("all_basins", "basins").cast("long").alias("up_basins"), F.coalesce("all_km2", "km2").alias("up_area_km2"))


def upstream_basins(spark: SparkSession, folder: str) -> DataFrame:
    """Whole upstream area and final outlet of every basin, by the catalog's downstream links."""
    return follow_catalog(Workspace(spark, folder).basins(None).select("level", "basin_id", "properties"))
