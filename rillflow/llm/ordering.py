"""Places of rows in a whole sorted table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_PART_BITS = 33


def numbered(rows: DataFrame, order: list[str], place: str) -> DataFrame:
    """Add the 0-based place of every row in ascending ``order`` (nulls first).

    Range partitions are sorted on their own; a partition starts at the number
    of rows in those before it, so only one count per partition is summed up
    in order.  Rows that agree in ``order`` take neighbouring places.
    """
    in_parts = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(place, F.monotonically_increasing_id())
    # The ranges are drawn anew each time they are computed, so the places are written down once.
    placed = cut_lineage(in_parts).withColumn("__part", F.shiftright(place, _PART_BITS))
    counts = placed.groupBy("__part").agg(F.count("*").alias("own"))
    before = F.sum("own").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("__part", F.coalesce(before, F.lit(0)).alias("__before"))
    within = F.col(place).bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    return placed.join(starts, "__part").withColumn(place, within + F.col("__before")).drop("__part", "__before")
