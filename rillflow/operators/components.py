"""Connected components by alternating large-star and small-star joins.

Kiveris et al. (2014): each round is a handful of shuffles keyed by node, and
the number of rounds grows with log^2 of the component size rather than its
diameter.  Nodes are (part..., id) where ``part`` columns scope the graph
(a grid, or a grid and lake) and ``id`` is a long.  The component label is the
smallest id in the component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, release

MAX_ROUNDS = 100


def _large_star(e: DataFrame, part: list[str]) -> DataFrame:
    both = e.select(*part, F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(*part, F.col("b").alias("u"), F.col("a").alias("v")))
    m = both.groupBy(*part, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(m, [*part, "u"]).select(
        *part, F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(e: DataFrame, part: list[str]) -> DataFrame:
    o = e.select(*part, F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    m = o.groupBy(*part, "u").agg(F.min("v").alias("m"))
    j = o.join(m, [*part, "u"])
    moved = j.where(F.col("v") != F.col("m")).select(*part, F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(*part, F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(own).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, part: list[str]) -> DataFrame:
    """Label every node with the smallest id of its component.

    ``nodes`` has part + ``id``; ``edges`` has part + ``a``, ``b`` (undirected).
    Returns part + id + comp.
    """
    e = edges.where(F.col("a") != F.col("b")).select(*part, "a", "b")
    e = cut_lineage(e.select(*part, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    for _ in range(MAX_ROUNDS):
        e2 = cut_lineage(_small_star(_large_star(e, part), part))
        # Converged when every node has one parent and that parent has none (is a root).
        parents = e2.groupBy(*part, "a").agg(F.count("*").alias("parents"))
        below = e2.join(parents.select(*part, F.col("a").alias("b")), [*part, "b"], "left_semi").select("a")
        unsettled = parents.where("parents > 1").select("a").unionByName(below)
        release(e2.sparkSession, e)
        e = e2
        if unsettled.isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    lab = e.groupBy(*part, "a").agg(F.min("b").alias("comp"))
    return nodes.select(*part, "id").join(lab.withColumnRenamed("a", "id"), [*part, "id"], "left").select(
        *part, "id", F.coalesce("comp", "id").alias("comp"))
