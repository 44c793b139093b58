"""Pointer-jumping kernels over a forest of flow paths.

A flow graph is a DataFrame ``(grid_id, cell, down)`` where ``down`` is the
next cell of the same grid or NULL at the end of a path.  Following paths one
step per join would take as many rounds as the longest river; pointer jumping
doubles each pointer every round, so a path of length L costs about log2(L)
rounds of shuffles keyed by (grid_id, cell).  Each round is checkpointed into
the shared checkpoint folder to keep the plan small and survive executor loss.

Cycles in the direction data never end: their cells keep a live pointer
forever.  For acyclic cells the number of live pointers strictly drops every
round, so a round that leaves it unchanged means only cycle cells remain;
they are reported as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_and_count, cut_lineage, release

KEY = ["grid_id", "cell"]
MAX_ROUNDS = 64


class CycleLimitError(RuntimeError):
    pass


def upstream_totals(graph: DataFrame, sums: dict[str, str], longest: str | None = None,
                    longest_start: str | None = None) -> DataFrame:
    """For every cell, totals over all cells whose path reaches it (itself included).

    ``sums`` maps an output name to a weight column of ``graph``; the output
    is the sum of that weight over the cell's upstream set.  With
    ``longest`` (a step-length column), ``plen`` is also returned: the
    longest upstream path length in step units, which begins at
    ``longest_start`` (default 0) in every cell.  Cells on or below a cycle
    get NULL everywhere.

    Doubling invariant after round k: ``ptr`` is the cell 2**k steps down
    (NULL past the path end), each sum covers upstream cells at distance
    < 2**k, ``dist`` is the path length from the cell to ``ptr`` and
    ``plen`` the longest path from an upstream cell at distance < 2**k.
    """
    names = list(sums)
    cols = [F.col(w).cast("double").alias(n) for n, w in sums.items()]
    extra = []
    if longest is not None:
        extra = [(F.col(longest_start) if longest_start else F.lit(0.0)).alias("plen"), F.col(longest).cast("double").alias("dist")]
    s = graph.select(*KEY, F.col("down").alias("ptr"), *cols, *extra)
    s, live = cut_and_count(s.repartition(*KEY), F.col("ptr").isNotNull())
    prev = None
    for _ in range(MAX_ROUNDS):
        if live == 0 or live == prev:
            break
        prev = live
        active = s.where(F.col("ptr").isNotNull())
        aggs = [F.sum(n).alias(f"_add_{n}") for n in names]
        if longest is not None:
            aggs.append(F.max(F.col("plen") + F.col("dist")).alias("_add_plen"))
        contrib = active.groupBy("grid_id", F.col("ptr").alias("cell")).agg(*aggs)
        target = s.select("grid_id", F.col("cell").alias("ptr"), F.col("ptr").alias("_ptr2"),
                          *([F.col("dist").alias("_dist2")] if longest is not None else []))
        hop = active.select("grid_id", "cell", "ptr").join(target, ["grid_id", "ptr"], "left").drop("ptr")
        nxt = s.join(contrib, KEY, "left").join(hop, KEY, "left")
        out = [*KEY, F.col("_ptr2").alias("ptr")]
        out += [(F.col(n) + F.coalesce(F.col(f"_add_{n}"), F.lit(0.0))).alias(n) for n in names]
        if longest is not None:
            out += [
                F.greatest(F.col("plen"), F.coalesce(F.col("_add_plen"), F.lit(0.0))).alias("plen"),
                (F.col("dist") + F.coalesce(F.col("_dist2"), F.lit(0.0))).alias("dist"),
            ]
        old = s
        s, live = cut_and_count(nxt.select(*out), F.col("ptr").isNotNull())
        release(s.sparkSession, old)
    else:
        raise CycleLimitError("pointer jumping did not settle within the round limit")
    done = F.col("ptr").isNull()
    res = [*KEY] + [F.when(done, F.col(n)).alias(n) for n in names]
    if longest is not None:
        res.append(F.when(done, F.col("plen")).alias("plen"))
    return s.select(*res)


def first_marked(graph: DataFrame, marked: str, length: str | None = None, found: str | None = None) -> DataFrame:
    """For every cell, the first cell on its path (itself first) with ``marked`` true.

    Returns (grid_id, cell, hit) with ``hit`` NULL when the path ends or
    cycles without meeting a marked cell.  With ``length`` (a step-length
    column), ``distance`` is the length of the path to ``hit``.  Where a marked
    row stands for a longer path, ``found`` names the column with its hit, and
    its ``length`` counts too.
    """
    m = F.col(marked)
    far = lambda *cols: list(cols) if length else []
    s = graph.select(
        *KEY,
        F.when(m, F.col(found or "cell")).alias("hit"),
        F.when(~m, F.col("down")).alias("ptr"),
        *far(F.when(m & F.lit(found is None), 0.0).otherwise(F.col(length or marked).cast("double")).alias("dist")),
    )
    prev = None
    open_ = F.col("hit").isNull() & F.col("ptr").isNotNull()
    s, live = cut_and_count(s.repartition(*KEY), open_)
    for _ in range(MAX_ROUNDS):
        if live == 0 or live == prev:
            break
        prev = live
        active = s.where(open_).select("grid_id", "cell", "ptr")
        target = s.select("grid_id", F.col("cell").alias("ptr"), F.col("hit").alias("_hit2"),
                          F.col("ptr").alias("_ptr2"), *far(F.col("dist").alias("_dist2")))
        hop = active.join(target, ["grid_id", "ptr"], "left").select(
            "grid_id", "cell", "_hit2", F.when(F.col("_hit2").isNull(), F.col("_ptr2")).alias("_ptr2"),
            F.lit(True).alias("_moved"), *far("_dist2"),
        )
        nxt = s.join(hop, KEY, "left").select(
            *KEY,
            F.when(F.col("_moved"), F.col("_hit2")).otherwise(F.col("hit")).alias("hit"),
            F.when(F.col("_moved"), F.col("_ptr2")).otherwise(F.col("ptr")).alias("ptr"),
            *far((F.col("dist") + F.coalesce("_dist2", F.lit(0.0))).alias("dist")),
        )
        old = s
        s, live = cut_and_count(nxt, open_)
        release(s.sparkSession, old)
    else:
        raise CycleLimitError("pointer jumping did not settle within the round limit")
    return s.select(*KEY, "hit", *far(F.when(F.col("hit").isNotNull(), F.col("dist")).alias("distance")))


def circles(graph: DataFrame) -> DataFrame:
    """Nodes that lie on a circle, with the smallest node of their circle: grid_id, cell, first."""
    ends = first_marked(graph.withColumn("ends", F.col("down").isNull()), "ends")
    lost = ends.where(F.col("hit").isNull()).select(*KEY)
    s = cut_lineage(graph.join(lost, KEY, "left_semi").select(*KEY, F.col("down").alias("ptr"), F.col("cell").alias("first")))
    # After as many steps as there are nodes, every pointer has been around its circle and stays on it.
    for _ in range(s.count().bit_length()):
        ahead = s.select("grid_id", F.col("cell").alias("ptr"), F.col("ptr").alias("further"), F.col("first").alias("seen"))
        old, s = s, cut_lineage(s.join(ahead, ["grid_id", "ptr"]).select(*KEY, F.col("further").alias("ptr"), F.least("first", "seen").alias("first")))
        release(s.sparkSession, old)
    around = s.select("grid_id", F.col("ptr").alias("cell")).distinct()
    return s.join(around, KEY, "left_semi").select(*KEY, "first")


def along_paths(graph: DataFrame, starts: DataFrame) -> DataFrame:
    """Every node on the path of each start, itself included, with the least distance to it.

    ``graph``: grid_id, cell, down, dist (length of the step to ``down``).
    ``starts``: grid_id, start, cell, distance (of ``cell`` from ``start``).
    Pointers over 1, 2, 4, ... steps reach each node of a path once, so rounds
    grow with the logarithm of its length.  Returns the columns of ``starts``.
    """
    jumps = [cut_lineage(graph.where("down IS NOT NULL").select(*KEY, "down", "dist"))]
    live, before = jumps[0].count(), None
    # Once only paths that run in a circle are left, their number stays; they are done after as many steps as they have nodes.
    while live and not (live == before and 2 ** len(jumps) > live):
        ahead = jumps[-1].select("grid_id", F.col("cell").alias("down"), F.col("down").alias("further"), F.col("dist").alias("more"))
        jumps.append(cut_lineage(jumps[-1].join(ahead, ["grid_id", "down"]).select(
            *KEY, F.col("further").alias("down"), (F.col("dist") + F.col("more")).alias("dist"))))
        before, live = live, jumps[-1].count()
    found = starts
    for jump in reversed(jumps):
        onward = found.join(jump, KEY).select("grid_id", "start", F.col("down").alias("cell"), (F.col("distance") + F.col("dist")).alias("distance"))
        old, found = found, cut_lineage(found.unionByName(onward).groupBy("grid_id", "start", "cell").agg(F.min("distance").alias("distance")))
        release(graph.sparkSession, jump)
        if old is not starts:
            release(graph.sparkSession, old)
    return found
