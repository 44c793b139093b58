"""Shards that all match the corpus mixture, by proportional stratified interleaving.

Rows of each source are ranked in a seeded random order, and all rows are
sorted by their rank's fraction of the source.  Any contiguous cut of that
order holds every source in proportion, so equal cuts are the shards.

Ranks come from counts: rows fall into small cells of the order, a cell starts
where the counts before it end, and only rows within a cell are sorted.  No
source, however large, is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL_ROWS = 20_000


def _ranked(rows: DataFrame, group: list[str], order: list[str], rank: str) -> DataFrame:
    """Add the 0-based place of each row in its group, given that ``cell`` rises with ``order``."""
    counts = rows.groupBy(*group, "cell").agg(F.count("*").alias("own"))
    before = F.sum("own").over(Window.partitionBy(*group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(*group, "cell", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*group, "cell").orderBy(*order))
    return rows.withColumn(rank, within.cast("long") - 1).join(starts, [*group, "cell"]).withColumn(
        rank, F.col(rank) + F.col("before")).drop("before", "cell")


def interleave_shards(docs: DataFrame, shards: int = 8, stratum_col: str = "source", key_cols: tuple[str, ...] = ("doc_id",),
                      seed: int = 0) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (0, 1, ... within the shard) to every row.

    Shard sizes differ by at most one row, and each shard holds every stratum
    in proportion; a null stratum counts as the empty one.  The order within a
    stratum is random by ``seed`` and the ``key_cols``; rows that agree in all
    key columns are interchangeable.  Columns of ``docs`` with the new names
    are replaced.
    """
    docs = docs.drop("shard", "slot")
    total = docs.count()
    cells = max(1, -(-total // CELL_ROWS))
    keys = [f"row.`{c}`" for c in key_cols]
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
                       F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 32).alias("draw"))
    rows = rows.withColumn("cell", F.floor(F.col("draw") * cells / (1 << 32)).cast("int"))
    rows = _ranked(rows, ["stratum"], ["draw", *keys], "place")
    sizes = rows.groupBy("stratum").agg(F.count("*").alias("size"))
    rows = rows.join(sizes, "stratum").select("row", "stratum", ((F.col("place") + 0.5) / F.col("size")).alias("fraction"))
    rows = rows.withColumn("cell", F.floor(F.col("fraction") * cells).cast("int"))
    # Shard s begins at place ceil(s * total / shards).
    rows = _ranked(rows, [], ["fraction", "stratum"], "place").withColumn(
        "shard", F.expr(f"place * {shards} div {max(total, 1)}").cast("int"))
    return rows.select("row.*", "shard", (F.col("place") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in eight mixture-matched shards of equal row count."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.col("text").cast("binary")
    slim = docs.select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    return interleave_shards(slim, 8, "source", ("doc_id", "text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
