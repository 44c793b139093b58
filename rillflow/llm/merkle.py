"""Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Rows are the leaves, in order within their group.  Runs of eight neighbouring
hashes make a parent until one hash, the group's subroot, is left; the subroots
make the root the same way.  Leaves are dealt into aligned blocks, and a block
keeps each of its levels as one string of joined hex hashes: parents are hashes
of fixed-width pieces of it, and a node's siblings are the text on both sides
of its own piece.  Blocks' top hashes are the leaves of the next round, so no
task holds more than a block and rounds grow with the logarithm of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .ordering import numbered

ARITY = 8
HASH = 64
RUN = ARITY * HASH
# A block holds three levels of runs.
BLOCK = ARITY ** 3
_PATH = "array<struct<left:binary,right:binary>>"


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_hash(*values: Column) -> Column:
    """Hash of a row's values, each written with its length so that no two rows read alike; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda i: _digest(F.substring(level, i * RUN + 1, F.lit(RUN)))), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes``: grp, n (nodes of the group), place, node (hex hash), item.  One row per block, with its levels."""
    block = F.floor(F.col("place") / BLOCK).cast("long").alias("block")
    rows = nodes.groupBy("grp", "n", block).agg(F.array_sort(F.collect_list(F.struct("place", "node", "item"))).alias("members"))
    rows = rows.withColumn("level0", F.array_join(F.transform("members", lambda m: m["node"]), "").cast("binary"))
    for k in range(3):
        # A level is hashed only while the whole group has more than one node on it.
        level = F.col(f"level{k}")
        rows = rows.withColumn(f"level{k + 1}", F.when(F.col("n") > ARITY ** k, _parents(level)).otherwise(level))
    return rows


def _siblings(level: Column, at: Column) -> Column:
    start, own = F.floor(at / ARITY).cast("int") * RUN, (at % ARITY) * HASH
    return F.struct(F.substring(level, start + 1, own).alias("left"),
                    F.substring(level, start + own + HASH + 1, F.lit(RUN - HASH) - own).alias("right"))


def _members(blocks: DataFrame) -> DataFrame:
    """The items of all blocks, each with the siblings on its way to the root."""
    def proven(m, i):
        steps = F.array(*[F.when(F.col("n") > ARITY ** k, _siblings(F.col(f"level{k}"), F.floor(i / ARITY ** k).cast("int"))) for k in range(3)])
        return F.struct(m["item"].alias("item"), F.concat(F.filter(steps, lambda s: s.isNotNull()), F.col("up")).alias("path"))

    return blocks.select("grp", "subroot", "root", F.inline(F.transform("members", proven)))


def _rooted(blocks: DataFrame) -> DataFrame:
    """Add to every block its group's root and the siblings between the block and that root (``up``)."""
    if blocks.where(F.col("n") > BLOCK).isEmpty():
        return blocks.withColumns({"up": F.array().cast(_PATH), "root": F.col("level3").cast("string")})
    tops = blocks.select("grp", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("place"),
                         F.col("level3").cast("string").alias("node"), F.col("block").alias("item"))
    above = _members(_rooted(cut_lineage(_blocks(tops))).withColumn("subroot", F.col("root")))
    return blocks.join(above.select("grp", F.col("item").alias("block"), F.col("path").alias("up"), "root"), ["grp", "block"])


def prove(rows: DataFrame, group_col: str, order_col: str, leaf_col: str) -> DataFrame:
    """Add subroot, root and path to every row.

    ``leaf_col`` holds each row's hash.  Groups are ordered bytewise with null
    first, and so are rows within a group by ``order_col``; rows with equal
    order go by their hash.  ``path`` lists, from the leaf upwards, the
    siblings left and right of the way to the root; ``folded`` turns a hash
    and its path back into the root.  Columns of ``rows`` with the new names
    are replaced; an empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("grp")
    leaves = cut_lineage(rows.select(group, F.col(order_col).alias("ord"), F.col(leaf_col).alias("node"), F.struct(*kept).alias("item")))
    leaves = numbered(leaves, ["grp", "ord", "node"], "place")
    spans = leaves.groupBy("grp").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    leaves = leaves.join(spans, "grp").withColumn("place", F.col("place") - F.col("first"))
    blocks = _rooted(cut_lineage(_blocks(leaves))).withColumnRenamed("root", "subroot")
    groups = numbered(blocks.select("grp", "subroot").distinct(), ["grp"], "place")
    groups = groups.select(F.lit("").alias("grp"), F.lit(groups.count()).alias("n"), "place", F.col("subroot").alias("node"), F.col("grp").alias("item"))
    top = _members(_rooted(_blocks(groups)).withColumn("subroot", F.col("root"))).select(F.col("item").alias("grp"), "root", F.col("path").alias("rest"))
    whole = blocks.join(top, "grp").withColumn("up", F.concat("up", "rest"))
    return _members(whole).select("item.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's hash and its siblings."""
    return F.aggregate(path, leaf, lambda node, s: _digest(F.concat(s["left"], node.cast("binary"), s["right"])))


def path_digest(path: Column) -> Column:
    """One hash of all siblings, from the leaf upwards and left to right."""
    return _digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"]).cast("string")), ""))


DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def verify_documents(docs: DataFrame, received_col: str) -> DataFrame:
    """Check received texts against the manifest of the original documents.

    ``received_col`` holds the text that arrived for each document of ``docs``.
    Null columns, repeated rows and repeated ids are leaves like any other.
    Returns doc_id, leaf, subroot, root, proof_sha256 (of the siblings),
    folded_root (from the received text) and verified: whether both roots agree.
    """
    others = [F.col(c) for c in DOCUMENT_FIELDS[:-1]]
    rows = docs.select("doc_id", "lang", row_hash(*others, F.col("text")).alias("leaf"), row_hash(*others, F.col(received_col)).alias("received"))
    proven = prove(rows, "lang", "doc_id", "leaf").withColumn("folded_root", folded(F.col("received"), F.col("path")))
    return proven.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
