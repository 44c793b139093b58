"""Near-duplicate join of documents by the Jaccard similarity of their word n-grams.

An LSH forest of MinHash signatures proposes candidates: each of ``TREES``
trees orders the documents by a path of ``DEPTH`` min-hashes, and documents
that share a path prefix are neighbours.  The prefix is as long as the target
recall allows for the weakest links, those right at the threshold; every
candidate is then verified on its exact n-gram set.

Texts with the same words are one class from the start, so copies cost one
row.  A prefix shared by very many documents is split into blocks that meet in
pairs, each in its own task, and only counts and tree edges leave a task: no
row is ever made for a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import connected_components
from ..session import cut_lineage
from .text import binary_column, grouped, hash_words, mix, row_slices, utf8

TREES = 16
DEPTH = 8
SIGN_BYTES = 2 << 20
BLOCK_ROWS = 512
BLOCK_WORDS = 250_000


def _ngrams(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words and their offsets by row; a shorter text has one run of all its words."""
    size = np.diff(offsets)
    runs = np.where(size >= n, size - n + 1, np.minimum(size, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    begin = np.repeat(offsets[:-1] - at[:-1], runs) + np.arange(at[-1])
    last = np.repeat(offsets[1:], runs)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    total = np.zeros(len(begin), np.uint64)
    for k in range(n):
        word = np.where(begin + k < last, padded[begin + k], np.uint64(0))
        total = total * np.uint64(0x9E3779B97F4A7C15) + word
    return mix(total), at


def _signer(out: pa.Schema, ngram: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7)
        times = rng.integers(0, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        plus = rng.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)
        for batch in batches:
            data, rows = utf8(batch.column("text"))
            for lo, hi in row_slices(rows, SIGN_BYTES):
                words, at = hash_words(data[rows[lo]:rows[hi]], rows[lo:hi + 1] - rows[lo], "alnum")
                grams, gram_at = _ngrams(words, at, ngram)
                full = np.flatnonzero(np.diff(gram_at))
                low = (grams >> np.uint64(32)).astype(np.uint32)
                paths = np.zeros((hi - lo, TREES * DEPTH), np.uint16)
                for k in range(TREES * DEPTH if len(full) else 0):
                    least = np.minimum.reduceat(low * times[k] + plus[k], gram_at[full])
                    paths[full, k] = (least ^ (least >> np.uint32(16))).astype(np.uint16)
                # Two independent sums over the word sequence name the class of texts with the same words.
                place = np.arange(len(words), dtype=np.uint64) - np.repeat(at[:-1], np.diff(at)).astype(np.uint64)
                names = np.zeros((hi - lo, 2), np.uint64)
                some = np.flatnonzero(np.diff(at))
                for k in range(2 if len(some) else 0):
                    names[some, k] = np.add.reduceat(mix(words + mix(place * np.uint64(2) + np.uint64(k + 1))), at[some])
                trees = binary_column(paths.reshape(-1, DEPTH))
                split = pa.array(np.arange(hi - lo + 1, dtype=np.int32) * TREES)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(lo, hi - lo), batch.column("text_key").slice(lo, hi - lo),
                    binary_column(names), pa.array(np.diff(at)), pa.ListArray.from_arrays(split, trees)], schema=out)
    return sign


def sign_documents(docs: DataFrame, ngram: int) -> DataFrame:
    """id, text_key, class_key, n_words and the forest paths of every row of ``docs`` (id, text_key, text)."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType([
        T.StructField("id", docs.schema["id"].dataType), T.StructField("text_key", T.BinaryType()),
        T.StructField("class_key", T.BinaryType()), T.StructField("n_words", T.LongType()),
        T.StructField("paths", T.ArrayType(T.BinaryType()))])
    return docs.mapInArrow(_signer(to_arrow_schema(schema), ngram), schema)


def _members(signed: DataFrame, depth: int) -> DataFrame:
    """One row per class and tree; ``node`` names the tree (its high bits) and the path prefix of ``depth`` hashes."""
    prefix = F.shiftrightunsigned(F.xxhash64(F.substring("path", 1, 2 * depth)), 7)
    return signed.select("class_key", "n_words", F.posexplode("paths").alias("tree", "path")).select(
        "class_key", "n_words", F.shiftleft(F.col("tree").cast("long"), 57).bitwiseOR(prefix).alias("node"))


def _nodes(members: DataFrame) -> DataFrame:
    """Prefixes that several classes share; of those with the same members only the one in the first tree stays."""
    shared = members.groupBy("node").agg(
        F.count("*").alias("members"), F.sum("n_words").alias("words"),
        F.bit_xor(F.xxhash64("class_key")).alias("print")).where("members > 1")
    return shared.groupBy("members", "print").agg(F.min("node").alias("node"), F.max("words").alias("words"))


def _prefix_keys(paths: np.ndarray, depth: int) -> np.ndarray:
    total = np.zeros(paths.shape[:2], np.uint64)
    for k in range(depth):
        total = total * np.uint64(0x9E3779B97F4A7C15) + paths[:, :, k].astype(np.uint64) + np.uint64(1)
    return mix(total)


def _shared_counts(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the pairs (a, b) of sorted sets."""
    if len(a) == 1:
        x, y = sets[a[0]], sets[b[0]]
        at = np.searchsorted(x, y)
        return np.array([np.count_nonzero(x[np.minimum(at, len(x) - 1)] == y)])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    rank = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keep = shared[column]
    width = -(-int(shared.sum()) // 64) * 8
    bits = np.zeros((len(sets), width), np.uint8)
    place = rank[column[keep]]
    np.bitwise_or.at(bits, (row[keep], place >> 3), (1 << (place & 7)).astype(np.uint8))
    bits = bits.view(np.uint64)
    out = np.zeros(len(a), np.int64)
    step = max(1, (8 << 20) // max(width, 1))
    for lo in range(0, len(a), step):
        both = bits[a[lo:lo + step]] & bits[b[lo:lo + step]]
        out[lo:lo + step] = np.bitwise_count(both).sum(axis=1, dtype=np.int64)
    return out


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each member's connected group."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _verifier(out: pa.Schema, ngram: int, threshold: float, depth: int):
    """Exact similarities inside each block pair."""
    def pairs(tree: int, now: np.ndarray, half: np.ndarray, size: np.ndarray):
        one, two = (np.flatnonzero(half == half[0]), np.flatnonzero(half != half[0]))
        two = two if len(two) else one
        new = now[one, tree][:, None] == now[two, tree][None, :]
        if two is one:
            new = np.triu(new, 1)
        # A pair belongs to the first tree that brings it together, so that it counts once.
        for t in range(tree):
            new &= now[one, t][:, None] != now[two, t][None, :]
        x, y = np.nonzero(new)
        a, b = one[x], two[y]
        near = np.minimum(size[a], size[b]) >= threshold * np.maximum(size[a], size[b])
        return a[near], b[near]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "task"):
            table = table.combine_chunks()
            task = table["task"].to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(np.diff(task)) + 1, [len(task)]])
            tree = (table["node"].to_numpy() >> 57).astype(int)
            half, other, copies = (table[name].to_numpy() for name in ("half", "other", "copies"))
            flat = pc.list_flatten(table["paths"].combine_chunks())
            paths = np.frombuffer(b"".join(flat.to_pylist()), np.uint16).reshape(-1, TREES, DEPTH)
            now = _prefix_keys(paths, depth)
            names = table["class_key"].combine_chunks()
            texts = table["text"].combine_chunks()
            found: list[tuple[np.ndarray, ...]] = []
            for lo, hi in zip(edges[:-1], edges[1:]):
                # Where the other block is empty, the members' own task already has their pairs.
                if half[lo] != other[lo] and (half[lo:hi] == half[lo]).all():
                    continue
                data, rows = utf8(texts.slice(lo, hi - lo))
                grams, at = _ngrams(*hash_words(data, rows, "alnum"), ngram)
                sets = [np.unique(grams[i:j]) for i, j in zip(at[:-1], at[1:])]
                size = np.array([len(s) for s in sets])
                a, b = pairs(tree[lo], now[lo:hi], half[lo:hi], size)
                if not len(a):
                    continue
                both = _shared_counts(sets, a, b)
                alike = both / (size[a] + size[b] - both)
                a, b = a[alike >= threshold], b[alike >= threshold]
                if not len(a):
                    continue
                own = copies[lo:hi]
                links = (np.bincount(a, own[b], hi - lo) + np.bincount(b, own[a], hi - lo)).astype(np.int64)
                hit = np.flatnonzero(links)
                found.append((hit + lo, links[hit], _roots(hi - lo, a, b)[hit] + lo))
            if found:
                row, links, root = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(row)), pa.array(links), names.take(pa.array(root))], schema=out)
    return verify


def _verified(pool: DataFrame, ngram: int, threshold: float, depth: int) -> DataFrame:
    """Links of the candidate classes that share a prefix of ``depth``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    members = _members(pool, depth)
    nodes = _nodes(members)
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_ROWS), F.ceil(F.col("words") / BLOCK_WORDS)).cast("int")
    nodes = nodes.select("node", blocks.alias("blocks"))
    placed = members.select("class_key", "node").join(nodes, "node").withColumn(
        "half", F.pmod(F.xxhash64("class_key", F.lit(1)), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("class_key", "node", "half", "other", F.xxhash64(
        "node", F.least("half", "other"), F.greatest("half", "other")).alias("task"))
    rows = placed.join(pool.select("class_key", "copies", "paths", "text"), "class_key")
    schema = T.StructType([T.StructField("class_key", T.BinaryType()), T.StructField("links", T.LongType()),
                           T.StructField("root", T.BinaryType())])
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(
        _verifier(to_arrow_schema(schema), ngram, threshold, depth), schema)


def found_share(similarity: np.ndarray, depth: int) -> np.ndarray:
    """Chance that two documents of a similarity share a prefix of ``depth`` in at least one tree."""
    return 1 - (1 - np.asarray(similarity, float) ** depth) ** TREES


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5,
                   threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    ``ngram``-word runs is at least ``threshold``; words are runs of letters,
    digits and characters beyond ASCII, with A-Z taken as a-z.  A text of
    fewer words has one run of all its words; null texts and texts without
    words have no links.  A class holds all documents connected by links.
    ``recall`` is the least chance to find a link, whatever its similarity.

    Returns one row per row of ``docs``: id, text_key (MD5 of the text),
    class_id and class_text (id and text_key of the class's first document by
    id, then text; null ids come first), n_links (other rows linked, copies
    included).  Other columns of ``docs`` are not read.  Repeated rows count
    as copies of one another.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")))).alias("text_key"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = cut_lineage(sign_documents(texts, ngram))
    classes = signed.where("n_words > 0").groupBy("class_key").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "text_key")).alias("first"))
    paths = signed.where("n_words > 0").select("class_key", "n_words", "paths").dropDuplicates(["class_key"])

    # A longer prefix would miss links at the threshold, however many stronger ones it finds.
    depth = max([d for d in range(1, DEPTH + 1) if found_share(threshold, d) >= recall] or [1])
    members = _members(paths, depth)
    crowded = members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    chosen = members.join(crowded, "node", "left_semi").select("class_key").distinct()
    pool = chosen.join(classes, "class_key").join(paths, "class_key").select("class_key", "copies", "n_words", "paths", "first")
    match = F.col("first.id").eqNullSafe(F.col("id")) & (F.col("first.text_key") == F.col("text_key"))
    pool = cut_lineage(pool.join(texts, match).select("class_key", "copies", "n_words", "paths", "text").dropDuplicates(["class_key"]))

    links = cut_lineage(_verified(pool, ngram, threshold, depth))
    counts = links.groupBy("class_key").agg(F.sum("links").alias("links"))
    edges = links.select(F.col("class_key").alias("a"), F.col("root").alias("b"))
    groups = connected_components(counts.select(F.col("class_key").alias("id")), edges, []).withColumnRenamed("id", "class_key")
    linked = groups.join(counts, "class_key").join(classes, "class_key")
    heads = linked.groupBy("comp").agg(F.min("first").alias("head"))
    linked = linked.join(heads, "comp").select("class_key", "head", "links")
    every = classes.join(linked, "class_key", "left").select(
        "class_key", F.coalesce("head", "first").alias("head"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    worded = signed.where("n_words > 0").select("id", "text_key", "class_key").join(every, "class_key")
    bare = signed.where("n_words = 0").select("id", "text_key", F.col("id").alias("class_id"),
                                              F.col("text_key").alias("class_text"), F.lit(0).cast("long").alias("n_links"))
    return worded.select("id", "text_key", F.col("head.id").alias("class_id"), F.col("head.text_key").alias("class_text"),
                         "n_links").unionByName(bare)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one document of each class of near-duplicates, with all its columns.

    The document with the smallest id stays (``options`` as in
    ``link_documents``).  Texts without words have no near-duplicates: they
    stay, except that of rows with the same id and text one stays.
    """
    first = link_documents(docs, id_col, text_col, **options).where(
        F.col("id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_text"))).select(
        F.col("id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")))).alias("key"))
    kept = keyed.join(first, F.col("id").eqNullSafe(F.col("__id")) & (F.col("key") == F.col("__key")), "left_semi")
    return kept.dropDuplicates(["id", "key"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of its near-duplicates and its number of links."""
    linked = link_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return linked.select(F.col("id").alias("doc_id"), "class_id", "n_links")
