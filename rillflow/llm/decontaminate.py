"""Removal of training documents that repeat benchmark text word for word.

Each task turns its share of the documents into a suffix array over words and
looks every benchmark suffix up in it by binary search; all suffixes between
the two bounds are places where the benchmark text stands.  Neighbouring
places grow into the longest verbatim matches.  Only words that some benchmark
item uses can be part of a match, so the array leaves out the stretches between
them.

The benchmark travels to the tasks in blocks of at most ``BLOCK_BYTES`` of
text; a larger benchmark makes more passes, not larger tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import hash_words, row_slices, utf8

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 3 << 20

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("words", T.IntegerType())])
MATCH = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("start", T.IntegerType()),
                      T.StructField("item_start", T.IntegerType()), T.StructField("words", T.IntegerType())])


def suffix_array(text: np.ndarray, reach: int) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, compared on at least ``reach`` words (prefix doubling)."""
    rank, step = text.astype(np.int64), 1
    while step < reach:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        _, rank = np.unique(rank * (len(text) + int(rank.max()) + 2) + after, return_inverse=True)
        step *= 2
    return np.argsort(rank, kind="stable")


def search(text: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds in the suffix array of the suffixes that begin with each row of ``wanted``."""
    width = wanted.shape[1]
    padded = np.concatenate([text, np.full(width, -1)])
    column = np.arange(width)

    def bound(after_equal: bool) -> np.ndarray:
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
        while (low < high).any():
            middle = (low + high) // 2
            here = padded[order[np.minimum(middle, len(order) - 1)][:, None] + column]
            differ = here != wanted
            at = differ.argmax(axis=1)
            row = np.arange(len(wanted))
            right = np.where(differ.any(axis=1), here[row, at] < wanted[row, at], after_equal) & (low < high)
            high = np.where(right | (low >= high), high, middle)
            low = np.where(right, middle + 1, low)
        return low
    return bound(False), bound(True)


def pack_items(texts: list[str | None], window: int) -> dict:
    """A benchmark block as numbers: its words, its distinct windows by length, and where each window stands."""
    data, rows = utf8(pa.array(texts, pa.string()))
    words, at = hash_words(data, rows, "alnum")
    vocabulary, number = np.unique(words, return_inverse=True)
    number = number + 1
    groups = []
    size = np.diff(at)
    for width in sorted({window, *size[(size > 0) & (size < window)].tolist()}):
        items = np.flatnonzero(size >= width) if width == window else np.flatnonzero(size == width)
        count = size[items] - width + 1
        if not len(items):
            continue
        ahead = np.cumsum(count) - count
        start = np.arange(count.sum()) - np.repeat(ahead, count)
        grid = number[np.repeat(at[items], count)[:, None] + start[:, None] + np.arange(width)]
        distinct, which = np.unique(grid, axis=0, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        bounds = np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1))
        groups.append({"width": width, "windows": distinct, "bounds": bounds,
                       "item": np.repeat(items, count)[order], "start": start[order]})
    return {"vocabulary": vocabulary, "groups": groups}


def find_windows(words: np.ndarray, at: np.ndarray, block: dict) -> Iterator[tuple[int, dict, np.ndarray, np.ndarray]]:
    """(width, group, positions in ``words``, window numbers) of every occurrence of a benchmark window."""
    vocabulary = block["vocabulary"]
    if not len(words) or not len(vocabulary):
        return
    near = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    number = np.where(vocabulary[near] == words, near + 1, 0)
    # Stretches of benchmark words within one document that are long enough for the shortest window.
    opens = np.append(True, number[1:] * number[:-1] == 0)
    opens[at[:-1][at[:-1] < len(words)]] = True
    begin = np.flatnonzero(opens)
    length = np.diff(np.append(begin, len(words)))
    fit = (length >= block["groups"][0]["width"]) & (number[begin] > 0)
    begin, length = begin[fit], length[fit]
    if not len(begin):
        return
    ahead = np.concatenate([[0], np.cumsum(length + 1)])
    place = np.repeat(begin - ahead[:-1], length + 1) + np.arange(ahead[-1])
    text = number[np.minimum(place, len(words) - 1)]
    text[ahead[1:] - 1] = 0
    order = suffix_array(text, max(g["width"] for g in block["groups"]))
    for group in block["groups"]:
        low, high = search(text, order, group["windows"])
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        found = order[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        yield group["width"], group, place[found], window


def longest_matches(doc: np.ndarray, item: np.ndarray, start: np.ndarray, item_start: np.ndarray,
                    width: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join windows that follow one another in both texts and keep the longest match of each document and item."""
    order = np.lexsort((start, start - item_start, item, doc))
    doc, item, start, item_start, width = (x[order] for x in (doc, item, start, item_start, width))
    new = np.append(True, (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(start - item_start) != 0) | (np.diff(start) != 1))
    first = np.flatnonzero(new)
    words = np.diff(np.append(first, len(doc))) - 1 + width[first]
    doc, item, start, item_start = doc[first], item[first], start[first], item_start[first]
    order = np.lexsort((start, -words, item, doc))
    doc, item, start, item_start, words = (x[order] for x in (doc, item, start, item_start, words))
    best = np.append(True, (np.diff(doc) != 0) | (np.diff(item) != 0))
    return doc[best], item[best], start[best], item_start[best], words[best]


def _runs(hit: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and length of the stretches of hit words, cut at row ends."""
    edge = np.append(True, hit[1:] != hit[:-1]) if len(hit) else np.zeros(0, bool)
    edge[at[:-1][at[:-1] < len(hit)]] = True
    begin = np.flatnonzero(edge)
    length = np.diff(np.append(begin, len(hit)))
    begin, length = begin[hit[begin]], length[hit[begin]]
    row = np.searchsorted(at, begin, side="right") - 1
    return row, begin - at[row], length


def _scanner(shared, out: pa.Schema, keep_text: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, block = shared.value
        labels = pa.array(names, pa.string())
        for batch in batches:
            texts = batch.column("__text")
            data, rows = utf8(texts)
            for lo, hi in row_slices(rows, SHARD_BYTES):
                part = batch.slice(lo, hi - lo)
                words, at = hash_words(data[rows[lo]:rows[hi]], rows[lo:hi + 1] - rows[lo], "alnum")
                change = np.zeros(len(words) + 1, np.int64)
                old = part.column("spans")
                if len(old.flatten()):
                    row = np.repeat(np.arange(hi - lo), np.diff(old.offsets.to_numpy()))
                    first = at[row] + old.flatten().field("start").to_numpy()
                    np.add.at(change, first, 1)
                    np.add.at(change, first + old.flatten().field("words").to_numpy(), -1)
                found = []
                for width, group, position, window in find_windows(words, at, block):
                    if not len(position):
                        continue
                    np.add.at(change, position, 1)
                    np.add.at(change, position + width, -1)
                    low, count = group["bounds"][window], np.diff(group["bounds"])[window]
                    use = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
                    position = np.repeat(position, count)
                    doc = np.searchsorted(at, position, side="right") - 1
                    found.append((doc, group["item"][use], position - at[doc], group["start"][use], np.full(len(use), width)))
                matches = longest_matches(*map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 5
                row, start, length = _runs(np.cumsum(change[:-1]) > 0, at)
                spans = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(hi - lo + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(length, pa.int32())], ["start", "words"]))
                doc, item, start, item_start, length = matches
                new = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(doc, np.arange(hi - lo + 1)), pa.int32()),
                    pa.StructArray.from_arrays([labels.take(pa.array(item)), *(pa.array(x, pa.int32()) for x in (start, item_start, length))],
                                               ["item_id", "start", "item_start", "words"]))
                kept = [part.column(n) for n in part.schema.names if n not in ("__text", "n_words", "spans", "found")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *([part.column("__text")] if keep_text else []), pa.array(np.diff(at)),
                     spans.cast(out.field("spans").type), new.cast(out.field("found").type)], schema=out)
    return scan


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", window: int = 10, keep: list[str] | None = None) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    taken as a-z.  A document is matched on every run of ``window`` words of an
    item; an item of fewer words is matched as a whole, one without words not
    at all.  Null texts have no words.

    Adds n_words, spans (start and length, in words, of the document's
    stretches that stand in some item) and matches (for each item found, the
    longest verbatim match with its places in both texts).  Rows of the
    benchmark without an id mark words but are not listed.  All columns of
    ``docs`` stay, or those named in ``keep``; columns with the new names are
    replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("body")).where(
        "body IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = max(1, -(-2 * total // BLOCK_BYTES)) if total > BLOCK_BYTES else 1
    kept = [c for c in (keep or docs.columns) if c not in ("n_words", "spans", "matches")]
    found = docs.select(*kept, F.col(text_col).alias("__text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(T.ArrayType(SPAN)).alias("spans"))
    if blocks > 1:
        found = found.withColumn("matches", F.array().cast(T.ArrayType(MATCH)))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == k).collect()
        shared = spark.sparkContext.broadcast(([r.item for r in part], pack_items([r.body for r in part], window)))
        last = k == blocks - 1
        carried = [f for f in found.schema.fields if f.name not in ("__text", "n_words", "spans")]
        schema = T.StructType([*carried, *([] if last else [T.StructField("__text", T.StringType())]),
                               T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(SPAN)),
                               T.StructField("found", T.ArrayType(MATCH))])
        found = found.mapInArrow(_scanner(shared, to_arrow_schema(schema), not last), schema)
        found = found.withColumn("matches", F.concat("matches", "found") if blocks > 1 else F.col("found")).drop("found")
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Drop the documents that hold benchmark text (``options`` as in ``find_benchmark_text``); the others keep all their columns."""
    rows = docs.select(F.struct("*").alias("__row"), F.col(text_col).alias("text"))
    return find_benchmark_text(rows, benchmark, keep=["__row"], **options).where(F.size("spans") == 0).select("__row.*")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches.item_id"), lambda i: i.isNotNull())))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
