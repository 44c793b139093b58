"""Which tokens of two tokenizers cover the same text.

Both tokenizers' tokens are spans of the same bytes.  Where tokens of both end
together, the text is cut into groups.  In most of a text both have the same
tokens one to one, so their sorted end arrays agree at a fixed index shift:
doubling pieces of the arrays are compared until they differ, and the whole
stretch is jumped.  What differs is stepped through until both ends meet, which
gives the new shift.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .bpe import byte_symbols, take_runs
from .text import row_slices, utf8
from .word_parts import encode_parts, number_parts, one_thread

SLICE_BYTES = 2 << 20


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side end at or before every shared end.

    ``a`` and ``b`` are rising token ends over the same bytes, with the same last end.
    """
    left, right = a.tolist(), b.tolist()
    i = j = 0
    n = len(left)
    at, shift, length = [], [], []
    while i < n:
        begin, step = i, 1
        while step:
            same = left[i:i + step]
            if same and same == right[j:j + step]:
                i, j, step = i + len(same), j + len(same), step * 2
            else:
                step = step // 2 if i < n else 0
        if i > begin:
            at.append(begin)
            shift.append(j - i)
            length.append(i - begin)
        if i < n:
            # An irregular group: the side that lags behind moves on until both ends meet.
            while left[i] != right[j]:
                if left[i] < right[j]:
                    i += 1
                else:
                    j += 1
    size = np.array(length, np.int64)
    first = np.cumsum(size) - size
    ends = np.arange(int(size.sum())) + np.repeat(np.array(at, np.int64) - first, size) + 1
    return ends, ends + np.repeat(np.array(shift, np.int64), size)


def _vocabularies(byte_level: str, pieces: bytes):
    """Both tokenizers, and the bytes of each of their tokens."""
    one_thread()
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_str(byte_level)
    a.no_truncation()
    a.no_padding()
    a.encode_special_tokens = True
    byte_of = {s: i for i, s in enumerate(byte_symbols())}
    a_bytes = [bytes(byte_of[c] for c in a.id_to_token(i)) if all(c in byte_of for c in a.id_to_token(i)) else a.id_to_token(i).encode()
               for i in range(a.get_vocab_size())]
    b = SentencePieceProcessor(model_proto=pieces)
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in range(b.get_piece_size())]
    return a, a_bytes, b, b_bytes


def _runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every value, the number of the run it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class _Aligned:
    """Tokens, groups and links of the distinct parts of some texts."""

    def __init__(self, parts: list[str], vocabularies):
        a, a_bytes, b, b_bytes = vocabularies
        self.a, self.at_a = encode_parts(lambda some: [e.ids for e in a.encode_batch_fast(some, add_special_tokens=False)], parts)
        # Every part begins with a space, which the piece tokenizer adds itself.
        self.b, self.at_b = encode_parts(lambda some: b.encode([p[1:] for p in some], num_threads=1), parts)
        self.whole = np.ones(len(parts), bool)
        spelled = "".join(parts).encode()
        if not b"".join(map(a_bytes.__getitem__, self.a.tolist())) == spelled == b"".join(map(b_bytes.__getitem__, self.b.tolist())):
            self._drop_unspelled(parts, a_bytes, b_bytes)
        ends_a = np.cumsum(np.array([len(t) for t in a_bytes])[self.a])
        ends_b = np.cumsum(np.array([len(t) for t in b_bytes])[self.b])
        cut_a, cut_b = common_ends(ends_a, ends_b)
        self.groups = np.searchsorted(cut_a, self.at_a, side="right")
        self.groups[0] = 0
        # The two tokens over each stretch between neighbouring ends of either side are linked.
        every = _distinct(np.concatenate([ends_a, ends_b]))
        self.links = (self.a[np.searchsorted(ends_a, every)] << 32) | self.b[np.searchsorted(ends_b, every)]
        last = np.append(0, ends_a)[self.at_a]
        self.at_links = np.searchsorted(every, last, side="right")
        self._spell(cut_a, cut_b)

    def _drop_unspelled(self, parts: list[str], a_bytes: list[bytes], b_bytes: list[bytes]) -> None:
        """Take the tokens from parts that they do not spell byte for byte."""
        for i, part in enumerate(parts):
            tokens = self.a[self.at_a[i]:self.at_a[i + 1]].tolist(), self.b[self.at_b[i]:self.at_b[i + 1]].tolist()
            self.whole[i] = b"".join(map(a_bytes.__getitem__, tokens[0])) == part.encode() == b"".join(map(b_bytes.__getitem__, tokens[1]))
        keep = np.flatnonzero(self.whole)
        self.a, self.b = take_runs(self.a, self.at_a, keep)[0], take_runs(self.b, self.at_b, keep)[0]
        self.at_a, self.at_b = (np.concatenate([[0], np.cumsum(np.diff(at) * self.whole)]) for at in (self.at_a, self.at_b))

    def _spell(self, cut_a: np.ndarray, cut_b: np.ndarray) -> None:
        """Each part's groups as text, like ``a1,a2|b1;``."""
        group_a = np.searchsorted(cut_a, np.arange(len(self.a)), side="right")
        group_b = np.searchsorted(cut_b, np.arange(len(self.b)), side="right")
        last_a, last_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        last_a[cut_a - 1] = last_b[cut_b - 1] = True
        words = np.empty(len(self.a) + len(self.b), object)
        words[np.arange(len(self.a)) + np.append(0, cut_b)[group_a]] = [f"{t}|" if e else f"{t}," for t, e in zip(self.a.tolist(), last_a.tolist())]
        words[np.arange(len(self.b)) + cut_a[group_b]] = [f"{t};" if e else f"{t}," for t, e in zip(self.b.tolist(), last_b.tolist())]
        at = (self.at_a + self.at_b).tolist()
        words = words.tolist()
        self.text = ["".join(words[lo:hi]) for lo, hi in zip(at[:-1], at[1:])]


_DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups string"
_BLOCK = f"block string, docs array<struct<key:$KEY,{_DOCUMENT.replace(' ', ':').replace(',:', ',')}>>, links binary, pairs array<struct<a:int,b:int,n:int>>"


def _align(byte_level, pieces, schema: pa.Schema):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(byte_level.value, pieces.value)
        made = 0
        for batch in batches:
            for lo, hi in row_slices(utf8(batch.column(1))[1], SLICE_BYTES):
                texts = [" " + t if t else "" for t in batch.column(1).slice(lo, hi - lo).to_pylist()]
                parts, words, at = number_parts(texts)
                known = _Aligned(parts, vocabularies) if parts else None
                docs, links, pairs = _block(batch.column(0).slice(lo, hi - lo).to_pylist(), words, at, known)
                yield pa.RecordBatch.from_arrays([pa.array([f"{TaskContext.get().partitionId()}-{made}"]), pa.array([docs], schema.field("docs").type),
                                                  pa.array([links], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pairs)], schema=schema)
                made += 1
    return align


def _block(keys: list, words: np.ndarray, at: np.ndarray, known: _Aligned | None) -> tuple[list[dict], bytes, pa.Array]:
    """For some documents: their counts, their links, and the links' distinct pairs with the number of documents."""
    doc = _runs(words, at)
    if known is None:
        counts, texts, links, distinct, shared = np.zeros((4, len(keys)), np.int64), [""] * len(keys), *np.zeros((3, 0), np.int64)
    else:
        broken = np.bincount(doc, ~known.whole[words], len(keys)) > 0
        fine = ~broken[doc]
        words, doc = words[fine], doc[fine]
        at = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(keys)))])
        of_part = [np.diff(known.at_a), np.diff(known.at_b), np.diff(known.groups), np.diff(known.at_links)]
        counts = np.array([np.bincount(doc, n[words], len(keys)) for n in of_part]).astype(np.int64)
        spelled = list(map(known.text.__getitem__, words.tolist()))
        texts = ["".join(spelled[lo:hi])[:-1] for lo, hi in zip(at[:-1].tolist(), at[1:].tolist())]
        distinct = _distinct(known.links)
        number = np.searchsorted(distinct, known.links)
        links, _ = take_runs(number, known.at_links, words)
        once = _distinct(np.repeat(np.arange(len(keys)), counts[3]) * len(distinct) + links)
        shared = np.bincount(once % max(len(distinct), 1), minlength=len(distinct))
    docs = [{"key": k, "n_a": a, "n_b": b, "n_groups": g, "n_links": n, "groups": hashlib.sha256(t.encode()).hexdigest() if t else ""}
            for k, t, (a, b, g, n) in zip(keys, texts, counts.T.tolist())]
    numbers = [pa.array(n.astype(np.int32)) for n in (distinct >> 32, distinct & 0xFFFFFFFF, shared)]
    return docs, links.astype("<u4").tobytes(), pa.StructArray.from_arrays(numbers, ["a", "b", "n"])


def _score(schema: list[str], key_type: str):
    def score(blocks: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        if blocks.empty:
            return pd.DataFrame(columns=schema)
        row = blocks.iloc[0]
        docs = pd.DataFrame(list(row["docs"]), columns=["key", "n_a", "n_b", "n_groups", "n_links", "groups"])
        links = np.frombuffer(row["links"], "<u4")
        size = int(pairs["number"].max()) + 1 if len(pairs) else 0
        total, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        total[pairs["number"]], best[pairs["number"]] = pairs["total"], pairs["best"]
        at = np.concatenate([[0], np.cumsum(docs["n_links"].to_numpy(np.int64))])
        for name, values in (("n_best", best), ("count_sum", total)):
            docs[name] = np.diff(np.concatenate([[0], np.cumsum(values[links])])[at])
        if key_type != "string":
            docs["key"] = docs["key"].astype("Int64")
        return docs[schema]
    return score


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE file and of a sentence-piece model over every text.

    A group runs from one byte where tokens of both end to the next; tokens
    whose bytes overlap are linked.  For a pair of ids, the documents that
    hold it linked are counted over all of ``docs``.  Special tokens' strings
    in a text are plain text.  A null or empty text, and one that the tokens
    do not spell byte for byte, has no tokens.

    Returns one row per document: the key, n_a, n_b, n_groups, n_links, n_best
    (links to the partner that the first tokenizer's id has in most
    documents, ties included), count_sum (documents counted for each link)
    and groups_sha256 ('' without tokens).  Keys are longs or strings.
    """
    spark = docs.sparkSession
    with open(byte_level, encoding="utf-8") as f, open(pieces, "rb") as g:
        shared = spark.sparkContext.broadcast(f.read()), spark.sparkContext.broadcast(g.read())
    key_type = "string" if docs.schema[key_col].dataType.simpleString() == "string" else "bigint"
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    layout = _BLOCK.replace("$KEY", key_type)
    schema = to_arrow_schema(StructType.fromDDL(layout))
    blocks = cut_lineage(docs.select(F.col(key_col).cast(key_type), text_col).mapInArrow(_align(*shared, schema), layout), long_rows=True)
    pairs = blocks.select("block", F.posexplode("pairs").alias("number", "pair")).select("block", "number", "pair.*")
    counts = cut_lineage(pairs.groupBy("a", "b").agg(F.sum("n").alias("total")))
    most = counts.groupBy("a").agg(F.max("total").alias("most"))
    known = pairs.drop("n").join(counts.join(most, "a"), ["a", "b"]).select(F.col("block").alias("of"), "number", "total", (F.col("total") == F.col("most")).cast("int").alias("best"))
    out = ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    scored = blocks.select("block", "docs", "links").groupBy("block").cogroup(known.groupBy("of")).applyInPandas(
        _score(out, key_type), f"key {key_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
    return scored.withColumnsRenamed({"key": key_col, "groups": "groups_sha256"})


def aligned_documents(spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Alignment of two public vocabularies over all documents, to move token-level labels from one to the other."""
    vocabularies = os.environ.get("TOKENIZER_DIR", "")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return align_tokenizers(docs, byte_level or os.path.join(vocabularies, "byte_bpe_50k.json"), pieces or os.path.join(vocabularies, "piece_bpe_32k.model"))
