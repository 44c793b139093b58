"""Byte-pair encoding of whole texts with a trained vocabulary, and decoding.

The vocabulary is a tokenizers JSON file of the BPE kind with word ends: text
is brought to NFC and lower case, cut into words, digits and symbol runs, and
each piece is merged on its own.  Pieces repeat a lot, so a batch is encoded
by its distinct pieces: their symbols lie in one flat array, and every round
finds each piece's lowest-ranked pair by binary search over the sorted pair
keys and merges it, until no pair is left.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import row_slices, utf8

ENCODE_BYTES = 12 << 20
_WIDTH = np.int64(1 << 20)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = count(0x100)
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@dataclass
class Vocabulary:
    """Merge table and symbols of one vocabulary file."""

    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    inner: np.ndarray
    final: np.ndarray
    tokens: list[str]
    special: dict[str, int]
    pattern: str


def load_vocabulary(path: str) -> Vocabulary:
    """Read a BPE vocabulary file with word ends; other kinds of tokenizer files are refused."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model = spec["model"]
    end = model.get("end_of_word_suffix")
    if model["type"] != "BPE" or not end:
        raise ValueError(f"{path} is not a BPE vocabulary with word ends")
    ids = model["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    keys = np.array([ids[a] * int(_WIDTH) + ids[b] for a, b in pairs], np.int64)
    merged = np.array([ids[a + b] for a, b in pairs], np.int64)
    order = np.argsort(keys)
    symbols = byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = [""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in [*ids.items(), *special.items()]:
        names[i] = token
    split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return Vocabulary(keys[order], order, merged[order], np.array([ids[s] for s in symbols]),
                      np.array([ids[s + end] for s in symbols]), names, special, split)


def merge_pieces(pieces: list[str], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces, one after the other, and the offsets of each piece's ids."""
    raw = [p.encode() for p in pieces]
    size = np.array([len(r) for r in raw], np.int64)
    data = np.frombuffer(b"".join(raw), np.uint8)
    symbol = v.inner[data].astype(np.int64)
    stop = np.cumsum(size)
    symbol[stop - 1] = v.final[data[stop - 1]]
    piece = np.repeat(np.arange(len(pieces)), size)
    none = len(v.pair_keys)
    rank = np.full(len(symbol), none)
    target = np.zeros(len(symbol), np.int64)
    fresh = np.arange(len(symbol) - 1)
    done_symbol, done_piece = [], []
    while len(symbol):
        # Only pairs that changed in the last round are looked up.
        key = symbol[fresh] * _WIDTH + symbol[fresh + 1]
        at = np.minimum(np.searchsorted(v.pair_keys, key), none - 1)
        known = (v.pair_keys[at] == key) & (piece[fresh] == piece[fresh + 1])
        rank[fresh] = np.where(known, v.pair_ranks[at], none)
        target[fresh] = v.merged[at]
        start = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.append(start, len(piece))))
        settled = lowest == none
        done_symbol.append(symbol[settled])
        done_piece.append(piece[settled])
        hit = np.flatnonzero((rank == lowest) & ~settled)
        # In a run such as "aaaa" neighbouring hits overlap: every second one is merged.
        new_run = np.append(True, np.diff(hit) != 1) if len(hit) else np.zeros(0, bool)
        first = np.flatnonzero(new_run)
        within = np.arange(len(hit)) - np.repeat(first, np.diff(np.append(first, len(hit))))
        hit = hit[within % 2 == 0]
        symbol[hit] = target[hit]
        keep = ~settled
        keep[hit + 1] = False
        place = np.cumsum(keep) - 1
        symbol, piece, rank, target = symbol[keep], piece[keep], rank[keep], target[keep]
        fresh = place[hit]
        rank[fresh] = none
        changed = np.zeros(len(symbol) + 1, bool)
        changed[fresh] = changed[fresh - 1] = True
        fresh = np.flatnonzero(changed[:max(len(symbol) - 1, 0)])
    symbol, piece = np.concatenate(done_symbol), np.concatenate(done_piece)
    order = np.argsort(piece, kind="stable")
    return symbol[order], np.concatenate([[0], np.cumsum(np.bincount(piece, minlength=len(pieces)))])


def take_runs(values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` named by ``chosen``, one after the other, and their offsets."""
    size = np.diff(offsets)[chosen]
    at = np.concatenate([[0], np.cumsum(size)])
    return values[np.repeat(offsets[chosen] - at[:-1], size) + np.arange(at[-1])], at


def _words(text: str, special: regex.Pattern | None) -> list[str]:
    """Parts of a text that are cut into pieces independently of one another: at spaces and around special tokens."""
    if special is not None and special.search(text):
        return [w for part in special.split(text) for w in ([part] if special.fullmatch(part) else _words(part, None))]
    return text.replace("\n", " ").split(" ")


def _pieces(word: str, split: regex.Pattern) -> list[str]:
    if not word.isascii():
        # Lower case is taken letter by letter, so a final sigma has no form of its own.
        word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
    return split.findall(word.lower())


def encode_words(words: list[str], v: Vocabulary, split: regex.Pattern) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after the other, and the offsets of each word's ids."""
    cut = [[] if w in v.special else _pieces(w, split) for w in words]
    size = np.array([len(c) for c in cut])
    number: dict[str, int] = defaultdict(count().__next__)
    piece = np.array([number[p] for c in cut for p in c], np.int64)
    tokens, at = merge_pieces(list(number), v) if number else (np.zeros(0, np.int64), np.zeros(1, np.int64))
    tokens, at = take_runs(tokens, at, piece)
    offsets = at[np.concatenate([[0], np.cumsum(size)])]
    marks = [i for i, w in enumerate(words) if w in v.special]
    if marks:
        tokens = np.insert(tokens, offsets[marks], [v.special[words[i]] for i in marks])
        offsets = offsets + np.searchsorted(marks, np.arange(len(offsets)))
    return tokens.astype("<u4"), offsets


def _encoder(shared, out: pa.Schema, decode: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = Vocabulary(**shared.value)
        split = regex.compile(v.pattern)
        special = regex.compile("(" + "|".join(map(regex.escape, v.special)) + ")") if v.special else None
        for batch in batches:
            texts = batch.column("__text")
            rest = batch.remove_column(batch.schema.get_field_index("__text"))
            for lo, hi in row_slices(utf8(texts)[1], ENCODE_BYTES):
                number: dict[str, int] = defaultdict(count().__next__)
                rows = [np.fromiter(map(number.__getitem__, _words(t or "", special)), np.int64)
                        for t in texts.slice(lo, hi - lo).to_pylist()]
                tokens, at = encode_words(list(number), v, split)
                size = np.diff(at)
                word = np.concatenate(rows)
                ids, ahead = take_runs(tokens, at, word)
                ends = ahead[np.concatenate([[0], np.cumsum([len(r) for r in rows])])] * 4
                columns = [*rest.slice(lo, hi - lo).columns, pa.Array.from_buffers(
                    pa.binary(), hi - lo, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])]
                if decode:
                    names = list(map(v.tokens.__getitem__, tokens.tolist()))
                    written = [" ".join(names[b:e]) for b, e in zip(at[:-1].tolist(), at[1:].tolist())]
                    columns.append(pa.array([" ".join(map(written.__getitem__, r[size[r] > 0].tolist())) for r in rows], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema=out)
    return encode


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids",
                 decoded_col: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add the token ids of every text to ``docs``.

    ``vocabulary`` is the path of the vocabulary file, read by the Spark
    driver.  ``ids_col`` holds the ids as little-endian unsigned 32-bit
    integers, one after the other; a null text counts as empty and has none.
    Strings of special tokens in a text become those tokens.  With
    ``decoded_col`` the ids are also turned back into text, the tokens joined
    by spaces.  All columns of ``docs`` stay, or those named in ``keep``;
    columns with the new names are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    kept = [c for c in (keep or docs.columns) if c not in (ids_col, decoded_col)]
    out = T.StructType([*(docs.schema[c] for c in kept), T.StructField(ids_col, T.BinaryType()),
                        *([T.StructField(decoded_col, T.StringType())] if decoded_col else [])])
    shared = docs.sparkSession.sparkContext.broadcast(vars(load_vocabulary(vocabulary)))
    return docs.select(*kept, F.col(text_col).alias("__text")).mapInArrow(
        _encoder(shared, to_arrow_schema(out), bool(decoded_col)), out)


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    Two tokenizer builds agree on a corpus exactly when these digests do.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_texts(docs, vocabulary, decoded_col="decoded", keep=["doc_id"])
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
