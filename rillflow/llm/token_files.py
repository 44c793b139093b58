"""Token ids as compact files: frequent ids take fewer bytes.

Ids are replaced by their frequency rank over the whole corpus.  A rank takes
0, 1, 2 or 4 bytes, and the sizes of four ranks fill one control byte, kept
apart from the data bytes.  Control bytes give all sizes and places by table
lookup, so a batch of documents is decoded without a loop.

``ranks`` beside the documents lists the ids by frequency.  Documents lie in
ascending order of their key, each row with its place in the token stream.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, cut_lineage
from .bpe import take_runs
from .text import row_slices, utf8
from .word_parts import encode_parts, number_parts, one_thread

SLICE_BYTES = 8 << 20
SIZES = np.array([0, 1, 2, 4], np.uint8)
HAS_BYTE = np.arange(4) < SIZES[:, None]
# The four sizes that each control byte stands for.
SIZES_OF = SIZES[np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3]


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column of consecutive runs of ``values``, cut at byte ``offsets``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int | None = None, key_col: str = "doc_id", text_col: str = "text",
                     id_bytes: int = 4) -> DataFrame:
    """Token ids of whole texts by the tokenizers library, as little-endian unsigned integers of ``id_bytes`` (2 or 4).

    ``vocabulary`` is the path of a byte-level BPE file, read by the Spark
    driver; no special tokens are added, but their strings in a text become
    those tokens.  ``end_id`` is appended to every document.  A null text
    counts as empty.  Returns the key column and ids.
    """
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_thread()
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        end = np.array([] if end_id is None else [end_id], np.int64)
        for batch in batches:
            texts = batch.column(1)
            for lo, hi in row_slices(utf8(texts)[1], SLICE_BYTES):
                parts, words, at = number_parts(texts.slice(lo, hi - lo).to_pylist())
                ids, offsets = encode_parts(lambda some: [e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)], parts)
                # The end id is one more part, put behind the last part of every document.
                ids, offsets = np.append(ids, end), np.append(offsets, len(ids) + len(end))
                words, at = np.insert(words, at[1:], len(parts)), at + np.arange(len(at))
                tokens, starts = take_runs(ids, offsets, words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), _binary(tokens.astype(f"<u{id_bytes}"), starts[at] * id_bytes)], [key_col, "ids"])

    kind = docs.schema[key_col].dataType.simpleString()
    return docs.select(key_col, text_col).mapInArrow(encode, f"`{key_col}` {kind}, ids binary")


def count_ids(tokens: DataFrame, id_bytes: int = 4) -> DataFrame:
    """How often each token id occurs in ``ids``: columns id and n."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(utf8(batch.column(0))[0].view(f"<u{id_bytes}"), minlength=len(total))
            found[:len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return tokens.select("ids").mapInArrow(add_up, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def pack(ranks: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes, their offsets per document, data bytes and their offsets, for documents cut at ``offsets``."""
    size = np.diff(offsets)
    quads = np.concatenate([[0], np.cumsum(-(-size // 4))])
    # Documents fill whole control bytes; the gaps hold rank 0, which takes no data.
    padded = np.zeros(quads[-1] * 4, np.uint32)
    padded[np.arange(len(ranks)) + np.repeat(quads[:-1] * 4 - offsets[:-1], size)] = ranks
    code = (padded > 0).astype(np.uint8) + (padded > 0xFF) + (padded > 0xFFFF)
    control = code[::4] | code[1::4] << 2 | code[2::4] << 4 | code[3::4] << 6
    data = padded.astype("<u4").view(np.uint8)[HAS_BYTE[code].ravel()]
    ends = np.concatenate([[0], np.cumsum(SIZES_OF.sum(1)[control])])
    return control, quads, data, ends[quads]


def unpack(control: np.ndarray, quads: np.ndarray, data: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The ranks of all documents, one after the other; ``size`` is their number in each document."""
    width = SIZES_OF[control].ravel()
    start = np.cumsum(width, dtype=np.int64) - width
    padded = np.zeros(len(width), np.uint32)
    has = np.flatnonzero(width)
    for byte in range(4):
        padded[has] |= data[start[has] + byte].astype(np.uint32) << np.uint32(8 * byte)
        has = has[width[has] > byte + 1]
    before = np.cumsum(size) - size
    return padded[np.arange(int(size.sum())) + np.repeat(quads[:-1] * 4 - before, size)]


def write_token_files(tokens: DataFrame, path: str, key_col: str = "doc_id", id_bytes: int = 4) -> None:
    """Write the ids of all documents under ``path``, in ascending order of ``key_col`` (null first).

    ``tokens`` is read more than once, so it should be a stored table.  Rows
    with equal keys go by a hash of their ids.  ``id_bytes`` is the width of
    the ids in ``tokens``.
    """
    spark = tokens.sparkSession
    # One row per id of the vocabulary, whatever the size of the corpus.
    by_rank = count_ids(tokens, id_bytes).orderBy(F.desc("n"), "id").toPandas()
    ids = by_rank["id"].to_numpy(np.int64)
    spark.createDataFrame([(rank, int(i)) for rank, i in enumerate(ids)], "rank int, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.uint32)
    rank_of[ids] = np.arange(len(ids))
    shared = spark.sparkContext.broadcast(rank_of)
    names = [key_col, "part", "start", "n_tokens", "control", "data"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            for lo, hi in row_slices(utf8(batch.column("ids"))[1], SLICE_BYTES):
                rows = batch.slice(lo, hi - lo)
                raw, offsets = utf8(rows.column("ids"))
                control, quads, data, ends = pack(shared.value[raw.view(f"<u{id_bytes}")], offsets // id_bytes)
                start, done = done + offsets // id_bytes, done + int(offsets[-1]) // id_bytes
                yield pa.RecordBatch.from_arrays([rows.column(key_col), rows.column("part"), pa.array(start[:-1]), pa.array(np.diff(start)),
                                                  _binary(control, quads), _binary(data, ends)], names)

    rows = tokens.select(key_col, "ids", F.xxhash64("ids").alias("tie"))
    rows = rows.repartitionByRange(key_col, "tie").sortWithinPartitions(key_col, "tie").withColumn("part", F.spark_partition_id())
    kind = tokens.schema[key_col].dataType.simpleString()
    rows.select(key_col, "ids", "part").mapInArrow(
        code, f"`{key_col}` {kind}, part int, start long, n_tokens long, control binary, data binary").write.parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents under ``path``: their key, start (ids of all documents before), n_tokens and ids."""
    stored = spark.read.parquet(f"{path}/documents")
    key_col = stored.columns[0]
    by_rank = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()["id"].to_numpy("<u4")
    shared = spark.sparkContext.broadcast(by_rank)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("own"))
    before = F.sum("own").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ahead = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    rows = stored.join(ahead, "part").select(key_col, (F.col("start") + F.col("before")).alias("start"), "n_tokens", "control", "data")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_slices(utf8(batch.column("control"))[1], SLICE_BYTES // 8):
                part = batch.slice(lo, hi - lo)
                size = part.column("n_tokens").to_numpy()
                control, quads = utf8(part.column("control"))
                ranks = unpack(control, quads, utf8(part.column("data"))[0], size)
                ids = shared.value[ranks]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], _binary(ids, np.concatenate([[0], np.cumsum(size)]) * 4)], [*part.schema.names[:3], "ids"])

    kind = stored.schema[key_col].dataType.simpleString()
    return rows.mapInArrow(decode, f"`{key_col}` {kind}, start long, n_tokens long, ids binary")


def stored_documents(spark: SparkSession, folder: str, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents to files and list what the files hold.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32 of every document.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    # The vocabulary has fewer ids than two bytes can tell apart.
    write_token_files(cut_lineage(encode_documents(docs, vocabulary, end_id, id_bytes=2)), path, id_bytes=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
