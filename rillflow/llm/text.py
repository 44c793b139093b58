"""Whole-batch text kernels: Arrow string columns to word hashes without a Python loop per word.

Words are found on UTF-8 bytes with a 256-entry class table, and every word
gets a 64-bit hash of its bytes from one running polynomial sum over the
buffer.  Memory is bounded by working through a batch in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5


def byte_classes(kind: str) -> np.ndarray:
    """Which bytes belong to words: ``spaced`` (all but ASCII white space) or ``alnum`` (a-z, 0-9, beyond ASCII)."""
    b = np.arange(256)
    if kind == "spaced":
        return ~((b == 0x20) | ((b >= 0x09) & (b <= 0x0D)))
    if kind == "alnum":
        return (b >= 0x80) | ((b >= 0x30) & (b <= 0x39)) | ((b >= 0x61) & (b <= 0x7A)) | ((b >= 0x41) & (b <= 0x5A))
    raise ValueError(f"unknown word kind {kind!r}")


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; nulls become empty texts."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    off = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[off[0]:off[-1]], off - off[0]


def row_slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Runs of rows holding about ``limit`` bytes each (at least one row)."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield lo, hi
        lo = hi


def _piece_ends(inside: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a buffer into pieces that end where no word is cut in two."""
    lo, n = 0, len(inside)
    while lo < n:
        hi = min(lo + limit, n)
        while hi < n:
            gaps = np.flatnonzero(~inside[max(lo, hi - 4096):hi])
            if len(gaps):
                hi = max(lo, hi - 4096) + int(gaps[-1]) + 1
                break
            hi = min(hi + 4096, n)
        yield lo, hi
        lo = hi


def hash_words(data: np.ndarray, offsets: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z taken as a-z, and the offsets of each row's words among them."""
    hashes, at, _ = locate_words(data, offsets, kind)
    return hashes, at


def locate_words(data: np.ndarray, offsets: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``hash_words``, and where in ``data`` each word ends."""
    classes = byte_classes(kind)
    rng = np.random.default_rng(20250301)
    value = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    value[65:91] = value[97:123]
    inside = classes[data]
    # A row's first byte starts a new word even where the row before ended inside one.
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    hashes, starts_at, ends_at = [], [], []
    for lo, hi in _piece_ends(inside, PIECE_BYTES):
        word = inside[lo:hi]
        before = np.empty(hi - lo, bool)
        before[0] = False if lo == 0 else inside[lo - 1]
        before[1:] = word[:-1]
        start = np.flatnonzero(word & (~before | first[lo:hi]))
        if not len(start):
            continue
        after = np.empty(hi - lo, bool)
        after[-1] = False
        after[:-1] = word[1:]
        end = np.flatnonzero(word & (~after | first[lo + 1:hi + 1])) + 1
        power = np.full(hi - lo, _BASE, np.uint64)
        power[0] = 1
        np.cumprod(power, out=power)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(value[data[lo:hi]] * power, out=total[1:])
        power.fill(inverse)
        power[0] = 1
        np.cumprod(power, out=power)
        hashes.append(mix((total[end] - total[start]) * power[start]))
        starts_at.append(start + lo)
        ends_at.append(end + lo)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64)
    at = np.searchsorted(np.concatenate(starts_at), offsets, side="left")
    return np.concatenate(hashes), at, np.concatenate(ends_at)


def binary_column(values: np.ndarray) -> pa.Array:
    """A binary column from a 2-D array: one value per row, each the bytes of that row."""
    values = np.ascontiguousarray(values)
    width = values.strides[0] if len(values) else 0
    offsets = (np.arange(len(values) + 1) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``; a group may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys == keys[-1], True)) if keys[0] != keys[-1] else 0
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
