"""Texts cut into parts that tokenizers encode independently of one another.

Byte-level and sentence-piece vocabularies start a new token at a single space
before a word, so a text can be cut there and each part encoded by itself.
Words repeat, so a batch is encoded by its distinct parts only.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable
from itertools import chain, count

import numpy as np

ENCODE_PARTS = 4_000
_CUT = re.compile(r"(?<=[^ ])(?= \S)")
_ODD_SPACE = re.compile(r" (?:\s|$)")


def _cut(text: str) -> tuple[str, list[str]]:
    """The first part of a text, and the others without the space they begin with."""
    words = text.split(" ") if not _ODD_SPACE.search(text) else [p[i > 0:] for i, p in enumerate(_CUT.split(text))]
    # A leading space belongs to the first word.
    return (words[0], words[1:]) if words[0] else (" " + words[1], words[2:])


def number_parts(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct parts of all texts, the texts as numbers of parts, and the offsets of each text's parts."""
    number: dict[str | tuple[str], int] = defaultdict(count().__next__)
    rows = []
    for text in texts:
        if text:
            first, others = _cut(text)
            rows.append([number[(first,)] if first[0] != " " or first[1:2] in ("", " ") else number[first[1:]], *map(number.__getitem__, others)])
        else:
            rows.append([])
    words, offsets = joined(rows)
    return [p[0] if type(p) is tuple else " " + p for p in number], words, offsets


def one_thread() -> None:
    """Keep the tokenizers library to the task's own core; must run before its first use in a process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"


def joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of ``lists`` one after the other, and the offsets of each list."""
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))])
    return np.fromiter(chain.from_iterable(lists), np.int64, int(offsets[-1])), offsets


def encode_parts(encode: Callable[[list[str]], list[list[int]]], parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all parts and the offsets of each part's ids, some thousand parts at a time."""
    found = [joined(encode(parts[lo:lo + ENCODE_PARTS])) for lo in range(0, len(parts), ENCODE_PARTS)]
    sizes = [np.diff(offsets) for _, offsets in found]
    return np.concatenate([np.zeros(0, np.int64), *[ids for ids, _ in found]]), np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))])
