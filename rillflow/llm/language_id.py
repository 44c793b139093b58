"""Language identification by cross-parsing against labelled text.

For every language a suffix automaton holds all substrings of a sample of
labelled text.  A text is parsed greedily into the longest phrases that occur
in the sample; text of the same language needs few phrases.  The phrase count,
normalised by the sizes of text and sample, estimates the cross-entropy, and
the language with the lowest one wins.

The fit reads a sample of ``SAMPLE_ROWS`` whole texts per language; every text
is judged whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import row_slices, utf8

SAMPLE_ROWS = 64
SAMPLE_LONGEST = 20_000
SEGMENT = 512
PARSE_BYTES = 1 << 20
UNKNOWN = "und"
# Where the numbers of states with one way on begin until the number of all others is known.
LONE = 1 << 30


def letters_only(text: str) -> bytes:
    """Lower-case UTF-8 with every run of ASCII characters that are no letters as one space."""
    raw = np.frombuffer(text.lower().encode(), np.uint8)
    gap = (raw < 97) | ((raw > 122) & (raw < 128))
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    return np.where(gap, np.uint8(32), raw)[keep].tobytes()


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``sample``; state 0 is the start."""
    step: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in sample:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in step[at]:
            step[at][c] = new
            at = link[at]
        if at >= 0:
            target = step[at][c]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(step)
                step.append(dict(step[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and step[at].get(c) == target:
                    step[at][c] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return step


def _numbered_states(text: bytes, symbol: np.ndarray, width: int, row: int, lone: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The automaton of one language as arrays: its table, and the symbol and next state of those that go on with one only.

    An automaton takes hundreds of times the memory of its text, so no two
    are held at a time.  Numbers begin at ``row`` in the table and at ``LONE``
    plus ``lone`` for the others.
    """
    # The last state stands for a symbol that the sample lacks: a phrase of its own.
    steps = [*suffix_automaton(text), {}]
    fork = np.array([len(step) > 1 or state == 0 for state, step in enumerate(steps)])
    place = np.where(fork, row + np.cumsum(fork) - 1, LONE + lone + np.cumsum(~fork) - 1).astype(np.int32)
    single = np.array([next(iter(steps[state].items()), (-1, 0)) for state in np.flatnonzero(~fork).tolist()], np.int64)
    seen, target = single.reshape(-1, 2).T
    table = np.full((int(fork.sum()), width), -1, np.int32)
    for at, state in enumerate(np.flatnonzero(fork).tolist()):
        for c, goes_to in steps[state].items():
            table[at, symbol[c]] = place[goes_to]
    table[0] = np.where(table[0] < 0, place[-1], table[0])
    return table, np.where(seen < 0, -1, symbol[seen]).astype(np.int16), place[target]


def fit(samples: dict[str, str]) -> dict:
    """One automaton over all languages, small enough to send to every task.

    Most states go on with one symbol only and keep just that and the next
    state; they are numbered after all others.  The others have a row in a
    table, where an entry below zero says that no phrase goes on with the
    symbol: a phrase ends, and the bitwise complement is the state in which the
    next one begins.
    """
    texts = {lang: letters_only(t) for lang, t in sorted(samples.items())}
    symbols = np.unique(np.frombuffer(b"".join(texts.values()), np.uint8))
    width = len(symbols) + 1
    symbol = np.zeros(256, np.int32)
    symbol[symbols] = np.arange(1, width)
    tables, only, onto, roots, row, lone = [], [], [], [], 0, 0
    for text in texts.values():
        table, seen, target = _numbered_states(text, symbol, width, row, lone)
        tables.append(table)
        only.append(seen)
        onto.append(target)
        roots.append(row)
        row, lone = row + len(table), lone + len(seen)
    number = lambda state: np.where(state >= LONE, state - LONE + row, state).astype(np.int32)
    tables = [np.where(table < 0, ~table[0], table) for table in map(number, tables)]
    return {"langs": list(texts), "symbol": symbol, "width": width, "roots": np.array(roots, np.int32), "rows": row,
            "table": np.concatenate(tables).ravel(), "only": np.concatenate(only), "onto": number(np.concatenate(onto)),
            "bits": np.log2([len(t) + 2 for t in texts.values()])}


def phrase_counts(texts: list[bytes], model: dict) -> np.ndarray:
    """Phrases that each text needs in each language; long texts are parsed in segments side by side."""
    size = np.array([len(t) for t in texts])
    pieces = -(-size // SEGMENT)
    owner = np.repeat(np.arange(len(texts)), pieces)
    start = np.cumsum(size) - size
    data = np.concatenate([model["symbol"][np.frombuffer(b"".join(texts), np.uint8)], np.zeros(SEGMENT, np.int32)])
    ahead = np.cumsum(pieces) - pieces
    order_in = np.arange(len(owner)) - ahead[owner]
    begin = start[owner] + order_in * SEGMENT
    length = np.minimum(size[owner] - order_in * SEGMENT, SEGMENT)
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    state = np.tile(model["roots"], (len(owner), 1))
    phrases = np.ones(state.shape, np.int32)
    alive = np.searchsorted(-length, -np.arange(SEGMENT), side="left")
    for k in range(int(length[0]) if len(length) else 0):
        n = alive[k]
        here, seen = state[:n], data[begin[:n] + k][:, None]
        lone = here >= model["rows"]
        at = np.where(lone, here - model["rows"], 0)
        follows = lone & (model["only"][at] == seen)
        target = model["table"][np.where(lone, model["roots"], here) * np.int32(model["width"]) + seen]
        phrases[:n] += np.where(lone, ~follows, target < 0)
        state[:n] = np.where(follows, model["onto"][at], target ^ (target >> 31))
    total = np.zeros((len(texts), len(model["roots"])), np.int64)
    np.add.at(total, owner[order], phrases)
    return total


def _judge(shared, out: pa.Schema):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model["langs"], UNKNOWN], object)
        for batch in batches:
            texts = batch.column("__text")
            rest = batch.remove_column(batch.schema.get_field_index("__text"))
            for lo, hi in row_slices(utf8(texts)[1], PARSE_BYTES):
                raw = [t or "" for t in texts.slice(lo, hi - lo).to_pylist()]
                known = np.array([any(map(str.isalpha, t)) for t in raw], bool)
                cost = phrase_counts([letters_only(t) for t in raw], model) * model["bits"]
                best = np.where(known, cost.argmin(axis=1), len(names) - 1)
                ranked = np.sort(cost, axis=1)
                score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if cost.shape[1] > 1 else np.ones(len(raw))
                yield pa.RecordBatch.from_arrays(
                    [*rest.slice(lo, hi - lo).columns, pa.array(names[best], pa.string()), pa.array(np.where(known, score, 0.0))], schema=out)
    return judge


def sample_languages(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> dict[str, str]:
    """Whole texts by language: the rows whose hashed ids are lowest, at most ``SAMPLE_ROWS`` each.

    Texts of more than ``SAMPLE_LONGEST`` characters are drawn only where a
    language has too few others, so the sample stays small; none is cut.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not counts:
        return {}
    # Ids hash evenly over 2^32, so a cut by the language's row count leaves a few times the rows wanted.
    rank = F.pmod(F.xxhash64(id_col, F.lit(11)), F.lit(1 << 32))
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(int(min(1.0, 4 * SAMPLE_ROWS / n) * (1 << 32))))])
    near = rows.where(rank < share[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), rank.alias("rank"), F.col(text_col).alias("text"))
    # Many rows may share an id and so a rank; their number is bounded all the same.
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.length("text") > SAMPLE_LONGEST, "rank", "text"))
    samples: dict[str, list[str]] = {}
    for row in sorted(near.withColumn("nth", nth).where(F.col("nth") <= SAMPLE_ROWS).collect(), key=lambda r: r.nth):
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(texts) for lang, texts in samples.items()}


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred and score to ``docs``, learning from the text and language of ``labelled``.

    Rows of ``labelled`` without text or language teach nothing.  A null text,
    one without letters, and every text where nothing could be learned get the
    language "und" and score 0.  The score is the lead over the second best
    language, from 0 to 1; with one learned language it is 1.  Ties go to the
    language that comes first by name.  All columns of ``docs`` stay, or those
    named in ``keep``; columns with the new names are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    samples = sample_languages(labelled, id_col, text_col, lang_col)
    kept = [c for c in (keep or docs.columns) if c not in ("lang_pred", "score")]
    if not samples:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    out = T.StructType([*(docs.schema[c] for c in kept), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(fit(samples))
    return docs.select(*kept, F.col(text_col).alias("__text")).mapInArrow(_judge(shared, to_arrow_schema(out)), out)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the ids (by CRC-32) is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return identify_languages(docs.withColumn("held_out", held_out), docs.where(~held_out), keep=["doc_id", "held_out"])
