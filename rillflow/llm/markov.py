"""Language-model scores from a hidden Markov model of the corpus.

A few latent states explain which words follow one another.  A state emits a
word class: each of the ``TOP`` most frequent words is a class of its own, all
others share ``SHAPES`` classes by their last letters.  Within its class a word
is as likely as its count in the whole training text says.  Baum-Welch runs
over all training text: every task counts transitions and emissions of its
share, Spark adds them up, and only these sums of fixed size reach the driver.

Documents are packed into chunks that carry their own word list.  Word counts
of the corpus stay distributed; a chunk is joined with the counts of its own
words only, so no task needs the whole lexicon.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .text import locate_words, row_slices, utf8

STATES = 6
TOP = 4096
SHAPES = 4096
# Training ends when a round raises the log-likelihood by less than this for each token.
LEAST_GAIN = 0.005
START_ROUNDS = 30
# The first model learns from so many whole texts; longer ones are drawn only where others are lacking.
START_TEXTS = 256
START_LONGEST = 20_000
WINDOW = 256
CHUNK_BYTES = 6 << 20
# A word's place in its chunk and its count travel as one number.
COUNT_BITS = 40
# The end of a text is a word of its own; hashes of real words are spread over all 64 bits.
END = np.uint64(1)


def tokenise(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each row, the shape class of each token, and the offsets of the rows."""
    words, at, ends = locate_words(data, rows, "spaced")
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
    tail = low[ends - 1] * 961 + low[np.maximum(ends - 2, 0)] * 31 + low[np.maximum(ends - 3, 0)]
    return np.insert(words, at[1:], END), np.insert(tail * 2654435761 % (1 << 32) * SHAPES >> 32, at[1:], 0), at + np.arange(len(at))


def to_planes(number: np.ndarray) -> bytes:
    """Word numbers by byte planes: with frequent words numbered first, the upper planes are nearly all zero and compress."""
    return number.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(planes: pa.BinaryScalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _packer(out: pa.Schema):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, rows = utf8(batch.column("text"))
            for lo, hi in row_slices(rows, CHUNK_BYTES):
                tokens, shape, at = tokenise(data[rows[lo]:rows[hi]], rows[lo:hi + 1] - rows[lo])
                words, first, number, times = np.unique(tokens, return_index=True, return_inverse=True, return_counts=True)
                order = np.argsort(-times, kind="stable")
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                words, first, number = words[order], first[order], place[number]
                learn = batch.column("learn").slice(lo, hi - lo)
                used = np.repeat(learn.to_numpy(zero_copy_only=False), np.diff(at))
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.RecordBatch.from_arrays([
                    pa.array([int.from_bytes(os.urandom(7), "little")]), one(batch.column("id").slice(lo, hi - lo)), one(learn),
                    one(pa.array(np.diff(at), pa.int32())), one(pa.array(words.view(np.int64))), one(pa.array(shape[first], pa.int32())),
                    one(pa.array(np.bincount(number[used], minlength=len(words)))),
                    pa.array([to_planes(number)], pa.binary())], schema=out)
    return pack


def windows(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut rows of tokens into windows: first token, length and row of each."""
    count = -(-np.diff(at) // size)
    row = np.repeat(np.arange(len(count)), count)
    order = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin = at[row] + order * size
    return begin, np.minimum(at[row + 1] - begin, size), row


def expected_counts(seen: np.ndarray, begin: np.ndarray, length: np.ndarray, start: np.ndarray, move: np.ndarray,
                    emit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Baum-Welch counts of starts, moves and emissions over windows of classes, and their log-likelihood."""
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    longest = int(length[0])
    alive = np.searchsorted(-length, -np.arange(longest), side="left")
    padded = np.concatenate([seen, np.zeros(longest, seen.dtype)])
    table = np.ascontiguousarray(emit.T, np.float32)
    move32 = move.astype(np.float32)
    forward, scale = [], []
    for t in range(longest):
        n = alive[t]
        here = table[padded[begin[:n] + t]]
        here *= start.astype(np.float32) if t == 0 else forward[-1][:n] @ move32
        total = here.sum(axis=1, keepdims=True)
        here /= total
        forward.append(here)
        scale.append(total)
    back = np.ones((alive[-1], len(start)), np.float32)
    moves = np.zeros_like(move)
    share = [None] * longest
    for t in range(longest - 1, -1, -1):
        if len(back) < alive[t]:
            back = np.concatenate([back, np.ones((alive[t] - len(back), len(start)), np.float32)])
        share[t] = forward[t] * back
        if t:
            n = alive[t]
            ahead = table[padded[begin[:n] + t]] * back / scale[t]
            moves += move * (forward[t - 1][:n].T @ ahead)
            back = ahead @ move32.T
    classes = np.concatenate([padded[begin[:alive[t]] + t] for t in range(longest)])
    weight = np.concatenate(share)
    emissions = np.stack([np.bincount(classes, weight[:, k], emit.shape[1]) for k in range(len(start))])
    return share[0].sum(axis=0, dtype=float), moves, emissions, float(sum(np.log(s).sum(dtype=float) for s in scale))


def estimate(starts: np.ndarray, moves: np.ndarray, emissions: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, ...]:
    """Probabilities from counts; every state also sees each class a little, in proportion to the corpus."""
    rate = lambda x: x / x.sum(axis=-1, keepdims=True)
    return rate(starts + 1), rate(moves + 1), rate(emissions + len(prior) * 0.05 * prior)


def first_model(seen: np.ndarray, at: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, ...]:
    """A starting point from a small sample: the best of a few random starts."""
    begin, length, _ = windows(at, WINDOW)
    best = None
    for seed in range(3):
        rng = np.random.default_rng(seed)
        model = estimate(np.ones(STATES), np.ones((STATES, STATES)) + 20 * np.eye(STATES),
                         rng.gamma(1.0, size=(STATES, len(prior))) * prior * len(seen), prior)
        for _ in range(START_ROUNDS):
            *counts, fit = expected_counts(seen, begin, length, *model)
            model = estimate(*counts, prior)
        if best is None or fit > best[0]:
            best = fit, model
    return best[1]


def _classes(words: np.ndarray, shapes: np.ndarray, top: np.ndarray, place: np.ndarray) -> np.ndarray:
    near = np.minimum(np.searchsorted(top, words), len(top) - 1)
    return np.where(top[near] == words, place[near], TOP + shapes)


def _counter(shared, out: pa.Schema):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, place, model = shared.value
        total = None
        for batch in batches:
            for i in range(batch.num_rows):
                flat = lambda name: batch.column(name).slice(i, 1).flatten().to_numpy(zero_copy_only=False)
                kinds = _classes(flat("words"), flat("shapes"), top, place)
                seen = kinds[from_planes(batch.column("tokens")[i])]
                learn, at = flat("learn"), np.concatenate([[0], np.cumsum(flat("sizes"))])
                begin, length, row = windows(at, WINDOW)
                use = learn[row].astype(bool)
                if use.any():
                    starts, moves, emissions, fit = expected_counts(seen, begin[use], length[use], *model)
                    part = np.concatenate([emissions.T, moves, starts[None], np.full((1, STATES), fit)])
                    total = part if total is None else total + part
        if total is not None:
            some = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *(pa.array(total[some, k]) for k in range(STATES))], schema=out)
    return count


def likelihood(seen: np.ndarray, at: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each row of classes, by the scaled forward recursion.

    Windows after the first are run from every state at once, so that all
    windows of all rows advance together and are chained afterwards.
    """
    begin, length, row = windows(at, WINDOW)
    head = np.append(True, np.diff(row) != 0)
    table = np.ascontiguousarray(emit.T)
    padded = np.concatenate([seen, np.zeros(WINDOW, seen.dtype)])

    def run(some: np.ndarray, state: np.ndarray, entered: bool) -> tuple[np.ndarray, np.ndarray]:
        order = some[np.argsort(-length[some], kind="stable")]
        size, log = length[order], np.zeros(len(order))
        for t in range(int(size[0]) if len(size) else 0):
            n = int(np.searchsorted(-size, -t, side="left"))
            here = state[:n] if entered and t == 0 else state[:n] @ move
            here = here * table[padded[begin[order[:n]] + t]][:, None, :]
            total = here.sum(axis=(1, 2))
            state[:n] = here / total[:, None, None]
            log[:n] += np.log10(total)
        back = np.empty(len(order), np.int64)
        back[np.searchsorted(some, order)] = np.arange(len(order))
        return state[back], log[back]

    first, rest = np.flatnonzero(head), np.flatnonzero(~head)
    state, log = run(first, np.tile(start, (len(first), 1, 1)), True)
    chain, more = run(rest, np.tile(np.eye(len(start)), (len(rest), 1, 1)), False)
    nth = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
    order = np.argsort(nth[rest], kind="stable")
    bounds = np.searchsorted(nth[rest][order], np.arange(1, int(nth.max(initial=0)) + 2))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        which = order[lo:hi]
        doc = row[rest[which]]
        joined = state[doc] @ chain[which]
        total = joined.sum(axis=(1, 2))
        state[doc] = joined / total[:, None, None]
        log[doc] += more[which] + np.log10(total)
    return log


def _scorer(shared, out: pa.Schema, total: int, distinct: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, place, model, room = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                flat = lambda name: batch.column(name).slice(i, 1).flatten()
                words = flat("words").to_numpy(zero_copy_only=False)
                found = flat("found").to_numpy(zero_copy_only=False)
                count = np.zeros(len(words), np.int64)
                count[found >> COUNT_BITS] = found & ((1 << COUNT_BITS) - 1)
                kinds = _classes(words, flat("shapes").to_numpy(zero_copy_only=False), top, place)
                # Within a shared class, unseen words together weigh as much as one more count.
                within = np.where(kinds < TOP, 0.0, np.log10((count + 1) / room[np.maximum(kinds - TOP, 0)]))
                token = from_planes(batch.column("tokens")[i])
                sizes = flat("sizes").to_numpy(zero_copy_only=False)
                at = np.concatenate([[0], np.cumsum(sizes)])
                rows = lambda per_word: np.add.reduceat(per_word[token], at[:-1])
                yield pa.RecordBatch.from_arrays([
                    flat("ids"), flat("learn"), pa.array(sizes, pa.int64()), pa.array(rows((count > 0).astype(np.int64))),
                    pa.array(np.full(len(sizes), total)), pa.array(rows(np.log10((count + 1) / (total + distinct + 1)))),
                    pa.array(likelihood(kinds[token], at, *model) + rows(within))], schema=out)
    return score


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the rows for which ``learn`` is true.

    Tokens are words separated by ASCII white space, with A-Z taken as a-z,
    and one end per text; a null text is only an end.  Returns one row per row
    of ``docs``: id, learn (null counts as false), n_tokens, n_known (tokens
    seen in learning), train_tokens, base_score (single-word counts with one
    added) and score.  Without rows to learn from, every word counts as unseen
    and the model is flat.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    array = lambda kind: T.ArrayType(kind)
    kind = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("chunk", T.LongType()), T.StructField("ids", array(kind)), T.StructField("learn", array(T.BooleanType())),
        T.StructField("sizes", array(T.IntegerType())), T.StructField("words", array(T.LongType())),
        T.StructField("shapes", array(T.IntegerType())), T.StructField("counts", array(T.LongType())), T.StructField("tokens", T.BinaryType())])
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    chunks = cut_lineage(texts.mapInArrow(_packer(to_arrow_schema(schema)), schema), long_rows=True)

    entries = chunks.select(F.inline(F.arrays_zip("words", "shapes", "counts")))
    lexicon = cut_lineage(entries.groupBy("words").agg(F.max("shapes").alias("shape"), F.sum("counts").alias("count")))
    by_shape = lexicon.where("count > 0").groupBy("shape").agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect()
    tokens, kinds = np.zeros(SHAPES, np.int64), np.zeros(SHAPES, np.int64)
    for shape, n, v in by_shape:
        tokens[shape], kinds[shape] = n, v
    total, distinct = int(tokens.sum()), int(kinds.sum())
    # Counts by eighths of a doubling tell from which count on there are enough words; only those are sorted.
    step = F.floor(F.log2("count") * 8)
    least, enough = 0, 0
    for level, n in sorted(lexicon.where("count > 0").groupBy(step).count().collect(), reverse=True):
        least, enough = level, enough + n
        if enough >= TOP:
            break
    frequent = lexicon.where(F.col("count") > 0).where(step >= least).orderBy(F.desc("count"), "words").limit(TOP).collect()
    top = np.array([r.words for r in frequent] or [int(END)], np.int64)
    mass = np.zeros(TOP + SHAPES)
    for i, r in enumerate(frequent):
        mass[i] = r["count"]
        tokens[r.shape] -= r["count"]
        kinds[r.shape] -= 1
    mass[TOP:] = tokens
    order = np.argsort(top)
    top, place = top[order], order
    prior = (mass + 0.1) / (mass + 0.1).sum()

    # Texts whose hashed ids are lowest give the start; their number is bounded, whatever the corpus.
    ends = max([r["count"] for r in frequent if r.words == int(END)] or [1])
    rank = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 32))
    near = texts.where(F.col("learn") & (rank < int(min(1.0, 2 * START_TEXTS / ends) * (1 << 32))))
    sample = near.select(rank.alias("rank"), "text").orderBy(F.length("text") > START_LONGEST, "rank", "text").limit(START_TEXTS).collect()
    model = (np.full(STATES, 1 / STATES), np.full((STATES, STATES), 1 / STATES), np.tile(prior, (STATES, 1)))
    if sample:
        words, shapes, at = tokenise(*utf8(pa.array([r.text for r in sample], pa.string())))
        model = first_model(_classes(words.view(np.int64), shapes, top, place), at, prior)
    counted = T.StructType([T.StructField("slot", T.IntegerType()), *(T.StructField(f"s{k}", T.DoubleType()) for k in range(STATES))])
    # Each round fits the training text better; the gain shrinks from round to round.
    fit, gain = -np.inf, np.inf
    while sample and gain >= LEAST_GAIN:
        shared = spark.sparkContext.broadcast((top, place, model))
        parts = chunks.select("learn", "sizes", "words", "shapes", "tokens").mapInArrow(_counter(shared, to_arrow_schema(counted)), counted)
        sums = np.zeros((TOP + SHAPES + STATES + 2, STATES))
        for row in parts.groupBy("slot").agg(*[F.sum(f"s{k}") for k in range(STATES)]).collect():
            sums[row[0]] = row[1:]
        emissions, moves, starts, fits = np.split(sums, [TOP + SHAPES, -2, -1])
        model = estimate(starts[0], moves, emissions.T, prior)
        fit, gain = fits[0, 0], (fits[0, 0] - fit) / total

    asked = chunks.select("chunk", F.posexplode("words").alias("pos", "words"))
    found = asked.join(lexicon.where("count > 0").select("words", "count"), "words").groupBy("chunk").agg(
        F.collect_list(F.shiftleft(F.col("pos").cast("long"), COUNT_BITS).bitwiseOR(F.col("count"))).alias("found"))
    ready = chunks.drop("counts").join(found, "chunk", "left").withColumn(
        "found", F.coalesce("found", F.array().cast("array<bigint>")))
    out = T.StructType([T.StructField("id", kind), T.StructField("learn", T.BooleanType()), *(
        T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known", "train_tokens")),
        T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    shared = spark.sparkContext.broadcast((top, place, model, tokens + kinds + 1))
    return ready.mapInArrow(_scorer(shared, to_arrow_schema(out), total, distinct), out)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and single-word scores of every document; a seventh of the ids (by CRC-32) is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(docs, ~held_out).select(
        F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
