"""Preference pairs for training: one prompt, two masked completions.

A chosen and a rejected conversation share their first turns.  The longest
common turn prefix is rendered once as the prompt; what follows on each side is
a completion, with the spans on which a model is trained: the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"


def _side(turns: Column, side: Column, name: str) -> Column:
    """The ordered turns of one side of a pair, repeated rows once."""
    return F.transform(F.array_sort(F.collect_set(F.when(side == name, turns))),
                       lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def _common(a: Column, b: Column) -> Column:
    """Number of leading turns that are equal."""
    equal = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y) & x.isNotNull())
    first = F.array_position(equal, F.lit(False))
    return F.when(first > 0, first - 1).otherwise(F.size(equal)).cast("int")


def _head(turn: Column) -> Column:
    before, after = OPEN.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(CLOSE))), "")


def _mask(turns: Column, trained: str) -> Column:
    """Character spans of the trained turns' text and closing mark in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(acc: Column, t: Column) -> Column:
        head, body = F.length(_head(t)), F.length(t["text"]) + len(CLOSE)
        span = F.struct((acc["at"] + head).alias("start"), body.alias("length"))
        return F.struct((acc["at"] + head + body).alias("at"),
                        F.when(t["role"] == trained, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))
    return F.aggregate(turns, start, step, lambda acc: acc["spans"])


def format_preferences(turns: DataFrame, pair_col: str = "pair_id", side_col: str = "side", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text", trained: str = "assistant") -> DataFrame:
    """One row per pair of conversations: prompt and masked completions.

    ``turns`` has a row per turn, with ``side`` "chosen" or "rejected".  Turns
    are ordered by number, then role and text; turns without a number come
    last.  Rows that repeat a turn exactly count once.  A null role reads
    "unknown", a null text is empty.  Rows without a pair or with another side
    belong to no pair and are left out.

    Returns the pair's id, n_common (turns in the prompt), prompt, chosen and
    rejected (text after the prompt; empty where a side ends with it), and
    chosen_mask and rejected_mask: spans (start, length, in characters) of the
    completion to train on.  A pair with one side only has an empty prompt and
    an empty other completion.
    """
    number = F.col(turn_col)
    turn = F.struct(number.isNull().alias("last"), number.alias("number"), F.coalesce(F.col(role_col), F.lit("unknown")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pairs = turns.where(F.col(pair_col).isNotNull() & F.col(side_col).isin("chosen", "rejected")).groupBy(pair_col).agg(
        _side(turn, F.col(side_col), "chosen").alias("good"), _side(turn, F.col(side_col), "rejected").alias("bad"))
    pairs = pairs.withColumn("n_common", _common(F.col("good"), F.col("bad")))
    after = lambda side: F.slice(side, F.col("n_common") + 1, F.greatest(F.size(side) - F.col("n_common"), F.lit(0)))
    pairs = pairs.select(pair_col, "n_common", F.slice("good", 1, F.col("n_common")).alias("prompt"),
                         after(F.col("good")).alias("good"), after(F.col("bad")).alias("bad"))
    return pairs.select(
        pair_col, "n_common", _render(F.col("prompt")).alias("prompt"), _render(F.col("good")).alias("chosen"),
        _mask(F.col("good"), trained).alias("chosen_mask"), _render(F.col("bad")).alias("rejected"),
        _mask(F.col("bad"), trained).alias("rejected_mask"))
