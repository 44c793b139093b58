"""Line-first cleaning of documents with DataFrame functions only.

Every line is judged on its own: boilerplate phrases, navigation bars, symbol
noise and long lines without closing punctuation are removed.  A document that
loses too much of its text that way is rejected as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
ENDINGS = ".!?:;,…\"'”’)]。！？"
# Phrases that mark lines about the web site instead of its content.
BOILERPLATE = ("all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "enable javascript", "click here to", "sign up for our newsletter", "subscribe to our newsletter",
               "skip to content", "share on facebook", "lorem ipsum", "powered by")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_words(tokens: Column, width: int = 5) -> Column:
    """Number of words inside runs of ``width`` words that the text holds more than once."""
    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            places, start,
            lambda acc, p: F.struct((p + width).alias("end"), (acc["n"] + width - F.greatest(acc["end"] - p, F.lit(0))).alias("n")),
            lambda acc: acc["n"])

    def places(runs: Column) -> Column:
        ranked = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ranked, lambda r: F.sort_array(F.transform(F.filter(
            F.transform(r, lambda x, j: F.struct(
                x["i"].alias("i"), (x["h"].eqNullSafe(F.get(r, j - 1)["h"]) | x["h"].eqNullSafe(F.get(r, j + 1)["h"])).alias("again"))),
            lambda x: x["again"]), lambda x: x["i"])))

    def count(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - width),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))
        return F.when(F.size(hashes) < width + 1, F.lit(0)).otherwise(
            let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(places(r)))))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), count).cast("long")


def line_passes(line: Column, noise: float = 0.1, bars: int = 3, unpunctuated: int = 12) -> Column:
    """Whether a line stays: no boilerplate, fewer than ``bars`` separators, little symbol noise, and an ending if it is long."""
    def judge(lower: Column) -> Column:
        boilerplate = F.lit(False)
        for phrase in BOILERPLATE:
            boilerplate = boilerplate | lower.contains(phrase)
        return ~boilerplate

    marks = F.regexp_replace(line, "[^#*$%&|<>»›•]+", "")
    quiet = let(marks, lambda m: (F.length(m) <= noise * F.length(line)) & (F.length(F.regexp_replace(m, "[^|»›•]+", "")) < bars))
    ends = F.right(F.rtrim(line), F.lit(1)).isin(*ENDINGS)
    return quiet & (ends | (F.size(F.split(line, " ")) < unpunctuated)) & let(F.lower(line), judge)


def clean_documents(docs: DataFrame, text_col: str = "text", keep_share: float = 0.5, min_words: int = 10,
                    repeat_percent: int = 20) -> DataFrame:
    """Add text statistics, the cleaned text and the verdict to every document.

    Words are separated by ASCII white space; a null text has none.  Adds
    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in five-word
    runs found twice or more), base_failed (too few words, or too many
    repeated), cleaned (the lines that pass, in order) and kept: whether the
    document passes and its cleaned text is at least ``keep_share`` as long as
    the whole.  Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    worded = F.filter(F.split(text, "\n"), has_word)
    counted = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"), repeated_words(w).alias("again")))
    cleaned = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~has_word(line) | line_passes(line)), "\n")
    out = docs.withColumns({
        "__words": counted, "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": let(worded, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
        "cleaned": cleaned})
    out = out.withColumns({"n_words": F.col("__words.n"), "word_chars": F.col("__words.chars"), "n_repeat_words": F.col("__words.again")}).drop("__words")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.length("cleaned") >= keep_share * F.length(text)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the cleaning verdict of every document."""
    return clean_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
