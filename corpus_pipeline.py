"""From raw documents to token ids, one stage after the other.

Each stage takes (spark, docs, folder) and works on everything the stage before
it kept.  ``run`` writes the result of each stage to the shared checkpoint
folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.bpe import encode_texts
from rillflow.llm.decontaminate import decontaminate
from rillflow.llm.language_id import UNKNOWN, identify_languages
from rillflow.llm.line_rules import clean_documents
from rillflow.llm.ngram_join import drop_near_duplicates
from rillflow.session import cut_lineage


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove bad lines, and documents that are mostly bad lines, too short or too repetitive."""
    kept = clean_documents(docs.select(F.struct("*").alias("row"), "text")).where("kept")
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return kept.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters; documents without a language get the recognised one.

    Where no document has a language, there is nothing to learn from and all languages stay null.
    """
    recognised = F.col("lang_pred") != UNKNOWN
    judged = identify_languages(docs.select(F.struct("*").alias("row"), "text"), docs, keep=["row"]).where(recognised | F.col("row.text").rlike(r"\p{L}"))
    lang = F.coalesce("row.lang", F.when(recognised, F.col("lang_pred")))
    return judged.select(*[(lang if c == "lang" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark text."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_texts(docs, vocabulary, keep=["doc_id", "lang", "source"])
    return coded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_quality),
    ("language identification", keep_languages),
    ("near-duplicate join", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-pair encoding", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
