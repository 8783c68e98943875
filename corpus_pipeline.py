"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those
that it keeps, with the columns of ``documents``; the last one returns packed
pieces.  Stages are written as Parquet and read again, so a lost executor
never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language_id, minhash, packing, toxicity
from strata.llm.components import stored

#: A text whose best language has less than this share fits no learned language,
#: unless it is too short to tell.
LEAST_LANGUAGE_SCORE, TELLING_BYTES = 0.35, language_id.WINDOW
TOXIC = 0.7


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of the documents has it."""
    while name.lower() in (column.lower() for column in docs.columns):
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages the labelled ones have:
    those without letters and those that no language fits.

    Without labelled documents every text with a letter stays."""
    network = language_id.learn(docs, F.lit(True))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    label, score = unused(docs, "lang_pred"), unused(docs, "lang_score")
    found = language_id.identify_languages(docs, network, label, score)
    fits = (F.col(score) >= LEAST_LANGUAGE_SCORE) | (F.octet_length("text") < TELLING_BYTES)
    return found.where((F.col(label) != language_id.UNKNOWN) & fits).select(docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic passage, learned from the labelled documents."""
    model = toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    score = unused(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < TOXIC).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, by shingles of five words.

    Documents without a ``doc_id`` stay; rows that repeat a kept ``doc_id`` stay too.
    """
    dropped = minhash.near_duplicates(docs, words=5, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
