"""Ready-to-run queries over a folder of text, vector and page tables.

Each takes a session and a folder of Parquet tables (``documents``,
``embeddings``, ``pages``, ``labels``) and returns a DataFrame.  Tokenizer
files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    bpe,
    cover_tree,
    filter_audit,
    language_id,
    minhash,
    neighbours,
    packing,
    quality,
    resampling,
    secret_scan,
    token_counts,
    toxicity,
    url_filter,
)
from strata.session import shared_root

CONTEXT_TOKENS = 1024
TOXIC = 0.7
ADDRESS_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count_report(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context size.

    Counts are stored below the shared folder, so a later run encodes only texts it hasn't seen."""
    cache = f"{shared_root(spark)}/strata/token-counts"
    counts = token_counts.count_tokens(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"), cache)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2,048 tokens, with a
    checksum of each piece's ids."""
    packed = packing.pack_documents(_table(spark, tables, "documents"), _tokenizer("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def encoding_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    encoded = bpe.encode_and_decode(_table(spark, tables, "documents"), _tokenizer("byte_bpe_50k.json"))
    return bpe.digests(encoded)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies of each document, by shingles of two words."""
    return minhash.near_duplicates(_table(spark, tables, "documents"), words=2, percent=80)


def fold(parts: int) -> Column:
    """The part of the documents a row belongs to, for holding some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of each document; a third of the documents is held out of training."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    weights = quality.learn(documents, _table(spark, tables, "labels"), fold(3) != 1)
    scored = quality.score_quality(documents, weights)
    score = F.col("quality_score")
    return scored.select(
        "doc_id", (fold(3) == 1).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of each document; a third of the documents is held out of training."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    model = toxicity.learn(documents, _table(spark, tables, "labels"), fold(3) != 1)
    scored = toxicity.score_toxicity(documents, model)
    score = F.col("toxicity")
    return scored.select(
        "doc_id", (fold(3) == 1).alias("held_out"), score.alias("score"), (score >= TOXIC).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out of training."""
    documents = _table(spark, tables, "documents")
    network = language_id.learn(documents, fold(4) != 2)
    found = language_id.identify_languages(documents.select("doc_id", "text"), network)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filter.judge(_table(spark, tables, "pages"), ADDRESS_RULES)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies of each vector, by a cosine of 0.9 or more."""
    return cover_tree.near_duplicate_vectors(_table(spark, tables, "embeddings"), 0.9)


def secrets_found(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets in each document: how many of each basic kind, a digest of
    their places, and the places of all secrets."""
    found = secret_scan.find_secrets(_table(spark, tables, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in (secret_scan.ASSIGNMENT, secret_scan.ACCESS_KEY, secret_scan.HEX_KEY)]

    def of(*chosen: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*chosen))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    basic = secret_scan.joined(of(*kinds))
    return found.select(
        "doc_id", *counts, F.sha2(basic, 256).alias("base_sha256"), secret_scan.joined(F.col("secrets")).alias("spans")
    )


def filter_order_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What five document filters remove in each order and at each step, for each source."""
    masks = filter_audit.failed_filters(_table(spark, tables, "documents"))
    return filter_audit.audit_filters(masks, _table(spark, tables, "labels"), "ABCDE")


def benchmark_like_sample(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by their likeness to the benchmark texts."""
    drawn = resampling.resample(
        _table(spark, tables, "documents"), _table(spark, tables, "benchmark"), percent=10, least_words=20, seed=2024
    )
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
