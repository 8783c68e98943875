"""Token counts with a cache of counts by content.

A count depends only on a text's content and the tokenizer, so it is stored
under the digests of both.  Later runs, and copies within a run, look their
counts up; only contents that the cache lacks are encoded, once each.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.chunks import chunks_of, filled, sums_by_run, text_slices

CACHE_SCHEMA = "tokenizer string, content string, n_tokens bigint"


@lru_cache(maxsize=2)
def _counter(content: bytes, piece_model: bool):
    """A function from an Arrow array of texts to their token counts."""
    if piece_model:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: np.array([len(i) for i in model.encode(filled(texts).to_pylist(), num_threads=1)], np.int64)
    tokenizer = Tokenizer.from_str(content.decode("utf-8"))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    marks = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    # Byte-level tokenizers split at white space, so that each distinct chunk is encoded once.
    by_chunk = "ByteLevel" in str(tokenizer.pre_tokenizer) and "add_prefix_space=False" in str(tokenizer.pre_tokenizer)

    def encode(texts: list[str]) -> np.ndarray:
        sizes = []
        for low in range(0, len(texts), 20_000):
            found = tokenizer.encode_batch_fast(texts[low : low + 20_000], add_special_tokens=False)
            sizes += [len(e) for e in found]
        return np.array(sizes, np.int64)

    def count(texts: pa.Array) -> np.ndarray:
        if not by_chunk:
            return encode(filled(texts).to_pylist())
        codes, offsets, chunks = chunks_of(texts, marks)
        return sums_by_run(encode(chunks.to_pylist())[codes], offsets)

    return count


def encode_counts(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """The number of tokens of each row's ``text``, beside its ``content`` digest."""
    with open(tokenizer_path, "rb") as file:
        shared = texts.sparkSession.sparkContext.broadcast(file.read())
    piece_model = tokenizer_path.endswith(".model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = _counter(shared.value, piece_model)
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("content"), pa.array(counter(part.column("text")))], ["content", "n_tokens"]
            )

    return texts.select("content", "text").mapInArrow(count, "content string, n_tokens bigint")


def read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    """The stored counts; an empty table before the first run."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Count the tokens of every whole text, through the cache at ``cache_path``.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``content`` (the text's SHA-256)
    and ``n_tokens`` for each row.  A null text counts as empty.  Rows with
    equal texts share one cache entry; rows with equal or null ``doc_id`` each
    get their count.  The cache is a Parquet table that runs append to; an
    entry that two runs wrote at once is read as one.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("content"))

    def stored() -> DataFrame:
        own = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
        return own.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    # One row stands for each content, chosen without moving texts.
    chosen = (
        rows.groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(stored().select("content"), "content", "left_anti")
        .withColumnRenamed("content", "missing")
    )
    misses = rows.join(
        chosen, rows["doc_id"].eqNullSafe(chosen["doc_id"]) & (rows["content"] == chosen["missing"]), "left_semi"
    )
    encode_counts(misses, tokenizer_path).select(
        F.lit(version).alias("tokenizer"), "content", "n_tokens"
    ).write.mode("append").parquet(cache_path)
    narrow = rows.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "content")
    return narrow.join(stored(), "content").select("doc_id", "n_bytes", "content", "n_tokens")
