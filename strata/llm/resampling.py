"""Importance resampling: draw the documents most like a target collection.

Features are runs of words, hashed into buckets.  A bucket's gain tells how
much more often the target holds it than the documents do, and a document
weighs the sum of its features' gains.  With Gumbel noise on each weight, taking
the highest scores is drawing without replacement by weight.

The highest scores are found without sorting all of them: a quantile sketch
brackets the lowest score to draw, exact counts outside the bracket confirm or
widen it, and only the scores inside are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.chunks import filled, text_slices, words_of
from strata.llm.components import stored

BUCKETS = 10_000
#: Relative rank error of the quantile sketch.
SKETCH_ERROR = 1e-4
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def features(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every run of 1 to ``longest`` consecutive words, joined by a
    space, the text that each belongs to, and the texts' numbers of words.

    Letters A-Z are lower-cased; a word is a run of ASCII letters and digits and
    of any characters beyond ASCII.
    """
    cleaned = pc.replace_substring_regex(pc.ascii_lower(filled(texts)), _BETWEEN_WORDS, " ")
    codes, offsets, vocabulary = words_of(cleaned)
    spelled = [word.encode() for word in vocabulary.to_pylist()]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    full = np.array([bool(word) for word in spelled], bool)[codes]
    codes, owner = codes[full].astype(np.int64), owner[full]
    hashes = np.array([zlib.crc32(word) for word in spelled], np.int64)[codes]
    found, owners = [hashes], [owner]
    for length in range(2, longest + 1):
        within = owner[length - 1 :] == owner[: max(len(owner) - length + 1, 0)]
        pairs = np.stack([hashes[: len(within)], codes[length - 1 :]], axis=1)[: len(within)]
        distinct, place = np.unique(pairs, axis=0, return_inverse=True)
        longer = np.array([zlib.crc32(b" " + spelled[word], begun) for begun, word in distinct.tolist()], np.int64)
        hashes = longer[place.ravel()] if len(distinct) else np.zeros(0, np.int64)
        found.append(hashes[within])
        owners.append(owner[: len(within)][within])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket.

    Each task adds up its own texts, so at most ``buckets`` numbers of each are
    shuffled, and as many reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in text_slices(batches, limit=8 << 20):
            total += np.bincount(features(part.column("text"), longest)[0] % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in rows.collect():
        total[row.bucket] = row.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target
    than in the source, one added to every count, rounded down."""
    of_source, of_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * of_source / ((s + 1.0) * of_target))) for s, t in zip(source.tolist(), target.tolist())],
        np.int64,
    )


def weighed(documents: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row."""
    shared = documents.sparkSession.sparkContext.broadcast(gain)  # a number for each bucket

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=8 << 20):
            hashes, owner, words = features(part.column("text"), longest)
            weight = np.zeros(part.num_rows, np.int64)
            np.add.at(weight, owner, shared.value[hashes % len(shared.value)])
            counts = np.bincount(owner, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words), pa.array(counts), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, fixed by the seed and ``doc_id``."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(key, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def placed(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, from 1 in the given order, to all rows.

    Ranges of the order are sorted in separate tasks; the rows before a range
    are known from the ranges' sizes, one number for each task.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The upper bits of this number are the task, the lower 33 the row within it.
    ranges = stored(ranges.withColumn("place", F.monotonically_increasing_id()), "ranges")
    task, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = {r.task: r.n for r in ranges.groupBy(task.alias("task")).agg(F.count("*").alias("n")).collect()}
    starts = np.cumsum([0, *(sizes.get(t, 0) for t in range(max(sizes, default=0) + 1))])
    return ranges.withColumn("rank", F.lit(starts)[task.cast("int")] + row + 1).drop("place")


def bracket(rows: DataFrame, count: int, total: int) -> tuple[int, int, int]:
    """Two scores that hold the ``count``-th highest of ``total`` between them, and
    how many rows score above both."""
    slack, score = 2 * SKETCH_ERROR, F.col("score")
    while True:
        shares = [max(1 - count / total - slack, 0.0), min(1 - count / total + slack, 1.0)]
        low, high = rows.agg(F.percentile_approx("score", shares, round(1 / SKETCH_ERROR))).first()[0]
        above, reached = rows.agg(F.count_if(score > high), F.count_if(score >= low)).first()
        if above < count <= reached:
            return low, high, above
        slack *= 8


def draw(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Add ``rank`` to the ``percent`` of the eligible rows with the highest
    ``score``, equal scores by ``doc_id``; it is null for all other rows."""
    eligible = F.coalesce(eligible & F.col("score").isNotNull(), F.lit(False))
    pool = scored.where(eligible)
    total = pool.count()
    count = total * percent // 100
    if not count:
        return scored.withColumn("rank", F.lit(None).cast("bigint"))
    order = [F.desc("score"), F.asc("doc_id")]
    low, high, above = bracket(pool, count, total)
    inside = placed(pool.where(F.col("score").between(low, high)).select("score", "doc_id"), *order)
    last = inside.where(F.col("rank") == count - above).first()
    drawn = eligible & ((F.col("score") > last.score) | ((F.col("score") == last.score) & (F.col("doc_id") <= last.doc_id)))
    ranked = placed(scored.where(drawn), *order)
    # Rows that repeat the last doc_id can exceed the count.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    return ranked.union(scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint")))


def resample(
    documents: DataFrame, target: DataFrame, percent: int, least_words: int, seed: int, longest: int = 1, buckets: int = BUCKETS
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by
    their likeness to the column ``text`` of ``target``.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` for every row; the rank is null for rows that aren't drawn.  A null
    text has no words and weighs nothing.  A row without a ``doc_id`` has no
    score and isn't drawn.
    """
    gain = gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    scored = stored(weighed(documents, gain, longest).withColumn("score", F.col("weight") + noise(seed)), "scores")
    return draw(scored, F.col("n_words") >= least_words, percent)
