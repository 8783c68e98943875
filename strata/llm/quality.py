"""Text quality by logistic regression over hashed word n-grams.

Every word is read twice: as itself and as its shape (letter case, digits,
punctuation, and whether it repeats the word before).  Single words and pairs
of neighbours, hashed into one weight table, are the features; a text's value
for a feature is the feature's share of the text.  The weights are learned one
text at a time by follow-the-regularised-leader updates, which keep rare and
useless features at exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.chunks import filled, mixed, string_hashes, text_slices, words_of
from strata.llm.samples import labelled_texts

TABLE_BITS = 18
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 6000, 32_768
# Each run of one kind of character becomes one letter of the word's shape.
_SHAPES = [(r"[A-ZÀ-ÖØ-Þ]{2,}", "A"), (r"[a-zß-öø-ÿ]+", "a"), (r"[0-9]+", "0"), (r"[.,;:]+", "."), (r"[\s]+", " ")]
REPEATED = np.uint64(0x5851F42D4C957F2D)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight slots of each text's features, a row for each kind of feature and
    a column for each word, and the offsets of each text's words."""
    codes, offsets, vocabulary = words_of(filled(texts))
    shapes = vocabulary
    for pattern, letter in _SHAPES:
        shapes = pc.replace_substring_regex(shapes, pattern, letter)
    word = string_hashes(vocabulary)[codes]
    shape = (string_hashes(shapes) ^ np.uint64(1))[codes]
    first = np.zeros(len(codes) + 1, bool)
    first[offsets] = True
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & ~first[1:-1]
    shape = np.where(again, REPEATED, shape)

    def paired(values: np.ndarray, salt: int) -> np.ndarray:
        before = np.concatenate([np.zeros(1, np.uint64), values[:-1]])
        before[first[:-1]] = 0
        return mixed(before * np.uint64(0x9E3779B97F4A7C15) + values + np.uint64(salt))

    kinds = np.stack([word, mixed(shape), paired(word, 1), paired(shape, 2)])
    return (kinds >> np.uint64(64 - TABLE_BITS)).astype(np.int32), offsets


def train(texts: list[str], good: list[int], passes: int = 3, seed: int = 0) -> np.ndarray:
    """Learn the weight table, its last entry being the bias."""
    slots, offsets = features(pa.array(texts, pa.string()))
    alpha, beta, sparse, smooth = 0.5, 1.0, 0.02, 0.1
    size = (1 << TABLE_BITS) + 1
    pull, seen, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    rows = []
    for low, high in zip(offsets[:-1], offsets[1:]):
        found, counts = np.unique(slots[:, low:high], return_counts=True)
        rows.append((np.append(found, size - 1), np.append(np.sqrt(counts / (high - low)), 1.0)))
    rng, label = np.random.default_rng(seed), np.array(good)
    for _ in range(passes):
        for k in rng.permutation(len(rows)):
            at, value = rows[k]
            z, n = pull[at], seen[at]
            now = -np.sign(z) * np.maximum(np.abs(z) - sparse, 0) / ((beta + np.sqrt(n)) / alpha + smooth)
            chance = 1 / (1 + np.exp(-np.clip(now @ value, -30, 30)))
            slope = (chance - label[k]) * value
            pull[at] = z + slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / alpha * now
            seen[at] = n + slope**2
    return (-np.sign(pull) * np.maximum(np.abs(pull) - sparse, 0) / ((beta + np.sqrt(seen)) / alpha + smooth)).astype(np.float32)


def scores(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The probability that each text is good: a sparse dot product per text."""
    slots, offsets = features(texts)
    sizes = np.diff(offsets)
    out = np.empty(len(sizes))
    for k, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
        held = slots[:, low:high].ravel()
        held = held[weights[held] != 0]
        held.sort()
        start = np.flatnonzero(np.diff(held, prepend=-1))
        counts = np.diff(np.append(start, len(held)))
        out[k] = weights[held[start]] @ np.sqrt(counts / (high - low)) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def learn(documents: DataFrame, labels: DataFrame, use: Column) -> np.ndarray:
    """Train on the rows of ``labels`` (``doc_id``, ``quality``) that ``use`` selects.

    At most SAMPLE_DOCUMENTS documents are taken, leaving out texts over
    SAMPLE_BYTES bytes.  Without any, all weights are 0, which gives every text
    a score of 0.5.
    """
    short = F.when(F.octet_length("text") <= SAMPLE_BYTES, F.col("text"))
    marked = labels.select("doc_id", F.col("quality").alias("label"))
    found = labelled_texts(documents, marked, use & F.col("label").isin(0, 1), SAMPLE_DOCUMENTS, short)
    if not found:
        return np.zeros((1 << TABLE_BITS) + 1, np.float32)
    return train([r.text for r in found], [r.label for r in found])


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, to every row for its whole text.

    A null text is scored as an empty one.  All columns and rows are kept; a
    column that already has this name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    kept = documents.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=16 << 20):
            found = pa.array(scores(shared.value, part.column("text")))
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "quality_score"])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields]).add("quality_score", "double"))
