"""Importance resampling against a plain version, on made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from strata.llm import resampling

SCHEMA = "doc_id bigint, text string, score string"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def buckets(text, longest, size):
    held = words(text)
    runs = [" ".join(held[i : i + n]) for n in range(1, longest + 1) for i in range(len(held) - n + 1)]
    return [zlib.crc32(run.encode()) % size for run in runs]


def expected(rows, target, percent, least, seed, longest, size):
    source = Counter(b for _, text in rows for b in buckets(text, longest, size))
    wanted = Counter(b for text in target for b in buckets(text, longest, size))
    of_source, of_target = sum(source.values()) + size, sum(wanted.values()) + size
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * of_source / ((source[b] + 1) * of_target))) for b in range(size)]
    out = []
    for doc_id, text in rows:
        own = buckets(text, longest, size)
        weight = sum(gain[b] for b in own)
        drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        out.append([doc_id, len(words(text)), len(own), weight, score if doc_id is not None else None, None])
    pool = sorted((r for r in out if r[1] >= least and r[4] is not None), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(pool[: len(pool) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out), key=str)


def test_resampling_equals_a_plain_version(spark):
    rng = np.random.default_rng(7)
    spelled = ["Wort", "mot", "palabra", "word", "ÉTÉ", "été", "x1", "don't", "a-b", "漢字", "A\u0000B"]
    rows = [(i, " ".join(rng.choice(spelled, rng.integers(1, 30)))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, "--"), (None, "word " * 9), (903, "word " * 50_000), (904, "word " * 50_000)]
    target = ["word mot word", None, "Wort x1"]
    table = spark.createDataFrame([(*r, "replaced") for r in rows], SCHEMA).repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 3):
        found = resampling.resample(table, wanted, percent=10, least_words=5, seed=11, longest=longest, buckets=64)
        found = sorted((tuple(r) for r in found.collect()), key=str)
        assert found == expected(rows, target, 10, 5, 11, longest, 64)
        assert sum(r[5] is not None for r in found) > 30
    assert resampling.resample(table.limit(0), wanted, percent=10, least_words=5, seed=11).count() == 0
    assert resampling.resample(table.limit(5), wanted.limit(0), percent=10, least_words=5, seed=11).where("rank > 0").count() == 0


def test_equal_scores_go_by_id_and_repeated_rows_never_exceed_the_share(spark):
    rows = spark.range(0, 3000, numPartitions=5).select((F.col("id") * 7 % 3000).alias("doc_id"), F.lit(5).alias("score"))
    drawn = resampling.draw(rows, F.lit(True), 10).where("rank is not null").orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in drawn] == [(i + 1, i) for i in range(300)]
    repeated = rows.withColumn("doc_id", F.lit(1))
    assert resampling.draw(repeated, F.lit(True), 10).where("rank is not null").count() == 300


def test_bracket_widens_until_the_counts_confirm_it(spark, monkeypatch):
    rows = spark.range(0, 5000).select(F.col("id").alias("score"))
    low, high, above = resampling.bracket(rows, 500, 5000)
    assert low <= 4500 <= high and above == 4999 - high < 500
    monkeypatch.setattr(resampling, "SKETCH_ERROR", 0.2)  # a sketch too coarse for the first bracket
    low, high, above = resampling.bracket(rows, 500, 5000)
    assert low <= 4500 <= high and above == 4999 - high < 500


def test_features_of_texts_without_words():
    hashes, owner, counts = resampling.features(pa.array([None, "", "a b"], pa.string()), 2)
    assert counts.tolist() == [0, 0, 2] and owner.tolist() == [2, 2, 2]
    assert hashes.tolist() == [zlib.crc32(x) for x in (b"a", b"b", b"a b")]
