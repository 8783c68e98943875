"""Near-duplicate documents by MinHash over word shingles.

A document's shingles are hashed once; its signature keeps the smallest hash
in each of many bins, and an empty bin borrows from a full one chosen by
hashing.  Bands of the signature name buckets.  Within a bucket the documents
are compared with a few centres only, so the number of pairs grows with the
bucket and not with its square; documents that this leaves apart from others
they met are then searched among those in blocks.  Every link is confirmed on the
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.chunks import filled, mixed, runs, string_hashes, text_slices, words_of
from strata.llm.components import connected_components, stored

BANDS, BAND_ROWS = 40, 7
CENTRES = 3
BLOCK_ROWS = 512
_FACTOR = 0xD6E8FEB86659FD93


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and the
    offsets of each text's hashes.

    Letters A-Z are lower-cased and words end at ASCII white space.  A text
    with fewer than ``words`` words has one shingle of all of them; one
    without words has none.
    """
    texts = pc.replace_substring_regex(pc.ascii_lower(filled(texts)), r"[\t-\r]", " ")
    codes, offsets, vocabulary = words_of(texts)
    full = pc.not_equal(vocabulary, "").to_numpy(zero_copy_only=False)[codes]
    hashes = string_hashes(vocabulary)[codes[full]]
    ends = np.concatenate([[0], np.cumsum(full)])[offsets]
    sets = []
    powers = np.array([pow(_FACTOR, k, 2**64) for k in range(words)], np.uint64)
    rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k, power in enumerate(powers):
        rolled += hashes[k : k + len(rolled)] * power
    rolled = mixed(rolled)
    for low, high in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if high - low >= words:
            sets.append(np.unique(rolled[low : high - words + 1]))
        else:
            short = (hashes[low:high] * powers[: high - low]).sum(keepdims=True)
            sets.append(mixed(short + np.uint64(high - low))[: high > low])
    sizes = np.array([len(s) for s in sets], np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum(sizes)])


def signatures(hashes: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """One-permutation MinHash signatures, a row for each non-empty set.

    The upper bits of a hash choose its bin.  Each empty bin draws other bins
    by hashing its own number until it meets a full one, and copies that.
    """
    sizes = np.diff(offsets)
    row = np.repeat(np.arange((sizes > 0).sum()), sizes[sizes > 0])
    slot = row * bins + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(slot, prepend=-1))
    values, full = np.zeros((sizes > 0).sum() * bins, np.uint64), np.zeros((sizes > 0).sum() * bins, bool)
    values[slot[first]], full[slot[first]] = hashes[first], True
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        attempt += 1
        own = empty % bins
        donor = empty - own + (mixed(own + attempt * bins) % np.uint64(bins)).astype(np.int64)
        met = full[donor]
        values[empty[met]] = values[donor[met]]
        empty = empty[~met]
    return values.reshape(-1, bins)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """The bucket of each signature in each band."""
    parts = signature.reshape(len(signature), bands, -1)
    factors = mixed(np.arange(1, parts.shape[2] + 1)) | np.uint64(1)
    return mixed((parts * factors).sum(axis=2, dtype=np.uint64) + mixed(np.arange(bands))).view(np.int64)


def sketch(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the shingle set and its buckets."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=2 << 20):
            hashes, offsets = shingle_sets(part.column("text"), words)
            sizes = np.diff(offsets)
            keys = band_keys(signatures(hashes, offsets, BANDS * BAND_ROWS), BANDS)
            digests = [
                xxhash.xxh3_128_digest(hashes[low:high]) if high > low else None for low, high in zip(offsets[:-1], offsets[1:])
            ]
            lists = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32), pa.array(keys.ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(digests, pa.binary()), lists],
                ["doc_id", "n_shingles", "digest", "buckets"],
            )

    chosen = documents.select(F.col("doc_id").cast("bigint"), "text")
    return chosen.mapInArrow(sketched, "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets overlap by ``percent`` or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a", "text_b", limit=4 << 20):
            ids = [batch.column(n).to_numpy(zero_copy_only=False) for n in "ab"]
            held, place = np.unique(np.concatenate(ids), return_index=True)
            both = pa.concat_arrays([filled(batch.column("text_a")), filled(batch.column("text_b"))])
            hashes, ends = shingle_sets(both.take(pa.array(place)), words)
            linked = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(*(np.searchsorted(held, x) for x in ids))):
                one, other = hashes[ends[a] : ends[a + 1]], hashes[ends[b] : ends[b + 1]]
                if 100 * min(len(one), len(other)) >= percent * max(len(one), len(other)):
                    merged = np.concatenate([one, other])
                    merged.sort(kind="stable")
                    union = len(merged) - np.count_nonzero(merged[1:] == merged[:-1])
                    linked[i] = 100 * (len(merged) - union) >= percent * union
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").mapInArrow(compare, "a bigint, b bigint")


def searched(family: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of each document outside its family's main group with documents of
    other groups, one for each such group and block.

    ``family`` has ``family``, ``doc_id``, ``group``, ``main``, the family's
    size ``n`` and that of its main group ``held``.  Large families are cut
    into blocks, and texts are sent once a block and not once a pair.
    """
    parts = family.withColumn("rows", F.ceil(F.col("n") / BLOCK_ROWS)).withColumn(
        "asks", F.ceil((F.col("n") - F.col("held")) / BLOCK_ROWS)
    )

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        cut = rows.withColumn(f"{own}_part", F.pmod(F.xxhash64("doc_id"), F.col(own)))
        cut = cut.withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))
        return cut.select("family", "rows_part", "asks_part", "doc_id", "group", F.lit(asks).alias("asks"))

    both = dealt(parts, "rows", "asks", False).union(dealt(parts.where("group != main"), "asks", "rows", True))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, group = table.column("doc_id").to_numpy(), table.column("group").to_numpy()
        hashes, ends = shingle_sets(table.column("text"), words)
        sizes, held = np.diff(ends), np.flatnonzero(~asks)
        listed = hashes[runs(ends[held], sizes[held])]
        order = np.argsort(listed, kind="stable")
        listed, owner = listed[order], np.repeat(np.arange(len(held)), sizes[held])[order]
        found = [np.zeros((0, 2), np.int64)]
        for row in np.flatnonzero(asks):
            own = hashes[ends[row] : ends[row + 1]]
            low, high = np.searchsorted(listed, own), np.searchsorted(listed, own, side="right")
            common = np.bincount(owner[runs(low, high - low)], minlength=len(held))
            near = 100 * common >= percent * (len(own) + sizes[held] - common)
            near = held[near & (group[held] != group[row])]
            near = near[np.unique(group[near], return_index=True)[1]]
            found.append(np.stack([np.full(len(near), ids[row]), ids[near]], axis=1))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return both.join(texts, "doc_id").groupBy("family", "rows_part", "asks_part").applyInArrow(search, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (whether that is the document
    itself) for each row.  Documents without words link with nothing.  Rows
    that share a ``doc_id`` count as one document; a row with a null
    ``doc_id`` can't be named in a group and is kept, with a null
    ``component_id``.
    """
    sketches = stored(sketch(documents, words), "sketches")
    # Exact copies become one node, named by their smallest doc_id.
    classes = sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    classes = stored(classes.where("node is not null"), "classes")
    placed = sketches.join(classes, (sketches["doc_id"] == classes["node"]) & (sketches["digest"] == classes["digest"]), "left_semi")
    placed = placed.select("doc_id", F.posexplode("buckets").alias("band", "bucket")).withColumn(
        "turn", F.when(F.col("band") % CENTRES == 0, F.col("doc_id")).otherwise(F.xxhash64("doc_id", F.col("band") % CENTRES))
    )
    heads = placed.groupBy("bucket").agg(F.min_by("doc_id", "turn").alias("centre"), F.count("*").alias("members"))
    crowded = stored(placed.join(heads.where("members > 1"), "bucket").drop("band", "turn"), "buckets")

    def pair(one, other):
        return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]

    spokes = stored(crowded.where("doc_id != centre").select(*pair("doc_id", "centre")).distinct(), "pairs")
    needed = crowded.select("doc_id").distinct()
    texts = stored(documents.select(F.col("doc_id").cast("bigint"), "text").join(needed, "doc_id", "left_semi"), "texts")
    links = stored(confirmed(spokes, texts, words, percent), "links")

    # Documents that met at one centre may still have links there that no centre
    # showed.  Those outside the main group of such a family are searched in all of it.
    groups = stored(connected_components(links), "groups")
    family = crowded.where("members > 2").select(F.col("centre").alias("family"), "doc_id").distinct()
    family = family.join(groups, family["doc_id"] == groups["node"], "left").select(
        "family", "doc_id", F.coalesce("component", "doc_id").alias("group")
    )
    sizes = family.groupBy("family", "group").count()
    main = sizes.groupBy("family").agg(
        F.max_by("group", "count").alias("main"), F.sum("count").alias("n"), F.max("count").alias("held")
    )
    everything = links.union(stored(searched(family.join(main.where("n > held"), "family"), texts, words, percent), "more-links"))

    found = connected_components(everything)
    named = classes.join(found, classes["node"] == found["node"], "left").select(
        "digest", F.coalesce("component", classes["node"]).alias("component_id")
    )
    out = sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
