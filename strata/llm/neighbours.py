"""Approximate nearest neighbours by inner product over a k-means tree.

A tree of k-means centres is fitted to a bounded sample, and every vector is
put into its leaf.  A query visits leaves best first: a priority queue holds
the open branches by how well their centres match.  How many leaves it visits
is calibrated against exact results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.chunks import mixed
from strata.llm.components import stored
from strata.llm.vectors import by_length, matrix, sampled, usable

BRANCHES, MOST_LEAVES = 8, 512
# Leaves grow with the root of the rows, so that neither the leaves a query visits
# nor the rows of a leaf grow as fast as the table.
LEAVES_PER_ROOT = 1 / 16
SAMPLE_PER_LEAF = 32
BLOCK_ROWS = 8192
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.95


@dataclass
class CentreTree:
    """Nodes of a k-means tree: centres, and each node's children (none for leaves)."""

    centres: np.ndarray
    children: list[list[int]]

    @classmethod
    def fit(cls, sample: np.ndarray, leaves: int, seed: int = 0) -> CentreTree:
        """Split the largest leaf by k-means until there are enough leaves."""
        rng = np.random.default_rng(seed)
        tree = cls(sample.mean(axis=0, keepdims=True), [[]])
        open_leaves = [(-len(sample), 0, np.arange(len(sample)))]
        count = 1
        while count < leaves and -open_leaves[0][0] > BRANCHES:
            _, node, rows = heapq.heappop(open_leaves)
            centres, near = k_means(sample[rows], min(BRANCHES, leaves - count + 1), rng)
            if len(centres) == 1:  # copies of one vector
                heapq.heappush(open_leaves, (0, node, rows))
                continue
            first = len(tree.centres)
            tree.centres = np.concatenate([tree.centres, centres])
            tree.children[node] = list(range(first, first + len(centres)))
            tree.children += [[] for _ in centres]
            for k in range(len(centres)):
                heapq.heappush(open_leaves, (-int((near == k).sum()), first + k, rows[near == k]))
            count += len(centres) - 1
        return tree

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, going down to the nearest centre."""
        node = np.zeros(len(vectors), np.int64)
        todo = [0]
        while todo:
            at = todo.pop()
            rows = np.flatnonzero(node == at)
            below = self.children[at]
            if below and len(rows):
                node[rows] = np.array(below)[nearest(vectors[rows], self.centres[below])]
                todo += below
        return node

    def visits(self, queries: np.ndarray, most: int) -> list[list[int]]:
        """The first ``most`` leaves each query visits, best branch first."""
        found = []
        for match in queries @ self.centres.T:
            queue, leaves = [(0.0, 0)], []
            while queue and len(leaves) < most:
                _, node = heapq.heappop(queue)
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(queue, (-match[child], child))
                else:
                    leaves.append(node)
            found.append(leaves)
        return found


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def k_means(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centres and each row's centre; fewer than ``k`` if rows coincide."""
    centres = np.unique(rows[rng.choice(len(rows), min(k, len(rows)), replace=False)], axis=0)
    for _ in range(rounds):
        near = nearest(rows, centres)
        kept = np.unique(near)
        centres = np.stack([rows[near == c].mean(axis=0) for c in kept])
    return centres, nearest(rows, centres)


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best rows of a block: ``(query, row, score)`` positions.

    Of equal vectors only the ``k + 1`` with the smallest ids can matter.  The
    shortlist is scored again row by row, so that equal vectors tie exactly.
    """
    parts = mixed((vectors + 0.0).view(np.uint64))  # adding 0 makes -0 equal 0
    digest = (parts * (mixed(np.arange(1, vectors.shape[1] + 1)) | np.uint64(1))).sum(axis=1, dtype=np.uint64)
    order = np.lexsort([ids, digest])
    same = np.zeros(len(ids), bool)
    same[1:] = (vectors[order][1:] == vectors[order][:-1]).all(axis=1)
    start = np.maximum.accumulate(np.where(same, 0, np.arange(len(ids))))
    order = np.sort(order[np.arange(len(ids)) - start <= k])
    ids, vectors = ids[order], vectors[order]
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for low in range(0, len(queries), 512):
        part = queries[low : low + 512]
        rough = part @ vectors.T
        rough[query_ids[low : low + 512, None] == ids[None]] = -np.inf
        take = min(3 * k + 4, len(ids))
        short = np.argpartition(-rough, take - 1, axis=1)[:, :take]
        exact = (vectors[short] * part[:, None]).sum(axis=2)
        exact[np.isneginf(np.take_along_axis(rough, short, axis=1))] = -np.inf
        ranked = np.lexsort([ids[short], -exact], axis=1)[:, :k]
        rows, score = np.take_along_axis(short, ranked, axis=1), np.take_along_axis(exact, ranked, axis=1)
        held = ~np.isneginf(score)
        query = np.broadcast_to(np.arange(low, low + len(part))[:, None], rows.shape)
        out.append((query[held], order[rows[held]], score[held]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _search(queries: DataFrame, rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows for each query among those that share its keys."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "leaf": pa.array([], pa.int64())})
        query_ids, ids = left.column("query_id").to_numpy(), right.column("vec_id").to_numpy()
        query, row, score = best_matches(query_ids, matrix(left.column("embedding")), ids, matrix(right.column("embedding")), k)
        return pa.table({"query_id": query_ids[query], "vec_id": ids[row], "score": score, "leaf": right.column("leaf").to_numpy()[row]})

    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double, leaf bigint"
    )
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k)


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 20, target: float = TARGET_RECALL, leaves: int | None = None
) -> DataFrame:
    """For each query row its ``k`` nearest other rows by inner product.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller ``vec_id``),
    ``vec_id`` and ``score``.  ``is_query`` selects the queries; every usable
    vector is indexed.  The number of leaves visited is the smallest that finds
    the share ``target`` of the exact neighbours of up to CALIBRATION_QUERIES
    queries; ``leaves`` sets the tree's size, which else grows with the root of
    the rows.  Unusable vectors and those of a rarer length take no part; repeated ids are separate rows,
    except that a row never finds its own id.
    """
    rows, total = next(iter(by_length(usable(table))), (usable(table), 0))
    leaves = leaves or int(np.clip(np.sqrt(total) * LEAVES_PER_ROOT, 1, MOST_LEAVES))
    spark = table.sparkSession
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    tree = CentreTree.fit(sampled(rows, max(leaves * SAMPLE_PER_LEAF, 1024)), leaves)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(matrix(batch.column("embedding")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    kind = rows.schema["embedding"].dataType.simpleString()
    placed = stored(rows.mapInArrow(place, f"vec_id bigint, embedding {kind}, leaf bigint"), "leaves")
    queries = placed.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")

    # Exact neighbours of some queries, to see how many leaves must be visited.
    known = queries.orderBy(F.xxhash64("query_id")).limit(CALIBRATION_QUERIES).toArrow()
    blocks = -(-total // BLOCK_ROWS)
    spread = spark.createDataFrame(known, queries.schema) if known.num_rows else queries.limit(0)
    spread = spread.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    exact = _search(spread, placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), ["block"], k)
    order = tree.visits(matrix(known.column("embedding")), len(tree.centres)) if known.num_rows else []
    turn = {(q, leaf): t for q, found in zip(known.column("query_id").to_pylist(), order) for t, leaf in enumerate(found, 1)}
    needed = sorted(turn[r.query_id, r.leaf] for r in exact.select("query_id", "leaf").collect())
    visits = needed[int(np.ceil(target * len(needed))) - 1] if needed else 1

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = tree.visits(matrix(batch.column("embedding")), visits)
            again = pa.array(np.repeat(np.arange(batch.num_rows), [len(f) for f in found]))
            leaf = pa.array([x for f in found for x in f], pa.int64())
            yield pa.RecordBatch.from_arrays([*(c.take(again) for c in batch.columns), leaf], ["query_id", "embedding", "leaf"])

    asked = queries.mapInArrow(visit, f"query_id bigint, embedding {kind}, leaf bigint")
    # Large leaves and their queries are cut into blocks that meet each other once.
    held = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))
    calls = asked.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("query_blocks"))
    cuts = held.join(calls, "leaf").collect()  # a row for each leaf, at most MOST_LEAVES
    cuts = F.broadcast(spark.createDataFrame(cuts, "leaf bigint, row_blocks int, query_blocks int"))

    def dealt(name: str, own: str, other: str, rows: DataFrame) -> DataFrame:
        cut = rows.join(cuts, "leaf").withColumn(own, F.pmod(F.xxhash64(name), F.col(f"{own}s")).cast("int"))
        return cut.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("row_blocks", "query_blocks")

    found = _search(
        dealt("query_id", "query_block", "row_block", asked),
        dealt("vec_id", "row_block", "query_block", placed),
        ["leaf", "row_block", "query_block"],
        k,
    )
    return found.select("query_id", "rank", "vec_id", "score")
