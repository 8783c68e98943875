"""Exact near-duplicate vectors by a dual traversal of cover trees.

A cover tree nests its nodes in levels whose radii halve.  Two nodes whose
centres lie further apart than both covering radii and the wanted distance
together can't hold a linked pair, so the traversal drops them; only the
leaves that remain are compared row by row.  The upper levels are built from a
bounded sample and deal all vectors into blocks; each pair of blocks that may
hold links is compared in one task, which builds the lower levels itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, stored
from strata.llm.vectors import by_length, matrix, normalised, sampled, usable

MOST_NODES, SAMPLE_ROWS = 256, 4096
#: A table is dealt into more than FEWEST_BLOCKS blocks if it has BLOCK_ROWS rows for each.
FEWEST_BLOCKS, BLOCK_ROWS = 6, 2048
#: Blocks above BLOCK_ROWS hold at most so many numbers, which bounds a task's memory.
BLOCK_VALUES = 1 << 19
#: So many pairs of rows are compared, and about so many links kept, at a time.
MOST_PAIRS = 1 << 20
LEAF_ROWS, MOST_CHILDREN = 128, 24
SLACK = 1e-9


@dataclass
class Node:
    """A ball around ``centre`` that covers ``rows``, and the smaller balls in it."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def build(vectors: np.ndarray, rows: np.ndarray, scale: float = 2.0) -> Node:
    """A cover tree over some rows of unit vectors.

    Each level picks centres no closer than half its parent's radius and gives
    every row to its nearest one.  Rows that would need too many centres are
    spread out evenly, where splitting can't prune anything; they stay a leaf.
    """
    centre = vectors[rows].mean(axis=0)
    gap = np.sqrt(((vectors[rows] - centre) ** 2).sum(axis=1))
    node = Node(centre, float(gap.max()) + SLACK, rows)
    while scale > 0.05 and len(rows) > LEAF_ROWS:
        scale /= 2
        near, chosen = separated(vectors[rows], scale, MOST_CHILDREN)
        if chosen is None:
            break
        if len(chosen) > 1:
            node.children = [build(vectors, rows[near == k], scale) for k in range(len(chosen))]
            break
    return node


def separated(vectors: np.ndarray, gap: float, most: int) -> tuple[np.ndarray, np.ndarray | None]:
    """Centres at least ``gap`` apart that cover all rows within it, and each
    row's nearest one; None if more than ``most`` would be needed."""
    chosen, best, near = [], np.full(len(vectors), np.inf), np.zeros(len(vectors), np.int64)
    while best.max() > gap:
        if len(chosen) == most:
            return near, None
        at = int(best.argmax())
        apart = np.sqrt(np.maximum(2 - 2 * vectors @ vectors[at], 0))
        near[apart < best] = len(chosen)
        best = np.minimum(best, apart)
        chosen.append(at)
    return near, np.array(chosen)


def near_leaves(one: Node, other: Node, reach: float) -> Iterator[tuple[Node, Node]]:
    """Pairs of leaves that may hold rows within ``reach`` of each other."""
    if np.sqrt(((one.centre - other.centre) ** 2).sum()) > one.radius + other.radius + reach:
        return
    if not one.children and not other.children:
        yield one, other
    elif one.children and (not other.children or one.radius >= other.radius):
        for child in one.children:
            yield from near_leaves(child, other, reach)
    else:
        for child in other.children:
            yield from near_leaves(one, child, reach)


def block_rows(total: int, length: int) -> int:
    """The most rows of a block.  A vector is sent to every block near its own,
    so few large blocks cost least; small tables still spread over several tasks."""
    return int(np.clip(total // FEWEST_BLOCKS, BLOCK_ROWS, max(BLOCK_ROWS, BLOCK_VALUES // length)))


def block_links(vectors: np.ndarray, left: np.ndarray, right: np.ndarray | None, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the rows ``left`` with the rows ``right``, or with each other.

    Returns how many rows each row has a cosine of ``least`` or more with, and
    the two ends of links that join the same groups as all those pairs do.
    """
    every, degree = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    found, held = [(every[:0], every[:0])], 0
    if not len(left) or right is not None and not len(right):
        return degree, *found[0]
    reach = float(np.sqrt(2 - 2 * least)) + SLACK
    one = build(vectors, left)
    other = one if right is None else build(vectors, right)
    for a, b in near_leaves(one, other, reach):
        step, partners = max(1, MOST_PAIRS // len(b.rows)), vectors[b.rows].T
        for rows in (a.rows[at : at + step] for at in range(0, len(a.rows), step)):
            i, j = np.divmod(np.flatnonzero(vectors[rows] @ partners >= least), len(b.rows))
            i, j = rows[i], b.rows[j]
            if right is None:
                i, j = i[i != j], j[i != j]
            if not len(i):
                continue
            degree += np.bincount(i if right is None else np.concatenate([i, j]), minlength=len(degree))
            found.append((i, j))
            held += len(i)
            if held > MOST_PAIRS:
                low = spanning(*map(np.concatenate, zip(*found)), every)
                found, held = [(every[low < every], low[low < every])], 0
    return degree, *map(np.concatenate, zip(*found))


def spanning(a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The smallest label each row reaches over the links ``a`` - ``b``."""
    while True:
        now = labels.copy()
        np.minimum.at(now, a, labels[b])
        np.minimum.at(now, b, now[a])
        if (now == labels).all():
            return now
        labels = now


def upper_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of the finest level that has at most ``count`` of them, filled up
    with the next level's first ones."""
    chosen, best = [0], np.sqrt(np.maximum(2 - 2 * sample @ sample[0], 0))
    while len(chosen) < min(count, len(sample)) and best.max() > 1e-6:
        at = int(best.argmax())
        chosen.append(at)
        best = np.minimum(best, np.sqrt(np.maximum(2 - 2 * sample @ sample[at], 0)))
    return sample[chosen]


def near_duplicate_vectors(table: DataFrame, least: float = 0.9) -> DataFrame:
    """Link all vectors of equal length whose cosine is ``least`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest ``vec_id`` reachable) and ``kept``
    (whether that is the vector itself).  Unusable vectors link with nothing.
    Rows with equal ids count as separate vectors, and each shows the id's
    total; rows with a null id link with nothing.
    """
    spark = table.sparkSession
    counts = spark.createDataFrame([], "vec_id bigint, n_links bigint")
    edges = spark.createDataFrame([], "a bigint, b bigint")
    for rows, total in by_length(usable(table)):
        sample = normalised(sampled(rows, SAMPLE_ROWS))
        size = block_rows(total, sample.shape[1])
        centres = upper_centres(sample, int(np.clip(4 * total // (3 * size), 1, MOST_NODES)))  # nodes differ in size
        linked, found = _compared(rows, centres, size, least)
        counts, edges = counts.union(linked), edges.union(found)
    counts = counts.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(edges)
    out = table.select(F.col("vec_id").cast("bigint")).join(counts, "vec_id", "left")
    out = out.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def _compared(rows: DataFrame, centres: np.ndarray, size: int, least: float) -> tuple[DataFrame, DataFrame]:
    """Link counts per vector, and links that join each group of linked vectors."""
    spark, reach = rows.sparkSession, float(np.sqrt(2 - 2 * least)) + SLACK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = normalised(matrix(batch.column("embedding")))
            apart = np.sqrt(np.maximum(2 - 2 * unit @ centres.T, 0))
            node = apart.argmin(axis=1).astype(np.int32)
            columns = [*batch.columns, pa.array(node), pa.array(apart.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "embedding", "node", "gap"])

    kind = rows.schema["embedding"].dataType.simpleString()
    placed = stored(rows.mapInArrow(place, f"vec_id bigint, embedding {kind}, node int, gap double"), "nodes")
    # One row for each upper node, of which there are at most MOST_NODES.
    nodes = placed.groupBy("node").agg(F.max("gap").alias("radius"), F.count("*").alias("n")).collect()
    blocks = {r.node: -(-r.n // size) for r in nodes}
    radius = {r.node: r.radius + 1e-6 for r in nodes}
    near = [
        (a, b, blocks[a], blocks[b])
        for a in blocks
        for b in blocks
        if np.sqrt(((centres[a] - centres[b]) ** 2).sum()) <= radius[a] + radius[b] + reach
    ]
    near = F.broadcast(spark.createDataFrame(near, "node int, other int, blocks int, other_blocks int"))
    own = F.struct("node", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("part"))
    dealt = placed.join(near, "node").withColumn("own", own)
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
    partner = F.struct(F.col("other").alias("node"), "part")
    dealt = dealt.select(
        "vec_id", "embedding", F.least("own", partner).alias("one"), F.greatest("own", partner).alias("two"), (F.col("own") > partner).alias("second")
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, second = table.column("vec_id").to_numpy(), table.column("second").to_numpy()
        unit, place = normalised(matrix(table.column("embedding"))), np.arange(table.num_rows)
        one, two = table.column("one")[0].as_py(), table.column("two")[0].as_py()
        degree, a, b = block_links(unit, place[~second], None if one == two else place[second], least)
        low = spanning(a, b, ids.copy())
        linked = degree > 0
        return pa.table({"vec_id": ids[linked], "n_links": degree[linked], "low": low[linked]})

    found = stored(dealt.groupBy("one", "two").applyInArrow(compare, "vec_id bigint, n_links bigint, low bigint"), "vector-links")
    return found.select("vec_id", "n_links"), found.select(F.col("vec_id").alias("a"), F.col("low").alias("b"))
