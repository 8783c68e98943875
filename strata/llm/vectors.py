"""Vector tables as Arrow blocks and numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose vector is neither null nor
    zero and holds no null or non-finite component."""
    vector = F.col("embedding")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.where(F.col("vec_id").isNotNull() & vector.isNotNull() & ~F.coalesce(bad, F.lit(True)))
    return rows.where(F.exists(vector, lambda x: x != 0)).select(F.col("vec_id").cast("bigint"), "embedding")


def by_length(rows: DataFrame) -> list[tuple[DataFrame, int]]:
    """The rows of each length of vector and their number, the most common
    length first and the longer one in a tie.  A table seldom has more than one."""
    size = F.size("embedding")
    found = rows.groupBy(size.alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).collect()
    return [(rows.where(size == r.length), r.n) for r in found]


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def normalised(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1; scaled by their largest part first, so that
    squares neither overflow nor vanish."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def sampled(rows: DataFrame, size: int) -> np.ndarray:
    """At most ``size`` vectors, in the order of a hash of their id."""
    found = rows.select("embedding").orderBy(F.xxhash64("vec_id")).limit(size).toArrow()
    return matrix(found.column("embedding"))
