"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import fresh_path


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared folder and read them back, so that later steps
    neither recompute them nor depend on the executors that made them."""
    path = fresh_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: ``(node, component)``,
    where the component is its smallest node.

    ``edges`` has the columns ``a`` and ``b`` of any orderable type, in either
    direction, repeated or not; edges from a node to itself or with a null are
    ignored.  Each round links the larger neighbours of a node to its smallest
    neighbour, then the smaller ones, until every node points at the smallest
    node of its component.  Hot nodes are reduced before each shuffle.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    known = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        target = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(target, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.union(target).distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    top = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(top)
