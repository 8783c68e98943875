"""Bounded samples of labelled texts for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def low_hash(key: str, wanted: int, total: Column) -> Column:
    """Whether a row is surely enough among the ``wanted`` of ``total`` with the lowest hashes.

    About twice as many pass, however the rows are partitioned, so that only
    those few are sorted or sent to the driver.
    """
    return F.xxhash64(key) / 2.0**64 + 0.5 < (2 * wanted + 100) / total


def labelled_texts(
    documents: DataFrame, labels: DataFrame, use: Column, size: int, text: Column, each: int | None = None
) -> list[Row]:
    """At most ``size`` rows with ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``; ``use`` selects its rows.  The ids
    are chosen by a hash of the id from the labels alone, so only the chosen
    documents' texts move.  Rows whose ``text`` expression is null are left out.

    With ``each``, the labels share ``size`` evenly: they take turns, up to
    ``each`` rows a label, so that a rare label isn't crowded out.
    """
    rows = labels.where(use & F.col("doc_id").isNotNull() & F.col("label").isNotNull()).select("label", "doc_id")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    if each:
        # No more labels than ``size`` can be in the sample, so this table is small.
        counts = rows.groupBy("label").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "label").limit(size)
        rows = rows.join(F.broadcast(counts), "label").where(low_hash("doc_id", each, F.col("n"))).drop("n")
        turn = F.row_number().over(Window.partitionBy("label").orderBy(*order))
        rows = rows.withColumn("turn", turn).where(F.col("turn") <= each)
        order = [F.col("turn"), *order]
    else:
        rows = rows.where(low_hash("doc_id", size, F.lit(max(rows.count(), 1))))
    chosen = rows.orderBy(*order).limit(size).collect()
    ids = F.broadcast(documents.sparkSession.createDataFrame(chosen, rows.schema))  # at most ``size`` rows
    found = documents.select("doc_id", text.alias("text")).join(ids, "doc_id").where("text is not null")
    if each:  # repeated ids can give more than ``size`` rows
        found = found.orderBy("turn")
    return sorted(found.limit(size).collect(), key=lambda r: (r.doc_id, r.text))
