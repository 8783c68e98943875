"""Why rows repeat: causes of repeated ids, and loads stored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def duplicate_sources(records: DataFrame, writes: DataFrame) -> DataFrame:
    """Ids on more than one record of a date, with the records split by cause.

    ``writes`` logs the landed pages: ``folder, page, run_id, started_at``.  A
    record belongs to the run that last wrote its page before its
    ``ingestion_date``; records without one share an unnamed run.

    * ``exact_copies``: records equal to another one in all columns.
    * ``landed_again``: further runs that landed the id.
    * ``paging_repeats``: pages whose run also has the id on the page before,
      as when the directory shifts between two requests.
    * ``other_repeats``: what remains.
    """
    instant = ["processing_date", "page", "ingestion_date"]
    latest = F.max_by("run_id", F.struct("started_at", "run_id")).alias("run")
    log = writes.select(F.col("folder").alias("processing_date"), "page", "run_id", "started_at")
    landed = records.select(instant).distinct().join(log, ["processing_date", "page"])
    run_of = landed.where("started_at <= ingestion_date").groupBy(instant).agg(latest)

    ids = ["processing_date", "id"]
    repeated = records.groupBy(ids).count().where("count > 1").select(ids)
    distinct = records.join(repeated, ids, "left_semi").groupBy(records.columns).agg(F.count("*").alias("copies"))
    pages = distinct.join(run_of, instant, "left").groupBy(*ids, "run", "page").agg(
        F.sum("copies").alias("records"), F.sum(F.col("copies") - 1).alias("exact_copies")
    )
    before = F.lag("page").over(Window.partitionBy(*ids, "run").orderBy("page"))
    split = pages.withColumn("before", before).groupBy(ids).agg(
        F.sum("records").alias("records"),
        F.sum("exact_copies").alias("exact_copies"),
        (F.count_if(F.col("before").isNull()) - 1).alias("landed_again"),
        F.count_if(F.col("before") == F.col("page") - 1).alias("paging_repeats"),
    )
    known = F.col("exact_copies") + F.col("landed_again") + F.col("paging_repeats")
    return split.withColumn("other_repeats", F.col("records") - 1 - known)


def judge_loads(silver: DataFrame) -> DataFrame:
    """Each load of a silver table (the rows of one ``processing_date`` and
    ``silver_load_date``), its ``rows`` and whether it is the one to keep.

    A load is a ``mislabelled`` copy when the same run stored the same ids
    under a later date too.  The latest load of a date is kept, and one that is
    no such copy goes before one that is.
    """
    load = ["processing_date", "silver_load_date"]
    per_id = silver.groupBy(*load, "id").agg(F.count("*").alias("rows"))
    # Two independent 64-bit sums over the distinct ids stand for the set.
    digests = [F.sum(F.xxhash64(F.lit(seed), "id").cast("decimal(20,0)")).alias(f"ids_{seed}") for seed in (1, 2)]
    loads = per_id.groupBy(load).agg(F.sum("rows").alias("rows"), F.count("*").alias("ids"), *digests)
    same = Window.partitionBy("silver_load_date", "ids", "ids_1", "ids_2")
    loads = loads.withColumn("mislabelled", F.max("processing_date").over(same) > F.col("processing_date"))
    best = Window.partitionBy("processing_date").orderBy("mislabelled", F.desc("silver_load_date"))
    return loads.select(*load, "rows", "mislabelled", (F.row_number().over(best) == 1).alias("kept"))
