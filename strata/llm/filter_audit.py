"""How document filters interact: what each one removes in every possible order.

A document is reduced to a mask with a bit for each filter that it fails, and
the documents to counts of the few masks.  A recursive query then extends
orders of filters one by one and tells what each step does to each mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.components import stored


def text_failures() -> dict[str, Column]:
    """When a document fails a filter, by the filter's letter, over the columns
    ``text`` and ``words``: A, under 50 words; B, fewer than 65% of the words are
    distinct; C, over 5% of the characters are capitals A-Z; D, marks of code or
    mark-up."""
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": F.size("words") < 50,
        "B": 100 * F.size(F.array_distinct("words")) < 65 * F.size("words"),
        "C": 100 * capitals.cast("bigint") > 5 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``mask`` of every row: bit 0 for filter A, bit 1
    for B and so on; the last, E, is set if a smaller ``doc_id`` has the same text.

    A null text is an empty one.  A row without a ``doc_id`` passes filter E.
    """
    texts = documents.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    failures = text_failures()
    bits = [F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(failures.values())]
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    rows = texts.withColumn("words", words).select(
        "doc_id", "source", sum(bits[1:], bits[0]).alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")
    )
    rows = stored(rows, "failed-filters")
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first"))
    repeated = F.when(F.col("doc_id") > F.col("first"), 1 << len(bits)).otherwise(0)
    return rows.join(firsts, "digest").select("doc_id", "source", (F.col("mask") + repeated).alias("mask"))


def filter_steps(spark: SparkSession, letters: str) -> DataFrame:
    """What each step of each order of filters does to documents of each mask.

    A row for every ``prefix`` of an order and every ``mask``: the step's
    ``letter`` and whether the documents are ``kept`` after it, ``removed`` by
    it, fail it but were removed before (``redundant``), or fail it ``alone``.
    The number of rows depends only on the number of filters.
    """
    return spark.sql(
        """
        WITH RECURSIVE steps(prefix, letter, mask, applied, kept, removed, redundant, alone) AS (
            SELECT '', '', mask, 0, true, false, false, false
            FROM (SELECT explode(sequence(0, shiftleft(1, length(:letters)) - 1)) AS mask)
            UNION ALL
            SELECT concat(prefix, next), next, mask, applied | bit, kept AND mask & bit = 0,
                   kept AND mask & bit <> 0, NOT kept AND mask & bit <> 0, mask = bit
            FROM (
                SELECT *, shiftleft(1, instr(:letters, next) - 1) AS bit
                FROM (SELECT *, explode(filter(split(:letters, ''), x -> instr(prefix, x) = 0)) AS next FROM steps)
            )
            WHERE applied & bit = 0
        )
        SELECT prefix, letter, mask, kept, removed, redundant, alone FROM steps WHERE prefix <> ''
        """,
        args={"letters": letters},
    )


def audit_filters(masks: DataFrame, labels: DataFrame, letters: str) -> DataFrame:
    """What each filter does at each step of every order, for each source.

    ``masks`` has ``doc_id``, ``source`` and ``mask`` (bit ``k`` for the ``k``-th
    of ``letters``), ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  Returns
    ``part`` (the source, null as an empty string), ``filter_order``, ``step`` and
    the counts of documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing it, removed before), ``unique_fails`` (failing no other
    filter), ``good_lost`` and ``toxic_lost`` (removed by it and labelled so), and
    ``shapley``: what the filter removes, summed over all orders.

    A document counts as good or toxic if any label of its ``doc_id`` says so.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    cells = stored(
        masks.join(marks, "doc_id", "left")
        .groupBy(F.coalesce("source", F.lit("")).alias("part"), "mask")
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")),
        "mask-cells",
    )
    steps = stored(filter_steps(masks.sparkSession, letters), "filter-steps")

    def total(count: str, when: str) -> Column:
        return F.sum(F.when(F.col(when), F.col(count)).otherwise(0))

    figures = (
        cells.join(F.broadcast(steps), "mask")
        .groupBy("part", "prefix", "letter")
        .agg(
            total("n", "kept").alias("kept"),
            total("n", "removed").alias("removed"),
            total("n", "redundant").alias("redundant"),
            total("n", "alone").alias("unique_fails"),
            total("good", "removed").alias("good_lost"),
            total("toxic", "removed").alias("toxic_lost"),
        )
    )
    orders = steps.where(F.length("prefix") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    orders = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    orders = orders.withColumn("prefix", F.expr("left(filter_order, step)"))
    by_filter = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return figures.join(F.broadcast(orders), "prefix").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", by_filter.alias("shapley")
    )
