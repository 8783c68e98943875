"""Training samples: the same rows however the tables are partitioned, and little sent for them."""

import pytest
from pyspark.sql import functions as F

from strata.llm.samples import labelled_texts, low_hash


def tables(spark, parts):
    documents = spark.range(0, 20_000, numPartitions=parts).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    common = F.when(F.col("doc_id") % 1000 == 7, "rare").otherwise("common")
    return documents, documents.select("doc_id", common.alias("label"))


@pytest.mark.parametrize("each", [None, 60])
def test_samples_hold_the_lowest_hashes(spark, each):
    found = []
    for parts in (2, 40):
        documents, labels = tables(spark, parts)
        rows = labelled_texts(documents, labels, F.lit(True), 100, F.col("text"), each)
        found.append([(r.doc_id, r.label) for r in rows])
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    if each:
        common = labels.where("label = 'common'").orderBy(*order).limit(each).collect()
        expected = sorted([*((r.doc_id, r.label) for r in common), *((i, "rare") for i in range(7, 20_000, 1000))])
    else:
        expected = sorted((r.doc_id, r.label) for r in labels.orderBy(*order).limit(100).collect())
    assert found == [expected, expected]


def test_few_rows_are_considered_whatever_the_partitions(spark):
    documents, _ = tables(spark, 40)
    assert 100 < documents.where(low_hash("doc_id", 100, F.lit(20_000))).count() < 500
