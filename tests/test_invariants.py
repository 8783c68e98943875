"""Invariants: a hot key holding a third of the rows, and page size."""

import json
import os
from collections import Counter

from pyspark.sql import functions as F

from strata.operators import aggregates, profiling
from strata.schemas import SILVER_PARTITIONS, SILVER_SCHEMA
from strata.sinks import tables as sinks
from strata.sources import api
from strata.sources.tables import read_table


def test_hot_state_keeps_exact_counts_and_round_trips(spark, scratch):
    n = 30000
    df = spark.range(n).select(
        F.col("id").cast("string").alias("id"),
        F.concat(F.lit("n"), (F.col("id") % 97).cast("string")).alias("name"),
        F.when(F.col("id") % 3 == 0, F.lit("California"))
        .otherwise(F.concat(F.lit("S"), (F.col("id") % 50).cast("string")))
        .alias("state"),
        F.element_at(F.array(F.lit("micro"), F.lit("nano"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("brewery_type"),
        F.concat(F.lit("2024-01-0"), (F.col("id") % 3 + 1).cast("string")).alias("processing_date"),
        F.lit(None).cast("timestamp").alias("silver_load_date"),
    ).repartition(16)
    rows = [(r.state, r.brewery_type, r.processing_date) for r in df.collect()]
    expected = Counter((d, s, t) for s, t, d in rows)
    got = {(r[0], r[1], r[2]): r[3] for r in aggregates.group_count(df).collect()}
    assert got == dict(expected)
    top = profiling.top_values(df, ["state"], 1).collect()[0]
    assert (top["value"], top["count"]) == ("California", n // 3)
    sinks.append_partitioned(df, scratch, SILVER_PARTITIONS)
    back = read_table(spark, scratch, SILVER_SCHEMA)
    assert back.count() == n
    assert back.where(F.col("state") == "California").count() == n // 3


def test_page_size_does_not_change_the_records(spark, scratch):
    records = [{"id": str(i), "name": f"b{i}"} for i in range(7)]  # made-up records
    totals = {}
    for per_page in (2, 3):
        folder = os.path.join(scratch, f"api{per_page}")
        os.makedirs(folder)
        pages = [records[i:i + per_page] for i in range(0, len(records), per_page)] + [[]]
        for number, page in enumerate(pages, start=1):
            with open(os.path.join(folder, f"p{number}.json"), "w") as fh:
                json.dump(page, fh)
        log = api.fetch_response_log(spark, f"file://{folder}/p{{page}}.json", "2024-01-01", per_page=per_page,
                                     delay=0.0, wave_pages=2, pages_per_partition=1,
                                     output=os.path.join(scratch, f"log{per_page}"))
        summary = api.ingest_summary(log).collect()[0]
        bodies = api.landable_pages(api.resolve_pages(log)).select("body").collect()
        ids = sorted(rec["id"] for b in bodies for rec in json.loads(b["body"]))
        totals[per_page] = (summary["records"], summary["failed_pages"], ids)
    assert totals[2] == totals[3] == (7, 0, sorted(r["id"] for r in records))
