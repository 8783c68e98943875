"""Loads on page bodies and logs made up for these tests."""

import datetime as dt
import json
import os

from strata.operators.profiling import approx_cardinality_profile
from strata.sources.json_pages import read_json_quarantine
from strata.streaming.incremental import StreamPaths, read_incremental_silver, run_incremental_silver

PAGES = "path string, folder string, page int, modified_at timestamp, body string"
NOW = dt.datetime(2024, 2, 12, 12)


def pages(spark, bodies):
    return spark.createDataFrame(
        [(f"bronze/{d}/breweries_page_{n}.json", d, n, NOW, body) for n, (d, body) in enumerate(bodies, 1)], PAGES
    )


def body(*ids):
    return json.dumps([{"id": i, "name": "x", "state": "Ohio", "brewery_type": "micro"} for i in ids])


def test_text_after_the_array_makes_a_file_bad(spark):
    day = "2024-02-12"
    read = read_json_quarantine(
        pages(spark, [(day, body("a")), (day, body("b") + " xyz"), (day, body("c") + body("d")), (day, body("e") + "," + body("f"))])
    )
    assert [r.id for r in read.records.collect()] == ["a"]
    assert {(r.path[-6], r.element_index) for r in read.quarantine.collect()} == {("2", None), ("3", None), ("4", None)}


def test_a_late_file_with_an_old_time_is_streamed(spark, scratch):
    paths = StreamPaths(*(f"{scratch}/{n}" for n in ("bronze", "silver", "bad", "checkpoints")))
    os.makedirs(f"{paths.bronze}/2024-02-12")
    for n, age in ((1, 0), (2, 10)):
        file = f"{paths.bronze}/2024-02-12/breweries_page_{n}.json"
        with open(file, "w") as out:
            out.write(body(str(n)))
        then = dt.datetime.now().timestamp() - age * 86_400
        os.utime(file, (then, then))
        run_incremental_silver(spark, paths)
    assert sorted(r.id for r in read_incremental_silver(spark, paths.silver).collect()) == ["1", "2"]


def test_empty_text_counts_in_the_estimate(spark):
    rows = spark.createDataFrame([("",), ("a",), (None,)], "value string")
    assert round(approx_cardinality_profile(rows).first().estimate) == 2
