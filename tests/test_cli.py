"""The command line drives the silver and gold jobs over landed files."""

import json
import os

from strata.cli import main
from strata.operators.history import count_trend
from strata.schemas import GOLD_SCHEMA, RECORD_FIELDS
from strata.sinks.pages import land_pages
from strata.sources.page_files import read_page_files
from strata.sources.tables import read_table


def test_silver_then_gold_from_the_command_line(spark, scratch):
    # Made-up records for the test.
    def body(ids, state):
        return json.dumps([{**{f: None for f in RECORD_FIELDS}, "id": i, "state": state, "brewery_type": "micro"} for i in ids])

    pages = spark.createDataFrame(
        [("2024-01-01", 1, body(["a", "b"], "CA")), ("2024-01-02", 1, body(["c"], "TX")), ("tmp", 1, "[]")],
        "processing_date string, page int, body string",
    )
    land_pages(pages, f"{scratch}/bronze", ["2024-01-01", "2024-01-02", "tmp"])
    common = ["--load-ts", "2024-03-01 00:00:00"]
    assert main(["silver", "--bronze", f"{scratch}/bronze", "--silver", f"{scratch}/silver",
                 "--quarantine", f"{scratch}/q", "--mode", "all", *common]) == 0
    assert main(["gold", "--silver", f"{scratch}/silver", "--gold", f"{scratch}/gold", *common]) == 0
    got = sorted((r["processing_date"], r["state"], r["brewery_count"]) for r in read_table(spark, f"{scratch}/gold", GOLD_SCHEMA).collect())
    assert got == [("2024-01-01", "CA", 2), ("2024-01-02", "TX", 1)]


def test_fetches_lands_loads_and_verifies_a_date(spark, scratch):
    # Made-up pages for the test: two with a record each, then the empty one.
    os.makedirs(f"{scratch}/api")
    for page, ids in enumerate((["a"], ["b"], []), 1):
        records = [{**{f: None for f in RECORD_FIELDS}, "id": i, "name": i, "state": "CA", "brewery_type": "micro"} for i in ids]
        with open(f"{scratch}/api/p{page}.json", "w") as file:
            json.dump(records, file)
    layers = {name: f"{scratch}/{name}" for name in ("bronze", "silver", "gold")}
    date = ["--as-of", "2024-01-05"]
    assert main(["bronze", "--url", f"file://{scratch}/api/p{{page}}.json", "--responses", f"{scratch}/log",
                 "--bronze", layers["bronze"], "--delay", "0", *date]) == 0
    assert main(["silver", "--bronze", layers["bronze"], "--silver", layers["silver"], "--quarantine", f"{scratch}/q"]) == 0
    assert main(["gold", "--silver", layers["silver"], "--gold", layers["gold"]]) == 0
    check = ["verify", *(part for name, path in layers.items() for part in (f"--{name}", path))]
    assert main([*check, *date]) == 0
    assert main([*check, "--as-of", "2024-01-06"]) == 1


def test_choosing_the_latest_snapshot_reads_no_file_contents(spark, scratch):
    pages = spark.createDataFrame([("2024-01-01", 1, "[]")], "processing_date string, page int, body string")
    land_pages(pages, f"{scratch}/bronze", ["2024-01-01"])
    files = read_page_files(spark, f"{scratch}/bronze")
    assert "content" not in files.agg({"folder": "max"})._jdf.queryExecution().executedPlan().toString()
    assert files.first()["body"] == "[]"


def test_a_group_that_vanished_is_in_the_trend(spark):
    counts = spark.createDataFrame(
        [("CA", "micro", 3, "2024-01-01"), (None, "micro", 2, "2024-01-01"), ("CA", "micro", 4, "2024-01-02")],
        "state string, brewery_type string, brewery_count bigint, processing_date string",
    )
    got = {(r.processing_date, r.state): (r.brewery_count, r.previous_count, r.change) for r in count_trend(counts).collect()}
    assert got == {
        ("2024-01-01", "CA"): (3, None, None),
        ("2024-01-01", None): (2, None, None),
        ("2024-01-02", "CA"): (4, 3, 1),
        ("2024-01-02", None): (0, 2, -2),
    }
