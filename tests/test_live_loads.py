"""Loads from a live API, whose pages are files made up for the tests."""

import datetime as dt
import json
import os

import pytest

from strata.cli import main
from strata.plans.bronze import IncompleteExtract, bronze_load, live_bronze_load
from strata.plans.schedule import daily_runs
from strata.schemas import GOLD_SCHEMA, RECORD_FIELDS
from strata.sources.api import extract_status, fetch_response_log, resolve_pages
from strata.sources.page_files import read_page_files
from strata.sources.tables import read_table


def serve(folder, pages):
    """Write the API's pages; None is a page that can't be fetched."""
    os.makedirs(folder, exist_ok=True)
    for page, ids in enumerate(pages, 1):
        path = f"{folder}/p{page}.json"
        if ids is None:
            if os.path.exists(path):
                os.rename(path, f"{path}.gone")
            continue
        records = [{**{f: None for f in RECORD_FIELDS}, "id": i, "name": i, "state": "CA", "brewery_type": "micro"} for i in ids]
        with open(path, "w") as file:
            file.write(ids if isinstance(ids, str) else json.dumps(records))
    return f"file://{folder}/p{{page}}.json"


def landed(spark, root):
    return {(r.folder, r.page): [x["id"] for x in json.loads(r.body)] for r in read_page_files(spark, root).collect()}


def test_a_failed_page_fails_its_date_even_if_an_earlier_run_had_it(spark, scratch):
    requests = {"delay": 0.0, "output": f"{scratch}/log", "wave_pages": 2, "pages_per_partition": 1}
    url = serve(f"{scratch}/api", [["a"], ["b"], ["c"], []])
    first = live_bronze_load(spark, url, "2024-01-01", f"{scratch}/bronze", **requests)
    assert first.landed_dates == ["2024-01-01"] and first.status.first().records == 3
    before = landed(spark, f"{scratch}/bronze")
    assert before == {("2024-01-01", 1): ["a"], ("2024-01-01", 2): ["b"], ("2024-01-01", 3): ["c"]}

    serve(f"{scratch}/api", [["new"], None, ["c"], []])
    with pytest.raises(IncompleteExtract):
        live_bronze_load(spark, url, "2024-01-01", f"{scratch}/bronze", **requests)
    assert landed(spark, f"{scratch}/bronze") == before
    # The log now holds both runs; a load from it takes the newest alone.
    with pytest.raises(IncompleteExtract):
        bronze_load(spark.read.parquet(f"{scratch}/log"), f"{scratch}/again")


def test_a_page_that_is_no_array_is_retried_and_fails(spark, scratch):
    url = serve(f"{scratch}/api", [["a"], '{"message": "busy"}', []])
    with pytest.raises(IncompleteExtract) as failed:
        live_bronze_load(spark, url, "2024-01-01", f"{scratch}/bronze", delay=0.0, output=f"{scratch}/log")
    assert failed.value.landing.status.first().failed_pages == 1
    assert spark.read.parquet(f"{scratch}/log").where("page = 2").count() == 3


def test_long_extracts_take_few_waves_and_end_soon_after_a_failure(spark, scratch):
    requests = {"delay": 0.0, "wave_pages": 2, "pages_per_partition": 1}
    url = serve(f"{scratch}/long", [[f"b{i}"] for i in range(100)] + [[]])
    log = fetch_response_log(spark, url, "2024-01-01", output=f"{scratch}/log", **requests)
    fetched = sorted(r.page for r in log.where("status_code = 200").select("page").collect())
    assert fetched == list(range(1, 102))
    assert len(log.inputFiles()) == 12  # two ranges of 1, 2, 4, 8, 16 and 32 pages

    # Page 15 begins the fourth wave, whose ranges of 8 pages each end at their first failure.
    url = serve(f"{scratch}/broken", [[f"b{i}"] for i in range(14)])
    log = fetch_response_log(spark, url, "2024-01-01", output=f"{scratch}/broken-log", **requests)
    failed = log.where("status_code is null").groupBy("page").count().collect()
    assert sorted(map(tuple, failed)) == [(15, 3), (23, 3)]
    assert not extract_status(resolve_pages(log)).first().complete

    # A load that accepts gaps goes on after them, in waves of one size.
    url = serve(f"{scratch}/gaps", [["a"], None, None, ["d"], ["e"], []])
    log = fetch_response_log(spark, url, "2024-01-01", output=f"{scratch}/gaps-log", keep_going=True, **requests)
    assert sorted(r.page for r in log.where("status_code = 200").collect()) == [1, 4, 5, 6]
    assert len(log.inputFiles()) == 6


def test_daily_runs_continue_past_failures_and_can_be_repeated(spark, scratch):
    days = {
        "2024-01-01": [["a", "b"], ["c"], []],
        "2024-01-02": [["a"], ["b", "c", "d"], []],
        "2024-01-03": [["a"], None, []],
        "2024-01-04": [["a"], []],
    }
    urls = {day: serve(f"{scratch}/api/{day}", pages) for day, pages in days.items()}

    def run():
        out = daily_runs(spark, urls.get, list(days), f"{scratch}/lake", load_ts=lambda d: f"{d} 23:00:00", delay=0.0)
        gold = read_table(spark, f"{scratch}/lake/gold", GOLD_SCHEMA).collect()
        return out.collect(), sorted((r.processing_date, r.brewery_count, r.gold_load_date) for r in gold)

    outcomes, gold = run()
    assert [(r.as_of, r.outcome, r.records, r.loaded, r.skipped) for r in outcomes] == [
        ("2024-01-01", "loaded", 3, ["2024-01-01"], ["2023-12-31"]),
        ("2024-01-02", "loaded", 4, ["2024-01-01", "2024-01-02"], []),
        ("2024-01-03", "incomplete extract", 0, [], []),
        ("2024-01-04", "loaded", 1, ["2024-01-04"], ["2024-01-03"]),
    ]
    stamp = {d: dt.datetime(2024, 1, d, 23) for d in (2, 4)}
    assert gold == [("2024-01-01", 3, stamp[2]), ("2024-01-02", 4, stamp[2]), ("2024-01-04", 1, stamp[4])]
    assert run()[1] == gold
    assert spark.read.parquet(f"{scratch}/lake/runs").count() == 8


def test_daily_run_from_the_command_line(spark, scratch):
    url = serve(f"{scratch}/api", [["a"], []])
    daily = ["daily", "--url", url, "--root", f"{scratch}/lake", "--delay", "0"]
    assert main([*daily, "--as-of", "2024-01-01"]) == 0
    serve(f"{scratch}/api", [None, []])
    assert main([*daily, "--as-of", "2024-01-02"]) == 2
