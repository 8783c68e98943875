"""Layer jobs: modes, reruns, invariants, the whole pipeline and the stream."""

import datetime as dt
import json

import pytest
from strata.plans.bronze import IncompleteExtract, bronze_load
from strata.plans.pipeline import run_pipeline
from strata.schemas import PAGE_FILE_SCHEMA, RECORD_FIELDS, SILVER_SCHEMA
from strata.sinks.pages import land_pages
from strata.sources.api import RESPONSE_LOG_SCHEMA
from strata.sources.json_pages import quarantined
from strata.streaming import incremental
from strata.streaming.incremental import StreamPaths, read_incremental_silver, run_incremental_silver

LOAD_TS = "2024-03-01 00:00:00"


def body(ids, state="CA"):
    # Made-up records for the tests.
    return json.dumps([{**{f: None for f in RECORD_FIELDS}, "id": i, "name": f"n{i}", "state": state,
                        "brewery_type": "micro"} for i in ids])


def pages(spark, files):
    t = dt.datetime(2024, 1, 1)
    rows = [(f"b/{f}/p{p}.json", f, p, t + dt.timedelta(minutes=p), b) for f, p, b in files]
    return spark.createDataFrame(rows, PAGE_FILE_SCHEMA)


def log(spark, rows):
    t = dt.datetime(2024, 1, 1, 12)
    data = [(i, d, p, 50, a, t + dt.timedelta(seconds=i), s, None if s == 200 else "err", b)
            for i, (d, p, a, s, b) in enumerate(rows)]
    return spark.createDataFrame(data, RESPONSE_LOG_SCHEMA)


def test_bronze_refuses_incomplete_dates_and_pipeline_counts_landed_records(spark, scratch):
    rows = [("2024-01-01", 1, 1, 200, body(["a", "b"])), ("2024-01-01", 2, 1, 200, body(["c"], "")),
            ("2024-01-01", 3, 1, 200, "[]"),
            ("2024-01-02", 1, 1, 200, body(["a"])), ("2024-01-02", 2, 1, 500, None), ("2024-01-02", 2, 2, 500, None),
            ("2024-01-02", 2, 3, None, None), ("2024-01-02", 3, 1, 200, "[]")]
    responses = log(spark, rows)
    with pytest.raises(IncompleteExtract) as info:
        bronze_load(responses, f"{scratch}/b")
    assert info.value.landing.incomplete == ["2024-01-02"]
    assert sorted((r["processing_date"], r["page"]) for r in info.value.landing.landed.collect()) == [
        ("2024-01-01", 1), ("2024-01-01", 2)]
    partial = bronze_load(responses, f"{scratch}/bp", allow_partial=True)
    assert partial.landed.count() == 3
    run = run_pipeline(responses, f"{scratch}/run", load_ts=LOAD_TS)
    assert run.as_of == "2024-01-01"
    got = sorted(((r["state"], r["brewery_count"]) for r in run.gold.collect()), key=str)
    assert got == [("CA", 2), (None, 1)]


def test_stream_loads_each_file_once_across_restarts(spark, scratch):
    first = [("2024-01-01", 1, body(["a", "b"])), ("tmp", 1, body(["z"]))]
    second = [("2024-01-02", 1, body(["c"])), ("2024-02-30", 1, body(["y"])), ("2024-01-02", 2, "[{")]
    paths = StreamPaths(f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/q", f"{scratch}/ck")
    for batch in (first, second, []):
        if batch:
            df = spark.createDataFrame(batch, "folder string, page int, body string")
            land_pages(df, paths.bronze, sorted({b[0] for b in batch}), folder_col="folder", replace=False)
        run_incremental_silver(spark, paths)
    rows = read_incremental_silver(spark, paths.silver).collect()
    assert sorted((r["processing_date"], r["id"]) for r in rows) == [("2024-01-01", "a"), ("2024-01-01", "b"), ("2024-01-02", "c")]
    stamps = {(r["processing_date"], r["silver_load_date"]) for r in rows}
    assert len({s for _, s in stamps}) == 2
    bad = spark.read.parquet(paths.quarantine).collect()
    assert len(bad) == 1 and bad[0]["element_index"] is None


def test_a_repeated_batch_adds_nothing_and_clean_files_are_parsed_once(spark, scratch, monkeypatch):
    paths = StreamPaths(f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/q", f"{scratch}/ck")
    again = []
    monkeypatch.setattr(incremental, "quarantined", lambda *a, **k: again.append(1) or quarantined(*a, **k))
    clean = pages(spark, [("2024-01-01", 1, body(["a", "b"])), ("2024-01-02", 1, body(["c"]))])
    mixed = pages(spark, [("2024-01-03", 1, body(["d"])), ("2024-01-03", 2, "[{")])
    for batch, files in ((0, clean), (0, clean), (1, mixed), (1, mixed)):
        incremental.load_batch(files, batch, paths)
    assert len(again) == 2
    assert sorted(r["id"] for r in read_incremental_silver(spark, paths.silver).collect()) == ["a", "b", "c", "d"]
    assert spark.read.parquet(paths.quarantine).count() == 1
