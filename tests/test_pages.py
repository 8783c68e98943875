"""Reading, landing and quarantining page files; the paged API source."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from strata.schemas import PAGE_FILE_SCHEMA, RECORD_FIELDS
from strata.sinks.pages import land_pages
from strata.sources import api, json_pages, page_files


def record(i, **over):
    # Made-up directory records for the tests.
    base = {f: f"{f}-{i}" for f in RECORD_FIELDS}
    base.update(longitude=float(i), latitude=-float(i), state="Kärnten" if i % 2 else "Texas")
    base.update(over)
    return base


def pages_df(spark, files):
    t = dt.datetime(2024, 1, 1)
    rows = [(f"bronze/{folder}/breweries_page_{page}.json", folder, page, t, body) for folder, page, body in files]
    return spark.createDataFrame(rows, PAGE_FILE_SCHEMA)


def test_extra_field_kept_and_all_null_number_stays_double(spark):
    p1 = json.dumps([record(1), record(2, updated_at="2024-01-02T00:00:00")], ensure_ascii=True)
    p2 = json.dumps([record(3, longitude=None, latitude=None)])
    out = json_pages.read_json_pages(pages_df(spark, [("2024-01-01", 1, p1), ("2024-01-01", 2, p2)]), "2024-01-01")
    assert out.columns == RECORD_FIELDS + ["updated_at", "processing_date", "page"]
    assert out.schema["longitude"].dataType.simpleString() == "double"
    rows = {r["id"]: r for r in out.collect()}
    assert rows["id-1"]["state"] == "Kärnten" and rows["id-1"]["updated_at"] is None
    assert rows["id-2"]["updated_at"] == "2024-01-02T00:00:00"
    assert rows["id-3"]["longitude"] is None


def test_bad_file_and_mistyped_record_are_quarantined(spark):
    good = json.dumps([record(1), record(2)])
    mistyped = json.dumps([record(3), record(4, longitude="n/a"), record(5, name=7), 5, record(6, city={"a": 1})])
    truncated = json.dumps([record(7)])[:40]
    pages = pages_df(spark, [("d", 1, good), ("d", 2, mistyped), ("d", 3, truncated)])
    read = json_pages.read_json_quarantine(pages)
    bad = sorted((r["path"], r["element_index"]) for r in read.quarantine.collect())
    assert bad == [
        ("bronze/d/breweries_page_2.json", 1), ("bronze/d/breweries_page_2.json", 2),
        ("bronze/d/breweries_page_2.json", 3), ("bronze/d/breweries_page_2.json", 4),
        ("bronze/d/breweries_page_3.json", None),
    ]
    raw = {r["element_index"]: r["raw"] for r in read.quarantine.collect()}
    assert json.loads(raw[1])["longitude"] == "n/a" and raw[3] == "5"
    assert raw[None] == truncated
    assert sorted(r["id"] for r in read.records.collect()) == ["id-1", "id-2", "id-3"]


def test_empty_folder_is_an_error(spark):
    pages = pages_df(spark, [("2024-01-01", 1, "[]")])
    with pytest.raises(FileNotFoundError):
        json_pages.read_json_pages(pages, "2024-01-02")


def test_a_repeated_field_name_keeps_the_page_and_the_last_value(spark):
    bodies = ['[{"id": "a", "id": "b"}, {"id": "c"}]', '[{"id": "d", "id": "e"}, {"id": 5}]']  # made up for the test
    pages = pages_df(spark, [("2024-01-01", n, body) for n, body in enumerate(bodies, 1)])
    assert sorted(r["id"] for r in json_pages.read_records(pages).collect()) == ["b", "c", "e"]
    assert [r["element_index"] for r in json_pages.quarantined(pages).collect()] == [1]
    assert json_pages.page_elements(pages).where("bad").count() == 1


def test_pages_too_large_for_one_variant_give_the_same_records(spark, monkeypatch):
    # Such a page takes over 128 MB; here every page is treated as one.
    bodies = [json.dumps([record(1), record(2)]), json.dumps([record(3), 5, None, "[1]", record(4, name=7)]), "[]",
              "[{", '{"id": "a"}', "[1] 2", "[1], [2]", '[{"id": "a", "id": "b"}]', ""]
    pages = pages_df(spark, [("d", n, body) for n, body in enumerate(bodies)])

    def read():
        rows = [json_pages.read_records(pages, keep=["path"]), json_pages.quarantined(pages),
                json_pages.page_elements(pages, outer=True).select("path", "readable", "element_index", "bad")]
        return [sorted((tuple(r) for r in df.collect()), key=str) for df in rows]

    usual = read()
    monkeypatch.setattr(json_pages, "_value", lambda whole: F.try_parse_json(F.lit("{")))
    assert read() == usual and len(usual[0]) == 4


def test_latest_label_ignores_impossible_and_other_names(spark):
    pages = pages_df(spark, [("2024-01-02", 1, "[]"), ("2025-13-45", 1, "[]"), ("tmp", 1, "[]")])
    assert page_files.latest_label(pages) == "2024-01-02"
    with pytest.raises(RuntimeError):
        page_files.latest_label(pages_df(spark, [("tmp", 1, "[]")]))


def test_landing_round_trip_is_byte_exact_and_replaces_folders(spark, scratch):
    bodies = [("2024-01-01", 1, '[{"id": "a"}]\n'), ("2024-01-01", 2, "[\n  {\"id\": \"b\"}\n]"), ("2024-01-02", 1, "[]")]
    df = spark.createDataFrame(bodies, "processing_date string, page int, body string")
    land_pages(df, scratch, ["2024-01-01", "2024-01-02"])
    shorter = df.where("page = 1")
    land_pages(shorter, scratch, ["2024-01-01"])
    back = page_files.read_page_files(spark, scratch)
    got = sorted((r["folder"], r["page"], r["body"]) for r in back.collect())
    assert got == [("2024-01-01", 1, '[{"id": "a"}]\n'), ("2024-01-02", 1, "[]")]
    assert [f for f in os.listdir(f"{scratch}/2024-01-01") if not f.startswith(".")] == ["breweries_page_1.json"]
    with open(f"{scratch}/2024-01-01/breweries_page_1.json", "rb") as file:
        assert file.read() == b'[{"id": "a"}]\n'


def test_page_landed_without_number_keeps_its_records(spark, scratch):
    df = spark.createDataFrame([("2024-01-01", None, '[{"id": "a"}]'), ("2024-01-01", 2, "[]")],
                               "processing_date string, page int, body string")
    land_pages(df, scratch, ["2024-01-01"])
    got = sorted(((r["folder"], r["page"], r["body"]) for r in page_files.read_page_files(spark, scratch).collect()), key=str)
    assert got == [("2024-01-01", 2, "[]"), ("2024-01-01", None, '[{"id": "a"}]')]


def log_rows(spark, rows):
    t = dt.datetime(2024, 1, 1, 12)
    data = [
        (i, date, page, 50, attempt, t + dt.timedelta(seconds=i), status, None if status == 200 else "failed", body)
        for i, (date, page, attempt, status, body) in enumerate(rows)
    ]
    return spark.createDataFrame(data, api.RESPONSE_LOG_SCHEMA)


FULL = json.dumps([{"id": "a"}, {"id": "b"}])
SHORT = json.dumps([{"id": "c"}])


def test_resolution_retries_and_incomplete_dates(spark):
    rows = [
        ("d1", 1, 1, 200, FULL), ("d1", 2, 1, 500, None), ("d1", 2, 2, None, None), ("d1", 2, 3, 200, FULL),
        ("d1", 3, 1, 200, SHORT), ("d1", 4, 1, 200, "[]"), ("d1", 5, 1, 200, FULL),
        ("d2", 1, 1, 200, FULL), ("d2", 2, 1, 503, None), ("d2", 2, 2, 503, None), ("d2", 2, 3, None, None),
        ("d2", 3, 1, 200, "[]"),
    ]
    log = log_rows(spark, rows)
    pages = {(r["processing_date"], r["page"]): r for r in api.paged_extract(log).collect()}
    assert sorted(pages) == [("d1", 1), ("d1", 2), ("d1", 3), ("d1", 4), ("d2", 1), ("d2", 2), ("d2", 3)]
    assert pages[("d1", 2)]["attempts"] == 3 and pages[("d1", 2)]["n_records"] == 2
    assert pages[("d2", 2)]["succeeded"] is False and pages[("d2", 2)]["error"] == "failed"
    summary = {r[0]: tuple(r[1:]) for r in api.ingest_summary(log).collect()}
    assert summary == {"d1": (3, 5, 0), "d2": (1, 2, 1)}


def test_live_reader_pages_until_empty_with_retries(spark, scratch):
    folder = os.path.join(scratch, "api")
    os.makedirs(folder)
    for page, body in ((1, FULL), (2, FULL), (3, SHORT), (4, "[]"), (5, FULL)):
        if page != 2:
            with open(os.path.join(folder, f"p{page}.json"), "w") as fh:
                fh.write(body)
    url = "file://" + folder + "/p{page}.json"
    log = api.fetch_response_log(spark, url, "2024-01-01", delay=0.0, wave_pages=4, pages_per_partition=2,
                                 output=os.path.join(scratch, "log"))
    got = sorted((r["page"], r["attempt"], r["status_code"]) for r in log.collect())
    assert got == [(1, 1, 200), (2, 1, None), (2, 2, None), (2, 3, None), (3, 1, 200), (4, 1, 200)]
    summary = api.ingest_summary(log).collect()[0]
    assert (summary["pages"], summary["records"], summary["failed_pages"]) == (2, 3, 1)


def test_fast_and_per_element_readers_agree(spark):
    # Made-up pages: clean ones with awkward numbers and escapes, and ones
    # that need per-element checks (mixed kinds, a null element, nested extras).
    clean = json.dumps([record(1, longitude=0, latitude=1e-7), record(2, longitude=-122.41941550000001, latitude=None),
                        record(3, name="Café \"Zwölf\"\\n", updated_at="x")], ensure_ascii=True)
    mixed = json.dumps([record(4), record(5, longitude="12.5"), record(6, phone=5551234)])
    with_null = json.dumps([record(7), None, record(8, extra={"name": 1})])
    empty = "[]"
    pages = pages_df(spark, [("d", 1, clean), ("d", 2, mixed), ("d", 3, with_null), ("d", 4, empty)])
    fast = json_pages.read_records(pages, keep=["path"]).drop("element_index")
    slow = json_pages.good_records(json_pages.page_elements(pages), keep=["path"])
    assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, slow.collect()), key=str)
    assert sorted(r["id"] for r in fast.collect()) == ["id-1", "id-2", "id-3", "id-4", "id-7", "id-8"]
    bad = sorted((r["path"][-6:], r["element_index"]) for r in json_pages.quarantined(pages).collect())
    assert bad == [("2.json", 1), ("2.json", 2), ("3.json", 1)]


def test_live_reader_stops_when_no_page_can_be_fetched(spark, scratch):
    url = "file://" + os.path.join(scratch, "absent") + "/p{page}.json"
    log = api.fetch_response_log(spark, url, "2024-01-01", delay=0.0, max_attempts=2, wave_pages=3,
                                 pages_per_partition=3, output=os.path.join(scratch, "log"))
    got = sorted((r["page"], r["attempt"], r["status_code"]) for r in log.collect())
    assert got == [(p, a, None) for p in (1, 2, 3) for a in (1, 2)]
    assert api.extract_status(api.resolve_pages(log)).collect()[0]["complete"] is False
