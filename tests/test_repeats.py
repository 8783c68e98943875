"""Causes of repeated ids, loads stored twice, versions over time, and layers
that disagree.  All rows are made up for the tests."""

import datetime as dt

from strata import runs
from strata.operators import history, quality, repeats
from compare import data_dir


def at(hour):
    return dt.datetime(2024, 1, 1, hour)


def test_each_cause_of_a_repeated_id_is_told_apart(spark):
    records = spark.createDataFrame(
        [("a", "x", "2024-01-01", 1, at(2)), ("a", "x", "2024-01-01", 1, at(2)),  # the same row twice
         ("b", "x", "2024-01-01", 1, at(2)), ("b", "x", "2024-01-01", 2, at(2)),  # moved to the next page
         ("c", "x", "2024-01-01", 1, at(2)), ("c", "x", "2024-01-01", 3, at(5)),  # another run
         ("d", "x", "2024-01-01", 1, at(2)), ("d", None, "2024-01-01", 1, at(2)),  # two rows on one page
         ("e", "x", "2024-01-01", 1, at(2))],
        "id string, name string, processing_date string, page int, ingestion_date timestamp",
    )
    writes = spark.createDataFrame(
        [("2024-01-01", 1, "r1", at(1)), ("2024-01-01", 2, "r1", at(1)), ("2024-01-01", 3, "r1", at(1)),
         ("2024-01-01", 3, "r2", at(4))],
        "folder string, page int, run_id string, started_at timestamp",
    )
    got = sorted(tuple(r)[1:] for r in repeats.duplicate_sources(records, writes).collect())
    assert got == [("a", 2, 1, 0, 0, 0), ("b", 2, 0, 0, 1, 0), ("c", 2, 0, 1, 0, 0), ("d", 2, 0, 0, 0, 1)]


def test_mislabelled_and_earlier_loads_are_left_out(spark):
    rows = [("a", "2024-01-01", at(1)), ("b", "2024-01-02", at(2)), ("b", "2024-01-01", at(2)),
            ("c", "2024-01-03", at(3)), ("c", "2024-01-03", at(4))]
    silver = spark.createDataFrame(rows, "id string, processing_date string, silver_load_date timestamp")
    kept = repeats.judge_loads(silver).where("kept").select("processing_date", "silver_load_date").collect()
    assert sorted(map(tuple, kept)) == [("2024-01-01", at(1)), ("2024-01-02", at(2)), ("2024-01-03", at(4))]


def test_a_version_ends_with_a_change_or_an_absence(spark):
    days = {1: ["a", "b"], 2: ["a"], 5: ["a", "b"]}
    rows = [(i, "new" if (i, day) == ("a", 5) else None, f"2024-01-0{day}", 1, at(1)) for day, ids in days.items() for i in ids]
    records = spark.createDataFrame(rows, "id string, name string, processing_date string, page int, ingestion_date timestamp")
    got = sorted(tuple(r) for r in history.version_history(records, fields=["name"]).select("id", "valid_from", "valid_to", "is_current").collect())
    assert got == [("a", "2024-01-01", "2024-01-02", False), ("a", "2024-01-05", "2024-01-05", True),
                   ("b", "2024-01-01", "2024-01-01", False), ("b", "2024-01-05", "2024-01-05", True)]


def test_versions_of_rows_without_an_id_a_date_or_a_value(spark):
    rows = [("a", "x", None, 1, at(1)), ("a", "x", "2024-01-01", 1, at(1)), ("a", "y", "2024-01-02", 1, at(1)), ("a", "x", "2024-01-02", 2, at(1)),
            (None, None, "2024-01-01", 1, at(1)), (None, None, "2024-01-02", None, None), ("b", "x", "2024-01-02", 1, at(1)), ("b", "x", "2024-01-02", 1, at(1))]
    records = spark.createDataFrame(rows, "id string, name string, processing_date string, page int, ingestion_date timestamp")
    got = sorted((tuple(r) for r in history.version_history(records, fields=["name"]).collect()), key=str)
    assert got == [("a", "x", "2024-01-01", "2024-01-02", True), ("b", "x", "2024-01-02", "2024-01-02", True),
                   (None, None, "2024-01-01", "2024-01-02", True)]
    assert history.version_history(records.limit(0), fields=["name"]).count() == 0


def test_version_history_shuffles_only_what_versions_need(spark, capsys):
    rows = [("a", "x", "2024-01-01", 1, at(1))]
    records = spark.createDataFrame(rows, "id string, name string, processing_date string, page int, ingestion_date timestamp")
    history.version_history(records, fields=["name"]).explain("formatted")
    plan = capsys.readouterr().out
    nodes = [node.splitlines() for node in plan.split("\n\n") if ") Exchange" in node]
    carried = {node[2].split(", plan_id")[0].split(", ENSURE")[0]: node[1] for node in nodes}
    by_id = next(columns for key, columns in carried.items() if "hashpartitioning(id#" in key and "processing_date" not in key)
    assert by_id.startswith("Input [3]")  # id, name and date
    assert not any("SinglePartition" not in key and "previous_date" in columns for key, columns in carried.items())
    assert plan.count("- SortAggregate (") == 2  # only to find the last landed rows


def test_layers_that_disagree_fail(spark):
    bronze = spark.createDataFrame([(1, 3)], "quarantined bigint, records bigint")
    silver = spark.createDataFrame([("2024-01-01",)] * 2, "processing_date string")
    gold = spark.createDataFrame([("2024-01-01", 2)], "processing_date string, brewery_count bigint")
    report = quality.verify_agreement(bronze, silver, gold, "2024-01-01").collect()
    assert [(r.check_name, r.observed, r.passed) for r in report] == [
        ("quarantined", 1, False), ("matches_bronze", 1, False), ("matches_silver", 0, True)]


def test_layers_written_by_the_jobs_agree(spark):
    report = runs.verify_date(spark, data_dir("sf0.01"))
    assert quality.failed_errors(report).count() == 0
    assert report.where("check_name IN ('quarantined', 'matches_bronze', 'matches_silver')").count() == 3
