"""Operators on small inputs built here, including odd rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from strata.functions.dates import date_window, is_date_label, local_date_string
from strata.operators import aggregates, history, profiling, quality, records, unions
from strata.runs import CONFORM_TARGET


def test_exact_quantiles_match_numpy_with_narrow_brackets(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 57), (None, 300)):
        vals = rng.normal(0, 10, n).round(1)  # rounding makes ties
        rows += [(g, float(v)) for v in vals]
    rows += [("c", None), ("c", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["q0"], r["q1"]) for r in profiling.exact_quantiles(df, "v", ["g"], [0.25, 0.75], accuracy=20).collect()}
    for g in ("a", "b", "c", None):
        vals = np.array([v for k, v in rows if k == g and v is not None and not math.isnan(v)])
        n, q0, q1 = got[g]
        assert n == len(vals)
        assert q0 == pytest.approx(np.percentile(vals, 25))
        assert q1 == pytest.approx(np.percentile(vals, 75))


def test_exact_quantiles_without_groups(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)], "v double")
    (row,) = profiling.exact_quantiles(df, "v", [], [0.5, 0.1]).collect()
    assert (row["n"], row["q0"], row["q1"]) == (11, 5.0, 1.0)


def test_detect_outliers_null_group_and_nan(spark):
    base = [("X", float(v)) for v in (10, 11, 12, 13, 14)] + [("X", 100.0), ("X", float("nan")), ("X", None)]
    base += [(None, 1.0), (None, 2.0), (None, 3.0), (None, -50.0)]
    df = spark.createDataFrame([(c, str(i), v) for i, (c, v) in enumerate(base)], "country string, id string, latitude double")
    out = {(r["country"], r["latitude"]) for r in profiling.detect_outliers(df, "latitude", ["country"], keep=["id"]).collect()}
    assert out == {("X", 100.0), (None, -50.0)}


def test_approx_outliers_respect_rank_bounds(spark):
    tables = data_dir("sf0.01")
    recs = spark.read.parquet(f"{tables}/brewery_records.parquet")
    pdf = recs.select("country", "latitude", "id").toPandas()
    pdf = pdf[pdf.latitude.notna() & ~np.isnan(pdf.latitude.astype(float))]
    got = {(r["id"], r["latitude"]) for r in profiling.approx_outliers(recs, "latitude", ["country"], keep=["id"]).collect()}
    for country, grp in pdf.groupby("country", dropna=False):
        v = np.sort(grp.latitude.to_numpy())
        n = len(v)
        slack = 0.01 * n

        def at(rank):
            return v[int(min(max(rank, 0), n - 1))]

        q1_lo, q1_hi = at(math.floor(0.25 * (n - 1) - slack)), at(math.ceil(0.25 * (n - 1) + slack))
        q3_lo, q3_hi = at(math.floor(0.75 * (n - 1) - slack)), at(math.ceil(0.75 * (n - 1) + slack))
        widest = (q1_lo - 1.5 * (q3_hi - q1_lo), q3_hi + 1.5 * (q3_hi - q1_lo))
        narrowest = (q1_hi - 1.5 * max(q3_lo - q1_hi, 0), q3_lo + 1.5 * max(q3_lo - q1_hi, 0))
        for rid, lat in zip(grp.id, grp.latitude):
            if lat < widest[0] or lat > widest[1]:
                assert (rid, lat) in got
            if narrowest[0] <= lat <= narrowest[1]:
                assert (rid, lat) not in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_cardinality_within_ten_percent(spark, scale):
    recs = spark.read.parquet(f"{data_dir(scale)}/brewery_records.parquet")
    exact = {r[0]: r[1] for r in profiling.cardinality_profile(recs).collect()}
    approx = {r[0]: r[1] for r in profiling.approx_cardinality_profile(recs).collect()}
    assert exact.keys() == approx.keys()
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.1 * n, (c, n, approx[c])


def test_cardinality_counts_nan_once_and_signed_zero_once(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (None,), (1.5,)], "x double")
    assert profiling.cardinality_profile(df).collect()[0]["distinct_values"] == 3
    assert profiling.approx_cardinality_profile(df).collect()[0]["estimate"] == 3.0


def test_null_profile_counts_nan_not_empty_text(spark):
    df = spark.createDataFrame([("", float("nan")), (None, 1.0), (" ", None)], "s string, d double")
    got = {r["column_name"]: (r["rows"], r["missing"]) for r in profiling.null_profile(df).collect()}
    assert got == {"s": (3, 1), "d": (3, 2)}


def test_profiles_of_an_empty_table_are_zero(spark):
    df = spark.createDataFrame([], "id string, state string, brewery_type string, processing_date string")
    assert {r["missing"] for r in profiling.null_profile(df).collect()} == {0}
    (u,) = quality.check_unique(df, ["state", "brewery_type", "processing_date"]).collect()
    assert (u["observed"], u["passed"]) == (0, True)
    (h,) = quality.check_has_data(df, ["2024-01-01"]).collect()
    assert (h["observed"], h["passed"]) == (0, False)
    assert aggregates.duplicate_key_count(df).count() == 0


def test_top_values_ties_and_null_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",), ("b",), (None,), ("c",)], "s string")
    got = [(r["rank"], r["value"], r["count"]) for r in profiling.top_values(df, ["s"], 3).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, None, 2)]




def test_valid_date_labels(spark):
    labels = ["2024-02-29", "2023-02-29", "2024-02-30", "2025-13-45", " 2024-01-01", "tmp", "2024-1-05", None]
    df = spark.createDataFrame([(v,) for v in labels], "f string")
    got = [r[0] for r in df.select(is_date_label("f")).collect()]
    assert got == [True, False, False, False, False, False, False, False]


def test_business_date_just_after_midnight_utc(spark):
    ts = dt.datetime(2024, 2, 16, 1, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    (row,) = df.select(local_date_string("t", "America/Sao_Paulo").alias("d")).collect()
    assert row["d"] == "2024-02-15"


def test_business_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 2, 16, 1, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        (row,) = df.select(local_date_string("t", "America/Sao_Paulo").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["d"] == "2024-02-15"


def test_date_window():
    assert date_window("2024-03-01", 2) == ["2024-02-29", "2024-03-01"]
    with pytest.raises(ValueError):
        date_window("2024-03-01", 0)


def test_conform_schema_casts_and_failures(spark):
    rows = [("2024-01-05", "a", "01234", " 0219766789 ", 1.5, None),
            ("2024-02-30", "b", "12345-6789", "+44 12", None, 2.0),
            (None, "c", "+12", None, float("nan"), None)]
    df = spark.createDataFrame(rows, "processing_date string, id string, postal_code string, phone string, latitude double, longitude double")
    got = records.conform_schema(df, CONFORM_TARGET).collect()
    assert got[0]["processing_date"] == dt.date(2024, 1, 5) and got[0]["postal_code"] == 1234
    assert got[0]["phone"] == 219766789 and got[0]["cast_failures"] == []
    assert got[1]["processing_date"] is None and got[1]["cast_failures"] == ["processing_date", "postal_code", "phone"]
    assert got[2]["postal_code"] == 12 and got[2]["region"] is None and got[2]["cast_failures"] == []


def test_deduplicate_is_idempotent_and_keeps_last(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("d", "1", "old", t0, 1), ("d", "1", "new", t0 + dt.timedelta(hours=1), 1),
            ("d", "1", "new", t0 + dt.timedelta(hours=1), 1), ("d", "2", None, None, None)]
    df = spark.createDataFrame(rows, "processing_date string, id string, name string, ingestion_date timestamp, page int")
    once = history.deduplicate(df)
    assert sorted((r["id"], r["name"]) for r in once.collect()) == [("1", "new"), ("2", None)]
    assert sorted(history.deduplicate(once).collect()) == sorted(once.collect())
    assert once.columns == df.columns
    assert history.latest_per_key(df.select("id"), ["id"], ["id"]).count() == 2


def test_snapshot_changes_null_equals_null(spark):
    rows = [("d1", "1", None, "micro", None), ("d2", "1", None, "micro", None),
            ("d1", "2", "x", "micro", "CA"), ("d2", "2", "x", "nano", "CA"),
            ("d1", "3", "y", None, None), ("d2", "4", "z", None, None)]
    df = spark.createDataFrame(rows, "processing_date string, id string, name string, brewery_type string, state string")
    got = {(r["processing_date"], r["previous_date"], r["id"], r["change"]) for r in history.snapshot_changes(df).collect()}
    assert got == {("d2", "d1", "2", "changed"), ("d2", "d1", "3", "removed"), ("d2", "d1", "4", "added")}


def test_union_by_name_casts_conflicting_types_to_text(spark):
    a = spark.createDataFrame([("1", 2)], "k string, v int")
    b = spark.createDataFrame([(3.5, "x")], "v double, w string")
    out = unions.union_by_name([a, b])
    assert out.columns == ["k", "v", "w"]
    assert out.schema["v"].dataType.simpleString() == "string"
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("1", "2", None), (None, "3.5", "x")], key=str)


def test_duplicate_key_count_null_id_is_one_value(spark):
    rows = [("d", None), ("d", None), ("d", "a"), ("d", "a"), ("d", "a"), ("e", "b")]
    df = spark.createDataFrame(rows, "processing_date string, id string")
    got = {r[0]: (r[1], r[2]) for r in aggregates.duplicate_key_count(df).collect()}
    assert got == {"d": (2, 3), "e": (0, 0)}


def test_check_rows_and_failed_errors(spark):
    t1, t2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    rows = [("a", "2024-01-19", t1), ("b", "2024-01-19", t2), ("c", "2024-01-18", t2), ("d", None, t2)]
    df = spark.createDataFrame(rows, "id string, processing_date string, silver_load_date timestamp")
    got = {r["check_name"]: (r["observed"], r["passed"]) for r in quality.check_rows(df, "2024-01-19").collect()}
    assert got == {"date_matches": (2, False), "load_stamp_present": (0, True)}
    with pytest.raises(quality.CheckFailed):
        quality.raise_on_errors(quality.check_rows(df, "2024-01-19"))


def test_group_count_sums_to_rows(spark):
    recs = spark.read.parquet(f"{data_dir('odd')}/brewery_records.parquet")
    counts = aggregates.group_count(recs).groupBy("processing_date").agg(F.sum("brewery_count").alias("s"))
    rows = aggregates.row_count(recs)
    assert counts.join(rows, "processing_date").where(F.col("s") != F.col("rows")).count() == 0
