"""Writing, replacing, merging and registering partitioned tables."""

import datetime as dt

import pytest

from strata.plans import catalog
from strata.schemas import SILVER_PARTITIONS, SILVER_SCHEMA
from strata.sinks import tables as sinks
from strata.sources.tables import read_partitions, read_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def silver(spark, rows):
    return spark.createDataFrame([(i, n, s, t, d, T0) for i, n, s, t, d in rows], SILVER_SCHEMA)


def test_partition_values_round_trip(spark, scratch):
    states = [None, "", "a/b c", "Île-de-France", "Śląskie", " padded "]
    df = silver(spark, [(str(i), "n", s, "micro", "2024-01-01") for i, s in enumerate(states)])
    sinks.append_partitioned(df, scratch, SILVER_PARTITIONS)
    back = {r["id"]: r["state"] for r in read_table(spark, scratch, SILVER_SCHEMA).collect()}
    assert back == {str(i): (None if s == "" else s) for i, s in enumerate(states)}
    assert read_table(spark, scratch, SILVER_SCHEMA).schema["processing_date"].dataType.simpleString() == "string"


def test_replace_dates_drops_absent_states_and_empties_dates(spark, scratch):
    old = silver(spark, [("1", "a", "CA", "micro", "d1"), ("2", "b", "TX", "micro", "d1"),
                         ("3", "c", "CA", "micro", "d2"), ("4", "d", "NY", "micro", "d3")])
    sinks.append_partitioned(old, scratch, SILVER_PARTITIONS)
    batch = silver(spark, [("5", "e", "CA", "nano", "d1")])
    for _ in range(2):
        sinks.replace_dates(batch, scratch, ["d1", "d2"], partition_cols=SILVER_PARTITIONS)
    back = sorted((r["id"], r["processing_date"]) for r in read_table(spark, scratch, SILVER_SCHEMA).collect())
    assert back == [("4", "d3"), ("5", "d1")]


def test_dates_are_replaced_in_one_write_with_odd_partition_values(spark, scratch):
    states = ["CA", "São Paulo", "a/b: c=d%20", None, "x,{y}"]
    old = silver(spark, [(str(i), "a", s, "micro", d) for d in ("d1", "d2", "d3") for i, s in enumerate(states)])
    sinks.append_partitioned(old, scratch, SILVER_PARTITIONS)
    batch = silver(spark, [("n", "e", "São Paulo", "nano", "d1"), ("m", "e", None, "nano", "d2"), ("o", "e", "CA", "nano", "d9")])
    for _ in range(2):
        sinks.replace_dates(batch, scratch, ["d1", "d2", "d4"], partition_cols=SILVER_PARTITIONS)
    back = sorted((r["processing_date"], r["id"], r["state"]) for r in read_table(spark, scratch, SILVER_SCHEMA).collect())
    assert back == [("d1", "n", "São Paulo"), ("d2", "m", None), *(("d3", str(i), s) for i, s in enumerate(states))]


def test_merge_schema_adds_columns_and_refuses_type_conflicts(spark, scratch):
    first = spark.createDataFrame([("1", "CA", "d1")], "id string, state string, processing_date string")
    more = spark.createDataFrame([("2", "TX", "x", "d1")], "id string, state string, city string, processing_date string")
    sinks.append_merge_schema(first, scratch, ["processing_date"])
    schema = sinks.append_merge_schema(more, scratch, ["processing_date"])
    back = sorted(read_table(spark, scratch, schema).collect())
    assert [tuple(r) for r in back] == [("1", "CA", None, "d1"), ("2", "TX", "x", "d1")]
    clash = spark.createDataFrame([("3", 5, "d1")], "id string, state int, processing_date string")
    with pytest.raises(sinks.SchemaConflictError):
        sinks.append_merge_schema(clash, scratch, ["processing_date"])
    assert read_table(spark, scratch, schema).count() == 2


def test_overwrite_refuses_new_schema_unless_allowed(spark, scratch):
    sinks.append_partitioned(spark.createDataFrame([("a",)], "x string"), scratch)
    other = spark.createDataFrame([(1, 2)], "y int, z int")
    with pytest.raises(sinks.SchemaConflictError):
        sinks.overwrite_table(other, scratch)
    assert spark.read.parquet(scratch).columns == ["x"]
    sinks.overwrite_table(other, scratch, replace_schema=True)
    assert [tuple(r) for r in spark.read.parquet(scratch).collect()] == [(1, 2)]


def test_read_partitions_warns_and_fails(spark, caplog):
    df = silver(spark, [("1", "a", "CA", "micro", "d1")])
    assert read_partitions(df, ["d1", "d1", "d9"]).count() == 1
    assert "d9" in caplog.text
    with pytest.raises(ValueError):
        read_partitions(df, ["d8", "d9"])


def test_register_comment_and_drop_keeps_files(spark, scratch):
    df = silver(spark, [("1", "a", "CA", "micro", "d1"), ("2", "b", None, "micro", "d2")])
    sinks.append_partitioned(df, scratch, SILVER_PARTITIONS)
    comments = {"id": "Identifier", "processing_date": "Business date"}
    table = catalog.register_table(spark, "t_registered", scratch, SILVER_SCHEMA, SILVER_PARTITIONS, comments, replace=True)
    assert table.count() == 2
    got = {r["column_name"]: r["comment"] for r in catalog.column_comments(spark, "t_registered").collect()}
    assert got["id"] == "Identifier" and got["processing_date"] == "Business date" and got["name"] is None
    catalog.register_table(spark, "t_registered", scratch, SILVER_SCHEMA, SILVER_PARTITIONS, replace=True)
    spark.sql("DROP TABLE t_registered")
    assert read_table(spark, scratch, SILVER_SCHEMA).count() == 2


def test_replace_dates_of_a_table_partitioned_by_date_only(spark, scratch):
    old = spark.createDataFrame([("a", "d1"), ("b", "d2"), ("c", "d3")], "x string, processing_date string")
    sinks.append_partitioned(old, scratch, ["processing_date"])
    batch = spark.createDataFrame([("z", "d1"), ("q", "d9")], "x string, processing_date string")
    for _ in range(2):
        sinks.replace_dates(batch, scratch, ["d1", "d2"], partition_cols=["processing_date"])
    schema = "x string, processing_date string"
    assert sorted(map(tuple, spark.read.schema(schema).parquet(scratch).collect())) == [("c", "d3"), ("z", "d1")]
    empty = batch.where("false")
    sinks.replace_dates(empty, scratch, ["d1"], partition_cols=["processing_date"])
    assert sorted(map(tuple, spark.read.schema(schema).parquet(scratch).collect())) == [("c", "d3")]
