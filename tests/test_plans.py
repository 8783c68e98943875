"""Physical plans: pruning, partial aggregation, group limits, single scans
and no cross joins."""

import inspect

import pytest

from compare import data_dir
from strata import runs
from strata.schemas import SILVER_PARTITIONS, SILVER_SCHEMA
from strata.sinks.tables import append_partitioned
from strata.sources.page_files import read_page_files
from strata.sources.tables import read_table, read_table_dates
from strata.sinks.pages import land_pages


def plan(df) -> str:
    """The executed physical plan; with adaptive execution, its final form."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_date_reads_prune_partitions(spark, scratch):
    silver = spark.read.parquet(f"{data_dir('sf0.001')}/silver_breweries.parquet")
    append_partitioned(silver, scratch, SILVER_PARTITIONS)
    text = plan(read_table_dates(read_table(spark, scratch, SILVER_SCHEMA), ["2024-01-12"]))
    assert "PartitionFilters: [isnotnull(processing_date" in text and "2024-01-12" in text


def test_group_count_has_one_shuffle_after_a_partial_count(spark):
    text = plan(runs.group_count(spark, data_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_count" in text


def test_top_values_limit_groups_before_the_shuffle(spark):
    text = plan(runs.top_values(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_landed_pages_are_read_in_one_scan(spark, scratch):
    df = spark.createDataFrame([("2024-01-01", p, "[]") for p in range(1, 6)], "processing_date string, page int, body string")
    land_pages(df, scratch, ["2024-01-01"])
    text = plan(read_page_files(spark, scratch))
    assert text.count("FileScan binaryFile") == 1


def test_page_bodies_are_shuffled_once(spark):
    text = plan(runs.paged_api_source(spark, data_dir("sf0.001")))
    # Aggregates before a shuffle that hold a body: those of the pages, not those of the end pages.
    partial = [line for line in text.splitlines() if "partial_max_by(" in line and "partial_max_by(body" in line]
    assert len(partial) == 1 and text.count("partial_max_by(n_records") == 2


REPORTS = [
    fn for name, fn in inspect.getmembers(runs, inspect.isfunction)
    if fn.__module__ == runs.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("query", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_no_query_plans_a_cross_join(spark, query):
    text = plan(query(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
