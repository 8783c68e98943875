"""Gold counts that follow a fetch of the directory while it is still running.

Responses arrive as a stream, in any order.  Each batch stores the pages it
brought and the records counted on each of them; the gold rows of the dates it
touched are then summed from the stored counts, so no page is parsed twice.
Everything a batch writes lies below its number and replaces what an earlier
attempt at the batch left there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import stamp_load
from strata.schemas import GOLD_COLUMNS, GOLD_PARTITIONS, GOLD_SCHEMA
from strata.sinks.tables import append_partitioned, write_dates
from strata.sources.api import RESPONSE_LOG_SCHEMA
from strata.sources.json_pages import all_pages_clean, quarantined, read_records
from strata.sources.tables import read_table

_PAGES = (
    "processing_date string, page int, requested_at timestamp, request_id bigint, n_records bigint, "
    "body string, batch bigint"
)
_COUNTS = "processing_date string, page int, state string, brewery_type string, records bigint, batch bigint"


def current_counts(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """Gold counts from the stored pages and the records counted on them.

    Of each page the latest successful response counts, readable or not, and of
    each date the pages below its lowest empty one.
    """
    latest = F.max(F.struct("requested_at", "request_id", "batch", "n_records")).alias("_latest")
    newest = pages.groupBy("processing_date", "page").agg(latest).select("processing_date", "page", "_latest.*")
    ends = newest.groupBy("processing_date").agg(F.min(F.when(F.col("n_records") == 0, F.col("page"))).alias("_end"))
    extract = newest.join(ends, "processing_date").where("_end IS NULL OR page < _end")
    kept = counts.join(extract.select("processing_date", "page", "batch"), ["processing_date", "page", "batch"], "left_semi")
    return kept.groupBy("processing_date", "state", "brewery_type").agg(F.sum("records").alias("brewery_count"))


def count_batch(responses: DataFrame, batch: int, root: str) -> None:
    """Store one batch of responses and renew the gold counts of its dates."""
    spark = responses.sparkSession
    latest = F.struct("requested_at", "request_id")
    pages = responses.where("status_code = 200").groupBy("processing_date", "page").agg(
        F.max(latest).alias("_latest"), F.max_by("body", latest).alias("body")
    )
    pages = pages.select(
        "processing_date", "page", "_latest.*", F.json_array_length("body").cast("long").alias("n_records"), "body"
    )
    append_partitioned(pages, f"{root}/pages/batch={batch}", mode="overwrite")
    stored = spark.read.schema(_PAGES).parquet(f"{root}/pages")
    arrived, checked = stored.where(F.col("batch") == batch), Observation("pages not clean")
    records = read_records(arrived, keep=["processing_date", "page"], observation=checked)
    state = F.nullif("state", F.lit("")).alias("state")
    counts = records.groupBy("processing_date", "page", state, "brewery_type").agg(F.count(F.lit(1)).alias("records"))
    append_partitioned(counts, f"{root}/counts/batch={batch}", mode="overwrite")
    if not all_pages_clean(checked):
        bad = arrived.withColumn("path", F.format_string("request %d", "request_id"))
        append_partitioned(quarantined(bad, keep=["processing_date"]), f"{root}/quarantine/batch={batch}", mode="overwrite")
    dates = [row[0] for row in arrived.select("processing_date").distinct().collect()]  # one row per date
    here = F.col("processing_date").isin(dates)
    gold = current_counts(stored.where(here), spark.read.schema(_COUNTS).parquet(f"{root}/counts").where(here))
    gold = stamp_load(gold, F.col("processing_date"), ts_col="gold_load_date")
    write_dates(gold.select(*GOLD_COLUMNS), f"{root}/gold", dates, GOLD_PARTITIONS)


def run_live_counts(
    spark: SparkSession, responses: str, root: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> None:
    """Keep ``<root>/gold`` in line with the response log that grows in the
    folder ``responses``.

    A restart goes on where the last run ended; a response delivered twice
    changes nothing.  With ``available_now`` the run ends once all responses
    that have arrived are counted.  Unreadable bodies and mistyped records go to
    ``<root>/quarantine``.
    """
    append_partitioned(spark.createDataFrame([], GOLD_SCHEMA), f"{root}/gold", mode="ignore")
    reader = spark.readStream.schema(RESPONSE_LOG_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(responses).writeStream.option("checkpointLocation", f"{root}/checkpoints")
    writer = writer.foreachBatch(lambda rows, batch: count_batch(rows, batch, root))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def read_live_counts(spark: SparkSession, root: str) -> DataFrame:
    """The gold table that :func:`run_live_counts` keeps."""
    return read_table(spark, f"{root}/gold", GOLD_SCHEMA)
