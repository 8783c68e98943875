"""Load each landed page file into silver exactly once, as files arrive.

One streaming query reads the bronze folder as a stream of whole files (in
modification-time order).  Each batch writes its silver rows and its quarantine
below folders named by the number of the batch, in place of whatever an earlier
attempt at the batch left there.  The checkpoint remembers which files are
loaded, so a restart loads only the others; it belongs to the two tables and
must be kept as long as they are.  With ``available_now`` each run processes
what has arrived and then stops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import is_date_label
from strata.operators.records import SILVER_FIELDS
from strata.schemas import QUARANTINE_SCHEMA, SILVER_SCHEMA
from strata.sinks.tables import append_partitioned
from strata.sources.json_pages import all_pages_clean, quarantined, read_records
from strata.sources.page_files import as_page_files


@dataclass
class StreamPaths:
    """Where the stream reads, writes and keeps its progress."""

    bronze: str
    silver: str
    quarantine: str
    checkpoints: str


def page_file_stream(spark: SparkSession, bronze: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files under ``bronze`` as a stream of page-file rows."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    # Copied and restored files keep old modification times; they are new arrivals all the same.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(bronze).select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    return as_page_files(raw)


def load_batch(pages: DataFrame, batch: int, paths: StreamPaths) -> None:
    """Write the silver rows and the quarantine of one batch of page files.

    The pages are parsed once; only a batch with unreadable or mistyped input
    is parsed again to quote it.  Repeating a batch replaces what it wrote.
    """
    date, checked = F.col("folder").alias("processing_date"), Observation("pages not clean")
    rows = read_records(pages, keep=[date], observation=checked).select(
        *SILVER_FIELDS, "processing_date", F.current_timestamp().alias("silver_load_date")
    )
    append_partitioned(rows, f"{paths.silver}/batch={batch}", ["processing_date"], mode="overwrite")
    if not all_pages_clean(checked):
        bad = quarantined(pages, keep=[date])
        append_partitioned(bad, f"{paths.quarantine}/batch={batch}", ["processing_date"], mode="overwrite")


def run_incremental_silver(
    spark: SparkSession,
    paths: StreamPaths,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> None:
    """Start (or resume) the stream into silver and the quarantine and, with
    ``available_now``, wait until every file that has arrived is loaded."""
    for schema, path in ((SILVER_SCHEMA, paths.silver), (QUARANTINE_SCHEMA, paths.quarantine)):
        # An empty first batch, so that the tables can be read before a file arrives.
        append_partitioned(spark.createDataFrame([], schema).drop("processing_date"), f"{path}/batch=-1/processing_date=none", mode="ignore")
    pages = page_file_stream(spark, paths.bronze, max_files_per_trigger).where(is_date_label("folder"))
    writer = pages.writeStream.option("checkpointLocation", paths.checkpoints)
    writer = writer.foreachBatch(lambda files, batch: load_batch(files, batch, paths))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


def read_incremental_silver(spark: SparkSession, silver: str) -> DataFrame:
    """The silver rows of the stream, in silver column order."""
    return spark.read.schema(SILVER_SCHEMA).parquet(silver).select(*SILVER_SCHEMA.fieldNames())
