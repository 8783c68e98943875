"""Landed bronze page files: reading them, listing snapshots, picking the latest.

A landed page file is represented as a row of the page-file table
``(path, folder, page, modified_at, body)``: ``folder`` is the snapshot label
(normally a ``yyyy-MM-dd`` business date) and ``body`` the whole file text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import is_date_label

# <root>/<folder>/breweries_page_<n>.json, as written by strata.sinks.pages.
_FOLDER = r"/([^/]+)/[^/]+$"
_PAGE = r"_page_([0-9]+)\.json$"


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as a page-file row, in one scan.

    Each file is read whole.  A query that needs no ``body``, such as the
    choice of the latest snapshot, lists the files without reading them.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select(
            F.col("content").cast("string").alias("value"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )
    return as_page_files(raw)


def as_page_files(raw: DataFrame) -> DataFrame:
    """Page-file rows from ``value, path, modified_at`` of whole files.  A file
    whose name holds no page number gives a null page."""
    return raw.select(
        "path",
        F.regexp_extract("path", _FOLDER, 1).alias("folder"),
        F.regexp_extract("path", _PAGE, 1).try_cast("int").alias("page"),
        "modified_at",
        F.col("value").alias("body"),
    )


def list_snapshots(pages: DataFrame) -> DataFrame:
    """Snapshot folders in ascending order with their file counts, unvalidated."""
    return (
        pages.groupBy("folder")
        .agg(F.count(F.lit(1)).alias("n_files"))
        .orderBy("folder")
    )


def valid_date_labels(pages: DataFrame) -> DataFrame:
    """Each distinct folder label and whether it is a real ``yyyy-MM-dd`` date."""
    return pages.select("folder").distinct().select(
        "folder", is_date_label("folder").alias("is_valid")
    )


def snapshot_pages(pages: DataFrame) -> DataFrame:
    """Only the files in folders whose label is a real calendar date."""
    return pages.where(is_date_label("folder"))


def latest_label(pages: DataFrame) -> str:
    """The greatest real-date folder label; ``RuntimeError`` when there is none."""
    row = snapshot_pages(pages).agg(F.max("folder").alias("latest")).first()
    if row is None or row["latest"] is None:
        raise RuntimeError("no snapshot folder with a valid date label")
    return row["latest"]


def latest_snapshot(pages: DataFrame) -> DataFrame:
    """The files of the newest date-named snapshot folder."""
    return pages.where(F.col("folder") == F.lit(latest_label(pages)))


def folder_pages(pages: DataFrame, folders: list[str]) -> DataFrame:
    """Files of the named folders."""
    return pages.where(F.col("folder").isin(list(folders)))


def present_folders(pages: DataFrame, folders: list[str]) -> list[str]:
    """Which of ``folders`` hold at least one file."""
    rows = folder_pages(pages, folders).select("folder").distinct().collect()
    return sorted(r[0] for r in rows)


def stale_pages(pages: DataFrame, writes: DataFrame) -> DataFrame:
    """Files that the newest landing run of their folder did not write, so an
    earlier run or something else left them there.

    ``writes`` logs the files of each run: ``folder, path, run_id, started_at``,
    with paths as in ``pages``.  Columns: ``folder, path, page, modified_at,
    landing_started``.
    """
    newest = writes.groupBy("folder").agg(
        F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"), F.max("started_at").alias("landing_started")
    )
    written = writes.join(newest, ["folder", "run_id"], "left_semi").select("folder", "path")
    return pages.join(newest, "folder").join(written, ["folder", "path"], "left_anti").select(
        "folder", "path", "page", "modified_at", "landing_started"
    )
