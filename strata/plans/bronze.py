"""Bronze: land each date's API extract as one JSON file per page."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import shared_root
from strata.sinks.pages import land_pages
from strata.sources.api import extract_status, fetch_response_log, landable_pages, newest_runs, resolve_pages
from strata.sources.page_files import read_page_files

log = logging.getLogger(__name__)


@dataclass
class BronzeLanding:
    """What a bronze load landed and how each date's extract ended."""

    root: str
    landed: DataFrame
    status: DataFrame
    landed_dates: list[str] = field(default_factory=list)
    incomplete: list[str] = field(default_factory=list)


class IncompleteExtract(RuntimeError):
    """Some dates' extracts are incomplete and were not landed."""

    def __init__(self, landing: BronzeLanding):
        super().__init__("incomplete extracts, not landed: " + ", ".join(landing.incomplete))
        self.landing = landing


def bronze_load(responses: DataFrame, root: str, allow_partial: bool = False) -> BronzeLanding:
    """Land the extracts of a response log below ``root``, one folder per date.

    A page lands with the body of its latest status-200 response when that
    body is a non-empty array below the date's end page.  A date is complete
    when every page below the end that was requested succeeded.  Complete
    dates land (each folder replaced as a whole); incomplete ones land only
    with ``allow_partial``.  Of a log with several runs of a date, the newest
    counts alone.  Raises :class:`IncompleteExtract`, after landing
    the rest, when an incomplete date was held back.
    """
    spark = responses.sparkSession
    shared_root(spark)  # the checkpoint folder must be set
    # Read three times (status, landing, attempts): materialised once in the
    # checkpoint folder, which also cuts the lineage back to the log.
    resolved = resolve_pages(newest_runs(responses)).checkpoint()
    status = extract_status(resolved)
    per_date = status.select("processing_date", "complete").collect()  # one row per date
    complete = sorted(r[0] for r in per_date if r[1])
    incomplete = sorted(r[0] for r in per_date if not r[1])
    dates = complete + (incomplete if allow_partial else [])
    pages = landable_pages(resolved).where(F.col("processing_date").isin(dates))
    if dates:
        land_pages(pages, root, dates)
    for r in status.where(F.col("processing_date").isin(dates)).collect():
        log.info("landed %s: %d pages, %d records", r.processing_date, r.pages, r.records)
    files = read_page_files(spark, root).where(F.col("folder").isin(dates)) if dates else None
    attempts = resolved.select("processing_date", "page", "attempts")
    if files is not None:
        landed = files.select(
            F.col("folder").alias("processing_date"),
            "page",
            F.json_array_length("body").cast("long").alias("n_records"),
            "body",
        ).join(attempts, ["processing_date", "page"], "left").select(
            "processing_date", "page", "n_records", "attempts", "body"
        )
    else:
        landed = spark.createDataFrame(
            [], "processing_date string, page int, n_records bigint, attempts bigint, body string"
        )
    landing = BronzeLanding(root, landed, status, dates, incomplete)
    if incomplete and not allow_partial:
        for d in incomplete:
            log.error("extract of %s is incomplete; nothing landed for it", d)
        raise IncompleteExtract(landing)
    return landing


def live_bronze_load(
    spark: SparkSession, url: str, as_of: str, root: str, allow_partial: bool = False, **requests
) -> BronzeLanding:
    """Fetch the full directory from its API and land it under the date ``as_of``.

    ``requests`` are those of :func:`strata.sources.api.fetch_response_log`:
    page size, pauses, attempts and the response log to add to.  A date of
    which a page can't be fetched lands nothing and raises
    :class:`IncompleteExtract`, whatever earlier runs have fetched or landed.
    """
    responses = fetch_response_log(spark, url, as_of, keep_going=allow_partial, **requests)
    return bronze_load(responses, root, allow_partial)
