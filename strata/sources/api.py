"""The paged directory API: a live reader and the resolution of its response log.

The API serves ``per_page`` records per request, page by page from 1, and an
empty JSON array past the last page.  A fetch produces a *response log*: one
row per HTTP attempt,

    request_id, processing_date, page, per_page, attempt, requested_at,
    status_code (null on a timeout), error (null on success), body

:func:`fetch_response_log` gets such a log from a live API with the Python
Data Source ``paged_api``: executors fetch disjoint page ranges in parallel,
pausing between requests and retrying a failed page up to ``max_attempts``
times.  Waves of page ranges, each larger than the one before, continue until a
wave reaches an empty page.  Such a log names the run of each row, and only one
run's pages make up an extract.

:func:`resolve_pages` turns any response log, live or recorded, into one row
per page of each date's extract.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
import urllib.error
import urllib.request
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from strata.session import fresh_path

log = logging.getLogger(__name__)

RESPONSE_LOG_SCHEMA = (
    "request_id bigint, processing_date string, page int, per_page int, attempt int, "
    "requested_at timestamp, status_code int, error string, body string"
)
#: A log of live fetches also names the run of each attempt.
LIVE_LOG_SCHEMA = RESPONSE_LOG_SCHEMA + ", run_id string"
#: How many times their first length page ranges grow to at most: a task holds
#: the pages of its range, and a lost executor repeats the range's requests.
LONGEST_RANGE = 64


# --------------------------------------------------------------------------
# Resolution of a response log
# --------------------------------------------------------------------------


def newest_runs(responses: DataFrame) -> DataFrame:
    """The rows of each date's newest run, so that pages of two extracts never
    mix.  A log without ``run_id`` is one run."""
    if "run_id" not in responses.columns:
        return responses
    newest = responses.groupBy(F.col("processing_date").alias("_date")).agg(
        F.max_by(F.struct("run_id"), F.struct("requested_at", "run_id")).alias("_newest")
    )
    own = F.col("processing_date").eqNullSafe(F.col("_date")) & F.col("run_id").eqNullSafe(F.col("_newest.run_id"))
    return responses.join(newest, own, "left_semi")


def resolve_pages(responses: DataFrame) -> DataFrame:
    """One row per (processing_date, page) that has any attempt.

    Columns: ``attempts`` (rows for the page), ``succeeded`` (some attempt had
    status 200), ``body`` (body of the latest status-200 attempt; ties go to the
    larger request_id), ``n_records`` (its array length), ``error`` (error of
    the latest attempt when none succeeded), ``end_page`` (the date's lowest
    page whose landed body is an empty array; null when the extract never
    reached one) and ``in_extract`` (the page is at or below the end).
    """
    latest = F.struct("requested_at", "request_id")
    ok = F.col("status_code") == 200
    n_records = F.max_by("n_records", F.when(ok, latest)).alias("n_records")
    responses = responses.withColumn("n_records", F.json_array_length("body").cast("long"))
    pages = responses.groupBy("processing_date", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.max(ok), F.lit(False)).alias("succeeded"),
        F.max_by(F.col("body"), F.when(ok, latest)).alias("body"),
        F.max_by(F.col("error"), latest).alias("_last_error"),
        n_records,
    )
    # The end pages need only the record counts, so no body is shuffled for them.
    ends = responses.groupBy("processing_date", "page").agg(n_records).groupBy("processing_date").agg(
        F.min(F.when(F.col("n_records") == 0, F.col("page"))).alias("end_page")
    )
    # One row per date: Spark broadcasts it at run time when it is small.
    out = pages.join(ends, "processing_date", "left")
    return out.select(
        "processing_date",
        "page",
        "attempts",
        "succeeded",
        "n_records",
        "body",
        F.when(~F.col("succeeded"), F.col("_last_error")).alias("error"),
        "end_page",
        (F.col("end_page").isNull() | (F.col("page") <= F.col("end_page"))).alias("in_extract"),
    )


def paged_extract(responses: DataFrame) -> DataFrame:
    """Pages of each date's extract, up to and including the end page."""
    return resolve_pages(responses).where("in_extract").select(
        "processing_date", "page", "attempts", "succeeded", "n_records", "body", "error"
    )


def landable_pages(resolved: DataFrame) -> DataFrame:
    """Pages below the end whose landed body is a non-empty array."""
    below_end = F.col("end_page").isNull() | (F.col("page") < F.col("end_page"))
    return resolved.where(below_end & F.col("succeeded") & (F.col("n_records") > 0))


def extract_status(resolved: DataFrame) -> DataFrame:
    """Per date: landed pages and records, failed pages, and completeness.

    A date is complete when it reached an end page and every page below the
    end that has any attempt also has a status-200 response.
    """
    below_end = F.col("end_page").isNull() | (F.col("page") < F.col("end_page"))
    landed = below_end & F.col("succeeded") & (F.col("n_records") > 0)
    failed = below_end & ~F.col("succeeded")
    return resolved.groupBy("processing_date").agg(
        F.count_if(landed).alias("pages"),
        F.coalesce(F.sum(F.when(landed, F.col("n_records"))), F.lit(0)).cast("long").alias("records"),
        F.count_if(failed).alias("failed_pages"),
        F.max(F.col("end_page")).alias("end_page"),
    ).withColumn("complete", (F.col("failed_pages") == 0) & F.col("end_page").isNotNull())


def ingest_summary(responses: DataFrame) -> DataFrame:
    """Landed non-empty pages and records of each date's extract, and the pages
    that failed, whether the date is complete or not."""
    return extract_status(resolve_pages(responses)).select(
        "processing_date",
        F.col("pages").cast("long"),
        "records",
        F.col("failed_pages").cast("long"),
    )


def fetch_retry_report(responses: DataFrame) -> DataFrame:
    """Per date: requests, pages, failed attempts, timeouts, retried and
    abandoned pages, and whether no page was abandoned."""
    failed = F.col("status_code").isNull() | (F.col("status_code") != 200)
    per_page = responses.groupBy("processing_date", "page").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(failed).alias("failed_attempts"),
        F.count_if(F.col("status_code").isNull()).alias("timeouts"),
        F.coalesce(F.max(F.col("attempt") > 1), F.lit(False)).alias("retried"),
        F.coalesce(F.max(F.col("status_code") == 200), F.lit(False)).alias("succeeded"),
    )
    out = per_page.groupBy("processing_date").agg(
        F.sum("requests").cast("long").alias("requests"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("failed_attempts").cast("long").alias("failed_attempts"),
        F.sum("timeouts").cast("long").alias("timeouts"),
        F.count_if("retried").alias("retried_pages"),
        F.count_if(~F.col("succeeded")).alias("abandoned_pages"),
    )
    return out.withColumn("complete", F.col("abandoned_pages") == 0)


# --------------------------------------------------------------------------
# Live reader
# --------------------------------------------------------------------------


class _PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first = first
        self.last = last


def page_url(template: str, page: int, per_page: int) -> str:
    """The URL of one page.  ``template`` may hold ``{page}`` and
    ``{per_page}``; otherwise the two query parameters are appended."""
    if "{page}" in template:
        return template.format(page=page, per_page=per_page)
    sep = "&" if "?" in template else "?"
    return f"{template}{sep}per_page={per_page}&page={page}"


def _fetch(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """``(status_code, error, body)`` of one request; status is null on a
    timeout or a transport failure."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            body = resp.read().decode("utf-8")
            return status, None, body
    except urllib.error.HTTPError as exc:
        return exc.code, str(exc.reason), None
    except Exception as exc:  # transport failures end as a logged attempt
        return None, f"{type(exc).__name__}: {exc}", None


def _records(body: str | None) -> list | None:
    """The records of a page, or None if its body is no JSON array."""
    try:
        found = json.loads(body or "")
    except ValueError:
        return None
    return found if isinstance(found, list) else None


class _PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.date = options.get("processing_date")
        self.run = options.get("run_id")
        self.per_page = int(options.get("per_page", 50))
        self.first = int(options.get("first_page", 1))
        self.pages = int(options.get("pages", 64))
        self.per_partition = int(options.get("pages_per_partition", 8))
        self.delay = float(options.get("delay", 1.0))
        self.timeout = float(options.get("timeout", 10.0))
        self.max_attempts = int(options.get("max_attempts", 3))
        self.max_failed = int(options.get("max_failed_pages", self.per_partition))

    def partitions(self):
        last = self.first + self.pages - 1
        return [
            _PageRange(p, min(p + self.per_partition - 1, last))
            for p in range(self.first, last + 1, self.per_partition)
        ]

    def read(self, partition):
        failed = 0
        for page in range(partition.first, partition.last + 1):
            for attempt in range(1, self.max_attempts + 1):
                at = dt.datetime.now(dt.timezone.utc)
                status, error, body = _fetch(page_url(self.url, page, self.per_page), self.timeout)
                records = _records(body)
                if status == 200 and records is None:
                    status, error, body = None, "the body is no JSON array", None
                number = page * 100 + attempt
                yield number, self.date, page, self.per_page, attempt, at, status, error, body, self.run
                if status == 200:
                    time.sleep(self.delay)
                    break
                time.sleep(2 * self.delay)
            failed += status != 200
            if records == [] or failed == self.max_failed:
                return


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api")``: one row per request attempt.

    Options: ``url`` (template or base URL), ``processing_date``, ``run_id``, ``per_page``
    (50), ``first_page`` (1), ``pages`` (pages in this read), ``pages_per_partition``,
    ``delay`` seconds after a page (doubled before a retry), ``timeout`` seconds,
    ``max_attempts`` (3) and ``max_failed_pages`` (``pages_per_partition``).  Each
    partition stops at an empty page, or when so many of its pages have failed.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return LIVE_LOG_SCHEMA

    def reader(self, schema):
        return _PagedApiReader(self.options)


def fetch_response_log(
    spark: SparkSession,
    url: str,
    processing_date: str,
    per_page: int = 50,
    delay: float = 1.0,
    timeout: float = 10.0,
    max_attempts: int = 3,
    wave_pages: int = 64,
    pages_per_partition: int = 8,
    output: str | None = None,
    keep_going: bool = False,
) -> DataFrame:
    """Fetch a full extract into a response-log table and return its own rows.

    Pages are fetched in waves, the first of ``wave_pages``; each wave is written
    to the log table once (so a lost executor never repeats the requests of
    earlier waves) and the next one starts only when this one found no empty page.
    Each wave has twice the pages of the one before, up to ``LONGEST_RANGE`` times
    the first, in as many partitions: their count bounds the request rate.  A page
    that failed ``max_attempts`` times ends the extract after its wave, since the
    date is incomplete then; with ``keep_going`` only a wave without any page
    does, and waves keep their size.  The log at ``output`` may hold other runs,
    of this date too: they don't count and aren't returned.
    """
    spark.dataSource.register(PagedApiDataSource)
    output = output or fresh_path(spark, "response-log")
    run = uuid.uuid4().hex
    options = {
        "url": url,
        "processing_date": processing_date,
        "run_id": run,
        "per_page": per_page,
        "delay": delay,
        "timeout": timeout,
        "max_attempts": max_attempts,
        "max_failed_pages": pages_per_partition,
    }
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False))
    outcome = [
        F.count_if(ok).alias("succeeded"),
        F.count_if(ok & (F.json_array_length("body") == 0)).alias("ended"),
        F.min(F.when(~ok & (F.col("attempt") == max_attempts), F.col("page"))).alias("failed"),
    ]
    first, longer = 1, 1
    while True:
        ranges = {"first_page": first, "pages": longer * wave_pages, "pages_per_partition": longer * pages_per_partition}
        wave, seen = spark.read.format("paged_api").options(**options, **ranges).load(), Observation()
        wave.observe(seen, *outcome).write.mode("append").parquet(output)
        found = seen.get
        if found["ended"]:
            break
        if not found["succeeded"] or (found["failed"] and not keep_going):
            log.error("page %d of %s could not be fetched; the extract stops", found["failed"], processing_date)
            break
        first += longer * wave_pages
        longer = 1 if keep_going else min(2 * longer, LONGEST_RANGE)
    return spark.read.schema(LIVE_LOG_SCHEMA).parquet(output).where(F.col("run_id") == run)
