"""The scheduled job: fetch a date, reload its window of days, check the layers.

Runs of several dates are independent: one that fails is reported and the next
one starts.  Every run is logged as a row of the table ``runs``.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from strata.functions.dates import as_timestamp, date_window
from strata.operators.quality import failed_errors
from strata.plans.bronze import IncompleteExtract, live_bronze_load
from strata.plans.gold import gold_counts
from strata.plans.pipeline import verify_date
from strata.plans.silver import load_silver
from strata.schemas import GOLD_PARTITIONS, GOLD_SCHEMA
from strata.sinks.tables import write_dates
from strata.sources.page_files import read_page_files
from strata.sources.tables import read_table

log = logging.getLogger(__name__)

RUN_SCHEMA = (
    "as_of string, outcome string, pages bigint, records bigint, loaded array<string>, skipped array<string>, "
    "failed_checks array<string>, load_ts timestamp"
)


@dataclass
class DailyRun:
    """How the run of one date ended.

    ``outcome`` is ``loaded``, ``incomplete extract`` (nothing was landed or
    loaded) or ``failed checks`` (the layers were loaded, but an error-severity
    check of ``as_of`` failed).  ``skipped`` are days of the window without a folder.
    """

    as_of: str
    outcome: str = "loaded"
    pages: int = 0
    records: int = 0
    loaded: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)
    failed_checks: list[str] = field(default_factory=list)
    load_ts: dt.datetime | None = None


def daily_run(
    spark: SparkSession, url: str, as_of: str, root: str, days: int = 2, load_ts: str | dt.datetime | None = None, **requests
) -> DailyRun:
    """Fetch and land ``as_of``, reload the ``days`` ending there into silver and
    gold, and check the three layers of ``as_of``.

    ``root`` holds ``bronze/``, ``silver/``, ``quarantine/`` and ``gold/``.  Each
    day is reloaded from its own folder and replaced as a whole, so overlapping
    windows never count a record twice.  ``requests`` go to the API reader.
    """
    run = DailyRun(as_of, load_ts=as_timestamp(load_ts or dt.datetime.now(dt.timezone.utc)))
    try:
        landing = live_bronze_load(spark, url, as_of, f"{root}/bronze", **requests)
    except IncompleteExtract as exc:
        log.error("run of %s ends: %s", as_of, exc)
        run.outcome = "incomplete extract"
        return run
    status = landing.status.first()  # one date
    run.pages, run.records = status.pages, status.records
    pages = read_page_files(spark, f"{root}/bronze")
    silver = load_silver(
        pages, f"{root}/silver", f"{root}/quarantine", mode="trailing", as_of=as_of, days=days, load_ts=run.load_ts
    )
    run.loaded = silver.dates
    run.skipped = [day for day in date_window(as_of, days) if day not in silver.dates]
    write_dates(gold_counts(silver.rows, silver.dates, run.load_ts), f"{root}/gold", silver.dates, GOLD_PARTITIONS)
    report = verify_date(pages, silver.rows, read_table(spark, f"{root}/gold", GOLD_SCHEMA), as_of)
    run.failed_checks = sorted(f"{r.layer}.{r.check_name}({r.subject})" for r in failed_errors(report).collect())
    if run.failed_checks:
        run.outcome = "failed checks"
        log.error("run of %s failed checks: %s", as_of, ", ".join(run.failed_checks))
    return run


def daily_runs(
    spark: SparkSession,
    url: Callable[[str], str],
    dates: list[str],
    root: str,
    days: int = 2,
    load_ts: Callable[[str], str | dt.datetime] | None = None,
    **requests,
) -> DataFrame:
    """Run :func:`daily_run` for each date in ascending order, whatever becomes
    of the earlier ones, and return these runs' rows of the table ``root/runs``.

    ``url`` and ``load_ts`` give the API's address and the load instant for a date.
    """
    done = []
    for as_of in sorted(set(dates)):
        run = daily_run(spark, url(as_of), as_of, root, days, load_ts(as_of) if load_ts else None, **requests)
        log.info("%s", run)
        done.append(tuple(asdict(run).values()))
        spark.createDataFrame(done[-1:], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/runs")
    return spark.createDataFrame(done, RUN_SCHEMA)
