"""The whole pipeline: response log -> bronze pages -> silver -> gold -> checks."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.quality import raise_on_errors, verify_agreement, verify_bronze, verify_gold, verify_silver
from strata.plans.bronze import IncompleteExtract, bronze_load
from strata.plans.gold import load_gold
from strata.plans.silver import load_silver
from strata.schemas import REQUIRED_RECORD_FIELDS
from strata.sources.json_pages import page_elements
from strata.sources.page_files import read_page_files

log = logging.getLogger(__name__)


@dataclass
class PipelineRun:
    as_of: str
    gold: DataFrame
    report: DataFrame
    incomplete: list[str]


def bronze_records_for_checks(pages: DataFrame, as_of: str) -> DataFrame:
    """Readable records of one folder with their field names, for
    :func:`strata.operators.quality.verify_bronze`."""
    el = page_elements(pages.where(F.col("folder") == F.lit(as_of)))
    good = el.where(F.col("element_index").isNotNull() & ~F.col("bad"))
    return good.select(
        F.try_variant_get(F.col("_element"), "$.id", "string").alias("id"), F.col("_keys")
    )


def verify_layers(
    pages: DataFrame, bronze_as_of: str, silver: DataFrame, silver_as_of: str, gold: DataFrame, gold_as_of: str
) -> DataFrame:
    """The bronze, silver and gold reports of one date each, as one table.
    Every check runs whatever the others found."""
    b = verify_bronze(bronze_records_for_checks(pages, bronze_as_of), bronze_as_of, REQUIRED_RECORD_FIELDS)
    s = verify_silver(silver, silver_as_of)
    g = verify_gold(gold, gold_as_of)
    return b.unionByName(s).unionByName(g)


def verify_date(pages: DataFrame, silver: DataFrame, gold: DataFrame, as_of: str) -> DataFrame:
    """All layer checks of one date, and whether its layers agree."""
    found = page_elements(pages.where(F.col("folder") == as_of), outer=True)
    item = F.col("element_index").isNotNull()
    bronze = found.agg(
        F.count_if(~F.col("readable") | (item & F.col("bad"))).alias("quarantined"),
        F.count_if(item & ~F.col("bad")).alias("records"),
    )
    layers = verify_layers(pages, as_of, silver, as_of, gold, as_of)
    return layers.unionByName(verify_agreement(bronze, silver, gold, as_of))


def run_pipeline(
    responses: DataFrame,
    root: str,
    allow_partial: bool = False,
    load_ts: str | dt.datetime | None = None,
) -> PipelineRun:
    """Land the extracts, load the latest landed date into silver and gold,
    and verify the three layers.

    ``root`` receives ``bronze/``, ``silver/``, ``quarantine/`` and ``gold/``.
    Incomplete dates are reported and not landed (unless ``allow_partial``).
    After writing, raises :class:`strata.operators.quality.CheckFailed` when
    an error-severity check failed; the exception carries the report and the
    gold rows.
    """
    spark = responses.sparkSession
    try:
        landing = bronze_load(responses, f"{root}/bronze", allow_partial)
    except IncompleteExtract as exc:
        landing = exc.landing
        log.error("%s", exc)
    if not landing.landed_dates:
        raise RuntimeError("no date was landed")
    as_of = max(landing.landed_dates)
    pages = read_page_files(spark, f"{root}/bronze")
    silver = load_silver(pages, f"{root}/silver", f"{root}/quarantine", mode="date", as_of=as_of, load_ts=load_ts)
    gold = load_gold(silver.rows, f"{root}/gold", mode="date", as_of=as_of, load_ts=load_ts)
    report = verify_layers(pages, as_of, silver.rows, as_of, gold.rows, as_of)
    raise_on_errors(report, result=gold.rows)
    return PipelineRun(as_of, gold.rows, report, landing.incomplete)
