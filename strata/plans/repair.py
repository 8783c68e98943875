"""Repair of a silver table that repeated and mislabelled appends have filled."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from strata.operators.repeats import judge_loads
from strata.plans.gold import load_gold
from strata.schemas import SILVER_PARTITIONS, SILVER_SCHEMA
from strata.sinks.tables import append_partitioned
from strata.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass
class SilverRepair:
    """The repaired table, gold counted anew from it, and the loads left out."""

    rows: DataFrame
    gold: DataFrame
    removed: DataFrame


def repair_silver(
    silver: DataFrame, silver_path: str, gold_path: str, load_ts: str | dt.datetime | None = None
) -> SilverRepair:
    """Write ``silver`` with one load for each date to ``silver_path``, another
    table than the one it is read from, and rebuild gold for its dates.

    See :func:`strata.operators.repeats.judge_loads` for the load that is kept.
    """
    loads = judge_loads(silver)
    kept = loads.where("kept").select("processing_date", "silver_load_date")
    rows = silver.join(kept, kept.columns, "left_semi").select(*SILVER_SCHEMA.fieldNames())
    append_partitioned(rows, silver_path, SILVER_PARTITIONS, mode="overwrite")
    repaired = read_table(silver.sparkSession, silver_path, SILVER_SCHEMA)
    removed = loads.where("not kept").drop("kept")
    for load in removed.orderBy("processing_date", "silver_load_date").collect():  # one row per load
        log.info("left out the load of %s from %s: %d rows", load.processing_date, load.silver_load_date, load.rows)
    return SilverRepair(repaired, load_gold(repaired, gold_path, load_ts=load_ts).rows, removed)
