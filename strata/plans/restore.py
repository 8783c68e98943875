"""A silver table that can be rolled back: loads replace whole dates, and a
history beside the table keeps the rows that they replaced."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.history import read_as_of
from strata.plans.gold import gold_counts
from strata.schemas import GOLD_PARTITIONS, SILVER_PARTITIONS, SILVER_SCHEMA
from strata.session import shared_root
from strata.sinks.tables import replace_dates, write_dates
from strata.sources.tables import read_table

log = logging.getLogger(__name__)

#: A load's rows lie below its instant in microseconds, so that repeating a
#: load replaces what the failed attempt stored.
_LOAD = T.StructField("load", T.LongType())
_HISTORY_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, _LOAD])


@dataclass
class SilverRestore:
    """The restored table, and per changed date the load undone and the load
    now in place (null: the date is gone)."""

    rows: DataFrame
    undone: DataFrame


def _latest_loads(rows: DataFrame) -> DataFrame:
    return rows.groupBy("processing_date").agg(F.max("silver_load_date").alias("silver_load_date"))


def _history(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, _HISTORY_SCHEMA)


def load_with_history(rows: DataFrame, silver_path: str, history_path: str) -> None:
    """Write silver rows in place of their dates' earlier rows, and keep them in
    the history too.

    A load is all rows of one ``silver_load_date``, which none may lack.  Of
    several loads of a date in ``rows`` the latest ends up in the table, as if
    they had been written in turn.
    """
    spark = rows.sparkSession
    stored = rows.select(*SILVER_SCHEMA.fieldNames(), F.unix_micros("silver_load_date").alias("load"))
    stored = stored.hint("rebalance", "load", "processing_date").write.mode("overwrite")
    stored = stored.option("partitionOverwriteMode", "dynamic").partitionBy("load", "processing_date")
    stored.parquet(history_path)
    latest = _latest_loads(rows)
    dates = [row.processing_date for row in latest.collect()]  # one row per date
    now = _history(spark, history_path).join(latest, latest.columns, "left_semi")
    replace_dates(now.select(*SILVER_SCHEMA.fieldNames()), silver_path, dates, partition_cols=SILVER_PARTITIONS)


def restore_silver(
    spark: SparkSession,
    silver_path: str,
    history_path: str,
    gold_path: str,
    ts: str | dt.datetime,
    load_ts: str | dt.datetime | None = None,
) -> SilverRestore:
    """Put the silver table back to how the loads up to ``ts`` left it, and
    count gold anew for the dates that change.

    Only dates that hold another load than they should are written; those first
    loaded after ``ts`` are emptied.  The history keeps the undone loads, so a
    restore to a later instant brings them back.
    """
    shared_root(spark)  # the checkpoint folder must be set
    history = _history(spark, history_path)
    wanted = _latest_loads(read_as_of(history, ts))
    held = _latest_loads(read_table(spark, silver_path, SILVER_SCHEMA))
    both = held.withColumnRenamed("silver_load_date", "undone_load").join(
        wanted.withColumnRenamed("silver_load_date", "restored_load"), "processing_date", "full_outer"
    )
    # The table changes below, so what it held is kept.
    undone = both.where(~F.col("undone_load").eqNullSafe(F.col("restored_load"))).checkpoint()
    changed = undone.orderBy("processing_date").collect()  # at most one row per date
    for row in changed:
        log.info("%s: load of %s undone, now %s", row.processing_date, row.undone_load, row.restored_load or "empty")
    dates = [row.processing_date for row in changed]
    if dates:
        back = wanted.where(F.col("processing_date").isin(dates))
        rows = history.where(F.col("processing_date").isin(dates)).join(back, back.columns, "left_semi")
        replace_dates(rows.select(*SILVER_SCHEMA.fieldNames()), silver_path, dates, partition_cols=SILVER_PARTITIONS)
        silver = read_table(spark, silver_path, SILVER_SCHEMA)
        write_dates(gold_counts(silver, dates, load_ts), gold_path, dates, GOLD_PARTITIONS)
    return SilverRestore(read_table(spark, silver_path, SILVER_SCHEMA), undone)
