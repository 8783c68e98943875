"""Reading date-partitioned layer tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a Parquet table, partitioned or not.

    With a declared schema, partition columns keep their declared types (a
    ``yyyy-MM-dd`` folder value stays text) and the columns come back in the
    declared order, with no inference pass.
    """
    reader = spark.read.option("basePath", path)
    if schema is None:
        return reader.parquet(path)
    return reader.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table_dates(
    df: DataFrame, dates: list[str], date_col: str = "processing_date"
) -> DataFrame:
    """Rows whose date is in ``dates``.  Absent dates give no rows, no error.

    The literal ``IN`` list reaches the scan, so a table partitioned by date
    reads only the chosen folders.
    """
    return df.where(F.col(date_col).isin(list(dates)))


def present_dates(
    df: DataFrame, dates: list[str], date_col: str = "processing_date"
) -> list[str]:
    """Which of ``dates`` have rows.  Scans only those dates' partitions."""
    wanted = sorted(set(dates))
    found = (
        df.where(F.col(date_col).isin(wanted))
        .select(date_col)
        .distinct()
        .collect()
    )
    return sorted(r[0] for r in found)


def read_partitions(
    df: DataFrame, dates: list[str], date_col: str = "processing_date"
) -> DataFrame:
    """Rows of the named dates, each date read once.

    Warns about each requested date without rows and raises ``ValueError``
    when none of them has rows.
    """
    wanted = sorted(set(dates))
    found = set(present_dates(df, wanted, date_col))
    for d in wanted:
        if d not in found:
            log.warning("no rows for %s=%s", date_col, d)
    if not found:
        raise ValueError(f"none of the requested dates has rows: {wanted}")
    return df.where(F.col(date_col).isin(sorted(found)))
