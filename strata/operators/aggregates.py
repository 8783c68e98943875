"""Counts over layer tables: the flagship group count, row counts, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_KEYS = ["processing_date", "state", "brewery_type"]


def group_count(
    df: DataFrame, keys: list[str] = GROUP_KEYS, name: str = "brewery_count"
) -> DataFrame:
    """Rows per group, repeats included; null keys form their own groups.

    A partial count runs before the shuffle, so a hot group costs one row per
    map task, not one row per record.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, by: list[str] = ("processing_date",), name: str = "rows") -> DataFrame:
    """All rows per value of ``by`` (or in total when ``by`` is empty)."""
    if not by:
        return df.agg(F.count(F.lit(1)).alias(name))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Key values carried by more than one row, with their row counts.

    Null equals null; rows identical in every column count separately.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def duplicate_key_count(
    df: DataFrame, key: str | list[str] = "id", by: list[str] = ("processing_date",)
) -> DataFrame:
    """Per value of ``by``: keys seen on more than one row, and surplus rows.

    Every value of ``by`` present gets a row, with zeros when it has no
    duplicates.  A key seen three times counts once, with two surplus rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    per_key = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_n"))
    dup = F.col("_n") > 1
    agg = [
        F.count_if(dup).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(dup, F.col("_n") - 1)), F.lit(0)).cast("long").alias("surplus_rows"),
    ]
    if by:
        return per_key.groupBy(*by).agg(*agg)
    return per_key.agg(*agg)


def type_mix(
    counts: DataFrame,
    count_col: str = "brewery_count",
    date_col: str = "processing_date",
    region: str = "state",
    kind: str = "brewery_type",
) -> DataFrame:
    """Share of each kind within its region and date, from per-group counts.

    Repeated rows of a group are summed first.  The window covers one region
    and date, so it holds at most one row per kind.
    """
    summed = counts.groupBy(date_col, region, kind).agg(F.sum(count_col).cast("long").alias(count_col))
    w = Window.partitionBy(date_col, region)
    total = F.sum(count_col).over(w)
    return summed.select(
        date_col, region, kind, count_col,
        total.cast("long").alias("region_total"),
        F.try_divide(F.col(count_col), total).alias("share"),
    )
