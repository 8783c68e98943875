"""Shaping bronze records into silver rows, and cleaning them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import DATE_LABEL_PATTERN, stamp_load
from strata.functions.text import normalize_text
from strata.schemas import RECORD_FIELDS

SILVER_FIELDS = ["id", "name", "state", "brewery_type"]


def to_silver(
    df: DataFrame,
    load_ts: str | dt.datetime | None = None,
    processing_date: str | None = None,
) -> DataFrame:
    """The four silver fields and the load stamps, one row out per row in.

    No filter, trim, cast or dedup.  ``processing_date`` overrides the row's
    own date when given.  A missing field is an analysis error.
    """
    date = F.lit(processing_date) if processing_date is not None else F.col("processing_date")
    out = df.select(*SILVER_FIELDS, date.alias("processing_date"))
    return stamp_load(out, F.col("processing_date"), load_ts)


def to_silver_wide(
    df: DataFrame,
    load_ts: str | dt.datetime | None = None,
    landed_col: str = "ingestion_date",
) -> DataFrame:
    """The 19-column silver layout: the 16 source fields in source order,
    then ``ingestion_date`` (when the page was landed), ``silver_load_date``
    and ``processing_date``."""
    out = df.select(*RECORD_FIELDS, F.col(landed_col).alias("ingestion_date"), "processing_date")
    out = stamp_load(out, F.col("processing_date"), load_ts)
    return out.select(*RECORD_FIELDS, "ingestion_date", "silver_load_date", "processing_date")


def normalize_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trim, collapse inner white space and null out empty text in
    ``columns``; other columns are unchanged."""
    return df.withColumns({c: normalize_text(c) for c in columns})


_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _conform(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    if isinstance(source, T.StringType):
        if isinstance(target, T.DateType):
            return F.when(c.rlike(DATE_LABEL_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        if isinstance(target, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return F.when(c.rlike(_INTEGER_TEXT), F.trim(c).try_cast(target))
    return c.try_cast(target)


def conform_schema(df: DataFrame, target: T.StructType, failures_col: str = "cast_failures") -> DataFrame:
    """Rows in the ``target`` schema: reorder, add absent columns as null,
    drop others and cast.

    Text becomes a date only when it is a real ``yyyy-MM-dd`` date, and an
    integer only when it is an optional sign and digits (surrounding white
    space allowed) within range.  A failed cast gives null, and
    ``failures_col`` lists, in target order, the columns whose non-null input
    became null.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols, failures = [], []
    for f in target.fields:
        if f.name in have:
            src = F.col(f.name)
            out = _conform(src, have[f.name], f.dataType)
            failures.append(F.when(src.isNotNull() & out.isNull(), F.lit(f.name)))
        else:
            out = F.lit(None).cast(f.dataType)
        cols.append(out.alias(f.name))
    failed = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    return df.select(*cols, failed.alias(failures_col))
