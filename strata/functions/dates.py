"""Logical dates, business time zones and load stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Sao_Paulo"
DATE_LABEL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def local_date(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar date (DATE) of the instant ``ts`` as seen in ``zone``.

    The instant is turned into its wall clock in the session zone and then
    converted to ``zone``, so the result does not depend on the session zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    wall = ts.cast("timestamp_ntz")
    return F.convert_timezone(F.lit(_session_zone()), F.lit(zone), wall).cast("date")


def local_date_string(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """``yyyy-MM-dd`` text of :func:`local_date`."""
    return F.date_format(local_date(ts, zone), "yyyy-MM-dd")


def utc_date_string(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` text of the UTC calendar date of an instant."""
    return local_date_string(ts, "UTC")


def is_date_label(label: Column | str) -> Column:
    """True when the whole label is ``yyyy-MM-dd`` and a real calendar date.

    Null labels give false.  No trimming is done, so surrounding spaces fail.
    """
    label = F.col(label) if isinstance(label, str) else label
    shaped = label.rlike(DATE_LABEL_PATTERN)
    real = F.try_to_date(label, "yyyy-MM-dd").isNotNull()
    return F.coalesce(shaped & real, F.lit(False))


def business_today(zone: str = DEFAULT_ZONE) -> str:
    """Today's date in ``zone`` as ``yyyy-MM-dd``.  Resolve it once per run and
    pass it on, so every step of the run uses the same logical date."""
    from zoneinfo import ZoneInfo

    return dt.datetime.now(ZoneInfo(zone)).date().isoformat()


def date_window(as_of: str, days: int) -> list[str]:
    """The ``days`` calendar dates ending at ``as_of``, oldest first."""
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    end = dt.date.fromisoformat(as_of)
    return [(end - dt.timedelta(days=i)).isoformat() for i in range(days - 1, -1, -1)]


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    """A timezone-aware instant from text such as ``2024-03-01 00:00:00``
    (read as UTC when no offset is given) or from a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace(" UTC", "").strip())
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def stamp_load(
    df: DataFrame,
    date: str | Column,
    load_ts: str | dt.datetime | None = None,
    date_col: str = "processing_date",
    ts_col: str = "silver_load_date",
) -> DataFrame:
    """Set the logical date and one load instant shared by every row written.

    ``date`` is a literal date label or a column.  Without ``load_ts`` the
    query's current timestamp is used, which Spark fixes once per query.
    """
    date_value = date if isinstance(date, Column) else F.lit(date)
    ts_value = (
        F.current_timestamp()
        if load_ts is None
        else F.lit(as_timestamp(load_ts)).cast("timestamp")
    )
    return df.withColumns({date_col: date_value.cast("string"), ts_col: ts_value})
