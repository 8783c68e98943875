"""Operators over the history of a layer: loads, snapshots and changes."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import DEFAULT_ZONE, as_timestamp, local_date


def load_history(df: DataFrame, load_col: str = "silver_load_date", date_col: str = "processing_date") -> DataFrame:
    """Per load stamp: rows written and the dates they covered."""
    return df.groupBy(load_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(date_col).alias("dates"),
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
    )


def read_as_of(df: DataFrame, ts: str | dt.datetime, load_col: str = "silver_load_date") -> DataFrame:
    """An append-only table as it stood at instant ``ts``: rows loaded at or
    before it.  Rows with no stamp are excluded."""
    return df.where(F.col(load_col) <= F.lit(as_timestamp(ts)).cast("timestamp"))


def _previous_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Each distinct date with the greatest earlier date.

    The distinct dates are a small table (one row per snapshot), so ordering
    them in one partition is cheap.
    """
    w = Window.orderBy(date_col)
    return (
        df.select(date_col).distinct()
        .withColumn("previous_date", F.lag(date_col).over(w))
    )


def snapshot_changes(
    df: DataFrame,
    key: str = "id",
    fields: list[str] = ("name", "brewery_type", "state"),
    date_col: str = "processing_date",
) -> DataFrame:
    """Ids added, removed or changed between each snapshot and the one before.

    A version is the set of distinct ``fields`` tuples of the id on a date
    (null equals null).  Unchanged ids give no row.  Columns:
    ``processing_date, previous_date, id, change``.
    """
    versions = df.groupBy(date_col, key).agg(
        F.array_sort(F.collect_set(F.struct(*fields))).alias("_ver")
    )
    links = _previous_dates(df, date_col).where(F.col("previous_date").isNotNull())
    # Both link tables hold one row per snapshot date.
    current = versions.join(links, date_col)
    before = versions.join(
        links.select(F.col(date_col).alias("_next"), F.col("previous_date").alias(date_col)), date_col
    ).select(
        F.col("_next").alias(date_col),
        F.col(date_col).alias("previous_date"),
        key,
        F.col("_ver").alias("_prev_ver"),
    )
    both = current.join(before, [date_col, "previous_date", key], "full_outer")
    change = (
        F.when(F.col("_prev_ver").isNull(), F.lit("added"))
        .when(F.col("_ver").isNull(), F.lit("removed"))
        .when(~F.col("_ver").eqNullSafe(F.col("_prev_ver")), F.lit("changed"))
    )
    return both.select(date_col, "previous_date", key, change.alias("change")).where(F.col("change").isNotNull())


def record_order(df: DataFrame, first: list[str], exclude: list[str] = ()) -> list[str]:
    """``first`` then every other column in table order: a total order on rows."""
    rest = [c for c in df.columns if c not in first and c not in exclude]
    return list(first) + rest


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row of each key under ``order`` (ascending, nulls first).

    ``max_by`` over a struct of the ordering columns is a declarative
    aggregate, so the choice is made partially before the shuffle and a
    frequent key never gathers its rows in one task.  The keys are equal within
    a group, so they are neither compared nor carried a second time.
    """
    cols = [c for c in df.columns if c not in keys] or df.columns
    order = [c for c in order if c not in keys] or order
    ranked = F.struct(*[F.col(c) for c in order])
    # An ordering by every column is the row itself, so nothing else is carried.
    row = F.max(ranked) if set(order) == set(cols) else F.max_by(F.struct(*[F.col(c) for c in cols]), ranked)
    best = df.groupBy(*keys).agg(row.alias("_row"))
    return best.select(*[F.col(f"_row.{c}" if c in cols else c).alias(c) for c in df.columns])


def deduplicate(
    df: DataFrame,
    keys: list[str] = ("processing_date", "id"),
    order_first: list[str] = ("ingestion_date", "page"),
) -> DataFrame:
    """One row per key: the last landed (by ``order_first``, then all other
    columns in table order, nulls first).  Identical rows are one row."""
    return latest_per_key(df, list(keys), record_order(df, list(order_first)))


def current_breweries(
    df: DataFrame,
    key: str = "id",
    date_col: str = "processing_date",
    order_first: list[str] = ("ingestion_date", "page"),
    fields: list[str] = ("name", "brewery_type", "state", "city", "country"),
) -> DataFrame:
    """The latest version of every id across all snapshots, with the first
    and last date it was seen and how many dates it was seen on."""
    order = [date_col] + record_order(df, list(order_first), exclude=[date_col])
    row = F.max_by(F.struct(*[F.col(f) for f in fields]), F.struct(*[F.col(c) for c in order]))
    agg = df.groupBy(key).agg(
        row.alias("_row"),
        F.min(date_col).alias("first_seen"),
        F.max(date_col).alias("last_seen"),
        F.count_distinct(date_col).alias("dates_seen"),
    )
    return agg.select(key, *[F.col(f"_row.{f}").alias(f) for f in fields], "first_seen", "last_seen", "dates_seen")


def version_history(
    df: DataFrame,
    key: str = "id",
    fields: list[str] = ("name", "brewery_type", "state", "city"),
    date_col: str = "processing_date",
) -> DataFrame:
    """Successive versions of each id, with the snapshots between which they held.

    The version of an id on a date is the ``fields`` of its last landed row
    (null equals null).  It holds over successive snapshots; a snapshot without
    the id ends it, a day without any snapshot does not.  Columns: ``key``,
    ``fields``, ``valid_from``, ``valid_to`` and ``is_current`` (it holds in the
    latest snapshot).
    """
    # One row per snapshot date, so one partition can order them and every task can hold them.
    dates = _previous_dates(df, date_col).withColumn("_latest", F.max(date_col).over(Window.partitionBy(F.lit(1))))
    # Sorted by key first, equal versions lie side by side and shuffle as few bytes.
    rows = deduplicate(df.where(F.col(date_col).isNotNull()), [key, date_col]).select(key, *fields, date_col)
    by_date = Window.partitionBy(key).orderBy(date_col)
    whole = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = [F.lag(f).over(by_date).eqNullSafe(F.col(f)) for f in fields]
    rows = rows.select(
        "*",
        F.lag(date_col).over(by_date).alias("_before"),
        F.last(date_col).over(whole).alias("_last"),
        reduce(and_, same).alias("_same"),
    )
    goes_on = (F.col("_before") == F.col("previous_date")) & F.col("_same")
    starts = rows.join(F.broadcast(dates), date_col).where(~F.coalesce(goes_on, F.lit(False)))
    # A version ends on the date before the next one starts, the last one on the key's last date.
    ends = F.coalesce(F.lead("_before").over(by_date), F.col("_last"))
    return starts.select(key, *fields, F.col(date_col).alias("valid_from"), ends.alias("valid_to"), (ends == F.col("_latest")).alias("is_current"))


def late_arrival_report(
    df: DataFrame,
    zone: str = DEFAULT_ZONE,
    date_col: str = "processing_date",
    landed_col: str = "ingestion_date",
) -> DataFrame:
    """Per date: rows, the landing span, rows landed after their business
    date (read in ``zone``) and the greatest lag in days."""
    lag = F.datediff(local_date(landed_col, zone), F.try_to_date(F.col(date_col), "yyyy-MM-dd"))
    return df.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(landed_col).alias("first_ingestion"),
        F.max(landed_col).alias("last_ingestion"),
        F.count_if(lag > 0).alias("late_rows"),
        F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).cast("int").alias("max_lag_days"),
    )


def count_changes_between_dates(
    df: DataFrame,
    date_a: str,
    date_b: str,
    keys: list[str] = ("state", "brewery_type"),
    count_col: str = "brewery_count",
    date_col: str = "processing_date",
) -> DataFrame:
    """Counts of two dates side by side per group, 0 when absent, and the
    difference ``count_b - count_a``."""
    two = df.where(F.col(date_col).isin(date_a, date_b))
    out = two.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col(date_col) == date_a, F.col(count_col))), F.lit(0)).cast("long").alias("count_a"),
        F.coalesce(F.sum(F.when(F.col(date_col) == date_b, F.col(count_col))), F.lit(0)).cast("long").alias("count_b"),
    )
    return out.withColumn("delta", F.col("count_b") - F.col("count_a"))


def count_trend(
    counts: DataFrame,
    keys: list[str] = ("state", "brewery_type"),
    count_col: str = "brewery_count",
    date_col: str = "processing_date",
) -> DataFrame:
    """Each group's count on each date next to its count on the previous date
    of the table, and the change.

    A group on either of the two dates has a row; its count is 0 where it is
    absent.  Repeated rows of a group and date are summed.  Each count is
    carried to the next date too, so one aggregation compares the two.
    """
    links = _previous_dates(counts, date_col)
    onward = links.select(F.col("previous_date").alias(date_col), F.col(date_col).alias("_next"))
    none = F.lit(0).cast("long")
    now = counts.select(date_col, *keys, F.col(count_col).alias("_now"), none.alias("_before"))
    before = counts.join(onward, date_col).select("_next", *keys, none, count_col)
    both = now.union(before).groupBy(date_col, *keys).agg(
        F.coalesce(F.sum("_now"), none).alias(count_col), F.coalesce(F.sum("_before"), none).alias("_before")
    )
    previous = F.when(F.col("previous_date").isNotNull(), F.col("_before"))
    return both.join(links, date_col).select(
        date_col,
        *keys,
        count_col,
        "previous_date",
        previous.alias("previous_count"),
        (F.col(count_col) - previous).alias("change"),
    )


def explain_count_changes(
    df: DataFrame,
    groups: list[str] = ("state", "brewery_type"),
    key: str = "id",
    date_col: str = "processing_date",
    order_first: list[str] = ("ingestion_date", "page"),
) -> DataFrame:
    """Why each group's record count changed between successive snapshots.

    An id belongs to the group of its last landed row of a date.  Per date (but
    the first) and group with records on it or on the date before:
    ``count_before`` and ``count_after``, the ids that ``appeared``,
    ``disappeared``, ``moved_in`` or ``moved_out``, and ``repeats_change``, the
    change in records beyond one for each id.  The parts add up to the change.
    Null equals null in every group column.
    """
    links = _previous_dates(df, date_col).where(F.col("previous_date").isNotNull())
    onward = links.select(F.col("previous_date").alias(date_col), F.col(date_col).alias("_next"))

    def both_dates(rows: DataFrame, value: str) -> DataFrame:
        """Each row's value as ``_now`` on its own date and as ``_before`` on the next."""
        others = [c for c in rows.columns if c not in (date_col, value)]
        none = F.lit(None).cast(rows.schema[value].dataType)
        now = rows.join(links.select(date_col), date_col).select(
            date_col, *others, F.col(value).alias("_now"), none.alias("_before")
        )
        return now.union(rows.join(onward, date_col).select("_next", *others, none, value))

    counts = both_dates(df.groupBy(date_col, *groups).agg(F.count(F.lit(1)).alias("_n")), "_n")
    order = F.struct(*record_order(df, list(order_first)))
    places = df.groupBy(date_col, key).agg(F.max_by(F.struct(*groups), order).alias("_group"))
    # An id has at most one group on each of the two dates.
    moves = both_dates(places, "_group").groupBy(date_col, key).agg(
        F.first("_now", ignorenulls=True).alias("_now"), F.first("_before", ignorenulls=True).alias("_before")
    )
    now, before = F.col("_now"), F.col("_before")
    kinds = ["appeared", "disappeared", "moved_in", "moved_out"]
    entered = F.struct(now.alias("group"), F.when(before.isNull(), "appeared").otherwise("moved_in").alias("kind"))
    left = F.struct(before.alias("group"), F.when(now.isNull(), "disappeared").otherwise("moved_out").alias("kind"))
    events = moves.where(~now.eqNullSafe(before)).select(date_col, F.explode(F.array(entered, left)).alias("_e"))
    events = events.where(F.col("_e.group").isNotNull()).select(
        date_col,
        *[F.col(f"_e.group.{g}").alias(g) for g in groups],
        F.lit(0).alias("_before"),
        F.lit(0).alias("_now"),
        *[(F.col("_e.kind") == kind).cast("long").alias(kind) for kind in kinds],
    )
    rows = counts.select(date_col, *groups, "_before", "_now", *[F.lit(0).cast("long").alias(kind) for kind in kinds])
    sums = rows.union(events).groupBy(date_col, *groups).agg(
        *[
            F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name)
            for c, name in [("_before", "count_before"), ("_now", "count_after"), *zip(kinds, kinds)]
        ]
    )
    by_ids = F.expr("appeared - disappeared + moved_in - moved_out")
    return sums.join(links, date_col).select(
        date_col,
        "previous_date",
        *groups,
        "count_before",
        "count_after",
        *kinds,
        (F.col("count_after") - F.col("count_before") - by_ids).alias("repeats_change"),
    )


def coverage_gaps(
    counts: DataFrame,
    region: str = "state",
    count_col: str = "brewery_count",
    date_col: str = "processing_date",
) -> DataFrame:
    """Regions with rows on the previous date of the table and none on a date.

    Columns: ``processing_date, previous_date``, the region (null is a region)
    and ``previous_count``, the region's total on the previous date.
    """
    totals = counts.groupBy(date_col, region).agg(F.sum(count_col).cast("long").alias("previous_count"))
    links = _previous_dates(counts, date_col).where(F.col("previous_date").isNotNull())
    before = totals.join(
        links.select(F.col(date_col).alias("_next"), F.col("previous_date").alias(date_col)), date_col
    ).select(F.col("_next").alias(date_col), F.col(date_col).alias("previous_date"), region, "previous_count")
    now = totals.select(F.col(date_col).alias("_d"), F.col(region).alias("_r"))
    cond = (before[date_col] == now["_d"]) & before[region].eqNullSafe(now["_r"])
    return before.join(now, cond, "left_anti")
