"""Profiles of layer tables: missing values, distributions, cardinality,
quantiles and outliers.

Every profile is one DataFrame computed by a few aggregations; no profile
brings table rows to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)


def missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for float and double columns.  Empty text is not missing."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _long_form(wide: DataFrame, ids: list[str], names: list[str], prefix: str, value: str) -> DataFrame:
    return wide.unpivot(
        ids, [f"{prefix}{i}" for i in range(len(names))], "_slot", value
    ).withColumn(
        "column_name",
        F.element_at(F.array(*[F.lit(n) for n in names]), F.regexp_extract("_slot", r"(\d+)$", 1).cast("int") + 1),
    ).drop("_slot")


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: ``column_name, rows, missing``, from one pass."""
    names = list(columns or df.columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(missing(df, n)).alias(f"_m{i}") for i, n in enumerate(names)],
    )
    return _long_form(wide, ["rows"], names, "_m", "missing").select("column_name", "rows", "missing")


def null_profile_by_date(
    df: DataFrame, columns: list[str], date_col: str = "processing_date"
) -> DataFrame:
    """One row per (date, column): ``rows`` of the date and ``missing`` values."""
    wide = df.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(missing(df, n)).alias(f"_m{i}") for i, n in enumerate(columns)],
    )
    return _long_form(wide, [date_col, "rows"], columns, "_m", "missing").select(
        date_col, "column_name", "rows", "missing"
    )


def top_values(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each column.

    Ranked by row count descending; ties go to the value that sorts first by
    code point, with null (a value here) last.  Columns: ``column_name, rank,
    value`` (as text) and ``count``.  Counting is a distributed aggregation;
    the ranking keeps at most ``k`` rows per column and map task before the
    final shuffle (a group limit), so a column with many values never meets
    in one task.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    counts = (
        df.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc_nulls_last("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", "rank", "value", "count")
    )


def preview(df: DataFrame, n: int = 10, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows under a total order (all columns by default),
    ascending with nulls first: a repeatable sample."""
    order = list(order or df.columns)
    return df.orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n)


def _distinct_key(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        # -0.0 and 0.0 are one value; every NaN is one value.
        return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def cardinality_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column: ``column_name, distinct_values``.

    Each column is counted on its own, from a scan of that column alone: many
    distinct counts in one aggregate would copy every row once for each.
    """
    counts = [
        df.agg(F.count_distinct(_distinct_key(df, n)).alias("distinct_values")).select(
            F.lit(n).alias("column_name"), "distinct_values"
        )
        for n in columns or df.columns
    ]
    return reduce(DataFrame.union, counts)


def approx_cardinality_profile(
    df: DataFrame, columns: list[str] | None = None, lg_config_k: int = 12
) -> DataFrame:
    """Estimated distinct non-null values per column in one pass.

    Each column feeds a mergeable HyperLogLog sketch (``hll_sketch_agg``), so
    partial sketches are built before the shuffle and merged after it.  With
    ``lg_config_k=12`` the relative standard error is about 1.6%, so an
    estimate strays 10% from the exact count only beyond six standard errors.
    Sketches are single objects per column, which keeps the generated code
    small for wide tables.
    """
    names = list(columns or df.columns)

    def sketch_input(name: str) -> Column:
        key = _distinct_key(df, name)
        kind = df.schema[name].dataType
        if isinstance(kind, (T.IntegerType, T.LongType)):
            return key
        # The sketch skips empty text, which is a value like any other.
        text = F.hex(key) if isinstance(kind, T.BinaryType) else key.cast("string")
        return F.concat(F.lit("="), text)

    wide = df.agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(n), lg_config_k)).cast("double").alias(f"_d{i}")
            for i, n in enumerate(names)
        ]
    )
    return _long_form(wide, [], names, "_d", "estimate").select("column_name", "estimate")


def _null_safe_join(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Join ``left`` to ``right`` whose key columns are named ``_k_<name>``,
    with null equal to null."""
    cond = None
    for b in by:
        c = left[b].eqNullSafe(right[f"_k_{b}"])
        cond = c if cond is None else cond & c
    return left.join(right, cond, "inner").drop(*[f"_k_{b}" for b in by])


_ALL = "_all_rows"


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: list[str],
    probs: list[float],
    accuracy: int = 100_000,
) -> DataFrame:
    """Exact quantiles per group, by linear interpolation at rank ``p(n-1)``.

    Null and NaN values are ignored; null group keys form groups.  The values
    of a group never meet in one task: an approximate pass (rank error at most
    ``n/accuracy``) brackets each quantile by ``3n/accuracy`` ranks on each
    side, and only the distinct values inside the brackets are ranked exactly.
    The values below and above a bracket shrink to their number and the one
    nearest to it.  In a small group, where the bracket is narrower than a rank,
    a sought value can be that neighbour.

    Returns the ``by`` columns, ``n`` and one column ``q{i}`` per probability.
    """
    by = list(by)
    grouped = bool(by)
    if not grouped:
        df, by = df.withColumn(_ALL, F.lit(0)), [_ALL]
    clean = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(
        *by, F.col(value).cast("double").alias("_v")
    )
    eps = 3.0 / accuracy
    bounds = []
    for p in probs:
        bounds += [max(p - eps, 0.0), min(p + eps, 1.0)]
    stats = clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", bounds, accuracy).alias("_b"),
    )
    keyed = stats.select(*[F.col(b).alias(f"_k_{b}") for b in by], "n", "_b")
    # One row per group: Spark broadcasts it at run time when it is small.
    rows = _null_safe_join(clean, keyed, by)
    tags = []
    for i in range(len(probs)):
        lo, hi = F.col("_b")[2 * i], F.col("_b")[2 * i + 1]
        side = F.when(F.col("_v") < lo, -1).when(F.col("_v") > hi, 1).otherwise(0)
        tags.append(F.struct(F.lit(i).alias("i"), side.alias("side")))
    tagged = rows.select(*by, "n", "_v", F.explode(F.array(*tags)).alias("_t")).select(*by, "n", "_v", "_t.*")
    # One cell for each value inside the bracket and one for each side of it,
    # formed before the shuffle.
    inside = F.when(F.col("side") == 0, F.col("_v"))
    cells = tagged.groupBy(*by, "i", "n", "side", inside.alias("_in")).agg(
        F.count(F.lit(1)).alias("c"),
        F.when(F.col("side") < 0, F.max("_v")).otherwise(F.min("_v")).alias("_bv"),
    )
    run = Window.partitionBy(*by, "i").orderBy("side", "_in").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = cells.withColumn("_upto", F.sum("c").over(run)).withColumn("_from", F.col("_upto") - F.col("c"))
    p_of_i = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1)
    pos = p_of_i * (F.col("n") - 1)
    r0, r1 = F.floor(pos), F.ceil(pos)
    picked = cells.groupBy(*by, "i", "n").agg(
        F.max(F.when((F.col("_from") <= r0) & (r0 < F.col("_upto")), F.col("_bv"))).alias("v0"),
        F.max(F.when((F.col("_from") <= r1) & (r1 < F.col("_upto")), F.col("_bv"))).alias("v1"),
        F.first(pos).alias("pos"),
    )
    frac = F.col("pos") - F.floor("pos")
    picked = picked.withColumn(
        "q", F.when(frac == 0, F.col("v0")).otherwise(F.col("v0") + frac * (F.col("v1") - F.col("v0")))
    )
    out = picked.groupBy(*by, "n").agg(
        *[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))]
    )
    return out if grouped else out.drop(_ALL)


def _fenced(df: DataFrame, value: str, by: list[str], q: DataFrame, k: float) -> DataFrame:
    if not by:
        df, q, by = df.withColumn(_ALL, F.lit(0)), q.withColumn(_ALL, F.lit(0)), [_ALL]
    iqr = F.col("q1") - F.col("q0")
    fences = q.select(
        *[F.col(b).alias(f"_k_{b}") for b in by],
        (F.col("q0") - k * iqr).alias("lower"),
        (F.col("q1") + k * iqr).alias("upper"),
    )
    joined = _null_safe_join(df.where(F.col(value).isNotNull() & ~F.isnan(value)), fences, by)
    return joined.where((F.col(value) < F.col("lower")) | (F.col(value) > F.col("upper")))


def detect_outliers(
    df: DataFrame, value: str, by: list[str] = (), k: float = 1.5, keep: list[str] | None = None
) -> DataFrame:
    """Rows whose ``value`` lies more than ``k`` interquartile ranges outside
    the exact quartiles of its group (null groups included).

    Columns: ``by``, ``keep`` (all other columns by default), ``value``,
    ``lower`` and ``upper``.
    """
    by = list(by)
    q = exact_quantiles(df, value, by, [0.25, 0.75])
    keep = [c for c in (keep if keep is not None else df.columns) if c not in by and c != value]
    return _fenced(df, value, by, q, k).select(*by, *keep, value, "lower", "upper")


def approx_outliers(
    df: DataFrame,
    value: str,
    by: list[str] = (),
    k: float = 1.5,
    accuracy: int = 1000,
    keep: list[str] | None = None,
) -> DataFrame:
    """As :func:`detect_outliers`, with quartiles approximated in one pass
    (rank error at most ``n/accuracy``)."""
    by = list(by)
    clean = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    q = clean.groupBy(*by).agg(F.percentile_approx(value, [0.25, 0.75], accuracy).alias("_q")).select(
        *by, F.col("_q")[0].alias("q0"), F.col("_q")[1].alias("q1")
    )
    keep = [c for c in (keep if keep is not None else df.columns) if c not in by and c != value]
    return _fenced(df, value, by, q, k).select(*by, *keep, value)


@dataclass
class TableProfile:
    """Per-column profile, distributions and a sample of one table slice."""

    columns: DataFrame
    top_values: DataFrame | None
    sample: DataFrame


def profile_table(
    df: DataFrame, top_columns: list[str] = (), k: int = 10, sample_rows: int = 10
) -> TableProfile:
    """Profile a table slice: per column its type, rows and missing values;
    the ``k`` most frequent values of ``top_columns``; and a sample."""
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields],
        "column_name string, data_type string",
    )
    nulls = null_profile(df)
    columns = nulls.join(types, "column_name").select(
        "column_name", "data_type", F.col("rows").alias("row_count"), F.col("missing").alias("missing_count")
    )
    tops = top_values(df, list(top_columns), k) if top_columns else None
    return TableProfile(columns=columns, top_values=tops, sample=preview(df, sample_rows))
