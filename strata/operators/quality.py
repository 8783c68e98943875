"""Data-quality checks that return a report table instead of raising.

Every check yields rows of one schema::

    layer, check_name, subject, severity, observed bigint, passed boolean

Checks of one layer share a single pass over the data: the row count, column
presence and duplicate counts come from one grouping by the key.  A failed
check never stops the others; :func:`failed_errors` and :func:`raise_on_errors`
turn a report into a verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import GOLD_COLUMNS, GOLD_KEY, REPORT_SCHEMA, SILVER_COLUMNS


class CheckFailed(RuntimeError):
    """An error-severity check failed."""

    def __init__(self, message: str, report: DataFrame | None = None, result: DataFrame | None = None):
        super().__init__(message)
        self.report = report
        self.result = result


def _row(layer: str, check: str, subject: Column | str, severity: str, observed: Column, passed: Column) -> Column:
    subject = F.lit(subject) if isinstance(subject, str) else subject
    return F.struct(
        F.lit(layer).alias("layer"),
        F.lit(check).alias("check_name"),
        subject.cast("string").alias("subject"),
        F.lit(severity).alias("severity"),
        observed.cast("long").alias("observed"),
        passed.alias("passed"),
    )


def _rows(one_row: DataFrame, rows: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*rows)))


def schema_report(spark: SparkSession, columns: list[str], required: list[str], layer: str, severity: str) -> DataFrame:
    """``column_present`` rows from a list of column names, with no scan."""
    have = set(columns)
    data = [(layer, "column_present", c, severity, int(c in have), c in have) for c in required]
    return spark.createDataFrame(data, REPORT_SCHEMA)


def check_columns(df: DataFrame, required: list[str], layer: str, severity: str = "warn") -> DataFrame:
    """One row per required column: present with exactly that name (case
    matters).  Reads only the schema."""
    return schema_report(df.sparkSession, df.columns, required, layer, severity)


def check_unique(df: DataFrame, key: list[str] = GOLD_KEY, layer: str = "gold", severity: str = "error") -> DataFrame:
    """Distinct key values on more than one row (null equals null)."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    observed = per_key.agg(F.count_if(F.col("_n") > 1).alias("o"))
    return _rows(observed, [_row(layer, "unique", ",".join(key), severity, F.col("o"), F.col("o") == 0)])


def check_rows(
    df: DataFrame,
    expected_date: str,
    date_col: str = "processing_date",
    stamp_col: str = "silver_load_date",
    layer: str = "silver",
) -> DataFrame:
    """Rows of the latest load that wrote ``expected_date`` must carry that
    date and a load stamp.

    The load is the greatest ``stamp_col`` among rows of the date; its rows
    are all rows with that stamp, whichever date they carry.
    """
    latest = df.where(F.col(date_col) == F.lit(expected_date)).select(F.max(stamp_col)).scalar()
    load = df.where(F.col(stamp_col) == latest)
    counts = load.agg(
        F.count_if(F.col(date_col).isNull() | (F.col(date_col) != F.lit(expected_date))).alias("dates"),
        F.count_if(F.col(stamp_col).isNull()).alias("stamps"),
    )
    return _rows(
        counts,
        [
            _row(layer, "date_matches", expected_date, "error", F.col("dates"), F.col("dates") == 0),
            _row(layer, "load_stamp_present", expected_date, "error", F.col("stamps"), F.col("stamps") == 0),
        ],
    )


def check_has_data(
    df: DataFrame, dates: list[str], date_col: str = "processing_date", layer: str = "gold"
) -> DataFrame:
    """One row per expected date: its row count, passing when above zero."""
    spark = df.sparkSession
    wanted = sorted(set(dates))
    expected = spark.createDataFrame([(d,) for d in wanted], f"{date_col} string")
    counts = (
        df.where(F.col(date_col).isin(wanted))
        .groupBy(date_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = expected.join(counts, date_col, "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    return joined.select(
        F.inline(F.array(_row(layer, "has_data", F.col(date_col), "error", F.col("_n"), F.col("_n") > 0)))
    )


def _key_summary(df: DataFrame, key: list[str], flags: dict[str, Column]) -> DataFrame:
    """One pass: rows, keys on more than one row, and ``max`` of each flag."""
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.max(c).alias(n) for n, c in flags.items()]
    )
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count_if(F.col("_n") > 1).alias("dups"),
        *[F.coalesce(F.max(n), F.lit(False)).alias(n) for n in flags],
    )


def verify_bronze(records: DataFrame, as_of: str, required: list[str], keys_col: str = "_keys") -> DataFrame:
    """Checks of one landed bronze date over its readable records.

    ``records`` carries ``id`` and an array ``keys_col`` of the fields each
    record holds.  Rows: ``has_data`` (error), ``column_present`` per required
    field (warn), ``duplicate_keys`` on id (warn) and ``row_count`` (info).
    """
    flags = {f"_has_{i}": F.array_contains(F.col(keys_col), f) for i, f in enumerate(required)}
    s = _key_summary(records, ["id"], flags)
    rows = [_row("bronze", "has_data", as_of, "error", F.col("rows"), F.col("rows") > 0)]
    rows += [
        _row("bronze", "column_present", f, "warn", F.col(f"_has_{i}").cast("int"), F.col(f"_has_{i}"))
        for i, f in enumerate(required)
    ]
    rows += [
        _row("bronze", "duplicate_keys", "id", "warn", F.col("dups"), F.col("dups") == 0),
        _row("bronze", "row_count", as_of, "info", F.col("rows"), F.lit(True)),
    ]
    return _rows(s, rows)


def verify_silver(silver: DataFrame, as_of: str, required: list[str] = SILVER_COLUMNS) -> DataFrame:
    """Checks of one silver date: columns present (warn), row count (info)
    and ids on more than one row of the date (warn)."""
    day = silver.where(F.col("processing_date") == F.lit(as_of))
    columns = check_columns(silver, required, "silver", "warn")
    s = _key_summary(day, ["id"], {})
    counts = _rows(
        s,
        [
            _row("silver", "row_count", as_of, "info", F.col("rows"), F.lit(True)),
            _row("silver", "duplicate_keys", "id", "warn", F.col("dups"), F.col("dups") == 0),
        ],
    )
    return columns.unionByName(counts)


def verify_gold(gold: DataFrame, as_of: str, required: list[str] = GOLD_COLUMNS, key: list[str] = GOLD_KEY) -> DataFrame:
    """Checks of one gold date: data present (error), columns present
    (error), row count (info) and key uniqueness (error)."""
    day = gold.where(F.col("processing_date") == F.lit(as_of))
    columns = check_columns(gold, required, "gold", "error")
    s = _key_summary(day, key, {})
    counts = _rows(
        s,
        [
            _row("gold", "has_data", as_of, "error", F.col("rows"), F.col("rows") > 0),
            _row("gold", "row_count", as_of, "info", F.col("rows"), F.lit(True)),
            _row("gold", "unique", ",".join(key), "error", F.col("dups"), F.col("dups") == 0),
        ],
    )
    return columns.unionByName(counts)


def verify_agreement(bronze: DataFrame, silver: DataFrame, gold: DataFrame, as_of: str) -> DataFrame:
    """Whether the layers of one date agree: silver holds every good record and
    gold counts every silver row.

    ``bronze`` is one row with the date's ``quarantined`` items and good
    ``records``.
    """
    of_date = F.col("processing_date") == as_of
    silver_rows = silver.where(of_date).agg(F.count("*").alias("silver"))
    counted = gold.where(of_date).agg(F.sum("brewery_count").alias("gold"))
    one_row = bronze.unionByName(silver_rows, True).unionByName(counted, True)
    one_row = one_row.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in one_row.columns])
    missing, uncounted = F.abs(F.col("silver") - F.col("records")), F.abs(F.col("gold") - F.col("silver"))
    return _rows(
        one_row,
        [
            _row("bronze", "quarantined", as_of, "warn", F.col("quarantined"), F.col("quarantined") == 0),
            _row("silver", "matches_bronze", as_of, "error", missing, missing == 0),
            _row("gold", "matches_silver", as_of, "error", uncounted, uncounted == 0),
        ],
    )


def failed_errors(report: DataFrame) -> DataFrame:
    """Error-severity rows that did not pass."""
    return report.where((F.col("severity") == "error") & ~F.col("passed"))


def raise_on_errors(report: DataFrame, result: DataFrame | None = None) -> None:
    """Raise :class:`CheckFailed` when an error-severity check failed.

    Only the failing rows (few) reach the driver.
    """
    failed = failed_errors(report).collect()
    if failed:
        names = ", ".join(f"{r.layer}.{r.check_name}({r.subject})" for r in failed)
        raise CheckFailed(f"checks failed: {names}", report=report, result=result)
