"""Writing layer tables as partitioned Parquet.

Rows are rebalanced on the partition columns before a write, so each task
writes few files and a hot partition value (one state holding a large share of
the rows) is split over several tasks by adaptive execution rather than landing
on one.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


class SchemaConflictError(ValueError):
    """An incoming DataFrame does not fit the schema of the target table."""


def _rebalanced(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.hint("rebalance", *cols) if cols else df


def table_schema(
    spark: SparkSession, path: str, partition_types: dict[str, T.DataType] | None = None
) -> T.StructType | None:
    """The merged schema of the Parquet table at ``path``, or None when there
    is no table.  Partition columns take the given types instead of inferred
    ones."""
    try:
        found = spark.read.option("mergeSchema", True).parquet(path).schema
    except AnalysisException:
        return None
    partition_types = partition_types or {}
    return T.StructType(
        [
            T.StructField(f.name, partition_types.get(f.name, f.dataType), True)
            for f in found.fields
        ]
    )


def _conflicts(existing: T.StructType, incoming: T.StructType, ignore: list[str]) -> list[str]:
    have = {f.name: f.dataType for f in existing.fields}
    return [
        f"{f.name}: {have[f.name].simpleString()} vs {f.dataType.simpleString()}"
        for f in incoming.fields
        if f.name in have and f.name not in ignore and have[f.name] != f.dataType
    ]


def merged_schema(first: T.StructType, second: T.StructType) -> T.StructType:
    """Columns of ``first`` then the new ones of ``second``, all nullable."""
    names = set(first.fieldNames())
    fields = [T.StructField(f.name, f.dataType, True) for f in first.fields]
    fields += [T.StructField(f.name, f.dataType, True) for f in second.fields if f.name not in names]
    return T.StructType(fields)


def append_partitioned(
    df: DataFrame, path: str, partition_cols: list[str] = (), mode: str = "append"
) -> None:
    """Write ``df`` below ``path`` with a save mode and partition columns."""
    cols = list(partition_cols)
    writer = _rebalanced(df, cols).write.mode(mode)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def append_merge_schema(
    df: DataFrame, path: str, partition_cols: list[str] = ()
) -> T.StructType:
    """Append ``df``, which may carry new columns, and return the merged schema.

    Earlier rows read the new columns as null.  A shared column whose type
    differs is refused with :class:`SchemaConflictError` before anything is
    written.  Read the table back with ``read_table(spark, path, schema)``.
    """
    spark = df.sparkSession
    part_types = {c: df.schema[c].dataType for c in partition_cols}
    existing = table_schema(spark, path, part_types)
    if existing is None:
        append_partitioned(df, path, partition_cols)
        return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    bad = _conflicts(existing, df.schema, [])
    if bad:
        raise SchemaConflictError("type conflict with the table at " + path + ": " + "; ".join(bad))
    append_partitioned(df, path, partition_cols)
    # Data columns first, as stored; partition columns keep their place last.
    data_first = [f for f in existing.fields if f.name not in partition_cols]
    parts = [f for f in existing.fields if f.name in partition_cols]
    merged = merged_schema(T.StructType(data_first), df.drop(*partition_cols).schema)
    return T.StructType(list(merged.fields) + parts)


def write_dates(
    df: DataFrame, path: str, dates: list[str], partition_cols: list[str], write_mode: str = "replace"
) -> None:
    """Write the rows of ``dates``: in place of those dates' earlier rows
    (``replace``) or next to them (``append``)."""
    if write_mode == "append":
        append_partitioned(df.where(F.col("processing_date").isin(dates)), path, partition_cols)
    elif write_mode == "replace":
        replace_dates(df, path, dates, partition_cols=partition_cols)
    else:
        raise ValueError(f"unknown write mode {write_mode!r}; expected 'replace' or 'append'")


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_cols: list[str] = (),
    replace_schema: bool = False,
) -> None:
    """Replace all rows of the table at ``path``.

    When the table exists with a different set of columns or types, the
    overwrite is refused with :class:`SchemaConflictError` unless
    ``replace_schema`` is set, and the table is left unchanged.
    """
    part_types = {c: df.schema[c].dataType for c in partition_cols}
    existing = table_schema(df.sparkSession, path, part_types)
    if existing is not None and not replace_schema:
        have = {(f.name, f.dataType) for f in existing.fields}
        want = {(f.name, f.dataType) for f in df.schema.fields}
        if have != want:
            raise SchemaConflictError(
                f"the table at {path} has another schema; allow schema replacement to overwrite it"
            )
    append_partitioned(df, path, partition_cols, mode="overwrite")


def _date_files(spark: SparkSession, path: str, date_col: str, dates: list[str]) -> set[str]:
    """The data files of the given dates, listed without reading them."""
    folders = f"{path}/{date_col}={{{','.join(dates)}}}"
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    try:
        return {unquote(file) for file in listed.load(folders).inputFiles()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def _empty_folder(spark: SparkSession, folder: str) -> None:
    """Overwrite a partition's folder with no rows, which leaves no file in it."""
    nothing = spark.createDataFrame([], "part int, value int").write.mode("overwrite").partitionBy("part")
    nothing = nothing.option("partitionOverwriteMode", "static")
    nothing.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)


def replace_dates(
    df: DataFrame,
    path: str,
    dates: list[str],
    date_col: str = "processing_date",
    partition_cols: list[str] = (),
) -> None:
    """Replace whole dates of a table partitioned by ``date_col`` first.

    Every date in ``dates`` ends up holding exactly the rows of ``df`` for that
    date: states (or other inner partitions) absent from the batch disappear,
    and a date with no rows in the batch is emptied.  Other dates are kept, and
    running it again changes nothing.  Never point ``df`` at the same table it
    replaces.

    All dates are written by one job, which overwrites the partitions that the
    batch has.  Files that were there before and still are belong to partitions
    it lacks, and only those are emptied afterwards.
    """
    spark, wanted = df.sparkSession, sorted(set(dates))
    if not wanted:
        return
    cols = [date_col, *(c for c in partition_cols if c != date_col)]
    before = _date_files(spark, path, date_col, wanted)
    batch = _rebalanced(df.where(F.col(date_col).isin(wanted)), cols)
    batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)
    after = _date_files(spark, path, date_col, wanted) if before else set()
    renewed = {date for date in wanted if any(f"/{date_col}={date}/" in file for file in after - before)}
    stale = set()
    for file in before & after:
        folder = file.rpartition("/")[0]
        top, _, rest = folder.partition(f"/{date_col}=")
        date = rest.partition("/")[0]
        stale.add(folder if date in renewed else f"{top}/{date_col}={date}")
    for folder in sorted(stale):
        _empty_folder(spark, folder)
