"""Registering layer tables by name, with column descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_cols: list[str] = (),
    comments: dict[str, str] | None = None,
    replace: bool = False,
) -> DataFrame:
    """Make the Parquet table at ``path`` queryable as ``name``.

    The entry is external: dropping it (``replace=True`` drops and recreates
    it) never removes files.  Column comments go into the definition, which
    also covers partition columns, and every partition already on storage is
    made visible.  Returns ``spark.table(name)``.
    """
    comments = comments or {}
    cols = []
    for f in schema.fields:
        col = f"{_quote(f.name)} {f.dataType.simpleString()}"
        if f.name in comments:
            col += f" COMMENT {_text(comments[f.name])}"
        cols.append(col)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    ddl = f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({', '.join(cols)}) USING PARQUET"
    if partition_cols:
        ddl += f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_cols)})"
    ddl += f" LOCATION {_text(path)}"
    spark.sql(ddl)
    if partition_cols:
        spark.catalog.recoverPartitions(name)
    else:
        spark.catalog.refreshTable(name)
    return spark.table(name)


def refresh_table(spark: SparkSession, name: str, partitioned: bool = True) -> None:
    """Make partitions written by path since registration visible."""
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def column_comments(spark: SparkSession, name: str) -> DataFrame:
    """``column_name, comment`` of a registered table, in table order."""
    rows = [(c.name, c.description) for c in spark.catalog.listColumns(name)]
    return spark.createDataFrame(rows, "column_name string, comment string")


def describe_schema(df: DataFrame) -> DataFrame:
    """The data dictionary of a table: ``position`` (1-based), ``column_name``,
    ``data_type`` (Spark's simple type name), ``nullable`` and ``comment``
    (null when none).  Reads only the schema."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable, f.metadata.get("comment"))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows,
        "position int, column_name string, data_type string, nullable boolean, comment string",
    )
