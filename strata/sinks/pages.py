"""Landing page bodies as files under their snapshot folder.

Layout: ``<root>/<folder>/breweries_page_<n>.json``, each file holding one
page body byte for byte.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _full_address(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark itself would use for it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    address = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(place).toString()
    # Arrow names the same store s3, and wants an empty host before a local path.
    address = address.replace("s3a://", "s3://", 1)
    return address if "://" in address else address.replace(":/", ":///", 1)


def land_pages(
    pages: DataFrame,
    root: str,
    folders: list[str],
    folder_col: str = "processing_date",
    replace: bool = True,
) -> None:
    """Write each row's ``body`` as the file of page ``page`` in its folder.

    The executors write the files; each appears under its name only once it is
    whole.  With ``replace`` each listed folder is emptied first, so a shorter
    rerun leaves no page of an earlier landing behind.  Without it, files are
    added next to the existing ones, over those of the same page.  A page
    without a number is named by a digest of its body.
    """
    spark = pages.sparkSession
    folders = sorted(set(folders))
    if replace:
        nothing = spark.createDataFrame([], "page int, body string").write.mode("overwrite").partitionBy("page")
        nothing = nothing.option("partitionOverwriteMode", "static")
        for folder in folders:
            nothing.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(f"{root}/{folder}")
    address = _full_address(spark, root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(address)
        for batch in batches:
            for folder, name, body in zip(*batch.columns):
                place = f"{base}/{folder}"
                store.create_dir(place, recursive=True)
                unfinished = f"{place}/_{uuid.uuid4().hex}"
                with store.open_output_stream(unfinished) as out:
                    out.write(body.as_buffer())
                store.move(unfinished, f"{place}/{name}")
            yield batch.select(["name"])

    number = F.coalesce(F.col("page").cast("string"), F.concat(F.lit("unnumbered-"), F.sha1("body")))
    files = pages.where(F.col(folder_col).isin(folders)).select(
        F.col(folder_col).alias("folder"),
        F.format_string("breweries_page_%s.json", number).alias("name"),
        F.coalesce("body", F.lit("")).cast("binary").alias("body"),
    )
    files.mapInArrow(write, "name string").write.format("noop").mode("overwrite").save()
