"""Declared schemas of the layers and the descriptions of their columns."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 fields of a directory record, in source order.  Coordinates are
# numbers; every other field is text.
RECORD_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
]
NUMERIC_FIELDS = frozenset({"longitude", "latitude"})

RECORD_SCHEMA = T.StructType(
    [
        T.StructField(f, T.DoubleType() if f in NUMERIC_FIELDS else T.StringType(), True)
        for f in RECORD_FIELDS
    ]
)

# Fields a bronze record must carry for the later layers.
REQUIRED_RECORD_FIELDS = ["id", "name", "brewery_type", "state"]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("brewery_type", T.StringType()),
        T.StructField("processing_date", T.StringType()),
        T.StructField("silver_load_date", T.TimestampType()),
    ]
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()
SILVER_PARTITIONS = ["processing_date", "state"]

WIDE_SILVER_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields)
    + [
        T.StructField("ingestion_date", T.TimestampType()),
        T.StructField("silver_load_date", T.TimestampType()),
        T.StructField("processing_date", T.StringType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("brewery_type", T.StringType()),
        T.StructField("brewery_count", T.LongType()),
        T.StructField("processing_date", T.StringType()),
        T.StructField("gold_load_date", T.TimestampType()),
    ]
)
GOLD_COLUMNS = GOLD_SCHEMA.fieldNames()
GOLD_PARTITIONS = ["processing_date"]
GOLD_KEY = ["state", "brewery_type", "processing_date"]

# The page-file table: one row per landed file.
PAGE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

#: Unreadable files (without an element) and mistyped records, with their text.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("element_index", T.IntegerType()),
        T.StructField("raw", T.StringType()),
        T.StructField("processing_date", T.StringType()),
    ]
)

SILVER_COMMENTS = {
    "id": "Identifier of the brewery in the directory",
    "name": "Name of the brewery",
    "state": "State or region of the brewery",
    "brewery_type": "Kind of brewery",
    "processing_date": "Business date of the snapshot (yyyy-MM-dd)",
    "silver_load_date": "Instant the silver rows were written",
}

GOLD_COMMENTS = {
    "state": "State or region of the brewery",
    "brewery_type": "Kind of brewery",
    "brewery_count": "Rows per state and brewery type",
    "processing_date": "Business date of the snapshot (yyyy-MM-dd)",
    "gold_load_date": "Instant the gold rows were written",
}

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
