"""Ready-to-run jobs over a folder of layer tables.

Each function takes a ``SparkSession`` and ``tables``, a folder holding the
layer tables as Parquet (``brewery_records.parquet``, ``page_files.parquet``,
``page_responses.parquet``, ``silver_breweries.parquet``,
``gold_counts.parquet``, ``page_writes.parquet``), runs one job or report with its standard parameters
and returns the result as a DataFrame.  Jobs that write tables write below a
fresh folder of the shared root (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import (
    as_timestamp,
    date_window,
    local_date_string,
    stamp_load as stamp,
    utc_date_string,
)
from strata.operators import aggregates, history, profiling, quality, records, repeats, unions
from strata.plans import catalog
from strata.plans.bronze import IncompleteExtract, bronze_load as land_extracts
from strata.plans.catch_up import catch_up
from strata.plans.gold import load_gold
from strata.plans.pipeline import (
    bronze_records_for_checks,
    run_pipeline,
    verify_date as check_date,
    verify_layers as all_layers,
)
from strata.plans.repair import repair_silver
from strata.plans.restore import load_with_history, restore_silver as roll_back_silver
from strata.plans.silver import load_silver
from strata.schemas import (
    GOLD_SCHEMA,
    REQUIRED_RECORD_FIELDS,
    SILVER_COLUMNS,
    SILVER_PARTITIONS,
    SILVER_SCHEMA,
)
from strata.session import fresh_path
from strata.sinks import tables as sinks
from strata.sinks.pages import land_pages
from strata.sources import api, json_pages, page_files, tables as sources
from strata.streaming.incremental import StreamPaths, read_incremental_silver, run_incremental_silver
from strata.streaming.live_counts import read_live_counts, run_live_counts

log = logging.getLogger(__name__)

LOAD_TS = "2024-03-01 00:00:00 UTC"
ZONE = "America/Sao_Paulo"


def _show(title: str, df: DataFrame, rows: int = 5) -> None:
    """Log the schema and the first rows (under a total order) of a slice."""
    sample = profiling.preview(df, rows).collect()
    log.info("%s schema:\n%s", title, df.schema.treeString())
    log.info("%s sample:\n%s", title, "\n".join(str(tuple(r)) for r in sample))


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _records(spark, tables):
    return _read(spark, tables, "brewery_records")


def _silver(spark, tables):
    return _read(spark, tables, "silver_breweries")


def _gold(spark, tables):
    return _read(spark, tables, "gold_counts")


def _pages(spark, tables):
    return _read(spark, tables, "page_files")


def _responses(spark, tables):
    return _read(spark, tables, "page_responses")


# --------------------------------------------------------------------------
# Counts
# --------------------------------------------------------------------------


ROWS_PER_DATE_STATE_TYPE_SQL = """
SELECT processing_date, state, brewery_type, count(*)::BIGINT AS brewery_count
FROM brewery_records
GROUP BY processing_date, state, brewery_type
"""


def group_count(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per date, state and brewery type of the bronze records."""
    out = aggregates.group_count(_records(spark, tables))
    return out.select("processing_date", "state", "brewery_type", "brewery_count")


ROWS_PER_DATE_SQL = """
SELECT processing_date, count(*)::BIGINT AS rows
FROM brewery_records
GROUP BY processing_date
"""


def row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows per date."""
    return aggregates.row_count(_records(spark, tables))


REPEATED_DATE_IDS_SQL = """
SELECT processing_date, id, count(*)::BIGINT AS n
FROM brewery_records
GROUP BY processing_date, id
HAVING count(*) > 1
"""


def duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze (date, id) keys carried by more than one row."""
    return aggregates.duplicate_keys(_records(spark, tables), ["processing_date", "id"])


REPEATED_IDS_PER_DATE_SQL = """
WITH per_id AS (
  SELECT processing_date, id, count(*) AS n FROM silver_breweries GROUP BY processing_date, id
)
SELECT processing_date,
       count(*) FILTER (WHERE n > 1)::BIGINT AS duplicated_keys,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT AS surplus_rows
FROM per_id
GROUP BY processing_date
"""


def duplicate_key_count(spark: SparkSession, tables: str) -> DataFrame:
    """Silver ids repeated within a date, and the surplus rows, per date."""
    return aggregates.duplicate_key_count(_silver(spark, tables), "id", ["processing_date"])


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------


MISSING_PER_RECORD_COLUMN_SQL = """
SELECT 'id' AS column_name, count(*)::BIGINT AS rows, count_if(id IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'name' AS column_name, count(*)::BIGINT AS rows, count_if(name IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'brewery_type' AS column_name, count(*)::BIGINT AS rows, count_if(brewery_type IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'address_1' AS column_name, count(*)::BIGINT AS rows, count_if(address_1 IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'address_2' AS column_name, count(*)::BIGINT AS rows, count_if(address_2 IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'address_3' AS column_name, count(*)::BIGINT AS rows, count_if(address_3 IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'city' AS column_name, count(*)::BIGINT AS rows, count_if(city IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'state_province' AS column_name, count(*)::BIGINT AS rows, count_if(state_province IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'postal_code' AS column_name, count(*)::BIGINT AS rows, count_if(postal_code IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'country' AS column_name, count(*)::BIGINT AS rows, count_if(country IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'longitude' AS column_name, count(*)::BIGINT AS rows, count_if(longitude IS NULL OR isnan(longitude))::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'latitude' AS column_name, count(*)::BIGINT AS rows, count_if(latitude IS NULL OR isnan(latitude))::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'phone' AS column_name, count(*)::BIGINT AS rows, count_if(phone IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'website_url' AS column_name, count(*)::BIGINT AS rows, count_if(website_url IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'state' AS column_name, count(*)::BIGINT AS rows, count_if(state IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'street' AS column_name, count(*)::BIGINT AS rows, count_if(street IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'processing_date' AS column_name, count(*)::BIGINT AS rows, count_if(processing_date IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'page' AS column_name, count(*)::BIGINT AS rows, count_if(page IS NULL)::BIGINT AS missing FROM brewery_records
UNION ALL
SELECT 'ingestion_date' AS column_name, count(*)::BIGINT AS rows, count_if(ingestion_date IS NULL)::BIGINT AS missing FROM brewery_records
"""


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Missing values in every column of the bronze records."""
    return profiling.null_profile(_records(spark, tables))


MISSING_PER_SILVER_DATE_AND_COLUMN_SQL = """
SELECT processing_date, 'id' AS column_name, count(*)::BIGINT AS rows, count_if(id IS NULL)::BIGINT AS missing FROM silver_breweries GROUP BY processing_date
UNION ALL
SELECT processing_date, 'name' AS column_name, count(*)::BIGINT AS rows, count_if(name IS NULL)::BIGINT AS missing FROM silver_breweries GROUP BY processing_date
UNION ALL
SELECT processing_date, 'state' AS column_name, count(*)::BIGINT AS rows, count_if(state IS NULL)::BIGINT AS missing FROM silver_breweries GROUP BY processing_date
UNION ALL
SELECT processing_date, 'brewery_type' AS column_name, count(*)::BIGINT AS rows, count_if(brewery_type IS NULL)::BIGINT AS missing FROM silver_breweries GROUP BY processing_date
"""


def null_profile_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Missing silver values per date and column."""
    return profiling.null_profile_by_date(_silver(spark, tables), ["id", "name", "state", "brewery_type"])


TOP_STATES_AND_TYPES_SQL = """
WITH v AS (
  SELECT 'state' AS column_name, state AS value FROM silver_breweries
  UNION ALL
  SELECT 'brewery_type', brewery_type FROM silver_breweries
), c AS (
  SELECT column_name, value, count(*)::BIGINT AS count FROM v GROUP BY column_name, value
), r AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS rank FROM c
)
SELECT column_name, rank::INTEGER AS rank, value, count FROM r WHERE rank <= 10
"""


def top_values(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most frequent silver states and brewery types."""
    return profiling.top_values(_silver(spark, tables), ["state", "brewery_type"], 10)


FIRST_TEN_SILVER_ROWS_SQL = """
SELECT id, name, state, brewery_type, processing_date, silver_load_date
FROM silver_breweries
ORDER BY processing_date NULLS FIRST, id NULLS FIRST, silver_load_date NULLS FIRST,
         name NULLS FIRST, state NULLS FIRST, brewery_type NULLS FIRST
LIMIT 10
"""


def preview(spark: SparkSession, tables: str) -> DataFrame:
    """A repeatable sample of ten silver rows."""
    order = ["processing_date", "id", "silver_load_date", "name", "state", "brewery_type"]
    return profiling.preview(_silver(spark, tables).select(*SILVER_COLUMNS), 10, order)


DISTINCT_PER_RECORD_COLUMN_SQL = """
SELECT 'id' AS column_name, count(DISTINCT id)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'name' AS column_name, count(DISTINCT name)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'brewery_type' AS column_name, count(DISTINCT brewery_type)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'address_1' AS column_name, count(DISTINCT address_1)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'address_2' AS column_name, count(DISTINCT address_2)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'address_3' AS column_name, count(DISTINCT address_3)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'city' AS column_name, count(DISTINCT city)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'state_province' AS column_name, count(DISTINCT state_province)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'postal_code' AS column_name, count(DISTINCT postal_code)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'country' AS column_name, count(DISTINCT country)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'longitude' AS column_name, count(DISTINCT CASE WHEN longitude = 0 THEN 0.0 ELSE longitude END)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'latitude' AS column_name, count(DISTINCT CASE WHEN latitude = 0 THEN 0.0 ELSE latitude END)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'phone' AS column_name, count(DISTINCT phone)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'website_url' AS column_name, count(DISTINCT website_url)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'state' AS column_name, count(DISTINCT state)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'street' AS column_name, count(DISTINCT street)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'processing_date' AS column_name, count(DISTINCT processing_date)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'page' AS column_name, count(DISTINCT page)::BIGINT AS distinct_values FROM brewery_records
UNION ALL
SELECT 'ingestion_date' AS column_name, count(DISTINCT ingestion_date)::BIGINT AS distinct_values FROM brewery_records
"""


def cardinality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct values per bronze column."""
    return profiling.cardinality_profile(_records(spark, tables))


def approx_cardinality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct values per bronze column, in one pass."""
    return profiling.approx_cardinality_profile(_records(spark, tables))


LATITUDE_OUTLIERS_PER_COUNTRY_SQL = """
WITH q AS (
  SELECT country, quantile_cont(latitude, 0.25) AS q1, quantile_cont(latitude, 0.75) AS q3
  FROM brewery_records
  WHERE latitude IS NOT NULL AND NOT isnan(latitude)
  GROUP BY country
), f AS (
  SELECT country, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
)
SELECT r.country, r.id, r.processing_date, r.page, r.latitude, f.lower, f.upper
FROM brewery_records r JOIN f ON r.country IS NOT DISTINCT FROM f.country
WHERE r.latitude IS NOT NULL AND NOT isnan(r.latitude)
  AND (r.latitude < f.lower OR r.latitude > f.upper)
"""


def detect_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze records whose latitude is an outlier within its country."""
    return profiling.detect_outliers(
        _records(spark, tables), "latitude", ["country"], 1.5, keep=["id", "processing_date", "page"]
    )


def approx_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Latitude outliers per country with approximate quartiles."""
    return profiling.approx_outliers(
        _records(spark, tables), "latitude", ["country"], 1.5, keep=["id", "processing_date", "page"]
    )


SILVER_JAN_18_COLUMN_PROFILE_SQL = """
SELECT 'id' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count_if(id IS NULL)::BIGINT AS missing_count FROM silver_breweries WHERE processing_date = '2024-01-18'
UNION ALL
SELECT 'name' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count_if(name IS NULL)::BIGINT AS missing_count FROM silver_breweries WHERE processing_date = '2024-01-18'
UNION ALL
SELECT 'state' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count_if(state IS NULL)::BIGINT AS missing_count FROM silver_breweries WHERE processing_date = '2024-01-18'
UNION ALL
SELECT 'brewery_type' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count_if(brewery_type IS NULL)::BIGINT AS missing_count FROM silver_breweries WHERE processing_date = '2024-01-18'
UNION ALL
SELECT 'processing_date' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count_if(processing_date IS NULL)::BIGINT AS missing_count FROM silver_breweries WHERE processing_date = '2024-01-18'
UNION ALL
SELECT 'silver_load_date' AS column_name, 'timestamp' AS data_type, count(*)::BIGINT AS row_count, count_if(silver_load_date IS NULL)::BIGINT AS missing_count FROM silver_breweries WHERE processing_date = '2024-01-18'
"""


def profile_silver(spark: SparkSession, tables: str, as_of: str = "2024-01-18") -> DataFrame:
    """Per-column profile of one silver date (top values and a sample are
    part of the full profile)."""
    day = sources.read_table_dates(_silver(spark, tables).select(*SILVER_COLUMNS), [as_of])
    profile = profiling.profile_table(day, ["state", "brewery_type"])
    for r in profile.top_values.orderBy("column_name", "rank").collect():
        log.info("top %s #%d: %r (%d rows)", r.column_name, r["rank"], r.value, r["count"])
    _show(f"silver {as_of}", day)
    return profile.columns


GOLD_JAN_5_COLUMN_PROFILE_SQL = """
SELECT 'state' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count_if(state IS NULL)::BIGINT AS missing_count FROM gold_counts WHERE processing_date = '2024-01-05'
UNION ALL
SELECT 'brewery_type' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count_if(brewery_type IS NULL)::BIGINT AS missing_count FROM gold_counts WHERE processing_date = '2024-01-05'
UNION ALL
SELECT 'brewery_count' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count_if(brewery_count IS NULL)::BIGINT AS missing_count FROM gold_counts WHERE processing_date = '2024-01-05'
UNION ALL
SELECT 'processing_date' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count_if(processing_date IS NULL)::BIGINT AS missing_count FROM gold_counts WHERE processing_date = '2024-01-05'
UNION ALL
SELECT 'gold_load_date' AS column_name, 'timestamp' AS data_type, count(*)::BIGINT AS row_count, count_if(gold_load_date IS NULL)::BIGINT AS missing_count FROM gold_counts WHERE processing_date = '2024-01-05'
"""


def profile_gold(spark: SparkSession, tables: str, as_of: str = "2024-01-05") -> DataFrame:
    """Per-column profile of one gold date."""
    day = sources.read_table_dates(_gold(spark, tables), [as_of])
    _show(f"gold {as_of}", day)
    return profiling.profile_table(day).columns


RECORD_DICTIONARY_SQL = """
SELECT ordinal_position::INTEGER AS position, column_name,
       CASE data_type
         WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
         WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
       END AS data_type,
       is_nullable = 'YES' AS nullable, NULL::VARCHAR AS comment
FROM information_schema.columns
WHERE table_name = 'brewery_records'
"""


def describe_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Data dictionary of the bronze records."""
    return catalog.describe_schema(_records(spark, tables))


# --------------------------------------------------------------------------
# Bronze: API, landing and reading pages
# --------------------------------------------------------------------------


PAGES_OF_EACH_EXTRACT_SQL = """
WITH p AS (
  SELECT processing_date, page, count(*)::BIGINT AS attempts,
         coalesce(bool_or(status_code = 200), false) AS succeeded,
         arg_max(body, {'t': requested_at, 'r': request_id}) FILTER (WHERE status_code = 200) AS body,
         arg_max(error, {'t': requested_at, 'r': request_id}) AS last_error
  FROM page_responses GROUP BY processing_date, page
), pj AS (
  SELECT *, json_array_length(body)::BIGINT AS n_records FROM p
), e AS (
  SELECT processing_date, min(page) FILTER (WHERE succeeded AND n_records = 0) AS end_page
  FROM pj GROUP BY processing_date
), r AS (
  SELECT pj.*, e.end_page FROM pj JOIN e USING (processing_date)
)
SELECT processing_date, page, attempts, succeeded, n_records, body,
       CASE WHEN NOT succeeded THEN last_error END AS error
FROM r WHERE end_page IS NULL OR page <= end_page
"""


def paged_api_source(spark: SparkSession, tables: str) -> DataFrame:
    """Pages of each date's extract, resolved from the recorded responses."""
    return api.paged_extract(_responses(spark, tables))


LANDED_PAGES_AND_RECORDS_PER_DATE_SQL = """
WITH p AS (
  SELECT processing_date, page, count(*)::BIGINT AS attempts,
         coalesce(bool_or(status_code = 200), false) AS succeeded,
         arg_max(body, {'t': requested_at, 'r': request_id}) FILTER (WHERE status_code = 200) AS body,
         arg_max(error, {'t': requested_at, 'r': request_id}) AS last_error
  FROM page_responses GROUP BY processing_date, page
), pj AS (
  SELECT *, json_array_length(body)::BIGINT AS n_records FROM p
), e AS (
  SELECT processing_date, min(page) FILTER (WHERE succeeded AND n_records = 0) AS end_page
  FROM pj GROUP BY processing_date
), r AS (
  SELECT pj.*, e.end_page FROM pj JOIN e USING (processing_date)
)
SELECT processing_date,
       count_if((end_page IS NULL OR page < end_page) AND succeeded AND n_records > 0)::BIGINT AS pages,
       coalesce(sum(n_records) FILTER (WHERE (end_page IS NULL OR page < end_page) AND succeeded AND n_records > 0), 0)::BIGINT AS records,
       count_if((end_page IS NULL OR page < end_page) AND NOT succeeded)::BIGINT AS failed_pages
FROM r GROUP BY processing_date
"""


def ingest_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Landed pages and records per date of the recorded extracts."""
    return api.ingest_summary(_responses(spark, tables))


REQUEST_OUTCOMES_PER_DATE_SQL = """
WITH p AS (
  SELECT processing_date, page, count(*) AS requests,
         count_if(status_code IS NULL OR status_code <> 200) AS failed_attempts,
         count_if(status_code IS NULL) AS timeouts,
         bool_or(attempt > 1) AS retried,
         coalesce(bool_or(status_code = 200), false) AS succeeded
  FROM page_responses GROUP BY processing_date, page
)
SELECT processing_date, sum(requests)::BIGINT AS requests, count(*)::BIGINT AS pages,
       sum(failed_attempts)::BIGINT AS failed_attempts, sum(timeouts)::BIGINT AS timeouts,
       count_if(retried)::BIGINT AS retried_pages, count_if(NOT succeeded)::BIGINT AS abandoned_pages,
       count_if(NOT succeeded) = 0 AS complete
FROM p GROUP BY processing_date
"""


def fetch_retry_report(spark: SparkSession, tables: str) -> DataFrame:
    """Request failures, timeouts, retries and abandoned pages per date."""
    return api.fetch_retry_report(_responses(spark, tables))


REQUEST_BUSINESS_AND_UTC_DATES_SQL = """
SELECT request_id, requested_at,
       strftime(timezone('America/Sao_Paulo', requested_at), '%Y-%m-%d') AS business_date,
       strftime(timezone('UTC', requested_at), '%Y-%m-%d') AS utc_date
FROM page_responses
"""


def business_date(spark: SparkSession, tables: str) -> DataFrame:
    """Business and UTC dates of each request instant."""
    return _responses(spark, tables).select(
        "request_id",
        "requested_at",
        local_date_string("requested_at", ZONE).alias("business_date"),
        utc_date_string("requested_at").alias("utc_date"),
    )


LANDED_PAGE_FILES_SQL = """
WITH p AS (
  SELECT processing_date, page, count(*)::BIGINT AS attempts,
         coalesce(bool_or(status_code = 200), false) AS succeeded,
         arg_max(body, {'t': requested_at, 'r': request_id}) FILTER (WHERE status_code = 200) AS body,
         arg_max(error, {'t': requested_at, 'r': request_id}) AS last_error
  FROM page_responses GROUP BY processing_date, page
), pj AS (
  SELECT *, json_array_length(body)::BIGINT AS n_records FROM p
), e AS (
  SELECT processing_date, min(page) FILTER (WHERE succeeded AND n_records = 0) AS end_page
  FROM pj GROUP BY processing_date
), r AS (
  SELECT pj.*, e.end_page FROM pj JOIN e USING (processing_date)
)
SELECT processing_date || '/breweries_page_' || page || '.json' AS path, processing_date, page, body
FROM r WHERE (end_page IS NULL OR page < end_page) AND succeeded AND n_records > 0
"""


def land_json_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Land every fetched non-empty page, complete dates or not, and read
    the landed files back."""
    root = fresh_path(spark, "land-json-pages")
    resolved = api.resolve_pages(_responses(spark, tables))
    dates = [r[0] for r in resolved.select("processing_date").distinct().collect()]
    land_pages(api.landable_pages(resolved), root, dates)
    back = page_files.read_page_files(spark, root)
    return back.select(
        F.regexp_extract("path", r"[^/]+/[^/]+$", 0).alias("path"),
        F.col("folder").alias("processing_date"),
        "page",
        "body",
    )


LANDED_PAGES_OF_COMPLETE_EXTRACTS_SQL = """
WITH p AS (
  SELECT processing_date, page, count(*)::BIGINT AS attempts,
         coalesce(bool_or(status_code = 200), false) AS succeeded,
         arg_max(body, {'t': requested_at, 'r': request_id}) FILTER (WHERE status_code = 200) AS body,
         arg_max(error, {'t': requested_at, 'r': request_id}) AS last_error
  FROM page_responses GROUP BY processing_date, page
), pj AS (
  SELECT *, json_array_length(body)::BIGINT AS n_records FROM p
), e AS (
  SELECT processing_date, min(page) FILTER (WHERE succeeded AND n_records = 0) AS end_page
  FROM pj GROUP BY processing_date
), r AS (
  SELECT pj.*, e.end_page FROM pj JOIN e USING (processing_date)
),
c AS (
  SELECT processing_date FROM r GROUP BY processing_date
  HAVING count_if(page < end_page AND NOT succeeded) = 0 AND max(end_page) IS NOT NULL
)
SELECT processing_date, page, n_records, attempts, body
FROM r JOIN c USING (processing_date)
WHERE page < end_page AND succeeded AND n_records > 0
"""


def bronze_load(spark: SparkSession, tables: str) -> DataFrame:
    """Land complete extracts of the recorded responses; incomplete dates are
    reported and land nothing."""
    root = fresh_path(spark, "bronze")
    try:
        landing = land_extracts(_responses(spark, tables), root, allow_partial=False)
    except IncompleteExtract as exc:
        log.error("%s", exc)
        landing = exc.landing
    return landing.landed


FILES_PER_FOLDER_SQL = """
SELECT folder, count(*)::BIGINT AS n_files FROM page_files GROUP BY folder ORDER BY folder
"""


def list_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Snapshot folders with their file counts."""
    return page_files.list_snapshots(_pages(spark, tables))


FOLDER_LABEL_VALIDITY_SQL = """
SELECT DISTINCT folder, coalesce(regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(folder, '%Y-%m-%d') IS NOT NULL, false) AS is_valid
FROM page_files
"""


def valid_date_label(spark: SparkSession, tables: str) -> DataFrame:
    """Which folder labels are real dates."""
    return page_files.valid_date_labels(_pages(spark, tables))


FILES_OF_LATEST_SNAPSHOT_SQL = """
SELECT path, folder, page, modified_at
FROM page_files
WHERE folder = (SELECT max(folder) FROM page_files WHERE coalesce(regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(folder, '%Y-%m-%d') IS NOT NULL, false))
"""


def latest_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Files of the newest real-date snapshot folder."""
    return page_files.latest_snapshot(_pages(spark, tables)).select("path", "folder", "page", "modified_at")


RECORDS_OF_FEB_9_FOLDER_SQL = """
WITH f AS (
  SELECT path, folder, page, modified_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS readable
  FROM page_files
), e AS (
  SELECT f.path, f.folder, f.page, f.modified_at, r.i AS element_index,
         json_extract(f.body, '$[' || r.i || ']') AS el
  FROM f, range(CASE WHEN f.readable THEN json_array_length(f.body)::BIGINT ELSE 0 END) r(i)
), k AS (
  SELECT *, coalesce(json_type(el) = 'OBJECT' AND coalesce(json_type(el, '$.id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.brewery_type') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_1') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_2') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_3') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.city') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state_province') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.postal_code') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.country') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.phone') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.website_url') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.street') IN ('VARCHAR', 'NULL'), true), false) AS good FROM e
)
SELECT el->>'$.id' AS id, el->>'$.name' AS name, el->>'$.brewery_type' AS brewery_type, el->>'$.address_1' AS address_1, el->>'$.address_2' AS address_2, el->>'$.address_3' AS address_3, el->>'$.city' AS city, el->>'$.state_province' AS state_province, el->>'$.postal_code' AS postal_code, el->>'$.country' AS country, TRY_CAST(el->>'$.longitude' AS DOUBLE) AS longitude, TRY_CAST(el->>'$.latitude' AS DOUBLE) AS latitude, el->>'$.phone' AS phone, el->>'$.website_url' AS website_url, el->>'$.state' AS state, el->>'$.street' AS street, folder AS processing_date, page
FROM k WHERE good AND folder = '2024-02-09'
"""


def read_json_pages(spark: SparkSession, tables: str, folder: str = "2024-02-09") -> DataFrame:
    """Records of one bronze folder, every field kept."""
    return json_pages.read_json_pages(_pages(spark, tables), folder)


BAD_FILES_AND_RECORDS_SQL = """
WITH f AS (
  SELECT path, folder, page, modified_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS readable
  FROM page_files
), e AS (
  SELECT f.path, f.folder, f.page, f.modified_at, r.i AS element_index,
         json_extract(f.body, '$[' || r.i || ']') AS el
  FROM f, range(CASE WHEN f.readable THEN json_array_length(f.body)::BIGINT ELSE 0 END) r(i)
), k AS (
  SELECT *, coalesce(json_type(el) = 'OBJECT' AND coalesce(json_type(el, '$.id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.brewery_type') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_1') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_2') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_3') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.city') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state_province') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.postal_code') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.country') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.phone') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.website_url') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.street') IN ('VARCHAR', 'NULL'), true), false) AS good FROM e
)
SELECT path, NULL::INTEGER AS element_index, body AS raw FROM f WHERE NOT readable
UNION ALL
SELECT path, element_index::INTEGER, el::VARCHAR FROM k WHERE NOT good
"""


def read_json_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Unreadable files and mistyped records of all landed files."""
    return json_pages.read_json_quarantine(_pages(spark, tables)).quarantine


FIELD_DRIFT_PER_SNAPSHOT_SQL = """
WITH f AS (
  SELECT path, folder, page, modified_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS readable
  FROM page_files
), e AS (
  SELECT f.path, f.folder, f.page, f.modified_at, r.i AS element_index,
         json_extract(f.body, '$[' || r.i || ']') AS el
  FROM f, range(CASE WHEN f.readable THEN json_array_length(f.body)::BIGINT ELSE 0 END) r(i)
), k AS (
  SELECT *, coalesce(json_type(el) = 'OBJECT' AND coalesce(json_type(el, '$.id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.brewery_type') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_1') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_2') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_3') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.city') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state_province') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.postal_code') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.country') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.phone') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.website_url') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.street') IN ('VARCHAR', 'NULL'), true), false) AS good FROM e
),
keys AS (SELECT folder, unnest(json_keys(el)) AS key FROM k WHERE good),
fs AS (SELECT folder, count(*)::BIGINT AS files, count_if(NOT readable)::BIGINT AS unreadable_files
       FROM f WHERE coalesce(regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(folder, '%Y-%m-%d') IS NOT NULL, false) GROUP BY folder),
rs AS (SELECT folder, count(*)::BIGINT AS records, count_if(NOT good)::BIGINT AS mistyped_records
       FROM k GROUP BY folder),
ks AS (SELECT folder, list(DISTINCT key) FILTER (WHERE key NOT IN ('id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city', 'state_province', 'postal_code', 'country', 'longitude', 'latitude', 'phone', 'website_url', 'state', 'street')) AS extra,
              list(DISTINCT key) AS seen
       FROM keys GROUP BY folder)
SELECT fs.folder, fs.files, fs.unreadable_files, coalesce(rs.records, 0)::BIGINT AS records,
       coalesce(rs.mistyped_records, 0)::BIGINT AS mistyped_records,
       list_sort(coalesce(ks.extra, []::VARCHAR[])) AS extra_fields,
       list_sort(list_filter(['id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city', 'state_province', 'postal_code', 'country', 'longitude', 'latitude', 'phone', 'website_url', 'state', 'street'], lambda x: NOT list_contains(coalesce(ks.seen, []::VARCHAR[]), x))) AS missing_fields
FROM fs LEFT JOIN rs USING (folder) LEFT JOIN ks USING (folder)
"""


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Unreadable files, mistyped records and field drift per snapshot."""
    return json_pages.schema_drift_report(_pages(spark, tables))


# --------------------------------------------------------------------------
# Silver
# --------------------------------------------------------------------------


def _silver_load(spark, tables, label, **kw) -> DataFrame:
    root = fresh_path(spark, label)
    load = load_silver(_pages(spark, tables), f"{root}/silver", f"{root}/quarantine", load_ts=LOAD_TS, **kw)
    return load.rows


SILVER_OF_LATEST_SNAPSHOT_SQL = """
WITH f AS (
  SELECT path, folder, page, modified_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS readable
  FROM page_files
), e AS (
  SELECT f.path, f.folder, f.page, f.modified_at, r.i AS element_index,
         json_extract(f.body, '$[' || r.i || ']') AS el
  FROM f, range(CASE WHEN f.readable THEN json_array_length(f.body)::BIGINT ELSE 0 END) r(i)
), k AS (
  SELECT *, coalesce(json_type(el) = 'OBJECT' AND coalesce(json_type(el, '$.id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.brewery_type') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_1') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_2') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_3') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.city') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state_province') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.postal_code') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.country') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.phone') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.website_url') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.street') IN ('VARCHAR', 'NULL'), true), false) AS good FROM e
)
SELECT el->>'$.id' AS id, el->>'$.name' AS name, nullif(el->>'$.state', '') AS state, el->>'$.brewery_type' AS brewery_type,
       folder AS processing_date, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS silver_load_date
FROM k WHERE good AND folder = (SELECT max(folder) FROM page_files WHERE coalesce(regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(folder, '%Y-%m-%d') IS NOT NULL, false))
"""


def silver_load_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Load the newest bronze snapshot into silver and register the table."""
    return _silver_load(spark, tables, "silver-latest", mode="latest", table_name="silver_breweries_latest")


SILVER_OF_FEB_11_AND_12_SQL = """
WITH f AS (
  SELECT path, folder, page, modified_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS readable
  FROM page_files
), e AS (
  SELECT f.path, f.folder, f.page, f.modified_at, r.i AS element_index,
         json_extract(f.body, '$[' || r.i || ']') AS el
  FROM f, range(CASE WHEN f.readable THEN json_array_length(f.body)::BIGINT ELSE 0 END) r(i)
), k AS (
  SELECT *, coalesce(json_type(el) = 'OBJECT' AND coalesce(json_type(el, '$.id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.brewery_type') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_1') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_2') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_3') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.city') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state_province') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.postal_code') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.country') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.phone') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.website_url') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.street') IN ('VARCHAR', 'NULL'), true), false) AS good FROM e
)
SELECT el->>'$.id' AS id, el->>'$.name' AS name, nullif(el->>'$.state', '') AS state, el->>'$.brewery_type' AS brewery_type,
       folder AS processing_date, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS silver_load_date
FROM k WHERE good AND folder IN ('2024-02-11', '2024-02-12')
"""


def silver_load_trailing(spark: SparkSession, tables: str) -> DataFrame:
    """Load the two bronze days ending 2024-02-12 into silver."""
    return _silver_load(spark, tables, "silver-trailing", mode="trailing", as_of="2024-02-12", days=2)


SILVER_OF_FEB_10_SQL = """
WITH f AS (
  SELECT path, folder, page, modified_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS readable
  FROM page_files
), e AS (
  SELECT f.path, f.folder, f.page, f.modified_at, r.i AS element_index,
         json_extract(f.body, '$[' || r.i || ']') AS el
  FROM f, range(CASE WHEN f.readable THEN json_array_length(f.body)::BIGINT ELSE 0 END) r(i)
), k AS (
  SELECT *, coalesce(json_type(el) = 'OBJECT' AND coalesce(json_type(el, '$.id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.brewery_type') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_1') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_2') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_3') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.city') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state_province') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.postal_code') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.country') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.phone') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.website_url') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.street') IN ('VARCHAR', 'NULL'), true), false) AS good FROM e
)
SELECT el->>'$.id' AS id, el->>'$.name' AS name, nullif(el->>'$.state', '') AS state, el->>'$.brewery_type' AS brewery_type,
       folder AS processing_date, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS silver_load_date
FROM k WHERE good AND folder = '2024-02-10'
"""


def silver_load_single_date(spark: SparkSession, tables: str) -> DataFrame:
    """Load bronze 2024-02-10 into silver."""
    return _silver_load(spark, tables, "silver-date", mode="date", as_of="2024-02-10")


WIDE_SILVER_OF_ALL_SNAPSHOTS_SQL = """
WITH f AS (
  SELECT path, folder, page, modified_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS readable
  FROM page_files
), e AS (
  SELECT f.path, f.folder, f.page, f.modified_at, r.i AS element_index,
         json_extract(f.body, '$[' || r.i || ']') AS el
  FROM f, range(CASE WHEN f.readable THEN json_array_length(f.body)::BIGINT ELSE 0 END) r(i)
), k AS (
  SELECT *, coalesce(json_type(el) = 'OBJECT' AND coalesce(json_type(el, '$.id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.brewery_type') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_1') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_2') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_3') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.city') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state_province') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.postal_code') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.country') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.phone') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.website_url') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.street') IN ('VARCHAR', 'NULL'), true), false) AS good FROM e
)
SELECT el->>'$.id' AS id, el->>'$.name' AS name, el->>'$.brewery_type' AS brewery_type, el->>'$.address_1' AS address_1, el->>'$.address_2' AS address_2, el->>'$.address_3' AS address_3, el->>'$.city' AS city, el->>'$.state_province' AS state_province, el->>'$.postal_code' AS postal_code, el->>'$.country' AS country, TRY_CAST(el->>'$.longitude' AS DOUBLE) AS longitude, TRY_CAST(el->>'$.latitude' AS DOUBLE) AS latitude, el->>'$.phone' AS phone, el->>'$.website_url' AS website_url, nullif(el->>'$.state', '') AS state, el->>'$.street' AS street,
       modified_at AS ingestion_date, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS silver_load_date, folder AS processing_date
FROM k WHERE good AND coalesce(regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(folder, '%Y-%m-%d') IS NOT NULL, false)
"""


def silver_load_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Load every bronze snapshot into the 19-column silver layout."""
    return _silver_load(spark, tables, "silver-wide", mode="all", wide=True)


CLEAN_SILVER_OF_LATEST_SNAPSHOT_SQL = r"""
WITH f AS (
  SELECT path, folder, page, modified_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS readable
  FROM page_files
), e AS (
  SELECT f.path, f.folder, f.page, f.modified_at, r.i AS element_index,
         json_extract(f.body, '$[' || r.i || ']') AS el
  FROM f, range(CASE WHEN f.readable THEN json_array_length(f.body)::BIGINT ELSE 0 END) r(i)
), k AS (
  SELECT *, coalesce(json_type(el) = 'OBJECT' AND coalesce(json_type(el, '$.id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.brewery_type') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_1') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_2') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_3') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.city') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state_province') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.postal_code') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.country') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.phone') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.website_url') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.street') IN ('VARCHAR', 'NULL'), true), false) AS good FROM e
),
c AS (
  SELECT el->>'$.id' AS id, nullif(trim(regexp_replace(el->>'$.name', '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS name, nullif(trim(regexp_replace(el->>'$.state', '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS state,
         nullif(trim(regexp_replace(el->>'$.brewery_type', '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS brewery_type, folder, modified_at, page, element_index
  FROM k WHERE good AND folder = (SELECT max(folder) FROM page_files WHERE coalesce(regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(folder, '%Y-%m-%d') IS NOT NULL, false))
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, page DESC, element_index DESC) AS rn FROM c
)
SELECT id, name, state, brewery_type, folder AS processing_date, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS silver_load_date
FROM r WHERE rn = 1
"""


def silver_load_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Load the newest snapshot with normalised text and one row per id."""
    return _silver_load(spark, tables, "silver-clean", mode="latest", clean=True)


RECORDS_AS_SILVER_SQL = """
SELECT id, name, state, brewery_type, processing_date, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS silver_load_date
FROM brewery_records
"""


def to_silver(spark: SparkSession, tables: str) -> DataFrame:
    """The silver projection of every bronze record."""
    return records.to_silver(_records(spark, tables), LOAD_TS)


RECORDS_AS_WIDE_SILVER_SQL = """
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street, ingestion_date, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS silver_load_date, processing_date
FROM brewery_records
"""


def to_silver_wide(spark: SparkSession, tables: str) -> DataFrame:
    """The 19-column silver layout of every bronze record."""
    return records.to_silver_wide(_records(spark, tables), LOAD_TS)


CONFORM_TARGET = T.StructType(
    [
        T.StructField("processing_date", T.DateType()),
        T.StructField("id", T.StringType()),
        T.StructField("postal_code", T.IntegerType()),
        T.StructField("phone", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("region", T.StringType()),
    ]
)


RECORDS_IN_TARGET_TYPES_SQL = r"""
SELECT CASE WHEN regexp_full_match(processing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(processing_date, '%Y-%m-%d')::DATE END AS processing_date, id, CASE WHEN regexp_full_match(postal_code, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(postal_code) AS INTEGER) END AS postal_code, CASE WHEN regexp_full_match(phone, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(phone) AS BIGINT) END AS phone, latitude, longitude,
       NULL::VARCHAR AS region,
       list_filter([
         CASE WHEN processing_date IS NOT NULL AND (CASE WHEN regexp_full_match(processing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(processing_date, '%Y-%m-%d')::DATE END) IS NULL THEN 'processing_date' END,
         CASE WHEN postal_code IS NOT NULL AND (CASE WHEN regexp_full_match(postal_code, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(postal_code) AS INTEGER) END) IS NULL THEN 'postal_code' END,
         CASE WHEN phone IS NOT NULL AND (CASE WHEN regexp_full_match(phone, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(phone) AS BIGINT) END) IS NULL THEN 'phone' END
       ], lambda x: x IS NOT NULL) AS cast_failures
FROM brewery_records
"""


def conform_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze records conformed to a typed target schema, naming failed casts."""
    return records.conform_schema(_records(spark, tables), CONFORM_TARGET)


RECORDS_WITH_CLEAN_TEXT_SQL = r"""
SELECT id, processing_date, page, nullif(trim(regexp_replace(name, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS name, nullif(trim(regexp_replace(city, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS city, nullif(trim(regexp_replace(state, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS state, nullif(trim(regexp_replace(brewery_type, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS brewery_type
FROM brewery_records
"""


def normalize_values(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze text fields trimmed, collapsed and nulled when empty."""
    cols = ["name", "city", "state", "brewery_type"]
    return records.normalize_values(_records(spark, tables), cols).select(
        "id", "processing_date", "page", *cols
    )


LAST_LANDED_ROW_PER_DATE_AND_ID_SQL = """
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street, processing_date, page, ingestion_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY processing_date, id ORDER BY ingestion_date DESC NULLS LAST, page DESC NULLS LAST, id DESC NULLS LAST, name DESC NULLS LAST, brewery_type DESC NULLS LAST, address_1 DESC NULLS LAST, address_2 DESC NULLS LAST, address_3 DESC NULLS LAST, city DESC NULLS LAST, state_province DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST, phone DESC NULLS LAST, website_url DESC NULLS LAST, state DESC NULLS LAST, street DESC NULLS LAST, processing_date DESC NULLS LAST) AS rn
  FROM brewery_records
)
WHERE rn = 1
"""


def deduplicate(spark: SparkSession, tables: str) -> DataFrame:
    """One bronze row per date and id: the last one landed."""
    return history.deduplicate(_records(spark, tables))


STREAMED_SILVER_ROWS_SQL = """
WITH f AS (
  SELECT path, folder, page, modified_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS readable
  FROM page_files
), e AS (
  SELECT f.folder, json_extract(f.body, '$[' || r.i || ']') AS el
  FROM f, range(CASE WHEN f.readable THEN json_array_length(f.body)::BIGINT ELSE 0 END) r(i)
), k AS (
  SELECT *, coalesce(json_type(el) = 'OBJECT' AND coalesce(json_type(el, '$.id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.brewery_type') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_1') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_2') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_3') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.city') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state_province') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.postal_code') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.country') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.phone') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.website_url') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.street') IN ('VARCHAR', 'NULL'), true), false) AS good FROM e
)
SELECT el->>'$.id' AS id, el->>'$.name' AS name, el->>'$.state' AS state,
       el->>'$.brewery_type' AS brewery_type, folder AS processing_date
FROM k
WHERE good AND coalesce(regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND try_strptime(folder, '%Y-%m-%d') IS NOT NULL, false)
"""


def incremental_silver_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream landed page files into silver in two arrivals, with a restart
    between them, and read the silver rows back."""
    root = fresh_path(spark, "silver-stream")
    paths = StreamPaths(f"{root}/bronze", f"{root}/silver", f"{root}/quarantine", f"{root}/checkpoints")
    pages = _pages(spark, tables)
    ordered = pages.select("folder", "page", "body", "modified_at")
    middle = ordered.agg(F.median(F.unix_micros("modified_at"))).first()[0]
    first = ordered.where(F.unix_micros("modified_at") <= middle)
    second = ordered.where(F.unix_micros("modified_at") > middle)
    folders = [r[0] for r in pages.select("folder").distinct().collect()]
    for arrival in (first, second):
        land_pages(arrival, paths.bronze, folders, folder_col="folder", replace=False)
        run_incremental_silver(spark, paths)
    return read_incremental_silver(spark, paths.silver)


# --------------------------------------------------------------------------
# Gold
# --------------------------------------------------------------------------


def _gold_load(spark, tables, label, **kw) -> DataFrame:
    root = fresh_path(spark, label)
    return load_gold(_silver(spark, tables), f"{root}/gold", load_ts=LOAD_TS, **kw).rows


GOLD_OF_ALL_SILVER_DATES_SQL = """
SELECT state, brewery_type, count(*)::BIGINT AS brewery_count, processing_date AS processing_date, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS gold_load_date
FROM silver_breweries 
GROUP BY state, brewery_type, processing_date
"""


def gold_load_all_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Gold for every silver date, registered with column comments."""
    return _gold_load(spark, tables, "gold-all", mode="all", table_name="gold_breweries")


GOLD_OF_JAN_23_AND_24_SQL = """
SELECT state, brewery_type, count(*)::BIGINT AS brewery_count, processing_date AS processing_date, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS gold_load_date
FROM silver_breweries WHERE processing_date IN ('2024-01-23', '2024-01-24')
GROUP BY state, brewery_type, processing_date
"""


def gold_load_trailing(spark: SparkSession, tables: str) -> DataFrame:
    """Gold for the two silver days ending 2024-01-24."""
    return _gold_load(spark, tables, "gold-trailing", mode="trailing", as_of="2024-01-24", days=2)


GOLD_OF_JAN_18_SQL = """
SELECT state, brewery_type, count(*)::BIGINT AS brewery_count, processing_date AS processing_date, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS gold_load_date
FROM silver_breweries WHERE processing_date = '2024-01-18'
GROUP BY state, brewery_type, processing_date
"""


def gold_load_single_date(spark: SparkSession, tables: str) -> DataFrame:
    """Gold for silver 2024-01-18."""
    return _gold_load(spark, tables, "gold-date", mode="date", as_of="2024-01-18")


GOLD_POOLED_OVER_JAN_23_AND_24_SQL = """
SELECT state, brewery_type, count(*)::BIGINT AS brewery_count, '2024-01-24' AS processing_date, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS gold_load_date
FROM silver_breweries WHERE processing_date IN ('2024-01-23', '2024-01-24')
GROUP BY state, brewery_type
"""


def gold_load_pooled(spark: SparkSession, tables: str) -> DataFrame:
    """Counts pooled over the two silver days ending 2024-01-24."""
    return _gold_load(spark, tables, "gold-pooled", mode="trailing", as_of="2024-01-24", days=2, pooled=True)


GOLD_RESTAMPED_SQL = """
SELECT state, brewery_type, brewery_count, '2024-03-01' AS processing_date,
       TIMESTAMPTZ '2024-03-01 06:00:00+00' AS gold_load_date
FROM gold_counts
"""


def stamp_load(spark: SparkSession, tables: str) -> DataFrame:
    """Gold rows restamped with a new date and load instant."""
    out = stamp(_gold(spark, tables), "2024-03-01", "2024-03-01 06:00:00 UTC", ts_col="gold_load_date")
    return out.select(*GOLD_SCHEMA.fieldNames())


GOLD_OF_LATEST_LANDED_DATE_SQL = """
WITH p AS (
  SELECT processing_date, page, count(*)::BIGINT AS attempts,
         coalesce(bool_or(status_code = 200), false) AS succeeded,
         arg_max(body, {'t': requested_at, 'r': request_id}) FILTER (WHERE status_code = 200) AS body
  FROM page_responses GROUP BY processing_date, page
), pj AS (
  SELECT *, json_array_length(body)::BIGINT AS n_records FROM p
), en AS (
  SELECT processing_date, min(page) FILTER (WHERE succeeded AND n_records = 0) AS end_page
  FROM pj GROUP BY processing_date
), r AS (
  SELECT pj.*, en.end_page FROM pj JOIN en USING (processing_date)
), complete AS (
  SELECT processing_date FROM r GROUP BY processing_date
  HAVING count_if(page < end_page AND NOT succeeded) = 0 AND max(end_page) IS NOT NULL
), landed AS (
  SELECT r.processing_date AS folder, r.page, r.body FROM r JOIN complete USING (processing_date)
  WHERE page < end_page AND succeeded AND n_records > 0
), lf AS (
  SELECT folder, page, body FROM landed WHERE folder = (SELECT max(folder) FROM landed)
), e AS (
  SELECT lf.folder, r.i AS element_index, json_extract(lf.body, '$[' || r.i || ']') AS el
  FROM lf, range(CASE WHEN json_valid(lf.body) THEN json_array_length(lf.body)::BIGINT ELSE 0 END) r(i)
), k AS (
  SELECT *, coalesce(json_type(el) = 'OBJECT' AND coalesce(json_type(el, '$.id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.brewery_type') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_1') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_2') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_3') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.city') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state_province') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.postal_code') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.country') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.phone') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.website_url') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.street') IN ('VARCHAR', 'NULL'), true), false) AS good FROM e
)
SELECT nullif(el->>'$.state', '') AS state, el->>'$.brewery_type' AS brewery_type,
       count(*)::BIGINT AS brewery_count, folder AS processing_date, TIMESTAMPTZ '2024-03-01 00:00:00+00' AS gold_load_date
FROM k WHERE good
GROUP BY nullif(el->>'$.state', ''), el->>'$.brewery_type', folder
"""


def end_to_end_run(spark: SparkSession, tables: str) -> DataFrame:
    """Recorded responses through bronze, silver and gold to verified gold
    rows of the latest landed date."""
    root = fresh_path(spark, "pipeline")
    return run_pipeline(_responses(spark, tables), root, allow_partial=False, load_ts=LOAD_TS).gold


# --------------------------------------------------------------------------
# Tables and catalog
# --------------------------------------------------------------------------


SILVER_APPENDED_TWICE_SQL = """
SELECT id, name, nullif(state, '') AS state, brewery_type, processing_date, silver_load_date FROM silver_breweries
UNION ALL
SELECT id, name, nullif(state, '') AS state, brewery_type, processing_date, silver_load_date FROM silver_breweries
"""


def append_partitioned(spark: SparkSession, tables: str) -> DataFrame:
    """Append the silver rows twice to a table partitioned by date and state."""
    path = fresh_path(spark, "append-partitioned")
    silver = _silver(spark, tables).select(*SILVER_COLUMNS)
    for _ in range(2):
        sinks.append_partitioned(silver, path, SILVER_PARTITIONS)
    return sources.read_table(spark, path, SILVER_SCHEMA)


def _merge_batch(spark, tables) -> DataFrame:
    recs = _records(spark, tables)
    out = stamp(recs.select("id", "name", "state", "brewery_type", "processing_date", "city", "country"),
                F.col("processing_date"), LOAD_TS)
    return out.select(*SILVER_COLUMNS, "city", "country")


SILVER_THEN_RECORDS_WITH_CITY_SQL = """
SELECT id, name, state, brewery_type, processing_date, silver_load_date,
       NULL::VARCHAR AS city, NULL::VARCHAR AS country
FROM silver_breweries
UNION ALL
SELECT id, name, state, brewery_type, processing_date, TIMESTAMPTZ '2024-03-01 00:00:00+00', city, country
FROM brewery_records
"""


def append_merge_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows, then bronze rows with two more columns, in one table."""
    path = fresh_path(spark, "append-merge")
    sinks.append_merge_schema(_silver(spark, tables).select(*SILVER_COLUMNS), path, ["processing_date"])
    schema = sinks.append_merge_schema(_merge_batch(spark, tables), path, ["processing_date"])
    order = [*SILVER_COLUMNS, "city", "country"]
    return sources.read_table(spark, path, schema).select(*order)


GOLD_REPLACING_SILVER_SQL = """
SELECT state, brewery_type, brewery_count, processing_date, gold_load_date FROM gold_counts
"""


def overwrite_table(spark: SparkSession, tables: str) -> DataFrame:
    """A silver table overwritten by the gold rows, schema replaced."""
    path = fresh_path(spark, "overwrite")
    sinks.append_partitioned(_silver(spark, tables), path)
    sinks.overwrite_table(_gold(spark, tables), path, replace_schema=True)
    return sources.read_table(spark, path, GOLD_SCHEMA)


SILVER_WITH_REPLACED_DATES_SQL = """
SELECT id, name, nullif(state, '') AS state, brewery_type, processing_date, silver_load_date FROM silver_breweries
UNION ALL
SELECT id, name, nullif(state, '') AS state, brewery_type, processing_date, TIMESTAMPTZ '2024-03-01 00:00:00+00'
FROM brewery_records WHERE processing_date IN ('2024-01-25', '2024-01-26')
"""


def replace_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Silver plus a bronze batch, whose two dates are then replaced twice."""
    path = fresh_path(spark, "replace-dates")
    dates = ["2024-01-25", "2024-01-26"]
    batch = records.to_silver(sources.read_table_dates(_records(spark, tables), dates), LOAD_TS)
    sinks.append_partitioned(_silver(spark, tables).select(*SILVER_COLUMNS), path, SILVER_PARTITIONS)
    sinks.append_partitioned(batch, path, SILVER_PARTITIONS)
    for _ in range(2):
        sinks.replace_dates(batch, path, dates, partition_cols=SILVER_PARTITIONS)
    return sources.read_table(spark, path, SILVER_SCHEMA)


REGISTERED_SILVER_ROWS_PER_DATE_SQL = """
SELECT processing_date, count(*)::BIGINT AS rows FROM silver_breweries GROUP BY processing_date
"""


def register_table(spark: SparkSession, tables: str) -> DataFrame:
    """Silver written by date and state, registered by name (twice, the
    second time replacing the entry), and counted through the name."""
    path = fresh_path(spark, "registered-silver")
    sinks.append_partitioned(_silver(spark, tables).select(*SILVER_COLUMNS), path, SILVER_PARTITIONS)
    for _ in range(2):
        catalog.register_table(spark, "silver_registered", path, SILVER_SCHEMA, SILVER_PARTITIONS, replace=True)
    return aggregates.row_count(spark.table("silver_registered"))


GOLD_DESCRIPTIONS = {
    "state": "Region of the brewery",
    "brewery_type": "Kind of brewery",
    "brewery_count": "Rows per state and type",
    "processing_date": "Business date of the snapshot",
    "gold_load_date": "Instant the rows were written",
}


GOLD_COLUMN_DESCRIPTIONS_SQL = """
SELECT * FROM (VALUES
  ('state', 'Region of the brewery'),
  ('brewery_type', 'Kind of brewery'),
  ('brewery_count', 'Rows per state and type'),
  ('processing_date', 'Business date of the snapshot'),
  ('gold_load_date', 'Instant the rows were written')
) t(column_name, comment)
"""


def comment_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Gold registered with a description per column, read back."""
    path = fresh_path(spark, "commented-gold")
    sinks.append_partitioned(_gold(spark, tables), path, ["processing_date"])
    catalog.register_table(spark, "gold_commented", path, GOLD_SCHEMA, ["processing_date"], GOLD_DESCRIPTIONS, replace=True)
    return catalog.column_comments(spark, "gold_commented")


# --------------------------------------------------------------------------
# Reading by date and history
# --------------------------------------------------------------------------


SILVER_OF_LISTED_DATES_SQL = """
SELECT id, name, state, brewery_type, processing_date, silver_load_date
FROM silver_breweries
WHERE processing_date IN ('2024-01-12', '2024-01-14', '2030-01-01')
"""


def read_table_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows of a list of dates, one of them absent."""
    return sources.read_table_dates(_silver(spark, tables), ["2024-01-12", "2024-01-14", "2030-01-01"])


SILVER_OF_NAMED_PARTITIONS_SQL = """
SELECT id, name, state, brewery_type, processing_date, silver_load_date
FROM silver_breweries
WHERE processing_date IN ('2024-01-12', '2024-01-15', '2029-12-31')
"""


def read_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows of named dates, warning about the absent one."""
    return sources.read_partitions(_silver(spark, tables), ["2024-01-12", "2024-01-12", "2024-01-15", "2029-12-31"])


SILVER_OF_THREE_DAYS_TO_JAN_20_SQL = """
SELECT id, name, state, brewery_type, processing_date, silver_load_date
FROM silver_breweries
WHERE processing_date IN ('2024-01-18', '2024-01-19', '2024-01-20')
"""


def trailing_days(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows of the three days ending 2024-01-20."""
    return sources.read_table_dates(_silver(spark, tables), date_window("2024-01-20", 3))


GOLD_OF_JAN_5_SQL = """
SELECT state, brewery_type, brewery_count, processing_date, gold_load_date
FROM gold_counts
WHERE processing_date = '2024-01-05'
"""


def single_date(spark: SparkSession, tables: str) -> DataFrame:
    """Gold rows of 2024-01-05."""
    return sources.read_table_dates(_gold(spark, tables), ["2024-01-05"])


ROWS_AND_DATES_PER_LOAD_SQL = """
SELECT silver_load_date, count(*)::BIGINT AS rows, count(DISTINCT processing_date)::BIGINT AS dates,
       min(processing_date) AS min_date, max(processing_date) AS max_date
FROM silver_breweries
GROUP BY silver_load_date
"""


def load_history(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and dates of each silver load."""
    return history.load_history(_silver(spark, tables))


SILVER_LOADED_BY_JAN_15_SQL = """
SELECT id, name, state, brewery_type, processing_date, silver_load_date
FROM silver_breweries
WHERE silver_load_date <= TIMESTAMPTZ '2024-01-15 00:00:00+00'
"""


def read_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Silver as it stood at 2024-01-15 00:00 UTC."""
    return history.read_as_of(_silver(spark, tables), "2024-01-15 00:00:00 UTC")


SILVER_THEN_GOLD_ROWS_SQL = """
SELECT id, name, state, brewery_type, processing_date, silver_load_date,
       NULL::BIGINT AS brewery_count, NULL::TIMESTAMPTZ AS gold_load_date
FROM silver_breweries
UNION ALL
SELECT NULL, NULL, state, brewery_type, processing_date, NULL, brewery_count, gold_load_date
FROM gold_counts
"""


def union_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Silver and gold rows stacked by column name."""
    return unions.union_by_name([_silver(spark, tables), _gold(spark, tables)])


CHANGES_BETWEEN_SNAPSHOTS_SQL = """
WITH d AS (SELECT DISTINCT processing_date FROM brewery_records),
l AS (SELECT processing_date, lag(processing_date) OVER (ORDER BY processing_date) AS prev FROM d),
v AS (
  SELECT processing_date, id,
         list_sort(list(DISTINCT {'n': name, 't': brewery_type, 's': state})) AS ver
  FROM brewery_records GROUP BY processing_date, id
),
cur AS (SELECT v.processing_date, l.prev, v.id, v.ver FROM v JOIN l USING (processing_date) WHERE l.prev IS NOT NULL),
old AS (SELECT l.processing_date, l.prev, v.id, v.ver FROM v JOIN l ON v.processing_date = l.prev)
SELECT coalesce(cur.processing_date, old.processing_date) AS processing_date,
       coalesce(cur.prev, old.prev) AS previous_date,
       coalesce(cur.id, old.id) AS id,
       CASE WHEN old.id IS NULL THEN 'added' WHEN cur.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur FULL OUTER JOIN old ON cur.processing_date = old.processing_date AND cur.id = old.id
WHERE old.id IS NULL OR cur.id IS NULL OR cur.ver IS DISTINCT FROM old.ver
"""


def snapshot_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Breweries added, removed or changed between bronze snapshots."""
    return history.snapshot_changes(_records(spark, tables))


LATE_LANDINGS_PER_DATE_SQL = """
WITH r AS (
  SELECT *, date_diff('day', processing_date::DATE, timezone('America/Sao_Paulo', ingestion_date)::DATE) AS lag
  FROM brewery_records
)
SELECT processing_date, count(*)::BIGINT AS rows, min(ingestion_date) AS first_ingestion,
       max(ingestion_date) AS last_ingestion, count_if(lag > 0)::BIGINT AS late_rows,
       coalesce(max(lag) FILTER (WHERE lag > 0), 0)::INTEGER AS max_lag_days
FROM r GROUP BY processing_date
"""


def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    """Records landed after their business date, per bronze date."""
    return history.late_arrival_report(_records(spark, tables), ZONE)


GOLD_COUNTS_JAN_3_VS_JAN_4_SQL = """
SELECT state, brewery_type,
       coalesce(sum(brewery_count) FILTER (WHERE processing_date = '2024-01-03'), 0)::BIGINT AS count_a,
       coalesce(sum(brewery_count) FILTER (WHERE processing_date = '2024-01-04'), 0)::BIGINT AS count_b,
       (coalesce(sum(brewery_count) FILTER (WHERE processing_date = '2024-01-04'), 0)
        - coalesce(sum(brewery_count) FILTER (WHERE processing_date = '2024-01-03'), 0))::BIGINT AS delta
FROM gold_counts WHERE processing_date IN ('2024-01-03', '2024-01-04')
GROUP BY state, brewery_type
"""


def count_changes_between_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Gold counts of 2024-01-03 and 2024-01-04 side by side."""
    return history.count_changes_between_dates(_gold(spark, tables), "2024-01-03", "2024-01-04")


LATEST_VERSION_PER_BREWERY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY processing_date DESC NULLS LAST, ingestion_date DESC NULLS LAST, page DESC NULLS LAST, id DESC NULLS LAST, name DESC NULLS LAST, brewery_type DESC NULLS LAST, address_1 DESC NULLS LAST, address_2 DESC NULLS LAST, address_3 DESC NULLS LAST, city DESC NULLS LAST, state_province DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST, phone DESC NULLS LAST, website_url DESC NULLS LAST, state DESC NULLS LAST, street DESC NULLS LAST) AS rn,
         min(processing_date) OVER (PARTITION BY id) AS first_seen,
         max(processing_date) OVER (PARTITION BY id) AS last_seen
  FROM brewery_records
), seen AS (
  SELECT id, count(DISTINCT processing_date)::BIGINT AS dates_seen FROM brewery_records GROUP BY id
)
SELECT r.id, r.name, r.brewery_type, r.state, r.city, r.country, r.first_seen, r.last_seen, s.dates_seen
FROM ranked r JOIN seen s USING (id)
WHERE r.rn = 1
"""


def current_breweries(spark: SparkSession, tables: str) -> DataFrame:
    """The latest version of every brewery across bronze snapshots."""
    return history.current_breweries(_records(spark, tables))


# --------------------------------------------------------------------------
# Checks
# --------------------------------------------------------------------------


SILVER_COLUMN_PRESENCE_SQL = """
SELECT 'silver' AS layer, 'column_present' AS check_name, r.name AS subject, 'warn' AS severity,
       (c.column_name IS NOT NULL)::BIGINT AS observed, c.column_name IS NOT NULL AS passed
FROM (VALUES ('id'), ('name'), ('state'), ('brewery_type'), ('processing_date'), ('silver_load_date'), ('ingestion_date')) r(name)
LEFT JOIN information_schema.columns c ON c.table_name = 'silver_breweries' AND c.column_name = r.name
"""


def check_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Required silver columns, one report row each."""
    required = [*SILVER_COLUMNS, "ingestion_date"]
    return quality.check_columns(_silver(spark, tables), required, "silver", "warn")


GOLD_KEY_REPEATS_SQL = """
SELECT 'gold' AS layer, 'unique' AS check_name, 'state,brewery_type,processing_date' AS subject,
       'error' AS severity, count(*)::BIGINT AS observed, count(*) = 0 AS passed
FROM (SELECT 1 FROM gold_counts GROUP BY state, brewery_type, processing_date HAVING count(*) > 1)
"""


def check_unique(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the gold key repeats."""
    return quality.check_unique(_gold(spark, tables))


SILVER_LOAD_OF_JAN_19_RULES_SQL = """
WITH load AS (
  SELECT * FROM silver_breweries
  WHERE silver_load_date = (SELECT max(silver_load_date) FROM silver_breweries WHERE processing_date = '2024-01-19')
)
SELECT 'silver' AS layer, 'date_matches' AS check_name, '2024-01-19' AS subject, 'error' AS severity,
       count_if(processing_date IS NULL OR processing_date <> '2024-01-19')::BIGINT AS observed,
       count_if(processing_date IS NULL OR processing_date <> '2024-01-19') = 0 AS passed
FROM load
UNION ALL
SELECT 'silver', 'load_stamp_present', '2024-01-19', 'error',
       count_if(silver_load_date IS NULL)::BIGINT, count_if(silver_load_date IS NULL) = 0
FROM load
"""


def check_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Date and stamp rules over the silver load of 2024-01-19."""
    return quality.check_rows(_silver(spark, tables), "2024-01-19")


GOLD_ROWS_OF_EXPECTED_DATES_SQL = """
SELECT 'gold' AS layer, 'has_data' AS check_name, d.date AS subject, 'error' AS severity,
       count(g.processing_date)::BIGINT AS observed, count(g.processing_date) > 0 AS passed
FROM (VALUES ('2024-01-09'), ('2024-01-10'), ('2024-01-11'), ('2024-01-12')) d(date)
LEFT JOIN gold_counts g ON g.processing_date = d.date
GROUP BY d.date
"""


def check_has_data(spark: SparkSession, tables: str) -> DataFrame:
    """Whether gold has rows for each of four dates."""
    return quality.check_has_data(_gold(spark, tables), ["2024-01-09", "2024-01-10", "2024-01-11", "2024-01-12"])


BRONZE_FEB_10_CHECKS_SQL = """
WITH f AS (
  SELECT path, folder, page, modified_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS readable
  FROM page_files
), e AS (
  SELECT f.path, f.folder, f.page, f.modified_at, r.i AS element_index,
         json_extract(f.body, '$[' || r.i || ']') AS el
  FROM f, range(CASE WHEN f.readable THEN json_array_length(f.body)::BIGINT ELSE 0 END) r(i)
), k AS (
  SELECT *, coalesce(json_type(el) = 'OBJECT' AND coalesce(json_type(el, '$.id') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.name') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.brewery_type') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_1') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_2') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.address_3') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.city') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state_province') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.postal_code') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.country') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true) AND coalesce(json_type(el, '$.phone') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.website_url') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.state') IN ('VARCHAR', 'NULL'), true) AND coalesce(json_type(el, '$.street') IN ('VARCHAR', 'NULL'), true), false) AS good FROM e
),
g AS (SELECT * FROM k WHERE good AND folder = '2024-02-10'),
checks AS (
SELECT 'bronze' AS layer, 'has_data' AS check_name, '2024-02-10' AS subject, 'error' AS severity,
       count(*) AS observed, count(*) > 0 AS passed FROM g
UNION ALL
SELECT 'bronze', 'column_present', 'id', 'warn', count_if(list_contains(json_keys(el), 'id')) > 0, count_if(list_contains(json_keys(el), 'id')) > 0 FROM g
UNION ALL
SELECT 'bronze', 'column_present', 'name', 'warn', count_if(list_contains(json_keys(el), 'name')) > 0, count_if(list_contains(json_keys(el), 'name')) > 0 FROM g
UNION ALL
SELECT 'bronze', 'column_present', 'brewery_type', 'warn', count_if(list_contains(json_keys(el), 'brewery_type')) > 0, count_if(list_contains(json_keys(el), 'brewery_type')) > 0 FROM g
UNION ALL
SELECT 'bronze', 'column_present', 'state', 'warn', count_if(list_contains(json_keys(el), 'state')) > 0, count_if(list_contains(json_keys(el), 'state')) > 0 FROM g
UNION ALL
SELECT 'bronze', 'duplicate_keys', 'id', 'warn', count(*), count(*) = 0
FROM (SELECT 1 FROM g GROUP BY el->>'$.id' HAVING count(*) > 1)
UNION ALL
SELECT 'bronze', 'row_count', '2024-02-10', 'info', count(*), true FROM g
)
SELECT layer, check_name, subject, severity, observed::BIGINT AS observed, passed FROM checks
"""


def verify_bronze(spark: SparkSession, tables: str, as_of: str = "2024-02-10") -> DataFrame:
    """Checks of bronze 2024-02-10."""
    recs = bronze_records_for_checks(_pages(spark, tables), as_of)
    return quality.verify_bronze(recs, as_of, REQUIRED_RECORD_FIELDS)


SILVER_JAN_18_CHECKS_SQL = """
SELECT 'silver' AS layer, 'column_present' AS check_name, r.name AS subject, 'warn' AS severity,
       (c.column_name IS NOT NULL)::BIGINT AS observed, c.column_name IS NOT NULL AS passed
FROM (VALUES ('id'), ('name'), ('state'), ('brewery_type'), ('processing_date'), ('silver_load_date')) r(name)
LEFT JOIN information_schema.columns c ON c.table_name = 'silver_breweries' AND c.column_name = r.name
UNION ALL
SELECT 'silver', 'row_count', '2024-01-18', 'info', count(*)::BIGINT, true
FROM silver_breweries WHERE processing_date = '2024-01-18'
UNION ALL
SELECT 'silver', 'duplicate_keys', 'id', 'warn', count(*)::BIGINT, count(*) = 0
FROM (SELECT 1 FROM silver_breweries WHERE processing_date = '2024-01-18' GROUP BY id HAVING count(*) > 1)
"""


def verify_silver(spark: SparkSession, tables: str, as_of: str = "2024-01-18") -> DataFrame:
    """Checks of silver 2024-01-18."""
    silver = _silver(spark, tables)
    _show(f"silver {as_of}", sources.read_table_dates(silver, [as_of]))
    return quality.verify_silver(silver, as_of)


GOLD_JAN_5_CHECKS_SQL = """
SELECT 'gold' AS layer, 'column_present' AS check_name, r.name AS subject, 'error' AS severity,
       (c.column_name IS NOT NULL)::BIGINT AS observed, c.column_name IS NOT NULL AS passed
FROM (VALUES ('state'), ('brewery_type'), ('brewery_count'), ('processing_date'), ('gold_load_date')) r(name)
LEFT JOIN information_schema.columns c ON c.table_name = 'gold_counts' AND c.column_name = r.name
UNION ALL
SELECT 'gold', 'has_data', '2024-01-05', 'error', count(*)::BIGINT, count(*) > 0
FROM gold_counts WHERE processing_date = '2024-01-05'
UNION ALL
SELECT 'gold', 'row_count', '2024-01-05', 'info', count(*)::BIGINT, true
FROM gold_counts WHERE processing_date = '2024-01-05'
UNION ALL
SELECT 'gold', 'unique', 'state,brewery_type,processing_date', 'error', count(*)::BIGINT, count(*) = 0
FROM (SELECT 1 FROM gold_counts WHERE processing_date = '2024-01-05'
      GROUP BY state, brewery_type, processing_date HAVING count(*) > 1)
"""


def verify_gold(spark: SparkSession, tables: str, as_of: str = "2024-01-05") -> DataFrame:
    """Checks of gold 2024-01-05."""
    gold = _gold(spark, tables)
    _show(f"gold {as_of}", sources.read_table_dates(gold, [as_of]))
    return quality.verify_gold(gold, as_of)


ALL_LAYER_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({sql})" for sql in (BRONZE_FEB_10_CHECKS_SQL, SILVER_JAN_18_CHECKS_SQL, GOLD_JAN_5_CHECKS_SQL)
)


def verify_layers(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze, silver and gold checks in one report."""
    return all_layers(
        _pages(spark, tables), "2024-02-10", _silver(spark, tables), "2024-01-18", _gold(spark, tables), "2024-01-05"
    )


# --------------------------------------------------------------------------
# Further reports
# --------------------------------------------------------------------------


TYPE_SHARE_PER_STATE_SQL = """
WITH g AS (
  SELECT processing_date, state, brewery_type, sum(brewery_count)::BIGINT AS brewery_count
  FROM gold_counts GROUP BY processing_date, state, brewery_type
)
SELECT processing_date, state, brewery_type, brewery_count,
       sum(brewery_count) OVER (PARTITION BY processing_date, state)::BIGINT AS region_total,
       brewery_count / sum(brewery_count) OVER (PARTITION BY processing_date, state) AS share
FROM g
"""


def brewery_type_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each brewery type within its state and date, from gold."""
    return aggregates.type_mix(_gold(spark, tables))


GOLD_COUNT_TREND_SQL = """
WITH g AS (
  SELECT processing_date, state, brewery_type, coalesce(sum(brewery_count), 0)::BIGINT AS n
  FROM gold_counts GROUP BY processing_date, state, brewery_type
), d AS (
  SELECT processing_date, lag(processing_date) OVER (ORDER BY processing_date) AS previous_date
  FROM (SELECT DISTINCT processing_date FROM gold_counts WHERE processing_date IS NOT NULL)
), groups AS (
  SELECT processing_date, state, brewery_type FROM g
  UNION
  SELECT d.processing_date, g.state, g.brewery_type FROM g JOIN d ON g.processing_date = d.previous_date
)
SELECT k.processing_date, k.state, k.brewery_type, coalesce(g.n, 0) AS brewery_count, d.previous_date,
       CASE WHEN d.previous_date IS NOT NULL THEN coalesce(p.n, 0) END AS previous_count,
       CASE WHEN d.previous_date IS NOT NULL THEN coalesce(g.n, 0) - coalesce(p.n, 0) END AS change
FROM groups k JOIN d ON d.processing_date = k.processing_date
LEFT JOIN g ON g.processing_date = k.processing_date
           AND g.state IS NOT DISTINCT FROM k.state AND g.brewery_type IS NOT DISTINCT FROM k.brewery_type
LEFT JOIN g p ON p.processing_date = d.previous_date
             AND p.state IS NOT DISTINCT FROM k.state AND p.brewery_type IS NOT DISTINCT FROM k.brewery_type
"""


def state_type_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Gold counts per state and type against the previous gold date."""
    return history.count_trend(_gold(spark, tables))


COUNT_CHANGE_CAUSES_SQL = f"""
WITH d AS (
  SELECT processing_date, lag(processing_date) OVER (ORDER BY processing_date) AS previous_date
  FROM (SELECT DISTINCT processing_date FROM brewery_records)
), n AS (
  SELECT processing_date, nullif(state, '') AS state, brewery_type, count(*) AS n FROM brewery_records GROUP BY ALL
), i AS (
  SELECT processing_date, id, nullif(state, '') AS state, brewery_type FROM ({LAST_LANDED_ROW_PER_DATE_AND_ID_SQL})
), a AS (
  SELECT d.processing_date, i.id, i.state, i.brewery_type FROM i JOIN d USING (processing_date)
  WHERE d.previous_date IS NOT NULL
), b AS (
  SELECT d.processing_date, i.id, i.state, i.brewery_type FROM i JOIN d ON i.processing_date = d.previous_date
), x AS (
  SELECT d.processing_date, n.state, n.brewery_type, 0 AS before, n.n AS after,
         0 AS appeared, 0 AS disappeared, 0 AS moved_in, 0 AS moved_out, n.n AS repeats
  FROM n JOIN d USING (processing_date) WHERE d.previous_date IS NOT NULL
  UNION ALL
  SELECT d.processing_date, n.state, n.brewery_type, n.n, 0, 0, 0, 0, 0, -n.n
  FROM n JOIN d ON n.processing_date = d.previous_date
  UNION ALL
  SELECT a.processing_date, a.state, a.brewery_type, 0, 0, (b.id IS NULL)::INT, 0,
         (b.id IS NOT NULL AND (a.state, a.brewery_type) IS DISTINCT FROM (b.state, b.brewery_type))::INT, 0, -1
  FROM a LEFT JOIN b ON a.processing_date = b.processing_date AND a.id = b.id
  UNION ALL
  SELECT b.processing_date, b.state, b.brewery_type, 0, 0, 0, (a.id IS NULL)::INT, 0,
         (a.id IS NOT NULL AND (a.state, a.brewery_type) IS DISTINCT FROM (b.state, b.brewery_type))::INT, 1
  FROM b LEFT JOIN a ON a.processing_date = b.processing_date AND a.id = b.id
)
SELECT x.processing_date, d.previous_date, x.state, x.brewery_type,
       sum(before)::BIGINT AS count_before, sum(after)::BIGINT AS count_after,
       sum(appeared)::BIGINT AS appeared, sum(disappeared)::BIGINT AS disappeared,
       sum(moved_in)::BIGINT AS moved_in, sum(moved_out)::BIGINT AS moved_out, sum(repeats)::BIGINT AS repeats_change
FROM x JOIN d USING (processing_date)
GROUP BY ALL
"""


def explain_count_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Why the counts per state and type changed between bronze snapshots.

    An empty state counts as missing, as it does in the gold table."""
    records = _records(spark, tables).withColumn("state", F.nullif("state", F.lit("")))
    return history.explain_count_changes(records)


STALE_PAGE_FILES_SQL = """
WITH n AS (
  SELECT folder, arg_max(run_id, {'t': started_at, 'r': run_id}) AS run_id, max(started_at) AS landing_started
  FROM page_writes GROUP BY folder
)
SELECT p.folder, p.path, p.page, p.modified_at, n.landing_started
FROM page_files p JOIN n USING (folder)
WHERE NOT EXISTS (
  SELECT 1 FROM page_writes w WHERE w.folder = p.folder AND w.path = p.path AND w.run_id = n.run_id
)
"""


def stale_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Landed page files left behind by an earlier landing of their folder."""
    return page_files.stale_pages(_pages(spark, tables), _read(spark, tables, "page_writes"))


STATES_MISSING_SINCE_PREVIOUS_DATE_SQL = """
WITH t AS (
  SELECT processing_date, state, sum(brewery_count)::BIGINT AS previous_count
  FROM gold_counts GROUP BY processing_date, state
), d AS (
  SELECT processing_date, lag(processing_date) OVER (ORDER BY processing_date) AS previous_date
  FROM (SELECT DISTINCT processing_date FROM gold_counts)
)
SELECT d.processing_date, d.previous_date, p.state, p.previous_count
FROM d JOIN t p ON p.processing_date = d.previous_date
WHERE NOT EXISTS (
  SELECT 1 FROM t c WHERE c.processing_date = d.processing_date AND c.state IS NOT DISTINCT FROM p.state
)
"""


def state_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """States with gold rows on the previous date and none on a date."""
    return history.coverage_gaps(_gold(spark, tables))


BREWERY_VERSION_STRETCHES_SQL = f"""
WITH d AS (
  SELECT processing_date, row_number() OVER (ORDER BY processing_date) AS n
  FROM (SELECT DISTINCT processing_date FROM brewery_records)
), v AS (
  SELECT id, name, brewery_type, state, city, processing_date, n,
         n - row_number() OVER (PARTITION BY id, name, brewery_type, state, city ORDER BY n) AS stretch
  FROM ({LAST_LANDED_ROW_PER_DATE_AND_ID_SQL}) JOIN d USING (processing_date)
)
SELECT id, name, brewery_type, state, city, min(processing_date) AS valid_from, max(processing_date) AS valid_to,
       max(n) = (SELECT count(*) FROM d) AS is_current
FROM v GROUP BY id, name, brewery_type, state, city, stretch
"""


def brewery_history(spark: SparkSession, tables: str) -> DataFrame:
    """The successive versions of each brewery and the snapshots they held for."""
    return history.version_history(_records(spark, tables))


REPEATED_ID_CAUSES_SQL = """
WITH r AS (
  SELECT b.processing_date, b.id, b.page, b AS whole, (
    SELECT arg_max(w.run_id, {'t': w.started_at, 'r': w.run_id}) FROM page_writes w
    WHERE w.folder = b.processing_date AND w.page = b.page AND w.started_at <= b.ingestion_date
  ) AS run
  FROM brewery_records b
), g AS (
  SELECT processing_date, id, count(*) AS records, count(*) - count(DISTINCT whole) AS exact_copies,
         count(DISTINCT coalesce(run, '')) - 1 AS landed_again
  FROM r GROUP BY processing_date, id HAVING count(*) > 1
), p AS (
  SELECT DISTINCT processing_date, id, coalesce(run, '') AS run, page FROM r
), q AS (
  SELECT a.processing_date, a.id, count(*) AS paging_repeats
  FROM p a JOIN p b ON a.processing_date = b.processing_date AND a.id = b.id AND a.run = b.run AND b.page = a.page - 1
  GROUP BY a.processing_date, a.id
)
SELECT processing_date, id, records, exact_copies, landed_again, coalesce(paging_repeats, 0) AS paging_repeats,
       records - 1 - exact_copies - landed_again - coalesce(paging_repeats, 0) AS other_repeats
FROM g LEFT JOIN q USING (processing_date, id)
"""


def duplicate_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Ids repeated within a bronze date, with the repeats split by cause."""
    return repeats.duplicate_sources(_records(spark, tables), _read(spark, tables, "page_writes"))


ONE_SILVER_LOAD_PER_DATE_SQL = """
WITH l AS (
  SELECT processing_date, silver_load_date, list_sort(list(DISTINCT id)) AS ids
  FROM silver_breweries GROUP BY processing_date, silver_load_date
), m AS (
  SELECT processing_date, silver_load_date,
         coalesce(max(processing_date) OVER (PARTITION BY silver_load_date, ids) > processing_date, false) AS mislabelled
  FROM l
), k AS (
  SELECT processing_date, silver_load_date
  FROM m QUALIFY row_number() OVER (PARTITION BY processing_date ORDER BY mislabelled, silver_load_date DESC) = 1
)
SELECT id, name, nullif(state, '') AS state, brewery_type, processing_date, silver_load_date
FROM silver_breweries JOIN k USING (processing_date, silver_load_date)
"""


def repair_silver_loads(spark: SparkSession, tables: str) -> DataFrame:
    """The silver table with repeated and mislabelled loads left out."""
    root = fresh_path(spark, "repair")
    return repair_silver(_silver(spark, tables), f"{root}/silver", f"{root}/gold", LOAD_TS).rows


GOLD_AFTER_TWO_APPENDED_LOADS_SQL = f"""
SELECT state, brewery_type, count(*) * loads AS brewery_count, processing_date, gold_load_date
FROM ({SILVER_OF_LATEST_SNAPSHOT_SQL}),
     (VALUES (1, TIMESTAMPTZ '2024-03-01 00:00:00+00'), (2, TIMESTAMPTZ '2024-03-02 00:00:00+00')) t(loads, gold_load_date)
GROUP BY state, brewery_type, processing_date, loads, gold_load_date
"""


def append_layer_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Gold after the latest snapshot was appended to silver and gold twice,
    each load counting all silver rows of its date."""
    root = fresh_path(spark, "append-loads")
    for load_ts in (LOAD_TS, "2024-03-02 00:00:00 UTC"):
        silver = load_silver(
            _pages(spark, tables), f"{root}/silver", f"{root}/quarantine", load_ts=load_ts, write_mode="append"
        )
        gold = load_gold(
            silver.rows, f"{root}/gold", "date", as_of=silver.dates[0], load_ts=load_ts, write_mode="append"
        )
    return gold.rows


def verify_date(spark: SparkSession, tables: str, as_of: str = "2024-02-11") -> DataFrame:
    """Load one bronze date into silver and gold, then check the three layers
    and that they agree.  Failed error checks are logged."""
    root = fresh_path(spark, "verify-date")
    pages = _pages(spark, tables)
    silver = load_silver(pages, f"{root}/silver", f"{root}/quarantine", "date", as_of, load_ts=LOAD_TS).rows
    gold = load_gold(silver, f"{root}/gold", "date", as_of, load_ts=LOAD_TS).rows
    report = check_date(pages, silver, gold, as_of)
    for row in quality.failed_errors(report).collect():
        log.error("failed: %s", row)
    return report


GOLD_AFTER_CATCHING_UP_SQL = f"""
WITH loads AS (
  SELECT folder AS processing_date,
         CASE WHEN max(modified_at) > TIMESTAMPTZ '2024-02-10 00:00:00+00' THEN TIMESTAMPTZ '2024-03-01 00:00:00+00'
              ELSE TIMESTAMPTZ '2024-02-10 00:00:00+00' END AS gold_load_date
  FROM page_files GROUP BY folder
)
SELECT nullif(state, '') AS state, brewery_type, count(*) AS brewery_count, processing_date, gold_load_date
FROM ({STREAMED_SILVER_ROWS_SQL}) JOIN loads USING (processing_date)
GROUP BY ALL
"""


def catch_up_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Gold after two runs that each load the dates with new page files: one on
    2024-02-10, one after all files had landed."""
    root = fresh_path(spark, "catch-up")
    pages, first = _pages(spark, tables), "2024-02-10 00:00:00 UTC"
    catch_up(pages.where(F.col("modified_at") <= F.lit(as_timestamp(first))), root, first)
    return catch_up(pages, root, LOAD_TS).gold


SILVER_AS_OF_JAN_19_SQL = """
WITH latest AS (
  SELECT processing_date, max(silver_load_date) AS silver_load_date
  FROM silver_breweries WHERE silver_load_date <= TIMESTAMPTZ '2024-01-19 00:00:00+00'
  GROUP BY processing_date
)
SELECT id, name, nullif(state, '') AS state, brewery_type, processing_date, silver_load_date
FROM silver_breweries JOIN latest USING (processing_date, silver_load_date)
"""


def restore_silver(spark: SparkSession, tables: str) -> DataFrame:
    """The silver table after all its loads, rolled back to the start of 2024-01-19."""
    root = fresh_path(spark, "restore")
    silver, history, gold = f"{root}/silver", f"{root}/history", f"{root}/gold"
    load_with_history(_silver(spark, tables), silver, history)
    load_gold(sources.read_table(spark, silver, SILVER_SCHEMA), gold, load_ts=LOAD_TS)
    return roll_back_silver(spark, silver, history, gold, "2024-01-19 00:00:00 UTC", LOAD_TS).rows


GOLD_OF_FETCHED_PAGES_SQL = f"""
WITH latest AS (
  SELECT processing_date, page, arg_max(body, {{'t': requested_at, 'r': request_id}}) AS body
  FROM page_responses WHERE status_code = 200 GROUP BY processing_date, page
), ends AS (
  SELECT processing_date, min(page) FILTER (WHERE json_array_length(body) = 0) AS end_page
  FROM latest GROUP BY processing_date
), page_files AS (
  SELECT '' AS path, processing_date AS folder, page, NULL AS modified_at, body
  FROM latest JOIN ends USING (processing_date) WHERE end_page IS NULL OR page < end_page
)
SELECT nullif(state, '') AS state, brewery_type, count(*) AS brewery_count, processing_date
FROM ({STREAMED_SILVER_ROWS_SQL})
GROUP BY ALL
"""


def live_gold_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The gold counts kept while the response log streams in, once all of it
    has been read."""
    root = fresh_path(spark, "live-counts")
    # A pattern, since a stream does not take the path of a single file.
    run_live_counts(spark, f"{tables}/page_responses*.parquet", root)
    return read_live_counts(spark, root)
