"""Every query with reference SQL equals that SQL, run by DuckDB over the
same tables, at two scales and on the table copy with nulls and repeats."""

import pytest

from compare import assert_same, data_dir
from strata import runs

CASES = [
    (runs.group_count, runs.ROWS_PER_DATE_STATE_TYPE_SQL),
    (runs.row_count, runs.ROWS_PER_DATE_SQL),
    (runs.duplicate_keys, runs.REPEATED_DATE_IDS_SQL),
    (runs.duplicate_key_count, runs.REPEATED_IDS_PER_DATE_SQL),
    (runs.null_profile, runs.MISSING_PER_RECORD_COLUMN_SQL),
    (runs.top_values, runs.TOP_STATES_AND_TYPES_SQL),
    (runs.preview, runs.FIRST_TEN_SILVER_ROWS_SQL),
    (runs.cardinality_profile, runs.DISTINCT_PER_RECORD_COLUMN_SQL),
    (runs.detect_outliers, runs.LATITUDE_OUTLIERS_PER_COUNTRY_SQL),
    (runs.load_history, runs.ROWS_AND_DATES_PER_LOAD_SQL),
    (runs.read_as_of, runs.SILVER_LOADED_BY_JAN_15_SQL),
    (runs.read_table_dates, runs.SILVER_OF_LISTED_DATES_SQL),
    (runs.read_partitions, runs.SILVER_OF_NAMED_PARTITIONS_SQL),
    (runs.trailing_days, runs.SILVER_OF_THREE_DAYS_TO_JAN_20_SQL),
    (runs.single_date, runs.GOLD_OF_JAN_5_SQL),
    (runs.union_by_name, runs.SILVER_THEN_GOLD_ROWS_SQL),
    (runs.business_date, runs.REQUEST_BUSINESS_AND_UTC_DATES_SQL),
    (runs.valid_date_label, runs.FOLDER_LABEL_VALIDITY_SQL),
    (runs.list_snapshots, runs.FILES_PER_FOLDER_SQL),
    (runs.latest_snapshot, runs.FILES_OF_LATEST_SNAPSHOT_SQL),
    (runs.stamp_load, runs.GOLD_RESTAMPED_SQL),
    (runs.to_silver, runs.RECORDS_AS_SILVER_SQL),
    (runs.to_silver_wide, runs.RECORDS_AS_WIDE_SILVER_SQL),
    (runs.normalize_values, runs.RECORDS_WITH_CLEAN_TEXT_SQL),
    (runs.deduplicate, runs.LAST_LANDED_ROW_PER_DATE_AND_ID_SQL),
    (runs.check_columns, runs.SILVER_COLUMN_PRESENCE_SQL),
    (runs.check_unique, runs.GOLD_KEY_REPEATS_SQL),
    (runs.check_rows, runs.SILVER_LOAD_OF_JAN_19_RULES_SQL),
    (runs.check_has_data, runs.GOLD_ROWS_OF_EXPECTED_DATES_SQL),
    (runs.verify_silver, runs.SILVER_JAN_18_CHECKS_SQL),
    (runs.verify_gold, runs.GOLD_JAN_5_CHECKS_SQL),
    (runs.profile_silver, runs.SILVER_JAN_18_COLUMN_PROFILE_SQL),
    (runs.profile_gold, runs.GOLD_JAN_5_COLUMN_PROFILE_SQL),
    (runs.snapshot_changes, runs.CHANGES_BETWEEN_SNAPSHOTS_SQL),
    (runs.explain_count_changes, runs.COUNT_CHANGE_CAUSES_SQL),
    (runs.late_arrival_report, runs.LATE_LANDINGS_PER_DATE_SQL),
    (runs.fetch_retry_report, runs.REQUEST_OUTCOMES_PER_DATE_SQL),
    (runs.null_profile_by_date, runs.MISSING_PER_SILVER_DATE_AND_COLUMN_SQL),
    (runs.count_changes_between_dates, runs.GOLD_COUNTS_JAN_3_VS_JAN_4_SQL),
    (runs.current_breweries, runs.LATEST_VERSION_PER_BREWERY_SQL),
    (runs.paged_api_source, runs.PAGES_OF_EACH_EXTRACT_SQL),
    (runs.ingest_summary, runs.LANDED_PAGES_AND_RECORDS_PER_DATE_SQL),
    (runs.bronze_load, runs.LANDED_PAGES_OF_COMPLETE_EXTRACTS_SQL),
    (runs.land_json_pages, runs.LANDED_PAGE_FILES_SQL),
    (runs.gold_load_all_dates, runs.GOLD_OF_ALL_SILVER_DATES_SQL),
    (runs.gold_load_trailing, runs.GOLD_OF_JAN_23_AND_24_SQL),
    (runs.gold_load_single_date, runs.GOLD_OF_JAN_18_SQL),
    (runs.gold_load_pooled, runs.GOLD_POOLED_OVER_JAN_23_AND_24_SQL),
    (runs.append_partitioned, runs.SILVER_APPENDED_TWICE_SQL),
    (runs.append_merge_schema, runs.SILVER_THEN_RECORDS_WITH_CITY_SQL),
    (runs.overwrite_table, runs.GOLD_REPLACING_SILVER_SQL),
    (runs.replace_dates, runs.SILVER_WITH_REPLACED_DATES_SQL),
    (runs.register_table, runs.REGISTERED_SILVER_ROWS_PER_DATE_SQL),
    (runs.comment_columns, runs.GOLD_COLUMN_DESCRIPTIONS_SQL),
    (runs.conform_schema, runs.RECORDS_IN_TARGET_TYPES_SQL),
    (runs.read_json_pages, runs.RECORDS_OF_FEB_9_FOLDER_SQL),
    (runs.read_json_quarantine, runs.BAD_FILES_AND_RECORDS_SQL),
    (runs.schema_drift_report, runs.FIELD_DRIFT_PER_SNAPSHOT_SQL),
    (runs.silver_load_latest, runs.SILVER_OF_LATEST_SNAPSHOT_SQL),
    (runs.silver_load_trailing, runs.SILVER_OF_FEB_11_AND_12_SQL),
    (runs.silver_load_single_date, runs.SILVER_OF_FEB_10_SQL),
    (runs.silver_load_wide, runs.WIDE_SILVER_OF_ALL_SNAPSHOTS_SQL),
    (runs.silver_load_clean, runs.CLEAN_SILVER_OF_LATEST_SNAPSHOT_SQL),
    (runs.verify_bronze, runs.BRONZE_FEB_10_CHECKS_SQL),
    (runs.end_to_end_run, runs.GOLD_OF_LATEST_LANDED_DATE_SQL),
    (runs.describe_schema, runs.RECORD_DICTIONARY_SQL),
    (runs.verify_layers, runs.ALL_LAYER_CHECKS_SQL),
    (runs.brewery_type_mix, runs.TYPE_SHARE_PER_STATE_SQL),
    (runs.state_type_trend, runs.GOLD_COUNT_TREND_SQL),
    (runs.stale_pages, runs.STALE_PAGE_FILES_SQL),
    (runs.state_coverage_gaps, runs.STATES_MISSING_SINCE_PREVIOUS_DATE_SQL),
    (runs.brewery_history, runs.BREWERY_VERSION_STRETCHES_SQL),
    (runs.duplicate_sources, runs.REPEATED_ID_CAUSES_SQL),
    (runs.repair_silver_loads, runs.ONE_SILVER_LOAD_PER_DATE_SQL),
    (runs.append_layer_loads, runs.GOLD_AFTER_TWO_APPENDED_LOADS_SQL),
    (runs.catch_up_loads, runs.GOLD_AFTER_CATCHING_UP_SQL),
    (runs.restore_silver, runs.SILVER_AS_OF_JAN_19_SQL),
]
ORDERED = {runs.preview}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_reference_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    assert_same(query(spark, tables), tables, sql, ordered=query in ORDERED)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_equals_reference_rows_apart_from_batch_stamp(spark, scale):
    tables = data_dir(scale)
    rows = runs.incremental_silver_stream(spark, tables)
    assert rows.where("silver_load_date IS NULL").count() == 0
    assert_same(rows.drop("silver_load_date"), tables, runs.STREAMED_SILVER_ROWS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_counts_equal_reference_rows_apart_from_their_stamp(spark, scale):
    tables = data_dir(scale)
    rows = runs.live_gold_counts(spark, tables)
    assert rows.where("gold_load_date IS NULL").count() == 0
    assert_same(rows.drop("gold_load_date"), tables, runs.GOLD_OF_FETCHED_PAGES_SQL)
