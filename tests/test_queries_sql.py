"""Each job compared with a DuckDB statement of what it returns, on the sf0.01 tables."""

import pytest

from thermoflow.plans import jobs, streams
from thermoflow.plans import duckdb_statements as R

from .conftest import assert_same_rows, duck

CASES = [
    (jobs.split_history_fields, R.SPLIT_FIELDS_SQL),
    (jobs.field_count_guard, R.FIELD_COUNT_GUARD_SQL),
    (jobs.field_count_profile, R.FIELD_COUNT_PROFILE_SQL),
    (jobs.parse_date_lenient, R.LENIENT_DATES_SQL),
    (jobs.parse_date_exact, R.STRICT_DATES_SQL),
    (jobs.format_reading_dates, R.FORMATTED_DATES_SQL),
    (jobs.reading_date_parts, R.DATE_PARTS_SQL),
    (jobs.parse_current_used, R.CURRENT_USED_VALUES_SQL),
    (jobs.truncate_runtime_field, R.RUNTIME_VALUES_SQL),
    (jobs.enumerate_history_fields, R.ENUMERATED_FIELDS_SQL),
    (jobs.parse_history_readings, R.PARSED_READINGS_SQL),
    (jobs.history_rejects, R.READING_REJECTS_SQL),
    (jobs.history_outcome_counts, R.LINE_OUTCOME_COUNTS_SQL),
    (jobs.history_geocode_candidates, R.GEOCODE_CANDIDATES_SQL),
    (jobs.locate_history_readings, R.NEAREST_PLACES_SQL),
    (jobs.ingest_outcome_counts, R.INGEST_OUTCOME_COUNTS_SQL),
    (jobs.rejects_by_day_and_reason, R.REJECTS_BY_DAY_SQL),
    (jobs.latest_reading_per_device_day, R.LATEST_READINGS_SQL),
    (jobs.ingest_readings, R.INGESTED_TABLE_SQL),
    (jobs.keyed_upsert, R.UPSERTED_TABLE_SQL),
    (jobs.backfill_from_history, R.BACKFILLED_TABLE_SQL),
    (jobs.telemetry_payload, R.MESSAGE_PAYLOAD_SQL),
    (jobs.dedupe_messages, R.DISTINCT_RECORDS_SQL),
    (jobs.record_epochs, R.RECORD_EPOCHS_SQL),
    (jobs.device_readings_lookup, R.DEVICE_READINGS_SQL),
    (jobs.keyed_table_scan, R.STORED_READINGS_SQL),
    (jobs.part_file_listing, R.PART_FILE_SIZES_SQL),
    (jobs.line_scan, R.PART_FILE_LINES_SQL),
    (jobs.topic_publish, R.TOPIC_PUBLISH_SQL),
    (jobs.topic_publish_keyed, R.TOPIC_PUBLISH_KEYED_SQL),
    (streams.micro_batch_stream, R.STREAM_READINGS_SQL),
    (streams.stream_upsert, R.UPSERTED_TABLE_SQL),
    (streams.ingest_readings_stream, R.INGESTED_TABLE_SQL),
    (streams.topic_source, R.TOPIC_SOURCE_SQL),
    (streams.replay_files, R.REPLAYED_MESSAGES_SQL),
    (jobs.outages, R.DEVICE_OUTAGES_SQL),
    (jobs.reconcile_table_with_history, R.RECONCILED_TABLE_SQL),
    (jobs.region_day_usage, R.REGION_DAY_USAGE_SQL),
    (jobs.keyed_table_versions, R.KEYED_TABLE_VERSIONS_SQL),
    (jobs.alarms, R.CONSUMPTION_ALARMS_SQL),
    (jobs.device_peer_ranking, R.DEVICE_PEER_RANKING_SQL),
    (jobs.fill_missing_addresses, R.FILLED_ADDRESSES_SQL),
    (streams.live_device_status, R.DEVICE_STATUS_SQL),
    (jobs.erase_device, R.ERASED_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), duck(sf_dir).execute(sql))


@pytest.mark.parametrize("job,sql", [
    (jobs.parse_history_readings, R.PARSED_READINGS_SQL),
    (jobs.ingest_readings, R.INGESTED_TABLE_SQL),
    (jobs.backfill_from_history, R.BACKFILLED_TABLE_SQL),
], ids=["parse", "ingest", "backfill"])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir).execute(sql))
