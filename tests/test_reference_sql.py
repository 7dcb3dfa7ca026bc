"""Every exact batch job equals its DuckDB reference query on the same files."""

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import table_dir
from zonewise.plans import readings, readings_sql, rides, rides_sql, store, store_sql
from zonewise.plans import stream_reports, streams, uploads

PAIRS = {
    "decode_envelopes": (readings.decode_envelopes, readings_sql.DECODED_ENVELOPES_SQL),
    "quarantine_bad_records": (readings.quarantine_bad_records, readings_sql.QUARANTINED_RECORDS_SQL),
    "clean_readings": (readings.clean_readings, readings_sql.CLEAN_READINGS_SQL),
    "zoned_readings": (readings.zoned_readings, readings_sql.ZONED_READINGS_SQL),
    "enriched_readings": (readings.enriched_readings, readings_sql.ENRICHED_READINGS_SQL),
    "stream_dedup": (readings.stream_dedup, readings_sql.DEDUPLICATED_STREAM_SQL),
    "duplicate_messages": (readings.duplicate_messages, readings_sql.DUPLICATE_MESSAGES_SQL),
    "measure_parse_report": (readings.measure_parse_report, readings_sql.MEASURE_PARSE_REPORT_SQL),
    "consumer_stage_counts": (readings.consumer_stage_counts, readings_sql.CONSUMER_STAGE_COUNTS_SQL),
    "unregistered_readings": (readings.unregistered_readings, readings_sql.UNREGISTERED_READINGS_SQL),
    "speed_change": (rides.speed_change, rides_sql.SPEED_CHANGE_SQL),
    "elevation_change": (rides.elevation_change, rides_sql.ELEVATION_CHANGE_SQL),
    "power_change": (rides.power_change, rides_sql.POWER_CHANGE_SQL),
    "time_in_red_zone": (rides.time_in_red_zone, rides_sql.TIME_IN_RED_ZONE_SQL),
    "red_zone_episodes": (rides.red_zone_episodes, rides_sql.RED_ZONE_EPISODES_SQL),
    "rider_metrics_summary": (rides.rider_metrics_summary, rides_sql.RIDER_METRICS_SUMMARY_SQL),
    "top_red_time_riders": (rides.top_red_time_riders, rides_sql.TOP_RED_TIME_RIDERS_SQL),
    "rider_red_share_by_day": (rides.rider_red_share_by_day, rides_sql.RIDER_RED_SHARE_BY_DAY_SQL),
    "rider_rides": (rides.rider_rides, rides_sql.RIDER_RIDES_SQL),
    "best_power_by_duration": (rides.best_power_by_duration, rides_sql.BEST_POWER_SQL),
    "daily_ride_totals": (rides.daily_ride_totals, rides_sql.DAILY_RIDE_TOTALS_SQL),
    "republished_readings": (rides.republished_readings, rides_sql.REPUBLISHED_READINGS_SQL),
    "zones_at_reading_time": (rides.zones_at_reading_time, rides_sql.ZONES_AT_READING_TIME_SQL),
    "daily_zone_counts": (rides.daily_zone_counts, rides_sql.DAILY_ZONE_COUNTS_SQL),
    "rider_zone_summary": (rides.rider_zone_summary, rides_sql.RIDER_ZONE_SUMMARY_SQL),
    "latest_reading_per_device": (rides.latest_reading_per_device, rides_sql.LATEST_READING_PER_DEVICE_SQL),
    "registry_conflicts": (uploads.registry_conflicts, store_sql.REGISTRY_CONFLICTS_SQL),
    "rider_name_variants": (uploads.rider_name_variants, store_sql.RIDER_NAME_VARIANTS_SQL),
    "store_keyed_view": (store.store_keyed_view, store_sql.STORE_KEYED_VIEW_SQL),
    "zone_store_compaction": (store.zone_store_compaction, store_sql.STORE_KEYED_VIEW_SQL),
    "store_retention": (store.store_retention, store_sql.STORE_RETENTION_SQL),
    "store_rezone_backfill": (store.store_rezone_backfill, store_sql.STORE_REZONE_BACKFILL_SQL),
    "store_stream_reconciliation": (store.store_stream_reconciliation, store_sql.STORE_STREAM_RECONCILIATION_SQL),
    "zone_store_merge": (store.zone_store_merge, store_sql.ZONE_STORE_MERGE_SQL),
    "stream_consumer_resume": (streams.stream_consumer_resume, store_sql.STREAM_CONSUMER_RESUME_SQL),
    "consumer_backlog": (store.consumer_backlog, store_sql.CONSUMER_BACKLOG_SQL),
    "out_of_order_records": (stream_reports.out_of_order_records, store_sql.OUT_OF_ORDER_RECORDS_SQL),
}

SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(table_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = PAIRS[name]
    folder = table_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize(
    "name", ["zoned_readings", "speed_change", "red_zone_episodes", "zone_store_merge"]
)
def test_core_jobs_match_at_larger_scale(spark, name):
    job, sql = PAIRS[name]
    folder = table_dir("sf0.01")
    assert_same_rows(job(spark, folder), folder, sql)
