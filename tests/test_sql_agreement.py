"""Spark jobs against their reference SQL, run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from tests.sqlcheck import assert_same, run_sql
from tripwx.plans import analytics, analytics_sql, checks, checks_sql, core, core_sql, reports, reports_sql
from tripwx.streaming import jobs as streaming
from tripwx.streaming import streaming_sql

CASES = {
    "clean_trips": (core.clean_trips, core_sql.CLEAN_TRIPS_SQL),
    "rejected_trips": (core.rejected_trips, core_sql.REJECTED_TRIPS_SQL),
    "trips_with_zones": (core.trips_with_zones, core_sql.TRIPS_WITH_ZONES_SQL),
    "weather_hourly": (core.weather_hourly, core_sql.WEATHER_HOURLY_SQL),
    "weather_profile": (core.weather_profile, core_sql.WEATHER_PROFILE_SQL),
    "global_mean_temperature": (core.global_mean_temperature, core_sql.GLOBAL_MEAN_TEMPERATURE_SQL),
    "enrich_trips": (core.enrich_trips, core_sql.ENRICH_TRIPS_SQL),
    "curate_trips": (core.curate_trips, core_sql.CURATE_TRIPS_SQL),
    "staging_model": (core.staging_model, core_sql.STAGING_MODEL_SQL),
    "location_mart": (core.location_mart, core_sql.LOCATION_MART_SQL),
}

REPORT_CASES = {
    name: (getattr(reports, name), getattr(reports_sql, name.upper() + "_SQL"))
    for name in (
        "demand_by_hour_weekday", "demand_by_borough", "duration_by_weather", "weekday_vs_weekend",
        "temperature_impact", "peak_hours", "revenue_congestion_by_weather", "demand_per_weather_hour",
        "borough_flow_matrix", "zone_hour_demand", "weather_day_summary", "tip_rate_by_weather",
        "rain_effect_by_hour", "speed_by_borough_hour", "monthly_zone_trend", "rolling_daily_demand",
        "top_zones_by_month", "top_routes", "demand_temperature_correlation", "weather_demand_uplift",
    )
}

OTHER_CASES = {
    "approx_active_periods_by_zone": (analytics.approx_active_periods_by_zone,
                                      analytics_sql.APPROX_ACTIVE_PERIODS_BY_ZONE_SQL),
    "dst_edge_trips": (checks.dst_edge_trips, checks_sql.DST_EDGE_TRIPS_SQL),
    "streaming_hourly_demand": (streaming.streaming_hourly_demand, streaming_sql.STREAMING_HOURLY_DEMAND_SQL),
    "streaming_quality_counts": (streaming.streaming_quality_counts, streaming_sql.STREAMING_QUALITY_COUNTS_SQL),
    "streaming_weather_profile": (streaming.streaming_weather_profile, streaming_sql.STREAMING_WEATHER_PROFILE_SQL),
    "streaming_enrichment": (streaming.streaming_enrichment, streaming_sql.STREAMING_ENRICHMENT_SQL),
    "streaming_location_summary": (streaming.streaming_location_summary,
                                   streaming_sql.STREAMING_LOCATION_SUMMARY_SQL),
    "weather_upsert": (streaming.weather_upsert, streaming_sql.WEATHER_UPSERT_SQL),
}

CHECK_CASES = {
    name: (getattr(checks, name), getattr(checks_sql, name.upper() + "_SQL"))
    for name in (
        "null_profile", "critical_null_profile", "table_shape", "date_coverage", "duplicate_trip_rows",
        "duplicate_weather_hours", "join_fanout_counts", "unmatched_weather_hours", "unknown_zone_trips",
        "out_of_span_trips", "weather_gaps", "profile_coverage", "temperature_source_counts",
        "pickup_not_null_test", "mart_totals_check", "condition_categories", "daily_quality_trend",
        "fare_component_mismatch", "refund_trips",
    )
}


def _folder(data_root, folder):
    import os

    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    return data_dir


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = _folder(data_root, folder)
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), run_sql(data_dir, sql))


@pytest.mark.parametrize("name", sorted(REPORT_CASES))
def test_report_matches_sql(spark, data_root, name):
    data_dir = _folder(data_root, "odd")
    job, sql = REPORT_CASES[name]
    assert_same(job(spark, data_dir), run_sql(data_dir, sql))


@pytest.mark.parametrize("name", sorted(CHECK_CASES))
def test_check_matches_sql(spark, data_root, name):
    data_dir = _folder(data_root, "odd")
    job, sql = CHECK_CASES[name]
    assert_same(job(spark, data_dir), run_sql(data_dir, sql))


@pytest.mark.parametrize("name", sorted(OTHER_CASES))
def test_other_matches_sql(spark, data_root, name):
    data_dir = _folder(data_root, "odd")
    job, sql = OTHER_CASES[name]
    assert_same(job(spark, data_dir), run_sql(data_dir, sql))
