"""Publishing, refresh, export and profiling jobs: laws and round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.sqlcheck import assert_same
from tripwx.operators import cleaning, enrich, quality, weather, zones
from tripwx.plans import checks, core, publishing
from tripwx.sources import sinks
from tripwx.sources.readers import read_inputs


def _multiset(df):
    return sorted(map(repr, df.collect()))


def test_stage_null_report_matches_stage_by_stage(spark, odd_dir):
    raw, zone_rows, docs = read_inputs(spark, odd_dir)
    clean = cleaning.clean_trips(raw)
    zoned = zones.trips_with_zones(clean, zone_rows)
    enriched = enrich.enrich_trips(zoned, weather.flatten_hourly(docs))
    stages = [("raw", raw), ("clean", clean), ("zones", zoned), ("weather", enriched), ("curated", enrich.curate(enriched))]
    naive = quality.union_all([quality.stage_nulls(df, name) for name, df in stages])
    assert _multiset(checks.stage_null_report(spark, odd_dir)) == _multiset(naive)


@pytest.mark.parametrize("n_files", [1, 3])
def test_export_writes_exactly_n_files(spark, sf001, scratch_dir, n_files):
    enriched = core.enrich_trips(spark, sf001)
    target = os.path.join(scratch_dir, f"export{n_files}")
    rows = sinks.export_files(enriched, target, n_files)
    assert len(sinks.data_files(spark, target)) == n_files
    back = spark.read.parquet(target)
    assert rows == back.count() == enriched.count()
    assert back.columns == enriched.columns


def test_export_check_job(spark, sf001):
    row = publishing.export_compacted(spark, sf001, 2).first()
    assert row.files_written == 2 and row.rows_written == row.source_rows
    check = publishing.notebook_export_check(spark, sf001).first()
    assert check.passed and check.same_columns


def test_reconcile_flags_a_damaged_copy(spark, sf001):
    curated = core.curate_trips(spark, sf001)
    n = curated.count()
    missing_row = curated.limit(n - 1)
    assert not publishing.reconcile(spark, n, curated.columns, missing_row).first().passed
    missing_col = curated.drop("conditions")
    assert not publishing.reconcile(spark, n, curated.columns, missing_col).first().passed


def test_daily_refresh_is_repeatable(spark, sf001):
    first = publishing.daily_refresh(spark, sf001).first()
    second = publishing.daily_refresh(spark, sf001).first()
    assert first == second
    assert first.column_count == 33
    assert first.rows_read == spark.read.parquet(os.path.join(sf001, "trip_records.parquet")).count()
    assert first.rows_clean == core.clean_trips(spark, sf001).count()
    assert _multiset(spark.table("taxi_weather")) == _multiset(core.enrich_trips(spark, sf001))


def test_describe_schema_lists_published_columns(spark, sf001):
    rows = publishing.describe_schema(spark, sf001).collect()
    assert [r.column_name for r in rows] == core.enrich_trips(spark, sf001).columns
    types = {r.column_name: r.data_type for r in rows}
    assert types["pickup_datetime"] == "timestamp_ntz" and types["PULocationID"] == "int"
    assert types["is_weekend"] == "boolean" and types["pickup_date"] == "date"


def test_published_columns_are_described_without_reading_lookup_rows(spark, sf001, monkeypatch):
    publishing.publish_table(spark, sf001)
    location = spark.table("taxi_weather").inputFiles()
    for name in ("raw_zones", "raw_weather"):
        rows = getattr(publishing, name)(spark, sf001)
        unreadable = rows.where(F.raise_error(F.lit("a row was read")).cast("string").isNull())
        monkeypatch.setattr(publishing, name, lambda *_, df=unreadable: df)
    assert publishing.describe_schema(spark, sf001).count() == len(spark.table("taxi_weather").columns)
    assert spark.table("taxi_weather").inputFiles() == location


def test_partitioned_refresh_replaces_only_given_dates(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "by_date")
    enriched = core.enrich_trips(spark, sf001)
    dates = [r.pickup_date for r in enriched.groupBy("pickup_date").count().orderBy(F.desc("count")).limit(2).collect()]
    d1, d2 = dates
    first = _multiset(publishing.partitioned_refresh(spark, sf001, [d1], table_path=target))
    assert first == _multiset(enriched.where(F.col("pickup_date") == d1))
    second = _multiset(publishing.partitioned_refresh(spark, sf001, [d2], table_path=target))
    assert second == _multiset(enriched.where(F.col("pickup_date") == d2))
    assert _multiset(publishing.partitioned_refresh(spark, sf001, [d1], table_path=target)) == first
    whole = spark.read.parquet(target)
    assert whole.count() == enriched.where(F.col("pickup_date").isin(d1, d2)).count()
    table = spark.table(publishing.DATED_TABLE)
    assert _multiset(table.select(enriched.columns)) == sorted(first + second)
    partitions = [r[0] for r in spark.sql(f"SHOW PARTITIONS {publishing.DATED_TABLE}").collect()]
    assert sorted(partitions) == sorted(f"pickup_date={d}" for d in dates)
    everything = _multiset(publishing.partitioned_refresh(spark, sf001, None, table_path=target))
    assert everything == _multiset(enriched)


def test_build_models_publishes_view_table_and_failures(spark, sf001):
    mart = publishing.build_models(spark, sf001)
    staging = spark.table("stg_taxi_weather")
    assert mart.agg(F.sum("total_trips")).first()[0] == staging.count()
    failures = spark.table("pickup_not_null_failures").count()
    null_group = mart.where(F.col("PULocationID").isNull()).collect()
    assert failures == (null_group[0].total_trips if null_group else 0)


def test_check_trip_schema_reports_and_stops(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))
    assert {r.status for r in quality.check_trip_schema(spark, raw).collect()} == {"ok"}
    broken = raw.drop("fare_amount").withColumn("trip_distance", F.col("trip_distance").cast("string"))
    report = {r.column_name: r.status for r in quality.check_trip_schema(spark, broken).collect()}
    assert report["fare_amount"] == "missing" and report["trip_distance"] == "wrong_type"
    with pytest.raises(quality.SchemaCheckError):
        quality.require_trip_schema(broken)


def test_dst_edge_trips(spark):
    from tests.helpers import trips_frame

    rows = [
        {"id": 1, "tpep_pickup_datetime": "2024-03-10 02:10:00", "tpep_dropoff_datetime": "2024-03-10 03:10:00"},
        {"id": 2, "tpep_pickup_datetime": "2024-11-03 01:50:00", "tpep_dropoff_datetime": "2024-11-03 02:10:00"},
        {"id": 3, "tpep_pickup_datetime": "2024-06-01 01:50:00", "tpep_dropoff_datetime": "2024-06-01 02:10:00"},
        {"id": 4, "tpep_pickup_datetime": "2024-03-10 02:30:00", "tpep_dropoff_datetime": "2024-11-03 01:30:00"},
        {"id": 5, "tpep_pickup_datetime": None, "tpep_dropoff_datetime": "2024-11-03 01:30:00"},
    ]
    out = {(r.tpep_pickup_datetime, r.edge): r.trip_duration_min for r in quality.dst_edge_trips(trips_frame(spark, rows)).collect()}
    assert out[(dt.datetime(2024, 3, 10, 2, 10), "skipped")] == 0.0
    assert out[(dt.datetime(2024, 11, 3, 1, 50), "repeated")] == 80.0
    assert (dt.datetime(2024, 3, 10, 2, 30), "both") in out
    assert out[(None, "repeated")] is None
    assert len(out) == 4


def test_session_zone_does_not_change_enrichment(spark, sf001):
    base = _multiset(core.enrich_trips(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert _multiset(core.enrich_trips(spark, sf001)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_staging_and_mart_laws(spark, odd_dir):
    enriched = core.enrich_trips(spark, odd_dir)
    assert enriched.where(F.col("temperature").isNull()).count() == 0
    assert enriched.where((F.col("weather_date") != F.col("pickup_date")) | (F.col("weather_hour") != F.col("pickup_hour"))).count() == 0
    row = checks.mart_totals_check(spark, odd_dir).first()
    assert row.passed
    fan = checks.join_fanout_counts(spark, odd_dir).first()
    assert fan.clean_rows <= fan.zone_rows <= fan.weather_rows
    assert_same(checks.critical_null_profile(spark, odd_dir),
                spark.createDataFrame([(0, 0, 0, 0, 0)], "RatecodeID long, store_and_fwd_flag long, Airport_fee long, conditions long, weather_category long").toPandas())


def test_daily_refresh_stops_on_a_bad_trip_file(spark, sf001, scratch_dir):
    bad_dir = os.path.join(scratch_dir, "bad_inputs")
    raw = spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))
    raw.drop("fare_amount").write.parquet(os.path.join(bad_dir, "trip_records.parquet"))
    for name in ("taxi_zones", "weather_feed"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(bad_dir, f"{name}.parquet"))
    with pytest.raises(quality.SchemaCheckError):
        publishing.daily_refresh(spark, bad_dir)


def test_partitioned_refresh_empties_a_date_without_trips(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "by_date_empty")
    enriched = core.enrich_trips(spark, sf001)
    day = enriched.groupBy("pickup_date").count().orderBy(F.desc("count")).first().pickup_date
    publishing.partitioned_refresh(spark, sf001, [day], table_path=target)
    # The same inputs, but the trips of that day are gone upstream.
    changed = os.path.join(scratch_dir, "changed_inputs")
    raw = spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))
    raw.where(F.to_date("tpep_pickup_datetime") != F.lit(day)).write.parquet(os.path.join(changed, "trip_records.parquet"))
    for name in ("taxi_zones", "weather_feed"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(changed, f"{name}.parquet"))
    expected = core.enrich_trips(spark, changed).where(F.col("pickup_date") == day)
    got = publishing.partitioned_refresh(spark, changed, [day], table_path=target)
    assert _multiset(got) == _multiset(expected)
    assert spark.read.parquet(target).where(F.col("pickup_date") == day).count() == expected.count()


def test_repeated_rows_are_shuffled_before_they_are_counted(spark):
    rows = [(1, 0.0), (1, -0.0), (2, float("nan")), (2, float("nan")), (None, None), (None, None), (3, 1.0)]
    found = quality.duplicate_rows(spark.createDataFrame(rows, "a int, b double").repartition(5))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange hashpartitioning")
    assert sorted((r["a"] or 0, r["n_copies"]) for r in found.collect()) == [(0, 2), (1, 2), (2, 2)]
