"""Reports, profiles and category rules on a few rows with results worked out by hand.

The trips are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tripwx.config import DEFAULTS
from tripwx.functions.weather_rules import resolve_category
from tripwx.operators import quality, reports
from tripwx.operators.zones import add_calendar
from tripwx.plans import analytics, checks, core, publishing

# Saturday and Sunday 2024-06-01/02, then Monday; (pickup, borough, weather, temperature, minutes, fare, tip, congestion, miles).
TRIPS = [
    ("2024-06-01 08:10", "North", "Rain", 9.9, 10.0, 10.0, 1.0, 2.5, 2.0),
    ("2024-06-01 08:50", "North", "Rain", 10.0, 20.0, 20.0, 0.0, 2.5, 4.0),
    ("2024-06-02 07:00", None, "Clear", -0.1, 30.0, 30.0, 3.0, 0.0, 6.0),
    ("2024-06-03 08:00", "North", "Snow", -5.0, 5.0, 5.0, 0.5, 0.0, 1.0),
    ("2024-06-03 09:00", "South", "Snow", 0.0, 15.0, 5.0, 0.5, 0.0, 1.0),
    ("2024-06-03 09:30", "South", "Unknown", 4.99, 60.0, 50.0, 0.0, 2.5, 20.0),
    ("2024-06-03 23:59", "South", "Cloudy", 12.0, 60.0, 50.0, 0.0, 2.5, 20.0),
]
COLUMNS = ["pickup_datetime", "PU_Borough", "weather_category", "temperature", "trip_duration_min", "fare_amount", "tip_amount", "congestion_surcharge", "trip_distance"]


@pytest.fixture(scope="module")
def curated(spark):
    rows = [(dt.datetime.fromisoformat(r[0]), *r[1:]) for r in TRIPS]
    kinds = ["timestamp_ntz", "string", "string", *["double"] * 6]
    return add_calendar(spark.createDataFrame(rows, ", ".join(map(" ".join, zip(COLUMNS, kinds)))))


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def same(df, expected):
    rows, expected = found(df), sorted(expected, key=str)
    assert len(rows) == len(expected)
    for row, wanted in zip(rows, expected):
        assert row == pytest.approx(wanted) if all(isinstance(x, float) for x in wanted) else all(a == (pytest.approx(b) if isinstance(b, float) else b) for a, b in zip(row, wanted)), (row, wanted)


def test_demand_by_weekday_hour_and_borough(curated):
    # Weekdays count from Sunday = 1.
    same(reports.demand_by_hour_weekday(curated), [(7, 8, 2), (1, 7, 1), (2, 8, 1), (2, 9, 2), (2, 23, 1)])
    same(reports.demand_by_borough(curated), [("North", 7, 8, 2), (None, 1, 7, 1), ("North", 2, 8, 1), ("South", 2, 9, 2), ("South", 2, 23, 1)])


def test_duration_by_weather_and_temperature(curated):
    same(reports.duration_by_weather(curated), [("Rain", 2, 15.0), ("Clear", 1, 30.0), ("Snow", 2, 10.0), ("Unknown", 1, 60.0), ("Cloudy", 1, 60.0)])
    # A band holds its lower bound and not its upper one, also below zero.
    same(reports.temperature_impact(curated), [(5.0, 1, 10.0), (10.0, 2, 40.0), (-5.0, 2, 17.5), (0.0, 2, 37.5)])


def test_weekdays_against_weekends(curated):
    same(reports.weekday_vs_weekend(curated), [(True, 3, 2, 1.5), (False, 4, 1, 4.0)])


def test_peak_hours_prefer_the_earlier_of_equal_hours(curated):
    same(reports.peak_hours(curated, k=2), [(True, True, 1, 8, 2), (True, False, 1, 7, 1), (False, True, 1, 8, 1), (False, True, 2, 9, 1), (False, False, 1, 9, 1), (False, False, 2, 23, 1)])
    assert reports.peak_hours(curated, k=1).count() == 4


def test_revenue_and_congestion(curated):
    day = lambda d: dt.date(2024, 6, d)
    same(reports.revenue_congestion_by_weather(curated), [
        (day(1), "Rain", 2, 30.0, 1.0, 5.0, 12.0), (day(2), "Clear", 1, 30.0, 3.0, 0.0, 12.0), (day(3), "Snow", 2, 10.0, 1.0, 0.0, 6.0),
        (day(3), "Unknown", 1, 50.0, 0.0, 2.5, 20.0), (day(3), "Cloudy", 1, 50.0, 0.0, 2.5, 20.0)])


@pytest.mark.parametrize("category, text, expected", [
    ("Snow", "Rain", "Snow"), (None, "Light RAIN, Snow", "Rain"), (None, "snowfall", "Snow"), (None, "Partially cloudy", "Cloudy"),
    (None, "Clear", "Clear"), (None, "clear", "Unknown"), (None, "Fog", "Unknown"), (None, None, "Unknown")])
def test_resolved_category(spark, category, text, expected):
    rows = spark.createDataFrame([(category, text)], "category string, text string")
    resolved = resolve_category(F.col("category"), F.col("text"), DEFAULTS.category_rules, DEFAULTS.default_category, DEFAULTS.unknown_label)
    assert rows.select(resolved).first()[0] == expected


def test_null_profile_and_date_coverage(spark):
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, dt.date(2024, 2, 29)]
    rows = spark.createDataFrame([(1, math.nan, days[0]), (None, None, days[1]), (None, 2.0, days[2]), (4, 3.0, days[3])], "a int, x double, pickup_date date")
    assert tuple(quality.null_profile(rows).first()) == (2, 1, 1)
    assert tuple(quality.date_coverage(rows).first()) == (4, 2, days[3], days[0])


def test_preview_shows_real_rows(spark, sf001):
    rows = checks.preview_rows(spark, sf001)
    trips = core.enrich_trips(spark, sf001)
    assert rows.columns == trips.columns and rows.count() == 5
    assert rows.exceptAll(trips).count() == 0
    assert quality.preview(trips.limit(2)).count() == 2


def test_notebook_run_and_fare_percentiles(spark, sf001):
    curated = core.curate_trips(spark, sf001).select("PU_Borough", "fare_amount", "pickup_date").toPandas()
    result = publishing.notebook_refresh(spark, sf001).first()
    assert tuple(result) == (len(curated), curated["pickup_date"].nunique()) == (spark.table("taxi_weather").count(), curated["pickup_date"].nunique())
    for row in analytics.fare_percentiles_by_borough(spark, sf001).collect():
        fares = curated.loc[curated["PU_Borough"].isna() if row["PU_Borough"] is None else curated["PU_Borough"] == row["PU_Borough"], "fare_amount"]
        shares = [value for name, value in row.asDict().items() if name.startswith("p")]
        assert shares == sorted(shares) and all(value in set(fares) for value in shares)


def test_zoned_times_give_the_same_checks(spark, sf001, scratch_dir):
    """The same instants as zoned timestamps, read in another session zone."""
    os.makedirs(scratch_dir, exist_ok=True)
    raw = spark.read.parquet(f"{sf001}/trip_records.parquet")
    # Wall times that the clocks skip or repeat have no instant of their own.
    edge = F.to_date("tpep_pickup_datetime").isin(dt.date(2024, 3, 10), dt.date(2024, 11, 3)) | F.to_date("tpep_dropoff_datetime").isin(dt.date(2024, 3, 10), dt.date(2024, 11, 3))
    raw = raw.where(~F.coalesce(edge, F.lit(False)))
    times = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        raw.write.parquet(f"{scratch_dir}/plain/trip_records.parquet")
        raw.withColumns({c: F.col(c).cast("timestamp") for c in times}).write.parquet(f"{scratch_dir}/zoned/trip_records.parquet")
        results = []
        for session in ("America/New_York", "UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", session)
            for folder in ("plain", "zoned"):
                jobs = (checks.dst_edge_trips, checks.daily_quality_trend, checks.refund_trips)
                results.append([found(job(spark, f"{scratch_dir}/{folder}")) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert all(r[0] == [] and r[1] == results[0][1] for r in results)
    assert all([x[:3] for x in r[2]] == [x[:3] for x in results[0][2]] for r in results)


def test_every_job_stops_on_a_missing_column(spark, sf001, scratch_dir):
    spark.read.parquet(f"{sf001}/trip_records.parquet").drop("fare_amount").write.parquet(f"{scratch_dir}/trip_records.parquet")
    assert "missing" in {row["status"] for row in checks.check_trip_schema(spark, scratch_dir).collect()}
    for job in (core.clean_trips, checks.null_profile, core.enrich_trips):
        with pytest.raises(quality.SchemaCheckError, match="fare_amount"):
            job(spark, scratch_dir)
