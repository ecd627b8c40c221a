"""Daylight saving, sub-second ends, NaN and bad text in cleaning."""

from __future__ import annotations

import pytest

from tests.helpers import trips_frame
from tripwx.operators import cleaning

EDGES = [
    # (pickup, dropoff, expected minutes or None when dropped, expected pickup hour)
    ("2024-03-10 01:50:00", "2024-03-10 03:10:00", 20.0, 1),
    ("2024-03-10 02:30:00", "2024-03-10 03:45:00", 15.0, 3),
    ("2024-11-03 01:50:00", "2024-11-03 02:10:00", 80.0, 1),
    ("2024-11-03 01:50:00", "2024-11-03 01:10:00", None, None),
    ("2024-01-01 00:00:00.9", "2024-01-01 00:00:01.1", 0.02, 0),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_dst_durations_do_not_depend_on_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [{"id": i, "tpep_pickup_datetime": a, "tpep_dropoff_datetime": b, "trip_distance": 1.0,
                 "fare_amount": 5.0} for i, (a, b, _, _) in enumerate(EDGES)]
        out = {r.id: r for r in cleaning.clean_trips(trips_frame(spark, rows)).collect()}
        for i, (_, _, minutes, hour) in enumerate(EDGES):
            if minutes is None:
                assert i not in out
            else:
                assert out[i].trip_duration_min == pytest.approx(minutes)
                assert out[i].pickup_datetime.hour == hour
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_nan_rules(spark):
    nan = float("nan")
    rows = [{"id": 1, "tpep_pickup_datetime": "2024-01-01 08:00:00", "tpep_dropoff_datetime": "2024-01-01 08:10:00",
             "trip_distance": nan, "fare_amount": 5.0, "tip_amount": nan, "Airport_fee": nan}]
    out = cleaning.clean_trips(trips_frame(spark, rows)).collect()
    assert len(out) == 1
    assert out[0].tip_amount == 0.0
    assert out[0].Airport_fee != out[0].Airport_fee


def test_clean_and_rejected_partition_raw(spark, sf001):
    from tripwx.sources.readers import input_paths, read_trips

    raw = read_trips(spark, input_paths(sf001)["trip_records"])
    assert cleaning.clean_trips(raw).count() + cleaning.rejected_trips(raw).count() == raw.count()


@pytest.mark.parametrize("limit", [0.0, 0.01, 0.02, 1.0, 180.5, 1439.99, 1440.0])
def test_whole_second_range_equals_rounded_minutes(spark, limit):
    from pyspark.sql import functions as F

    from tripwx.functions.timefns import max_seconds_within, seconds_between

    secs = F.col("id")
    rounded = F.round(secs / F.lit(60.0), 2)
    checked = spark.range(-200, 90_000).select(
        ((rounded > 0) & (rounded <= F.lit(limit))).alias("by_minutes"),
        seconds_between(secs, 1, max_seconds_within(limit)).alias("by_seconds"),
    )
    assert checked.where(F.col("by_minutes") != F.col("by_seconds")).count() == 0
