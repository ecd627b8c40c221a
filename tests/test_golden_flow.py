"""The worked example of the scheduled flow: 15 trips, 3 zones, 5 readings."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import trips_frame, weather_json, zones_csv
from tripwx.operators import cleaning, enrich, weather
from tripwx.plans.core import curate_from, enrich_from

WEATHER_DOC = {
    "doc_id": 1,
    "fetched_at": "2024-01-09T00:00:00",
    "days": [
        {
            "datetime": "2024-01-01",
            "hours": [
                {"datetime": "08:00:00", "temp": 2.0, "conditions": "Snow, Rain"},
                {"datetime": "09:00:00", "temp": None, "conditions": "Partially cloudy"},
            ],
        },
        {"datetime": "2024-01-06", "hours": [{"datetime": "23:00:00", "temp": -5.0, "conditions": "Snow"}]},
        {"datetime": "2024-01-07", "hours": []},
        {
            "datetime": "2024-01-08",
            "hours": [
                {"datetime": "08:00:00", "temp": 6.0, "conditions": "Overcast"},
                {"datetime": "09:00:00", "temp": 7.0, "conditions": None},
            ],
        },
    ],
}

FULL = {"passenger_count": 2, "tip_amount": 1.0, "congestion_surcharge": 2.5, "RatecodeID": 1,
        "store_and_fwd_flag": "N", "Airport_fee": 0.0}


def _trip(i, pu, do, loc, dist, fare, full=True):
    row = {"id": i, "tpep_pickup_datetime": pu, "tpep_dropoff_datetime": do, "PULocationID": loc,
           "trip_distance": dist, "fare_amount": fare, "VendorID": 1, "DOLocationID": 2}
    if full:
        row.update(FULL)
    return row


TRIPS = [
    _trip(1, "2024-01-01 08:15:00", "2024-01-01 08:30:00", 1, 2.0, 10.0),
    _trip(2, "2024-01-01 09:00:00", "2024-01-01 09:10:20", 1, 1.0, 8.0),
    _trip(3, "2024-01-15 08:59:59", "2024-01-15 09:00:00", 2, 0.5, 3.0),
    _trip(4, "2024-01-06 23:30:00", "2024-01-07 23:30:00", 2, 20.0, 70.0),
    _trip(5, "2024-01-07 12:00:00", "2024-01-07 12:30:00", 99, 4.0, 20.0),
    _trip(6, "2024-01-08 08:00:00", "2024-01-08 08:05:00", None, 1.0, 6.0),
    _trip(7, "2024-01-08 09:30:00", "2024-01-08 09:50:00", 1, 3.0, 12.0, full=False),
    _trip(8, "2024-01-01 08:00:00", "2024-01-01 08:10:00", 1, 0.0, 5.0),
    _trip(9, "2024-01-01 08:00:00", "2024-01-01 08:10:00", 1, None, 5.0),
    _trip(10, "2024-01-01 08:00:00", "2024-01-01 08:10:00", 1, 1.0, -5.0),
    _trip(11, None, "2024-01-01 08:10:00", 1, 1.0, 5.0),
    _trip(12, "2024-01-01 08:00:00", None, 1, 1.0, 5.0),
    _trip(13, "2024-01-01 08:00:00", "2024-01-01 08:00:00", 1, 1.0, 5.0),
    _trip(14, "2024-01-01 08:00:00", "2024-01-01 07:59:00", 1, 1.0, 5.0),
    _trip(15, "2024-01-01 08:00:00", "2024-01-02 08:00:01", 1, 1.0, 5.0),
]

EXPECTED = {
    1: (15.0, "Manhattan", False, 2.0, "Snow, Rain", "Rain"),
    2: (10.33, "Manhattan", False, 7.0, "Partially cloudy", "Cloudy"),
    3: (0.02, "Queens", False, 4.0, None, None),
    4: (1440.0, "Queens", True, -5.0, "Snow", "Snow"),
    5: (30.0, None, True, 2.5, None, None),
    6: (5.0, None, False, 6.0, "Overcast", "Clear"),
    7: (20.0, "Manhattan", False, 7.0, None, "Clear"),
}


@pytest.fixture()
def inputs(spark, scratch_dir):
    trips = trips_frame(spark, TRIPS)
    zones = zones_csv(spark, scratch_dir, ["1,Manhattan,Midtown,Yellow Zone", "2,Queens,Astoria,Boro Zone",
                                           "3,Bronx,Mott Haven,Boro Zone"])
    docs = weather_json(spark, scratch_dir, [WEATHER_DOC])
    return trips, zones, docs


def test_flatten_profile_and_mean(inputs):
    _, _, docs = inputs
    hourly = weather.flatten_hourly(docs)
    assert hourly.count() == 5
    mean = weather.global_mean(hourly).collect()[0]
    assert mean.global_avg_temp == pytest.approx(2.5)
    assert mean.n_readings == 4
    prof = {(r.pattern_dow, r.pattern_hour): r.avg_temp_dow_hour for r in weather.weather_profile(hourly).collect()}
    assert prof[(2, 8)] == pytest.approx(4.0)
    assert prof[(2, 9)] == pytest.approx(7.0)
    assert prof[(7, 23)] == pytest.approx(-5.0)


def test_enriched_rows(inputs):
    trips, zones, docs = inputs
    out = enrich_from(trips, zones, docs)
    rows = {r.id: r for r in out.collect()}
    assert sorted(rows) == sorted(EXPECTED)
    for i, (dur, borough, weekend, temp, cond, cat) in EXPECTED.items():
        r = rows[i]
        assert r.trip_duration_min == pytest.approx(dur), i
        assert r.PU_Borough == borough, i
        assert r.is_weekend == weekend, i
        assert r.temperature == pytest.approx(temp), i
        assert r.conditions == cond, i
        assert r.weather_category == cat, i
        assert r.weather_date == r.pickup_date and r.weather_hour == r.pickup_hour
    r7 = rows[7]
    assert r7.passenger_count == 1 and r7.tip_amount == 0.0 and r7.congestion_surcharge == 0.0
    assert r7.RatecodeID is None and r7.Airport_fee is None
    assert out.columns[0] == "PULocationID"
    assert out.columns[-8:] == ["pickup_date", "pickup_hour", "is_weekend", "weather_date", "weather_hour",
                                "temperature", "conditions", "weather_category"]


def test_curated_rows(inputs):
    trips, zones, docs = inputs
    rows = {r.id: r for r in curate_from(trips, zones, docs).collect()}
    assert rows[3].conditions == "Unknown" and rows[3].weather_category == "Unknown"
    assert rows[7].conditions == "Unknown" and rows[7].weather_category == "Clear"
    assert rows[7].RatecodeID == 1 and rows[7].store_and_fwd_flag == "N" and rows[7].Airport_fee == 0.0
    assert rows[1].weather_category == "Rain"


def test_mart(inputs):
    trips, zones, docs = inputs
    mart = enrich.location_summary(enrich.staging_view(enrich_from(trips, zones, docs)))
    got = {r.PULocationID: r for r in mart.collect()}
    assert set(got) == {1, 2, 99, None}
    assert got[1].total_trips == 3 and got[1].avg_duration == pytest.approx(15.11, abs=0.005)
    assert got[2].avg_distance == pytest.approx(10.25) and got[2].avg_fare == pytest.approx(36.5)
    assert got[2].avg_duration == pytest.approx(720.01)
    assert got[None].total_trips == 1
    failing = enrich.staging_view(enrich_from(trips, zones, docs)).where(F.col("PULocationID").isNull())
    assert failing.count() == 1


def test_rejected_reasons(inputs):
    trips, _, _ = inputs
    rej = {r.id: (r.reason, r.trip_duration_min) for r in cleaning.rejected_trips(trips).collect()}
    assert rej[8][0] == "bad_distance" and rej[9][0] == "bad_distance"
    assert rej[10][0] == "bad_fare"
    assert rej[11][0] == "no_pickup" and rej[12][0] == "no_dropoff"
    assert rej[13] == ("bad_duration", 0.0)
    assert rej[14] == ("bad_duration", -1.0)
    assert rej[15][0] == "bad_duration" and math.isclose(rej[15][1], 1440.02)
    assert rej[11][1] is None
    assert len(rej) == 8
