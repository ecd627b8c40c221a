"""Readers of CSV zone files and multi-line JSON weather documents, with odd text."""

from __future__ import annotations

import datetime as dt

from tests.helpers import weather_json, zones_csv
from tripwx.operators import quality, weather, zones


def test_zone_csv_ids_and_issues(spark, scratch_dir):
    # Made-up zone lines: a padded id, a repeated id, a repeated header and text ids.
    lookup = zones_csv(spark, scratch_dir, [
        "1,Manhattan,Midtown,Yellow Zone",
        " 2 ,Queens,Astoria,Boro Zone",
        "3,Bronx,Mott Haven,Boro Zone",
        "3,Bronx,Mott Haven Annex,Boro Zone",
        "LocationID,Borough,Zone,service_zone",
        "x7,Nowhere,Nothing,N/A",
        "4.0,Brooklyn,Decimal,Boro Zone",
    ])
    keyed = {r._zone_id: r for r in zones.zone_lookup(lookup).collect()}
    assert set(keyed) == {1, 2, 3}
    issues = {(r.location_text, r.issue): (r.location_id, r.n_rows) for r in quality.zone_id_issues(lookup).collect()}
    assert issues[(" 2 ", "padded")] == (2, 1)
    assert issues[("3", "repeated")] == (3, 2)
    assert issues[("LocationID", "not_integer")] == (None, 1)
    assert issues[("x7", "not_integer")] == (None, 1)
    assert issues[("4.0", "not_integer")] == (None, 1)
    assert len(issues) == 5


def test_weather_json_hours_and_dates(spark, scratch_dir):
    # A made-up weather document with every hour text form and broken values.
    doc = {
        "doc_id": 7,
        "fetched_at": "2024-03-11T00:00:00",
        "days": [
            {"datetime": "2024-03-10", "hours": [
                {"datetime": "01:00:00", "temp": 30.0, "conditions": "Snow, Rain"},
                {"datetime": "2024-03-10T03:00:00", "temp": 31.0, "conditions": "rain "},
                {"datetime": "garbage", "temp": 32.0, "conditions": "PARTIALLY CLOUDY"},
                {"datetime": "25:00:00", "temp": None, "conditions": None},
            ]},
            {"datetime": "not a date", "hours": [{"datetime": "05:00:00", "temp": 1.0, "conditions": "Fog"}]},
            {"datetime": "2024-03-12", "hours": None},
            {"datetime": "2024-03-13", "hours": []},
        ],
    }
    rows = weather.flatten_hourly(weather_json(spark, scratch_dir, [doc])).collect()
    assert len(rows) == 5
    got = [(r.weather_date, r.weather_hour, r.weather_category, r.weather_dayofweek) for r in rows]
    day = dt.date(2024, 3, 10)
    assert (day, 1, "Rain", 1) in got
    assert (day, 3, "Rain", 1) in got
    assert (day, None, "Cloudy", 1) in got
    assert (day, None, "Clear", 1) in got
    assert (None, 5, "Clear", None) in got
