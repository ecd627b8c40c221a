"""Streaming watches: surges of demand and rides whose trip never arrives.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

from sqlcheck import assert_same, run_sql
from tripwx.plans import core
from tripwx.schemas import DISPATCH_SCHEMA, TRIP_SCHEMA
from tripwx.streaming import arrivals, jobs, streaming_sql, surges


def surges_hour_by_hour(counts: Counter) -> list[tuple[int, int, int, int]]:
    """Every hour in turn, also those without trips."""
    found, start = [], None
    for hour in range(min(counts), max(counts) + 2):
        n, usual = counts[hour], sum(counts[hour - 168 * k] for k in (1, 2, 3, 4)) / 4
        if start is None and n >= 3 and n >= 3 * usual:
            start = hour
        elif start is not None and n <= 1.5 * usual:
            inside = [counts[h] for h in range(start, hour)]
            found.append((start, hour, sum(inside), max(inside)))
            start = None
    return found


def test_surges_hour_by_hour():
    rng = random.Random(9)
    for _ in range(200):
        counts = Counter({h: n for h in range(1200) if (n := rng.choice([0, 1, 1, 2, 3, 9]))})
        hours = sorted(counts)
        array = surges.np.array
        assert surges.zone_surges(array(hours), array([counts[h] for h in hours])) == surges_hour_by_hour(counts)


def test_surge_alerts_of_the_stream(spark, sf001):
    epoch = dt.datetime(1970, 1, 1)
    zones: dict[int, Counter] = {}
    for zone, pickup in core.clean_trips(spark, sf001).select("PULocationID", "pickup_datetime").collect():
        if zone is not None:
            zones.setdefault(zone, Counter())[(pickup - epoch) // dt.timedelta(hours=1)] += 1
    time = lambda hour: epoch + dt.timedelta(hours=hour)
    expected = [(zone, time(a), time(b), n, most) for zone, counts in zones.items() for a, b, n, most in surges_hour_by_hour(counts)]
    assert sorted(map(tuple, jobs.surge_alerts(spark, sf001).collect())) == sorted(expected)


def test_missing_rides_match_sql(spark, sf01, odd_dir):
    for data_dir in (sf01, odd_dir):
        assert_same(jobs.live_trip_check(spark, data_dir), run_sql(data_dir, streaming_sql.LIVE_TRIP_CHECK_SQL))


def test_watch_goes_on_after_a_stop(spark, scratch_dir):
    trips, rides = os.path.join(scratch_dir, "trips"), os.path.join(scratch_dir, "rides")
    at = dt.datetime(2024, 7, 1, 12)
    utc = at + dt.timedelta(hours=4)

    def deliver(path, schema, rows):
        full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(path)

    def open_rides():
        for query in arrivals.start_watch(spark, trips, rides, f"{scratch_dir}/home", f"{scratch_dir}/state", max_files_per_trigger=1):
            query.awaitTermination()
            assert query.exception() is None
        return sorted(row["log_id"] for row in arrivals.missing_rides(spark, f"{scratch_dir}/home").collect())

    zones = {"VendorID": 1, "PULocationID": 5, "DOLocationID": 6}
    deliver(rides, DISPATCH_SCHEMA, [{"log_id": k, **zones, "pickup_utc": utc + dt.timedelta(seconds=s)} for k, s in enumerate((0, 120, 121, 400))])
    deliver(rides, DISPATCH_SCHEMA, [{"log_id": 9, "VendorID": 1, "PULocationID": None, "DOLocationID": 6, "pickup_utc": utc}])
    deliver(trips, TRIP_SCHEMA, [{"VendorID": 2, "PULocationID": 5, "DOLocationID": 6, "tpep_pickup_datetime": at}])
    assert open_rides() == [0, 1, 2, 3]
    deliver(trips, TRIP_SCHEMA, [{**zones, "tpep_pickup_datetime": at}])
    assert open_rides() == [2, 3]
    assert open_rides() == [2, 3]
