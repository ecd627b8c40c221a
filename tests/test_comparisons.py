"""Jobs that link inputs by time or content: reference SQL, and small rows worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re

import pytest

from helpers import trips_frame, ts
from sqlcheck import assert_same, run_sql
from tripwx.operators import deliveries, linkage, timejoin
from tripwx.plans import comparisons, comparisons_sql
from tripwx.schemas import DISPATCH_SCHEMA

CASES = {
    "nearest_reading_trips": (comparisons.nearest_reading_trips, comparisons_sql.NEAREST_READING_TRIPS_SQL),
    "trips_reported_twice": (comparisons.trips_reported_twice, comparisons_sql.TRIPS_REPORTED_TWICE_SQL),
    "delivery_changes": (comparisons.delivery_changes, comparisons_sql.DELIVERY_CHANGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_comparison_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), run_sql(data_dir, sql))


@pytest.mark.parametrize("most", [0, 1000])
def test_nearest_event_by_brute_force(spark, most):
    """Both ways of joining: by broadcast, and by shuffled buckets of time."""
    rng = random.Random(most)
    events = sorted(rng.sample(range(-400, 400), 60))
    times = [None, *range(-430, 430, 3)]
    found = timejoin.nearest_in_time(
        spark.createDataFrame([(t,) for t in times], "at long"), "at", spark.createDataFrame([(e,) for e in [*events, None]], "event long"), "event", 10, most
    )
    near = lambda t: min((e for e in events if abs(e - t) <= 10), key=lambda e: (abs(e - t), e), default=None)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((t, None if t is None else near(t)) for t in times), key=str)


def test_only_mutual_best_pairs_are_linked(spark):
    # Ride 1 fits trips a and b equally well; ride 2 fits c best; ride 3 fits c too, but less well.
    pairs = [("a", 1, 5), ("b", 1, 5), ("c", 2, 3), ("c", 3, 4), ("d", 4, 0), ("d", 5, 9), ("e", 5, 9)]
    best = linkage.mutual_best(spark.createDataFrame(pairs, "trip string, ride int, gap_s int"), ["trip"], ["ride"])
    assert sorted(map(tuple, best.collect())) == [("c", 2, 3), ("d", 4, 0)]


def test_pairs_need_every_time_and_column(spark):
    trips = spark.createDataFrame([(1, 100, 500, "near"), (1, 221, 500, "late"), (2, 100, 500, "other"), (None, 100, 500, "null")], "v int, a long, b long, name string")
    rides = spark.createDataFrame([(1, 100, 380), (1, 100, None), (None, 100, 500)], "v int, x long, y long")
    found = linkage.close_pairs(trips, rides, ["v"], {"a": "x", "b": "y"}, 120)
    assert [(r["name"], r["gap_s"]) for r in found.collect()] == [("near", 120)]


def test_changes_between_two_small_deliveries(spark, monkeypatch):
    columns = ["a", "b", "x"]
    frame = lambda rows: spark.createDataFrame(rows, "a int, b int, x double")
    old = [(1, 1, 0.0), (1, 1, 0.0), (2, None, math.nan), (None, 2, 1.0), (5, 5, 5.0)]
    new = [(1, 1, -0.0), (2, None, math.nan), (2, None, 1.0), (5, 5, 5.0), (7, 7, None), (7, 7, None)]
    for leaves in (1, 1 << 18):
        monkeypatch.setattr(deliveries, "LEAVES", leaves)
        changes = deliveries.delivery_changes(frame(old), frame(new), columns)
        assert sorted(map(tuple, changes.collect()), key=str) == sorted(
            [(1, 1, 0.0, "removed", 1), (None, 2, 1.0, "removed", 1), (2, None, 1.0, "added", 1), (7, 7, None, "added", 2)], key=str
        )
        back = {(*r[:3], r["n_rows"]): r["change"] for r in deliveries.delivery_changes(frame(new), frame(old), columns).collect()}
        assert back == {(*r[:3], r["n_rows"]): {"added": "removed", "removed": "added"}[r["change"]] for r in changes.collect()}
        assert deliveries.delivery_changes(frame(old), frame(old[::-1]), columns).collect() == []


def test_equal_leaves_are_not_compared(spark):
    rows = [(k, k, float(k)) for k in range(1000)]
    frame = lambda r: deliveries._hashed(spark.createDataFrame(r, "a int, b int, x double"), ["a", "b", "x"])
    assert deliveries.differing_leaves(frame(rows), frame([*rows[1:], (0, None, 0.0)])).count() == 2


def test_trips_are_not_sorted_to_find_their_rides(spark, sf001):
    plan = comparisons.trips_reported_twice(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_trips_are_shuffled_without_columns_that_the_result_lacks(spark, sf001):
    found = comparisons.trips_reported_twice(spark, sf001)
    plan = found._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert any("_start" in columns for columns in shuffled)
    assert not any(name in columns for columns in shuffled for name in ("fare_amount", "tolls_amount", "payment_type", "Airport_fee"))


def test_repeated_and_incomplete_trips_and_rides(spark, tmp_path):
    at = lambda hour: {"tpep_pickup_datetime": f"2024-01-05 {hour:02d}:00:00", "tpep_dropoff_datetime": f"2024-01-05 {hour:02d}:20:00"}
    trip = {"VendorID": 1, "PULocationID": 10, "DOLocationID": 20, "trip_distance": 2.0, "fare_amount": 9.0, "total_amount": 12.0}
    trips = [
        # One trip, repeated; zero has two signs.
        {**trip, **at(1), "extra": 0.0, "tip_amount": math.nan}, {**trip, **at(1), "extra": -0.0, "tip_amount": math.nan},
        # Two trips that differ in a column that isn't reported, or only in which column is NULL: neither is closer to the ride.
        {**trip, **at(3), "payment_type": 1}, {**trip, **at(3), "payment_type": 2},
        {**trip, **at(5), "mta_tax": 1.0}, {**trip, **at(5), "tolls_amount": 1.0},
        # NULLs match nothing, and trips that cleaning drops leave the ride to others.
        {**trip, **at(7), "VendorID": None}, {**trip, **at(9), "tpep_dropoff_datetime": None},
        {**trip, **at(11), "fare_amount": None}, {**trip, **at(11), "trip_distance": 3.0, "total_amount": None},
    ]
    ride = lambda k, hour, vendor=1: (k, None, vendor, 10, 20, ts(f"2024-01-05 {hour + 5:02d}:00:30"), ts(f"2024-01-05 {hour + 5:02d}:20:10"))
    rides = [ride(1, 1), ride(3, 3), ride(5, 5), ride(7, 7), ride(8, 7, None), ride(9, 9), ride(11, 11)]
    names = ["log_id", "logged_utc", "VendorID", "PULocationID", "DOLocationID", "pickup_utc", "dropoff_utc"]
    rows = [tuple(dict(zip(names, r, strict=True)).get(c) for c in DISPATCH_SCHEMA.names) for r in rides]
    # A further column of the trip files may have the name of one of the log's.
    trips_frame(spark, trips, with_id=False).selectExpr("*", "7L AS log_id").write.parquet(f"{tmp_path}/trip_records.parquet")
    spark.createDataFrame(rows, DISPATCH_SCHEMA).write.parquet(f"{tmp_path}/dispatch_log.parquet")
    found = comparisons.trips_reported_twice(spark, str(tmp_path)).orderBy("log_id").collect()
    assert [(r["log_id"], r["trip_distance"], r["total_amount"], r["gap_s"]) for r in found] == [(1, 2.0, 12.0, 40), (11, 3.0, None, 40)]
