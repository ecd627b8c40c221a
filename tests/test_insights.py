"""Stored summaries, least squares, demand breaks and zone communities against direct computation.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwx.operators import breaks, communities, cube, regression
from tripwx.plans import analytics, core


def test_cube_of_stored_summaries(spark, sf01):
    trips = core.curate_trips(spark, sf01).select("PU_Borough", "weather_category", "pickup_date", "total_amount", "trip_duration_min").toPandas()
    trips["month"] = trips["pickup_date"].map(lambda d: d.replace(day=1))
    rows = analytics.trip_cube(spark, sf01, "trip_summaries_test").collect()
    assert "durations" in spark.table("trip_summaries_test").columns
    names, flags = ["PU_Borough", "month", "weather_category"], ["all_boroughs", "all_months", "all_weather"]
    expected = 0
    for size in range(4):
        for chosen in itertools.combinations(names, size):
            grouped = {(): trips} if not chosen else {k: g for k, g in trips.groupby(list(chosen), dropna=False)}
            expected += len(grouped)
            mine = [r for r in rows if all(r[f] == (n not in chosen) for n, f in zip(names, flags))]
            assert sum(r["n_trips"] for r in mine) == len(trips)
            found = {tuple(r[n] for n in chosen): r for r in mine}
            for key, group in grouped.items():
                row = found[tuple(None if v != v else v for v in key)]
                n, middle = len(group), row["median_duration_min"]
                assert row["n_trips"] == n
                assert row["revenue"] == pytest.approx(group["total_amount"].sum())
                durations = np.sort(group["trip_duration_min"].to_numpy())
                low, high = np.searchsorted(durations, middle, "left"), np.searchsorted(durations, middle, "right")
                assert high > low and low - 0.02 * n - 1 <= n / 2 <= high + 0.02 * n + 1
                assert abs(row["active_days"] - group["pickup_date"].nunique()) <= 0.02 * group["pickup_date"].nunique()
    assert len(rows) == expected


def test_least_squares_equals_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 3)) * [1, 50, 0.1] + [0, 1e5, 3]
    y = x @ [2.0, -0.3, 5.0] + 7 + rng.normal(size=200)
    rows = spark.createDataFrame([(*map(float, row), float(v)) for row, v in zip(x, y)], "a double, b double, c double, y double")
    terms = {name: F.col(name) for name in "abc"}
    found = {r["term"]: r for r in regression.least_squares(rows, F.col("y"), terms).collect()}
    full = np.column_stack([x, np.ones(200)])
    best, residual, *_ = np.linalg.lstsq(full - [0, 1e5, 0, 0], y, rcond=None)
    errors = np.sqrt(residual[0] / 196 * np.diag(np.linalg.inv(full.T @ full)))
    best[3] -= 1e5 * best[1]
    for k, name in enumerate([*"abc", "intercept"]):
        assert found[name]["coefficient"] == pytest.approx(best[k], rel=1e-6)
        assert found[name]["std_error"] == pytest.approx(errors[k], rel=1e-4)
        assert found[name]["n_trips"] == 200
    for odd in (rows.limit(4), rows.withColumn("b", 2 * F.col("a")), rows.withColumn("b", F.lit(1.0)), rows.limit(0)):
        assert all(r["coefficient"] is None and r["std_error"] is None for r in regression.least_squares(odd, F.col("y"), terms).collect())


def test_fare_drivers_have_seven_terms(spark, odd_dir):
    rows = {r["term"]: r["coefficient"] for r in analytics.fare_drivers(spark, odd_dir).collect()}
    assert sorted(rows) == ["cloudy", "intercept", "rain", "snow", "temperature", "trip_distance", "trip_duration_min"]
    assert rows["trip_distance"] > 0 and rows["trip_duration_min"] > 0


def test_division_by_trying_all():
    rng = random.Random(6)
    for _ in range(150):
        values = np.array([rng.choice([0, 0, 1, 5]) for _ in range(rng.randint(3, 12))])
        least, penalty = rng.choice([2, 3]), rng.choice([0.0, 2.0, 10.0])
        cost = lambda a, b: ((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty
        options = []
        for size in range(len(values) // least):
            for cuts in itertools.combinations(range(least, len(values)), size):
                ends = [0, *cuts, len(values)]
                if all(b - a >= least for a, b in zip(ends, ends[1:])):
                    options.append((round(sum(map(cost, ends, ends[1:])), 7), size, [0, *cuts]))
        assert breaks.cheapest_division(values, least, penalty) == min(options)[2]


def test_planted_break_is_found(spark):
    first, rng, rows = dt.datetime(2024, 1, 1), random.Random(3), []
    for day in range(366):
        # Zone 1 doubles for good on day 200; zone 2 stays as it is.
        rows += [(1, first + dt.timedelta(days=day, minutes=k)) for k in range((20 if day < 200 else 40) + rng.randint(-2, 2))]
        rows += [(2, first + dt.timedelta(days=day, hours=23, minutes=59))] * rng.randint(8, 10)
    rows += [(1, dt.datetime(2023, 12, 31, 23)), (None, first), (2, dt.datetime(2025, 1, 1))]
    found = breaks.demand_breaks(spark.createDataFrame(rows, "PULocationID int, pickup_datetime timestamp_ntz")).orderBy("PULocationID", "first_day").collect()
    assert [(r["PULocationID"], r["first_day"], r["last_day"]) for r in found] == [
        (1, dt.date(2024, 1, 1), dt.date(2024, 7, 18)), (1, dt.date(2024, 7, 19), dt.date(2024, 12, 31)), (2, dt.date(2024, 1, 1), dt.date(2024, 12, 31))]
    assert found[0]["change"] is None and found[1]["change"] == pytest.approx(20, abs=0.5)
    assert sum(r["n_trips"] for r in found) == len(rows) - 3


def quality(trips, own):
    total = trips.sum() / 2
    inside = lambda c: trips[np.ix_(own == c, own == c)].sum() / 2
    return sum(inside(c) / total - (trips[own == c].sum() / (2 * total)) ** 2 for c in set(own))


def test_no_move_or_merger_improves_communities():
    rng = np.random.default_rng(1)
    for _ in range(30):
        n = int(rng.integers(2, 14))
        trips = np.triu(rng.integers(0, 9, (n, n)) * (rng.random((n, n)) < 0.5), 1)
        trips[0, 1] += 1
        trips = (trips + trips.T).astype(float)
        own = communities.communities(trips)
        best = quality(trips, own)
        assert best >= -1e-9
        for zone, to in itertools.product(range(n), [*set(own), n]):
            moved = own.copy()
            moved[zone] = to
            assert quality(trips, moved) <= best + 2e-9
        for a, b in itertools.combinations(set(own), 2):
            assert quality(trips, np.where(own == a, b, own)) <= best + 2e-9


def test_two_groups_of_zones(spark):
    rows = [(a, b) for group in ((1, 2, 3), (7, 8, 9)) for a in group for b in group] * 5 + [(3, 7), (None, 1), (2, None)]
    found = {r["zone_id"]: r for r in communities.zone_communities(spark.createDataFrame(rows, "PULocationID int, DOLocationID int")).collect()}
    assert len({found[z]["community"] for z in (1, 2, 3)}) == len({found[z]["community"] for z in (7, 8, 9)}) == 1
    assert found[1]["community"] != found[7]["community"]
    assert (found[3]["n_trips"], found[3]["inside_trips"]) == (21, 20)
