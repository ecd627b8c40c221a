"""Trips under way, route outliers, zone forecasts and live reports against plain Python."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests.helpers import trips_frame, ts
from tripwx.operators import activity, cleaning, feed
from tripwx.plans import analytics, core, publishing, reports

LOCAL, UTC = ZoneInfo("America/New_York"), dt.timezone.utc


def test_trips_under_way_by_brute_force(spark):
    spans = [
        ("2024-11-03 00:40:00", "2024-11-03 02:10:00"),  # over the repeated hour
        ("2024-03-10 01:50:00", "2024-03-10 03:05:00"),  # over the skipped hour
        ("2024-05-01 10:00:00", "2024-05-01 11:00:00"),
        ("2024-05-01 10:30:00.250", "2024-05-01 10:45:00"),
        ("2024-05-01 10:45:00", "2024-05-01 12:00:01"),
        ("2024-05-01 10:45:00", "2024-05-01 12:00:01"),
        ("2024-05-01 13:20:00", "2024-05-02 13:00:00"),
    ]
    rows = [{"tpep_pickup_datetime": a, "tpep_dropoff_datetime": b, "trip_distance": 1.0, "fare_amount": 5.0} for a, b in spans]
    got = activity.trips_under_way(cleaning.clean_trips(trips_frame(spark, rows))).collect()
    instants = [tuple(ts(x).replace(tzinfo=LOCAL).astimezone(UTC).replace(tzinfo=None) for x in span) for span in spans]
    hour = dt.timedelta(hours=1)
    floor = lambda t: t.replace(minute=0, second=0, microsecond=0)
    want = {}
    for k in sorted({floor(a) + n * hour for a, b in instants for n in range(26) if floor(a) + n * hour < b}):
        moments = sorted({max(a, k) for a, b in instants if a < k + hour and b > k})
        under = [sum(a <= m < b for a, b in instants) for m in moments]
        spent = sum((min(b, k + hour) - max(a, k) for a, b in instants if a < k + hour and b > k), dt.timedelta())
        shown = k.replace(tzinfo=UTC).astimezone(LOCAL).replace(tzinfo=None)
        want[k] = (shown, max(under), moments[under.index(max(under))], spent / hour)
    assert {r.hour_utc: (r.hour_local, r.peak_trips, r.peak_at_utc) for r in got} == {k: v[:3] for k, v in want.items()}
    for r in got:
        assert r.avg_trips == pytest.approx(want[r.hour_utc][3])


def test_route_outliers_by_brute_force(spark, sf001):
    clean = core.clean_trips(spark, sf001).where("PULocationID is not null and DOLocationID is not null")
    routes = {}
    for r in clean.collect():
        routes.setdefault((r.PULocationID, r.DOLocationID), []).append(r)
    order = lambda x: (x != x, x)
    more = lambda a, b: order(a) > order(b)
    want = Counter()
    for route, own in routes.items():
        medians = []
        for name in ("trip_distance", "trip_duration_min", "fare_amount"):
            values = sorted((r[name] for r in own), key=order)
            medians.append((values[(len(own) - 1) // 2] + values[len(own) // 2]) / 2)
        for r in own:
            flags = tuple(more(r[name], 5.0 * m) for name, m in zip(("trip_distance", "trip_duration_min", "fare_amount"), medians))
            if any(flags):
                want[(*route, r.pickup_datetime, len(own), *map(repr, medians), *flags)] += 1
    got = Counter(
        (r.PULocationID, r.DOLocationID, r.pickup_datetime, r.n_trips, repr(r.median_distance), repr(r.median_duration), repr(r.median_fare), r.far, r.slow, r.dear)
        for r in reports.route_outlier_trips(spark, sf001).collect()
    )
    assert want and got == want


def test_zone_forecast_beats_last_week(spark, sf01):
    out = analytics.demand_forecast_by_zone(spark, sf01)
    error = lambda name: F.sum((F.col(name) - F.col("n_trips")) ** 2)
    row = out.agg(error("forecast").alias("own"), error("naive_trips").alias("naive"), F.sum("forecast").alias("total"), F.sum("n_trips").alias("real"), F.min("forecast").alias("least")).first()
    assert row.own <= 0.75 * row.naive and abs(row.total - row.real) <= 0.25 * row.real and row.least >= 0
    clean = core.clean_trips(spark, sf01)
    assert row.real == clean.where("date_trunc('month', pickup_datetime) = timestamp_ntz'2024-12-01'").count()
    assert out.count() == 744 * clean.where("year(pickup_datetime) = 2024").select("PULocationID").distinct().count()


def test_latest_report_of_a_trip_decides(spark):
    at = lambda text: ts(f"2024-11-03 {text}")
    rows = [
        # (report, trip, received, pickup, dropoff, fare): a correction, a withdrawn trip, a tie.
        (1, 1, at("08:00:00"), at("05:30:00"), at("06:30:00.5"), 9.0),
        (2, 1, at("09:00:00"), at("05:30:00"), at("06:30:00.5"), 7.0),
        (4, 2, at("09:00:00"), at("05:30:00"), at("06:30:00"), -7.0),
        (3, 2, at("08:00:00"), at("05:30:00"), at("06:30:00"), 7.0),
        (6, 3, at("08:00:00"), at("05:30:00"), at("05:40:00"), 6.0),
        (5, 3, at("08:00:00"), at("05:30:00"), at("05:40:00"), 5.0),
    ]
    schema = "report_id long, trip_id long, received_utc timestamp_ntz, pickup_utc timestamp_ntz, dropoff_utc timestamp_ntz, fare_amount double"
    reported = spark.createDataFrame(rows, schema).withColumns(
        {"trip_distance": F.lit(1.0), "passenger_count": F.lit(None).cast("long"), "tip_amount": F.lit(0.0), "congestion_surcharge": F.lit(0.0)}
    )
    got = {r.trip_id: r for r in feed.clean_reports(reported).collect()}
    assert {k: r.fare_amount for k, r in got.items()} == {1: 7.0, 3: 6.0}
    # 05:30 UTC is the first 01:30 of the night, 06:30 UTC the second.
    assert got[1].tpep_pickup_datetime == at("01:30:00") and got[1].tpep_dropoff_datetime == at("01:30:00.5")
    assert got[1].trip_duration_min == 60.0 and got[1].pickup_datetime == at("01:30:00")


def test_all_sources_in_one_table(spark, odd_dir):
    first = publishing.multi_source_refresh(spark, odd_dir)
    enriched = core.enrich_trips(spark, odd_dir)
    assert first.columns == [*enriched.columns, "trip_id", "zone_entry_fee", "source"]
    rows = lambda df: Counter(map(repr, df.collect()))
    filed = first.where("source = 'file'").select(*enriched.columns)
    assert rows(filed) == rows(enriched)
    before = rows(first)
    assert before == rows(publishing.multi_source_refresh(spark, odd_dir)) and first.where("source = 'feed'").count() > 0


def test_values_of_a_route_are_shuffled_before_they_are_counted(spark, sf001):
    plan = activity.route_medians(core.clean_trips(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")
