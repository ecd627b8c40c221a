"""Approximate summaries, PageRank and models against exact or brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwx.operators import approx, graph
from tripwx.plans import analytics, core


def test_pagerank_matches_dense_solution(spark):
    # A small graph with a self-loop, a dangling node (4) and uneven weights.
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 3, 1), (3, 4, 5), (1, 4, 1)]
    df = spark.createDataFrame(edges, "src int, dst int, w long")
    got = {r.id: r.score for r in graph.pagerank(df).collect()}
    ids = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    n = len(ids)
    idx = {v: i for i, v in enumerate(ids)}
    m = np.zeros((n, n))
    out = {}
    for a, b, w in edges:
        out[a] = out.get(a, 0) + w
    for a, b, w in edges:
        m[idx[b], idx[a]] += w / out[a]
    for v in ids:
        if v not in out:
            m[:, idx[v]] = 1.0 / n
    a_mat = np.eye(n) - 0.85 * m
    exact = np.linalg.solve(a_mat, np.full(n, 0.15 / n))
    for v in ids:
        assert got[v] == pytest.approx(exact[idx[v]], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_zone_flow_rank_degrees(spark, sf001):
    ranks = analytics.zone_flow_rank(spark, sf001)
    clean = core.clean_trips(spark, sf001).where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    total = clean.count()
    assert ranks.agg(F.sum("out_trips")).first()[0] == total
    assert ranks.agg(F.sum("in_trips")).first()[0] == total
    assert ranks.agg(F.sum("score")).first()[0] == pytest.approx(1.0, abs=1e-9)


def test_heavy_hitters_match_exact_counts(spark, sf001):
    clean = core.clean_trips(spark, sf001)
    n = clean.count()
    exact = {r.PULocationID: r["count"] for r in clean.groupBy("PULocationID").count().collect() if r.PULocationID is not None}
    got = {r.PULocationID: r.est_trips for r in approx.approx_top_pickup_zones(clean).collect()}
    for zone, c in exact.items():
        if c >= 0.01 * n:
            assert zone in got
        if c < 0.009 * n:
            assert zone not in got
    for zone, est in got.items():
        assert abs(est - exact[zone]) <= 0.001 * n


def test_active_periods_within_five_percent(spark, sf001):
    clean = core.clean_trips(spark, sf001)
    got = {r.PULocationID: r for r in approx.approx_active_periods_by_zone(clean).collect()}
    exact = clean.groupBy("PULocationID").agg(
        F.count_distinct(F.to_date("pickup_datetime")).alias("d"),
        F.count_distinct(F.to_date("pickup_datetime"), F.hour("pickup_datetime")).alias("h"),
    ).collect()
    for r in exact:
        g = got[r.PULocationID]
        assert abs(g.active_days - r.d) <= 0.05 * r.d
        assert abs(g.active_hours - r.h) <= 0.05 * r.h


def _rank_ok(values, q, got):
    vals = sorted(values, key=lambda v: (math.isnan(v), v))
    n = len(vals)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(vals) if v == got or (math.isnan(v) and math.isnan(got))]
    return any(abs(p - target) <= 0.01 * n for p in positions)


def test_duration_percentiles_within_rank_error(spark, sf001):
    curated = core.curate_trips(spark, sf001)
    got = {r.weather_category: r for r in approx.duration_percentiles_by_weather(curated).collect()}
    values = {}
    for r in curated.select("weather_category", "trip_duration_min").collect():
        values.setdefault(r.weather_category, []).append(r.trip_duration_min)
    for cat, vals in values.items():
        assert got[cat].n_trips == len(vals)
        for q, name in ((0.5, "p50_min"), (0.9, "p90_min"), (0.99, "p99_min")):
            assert _rank_ok(vals, q, got[cat][name]), (cat, name)


def test_models_beat_baselines(spark, data_root):
    import os

    data_dir = os.path.join(data_root, "sf0.01")
    row = analytics.trip_duration_model(spark, data_dir).first()
    assert row.n_test > 0 and row.mae_model <= 0.75 * row.mae_baseline
    for r in analytics.demand_forecast(spark, data_dir).collect():
        assert r.n_hours == 744
        assert r.mae_model <= r.mae_naive, r


def test_clusters_cover_every_zone(spark, sf001):
    clusters = analytics.zone_demand_clusters(spark, sf001)
    # Each trip counts once, also where its weather hour was read twice.
    clean = core.clean_trips(spark, sf001).where(F.col("PULocationID").isNotNull())
    assert clusters.count() == clean.select("PULocationID").distinct().count()
    assert clusters.agg(F.sum("n_trips")).first()[0] == clean.count()


def _within_cluster_spread(points: np.ndarray, labels: np.ndarray) -> float:
    total = 0.0
    for label in np.unique(labels):
        members = points[labels == label]
        total += float(((members - members.mean(axis=0)) ** 2).sum())
    return total


def test_clusters_tighter_than_random_groups(spark, sf001):
    from tripwx.operators import models

    shapes = models.weekly_shape(core.curate_trips(spark, sf001))
    clusters = analytics.zone_demand_clusters(spark, sf001)
    rows = clusters.join(shapes, clusters.zone_id == shapes.PULocationID).select("cluster", "shape").collect()
    points = np.array([r.shape for r in rows])
    labels = np.array([r.cluster for r in rows])
    fitted = _within_cluster_spread(points, labels)
    # Random groups of the same sizes: k-means must leave less spread inside
    # its clusters than every one of them.
    rng = np.random.default_rng(11)
    random_spreads = [_within_cluster_spread(points, rng.permutation(labels)) for _ in range(20)]
    assert fitted < min(random_spreads)


def test_correlation_without_temperatures_is_null(spark, sf001):
    from tripwx.operators import reports, weather
    from tripwx.plans.core import curate_trips, raw_weather

    hourly = weather.flatten_hourly(raw_weather(spark, sf001)).withColumn("temperature", F.lit(None).cast("double"))
    rows = reports.demand_temperature_correlation(curate_trips(spark, sf001), hourly).collect()
    assert rows and all(r.n_hours == 0 and r.pearson_r is None for r in rows)
