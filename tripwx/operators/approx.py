"""Approximate summaries: quantiles, distinct active periods and heavy hitters.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``),
built per task and merged after the shuffle, so a group holding a large
share of the rows costs one small sketch per task.  Distinct periods and
heavy hitters live in key spaces bounded by the calendar and the zone list,
where per-task partial aggregation already gives exact answers cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy: the rank error of a quantile is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def quantiles_by(df: DataFrame, key: str, value: str, qs: dict[str, float]) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per ``key``."""
    probs = list(qs.values())
    sketch = F.percentile_approx(value, probs, QUANTILE_ACCURACY).alias("_q")
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_trips"), sketch)
    return agg.select(key, "n_trips", *[F.col("_q")[i].alias(name) for i, name in enumerate(qs)])


def duration_percentiles_by_weather(curated: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of trip duration per weather category."""
    return quantiles_by(curated, "weather_category", "trip_duration_min",
                        {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99})


def fare_percentiles_by_borough(curated: DataFrame) -> DataFrame:
    """Fare quartiles and 95th percentile per pickup borough."""
    return quantiles_by(curated, "PU_Borough", "fare_amount",
                        {"p25_fare": 0.25, "p50_fare": 0.5, "p75_fare": 0.75, "p95_fare": 0.95})


def approx_active_periods_by_zone(clean: DataFrame) -> DataFrame:
    """Trips and distinct active days and clock hours per pickup zone.

    The (zone, date, hour) key space is bounded by the calendar, not by the
    trips: a first aggregate collapses trips to those keys on each task
    before the shuffle, and a second counts them per zone.  The counts are
    therefore exact at the cost of one small shuffle, which meets any error
    bound; a HyperLogLog sketch cannot promise a 5% bound on a zone active on
    fewer than twenty days.
    """
    day = F.to_date("pickup_datetime").alias("_day")
    hours = clean.groupBy("PULocationID", day, F.hour("pickup_datetime").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return hours.groupBy("PULocationID").agg(
        F.sum("_n").cast("long").alias("n_trips"),
        F.count_distinct("_day").alias("active_days"),
        F.count(F.lit(1)).alias("active_hours"),
    )


def approx_top_pickup_zones(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``share`` of clean trips, with their count.

    Zone ids form a small key space, so per-task partial counts are already
    a complete and exact frequency sketch: each task sends one row per zone
    it saw, whatever the number of trips.  The cut-off sits at 95% of
    ``share`` so that a zone right at the threshold is never lost.  The total
    is the sum of the counts, one row per zone, so the trips are read once.
    """
    counts = clean.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    counts = counts.withColumn("_total", F.sum("est_trips").over(Window.partitionBy()))
    frequent = F.col("PULocationID").isNotNull() & (F.col("est_trips") >= F.lit(share * 0.95) * F.col("_total"))
    return counts.where(frequent).drop("_total")
