"""Learned summaries of demand and duration: forecast, duration model, clusters.

All fitting is done by Spark aggregates over the trips; the fitted models are
small lookup tables (bounded by bands, hours and weekdays) that are joined
back by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distance bands of the duration model: quarter-octave steps of the distance
# in miles, from 1/16 mile up to 256 miles; other distances get their own band.
_BANDS_PER_OCTAVE = 4
_MIN_MILES = 1.0 / 16
_MAX_MILES = 256.0


def distance_band(col: Column) -> Column:
    """Log-scale band of a trip distance; -1 for NaN, missing or absurd values."""
    ok = col.isNotNull() & ~F.isnan(col) & (col > 0) & (col < _MAX_MILES)
    band = F.floor(F.log2(F.greatest(col, F.lit(_MIN_MILES)) / F.lit(_MIN_MILES)) * _BANDS_PER_OCTAVE)
    return F.when(ok, band.cast("int")).otherwise(F.lit(-1))


def _median(col: str) -> Column:
    return F.percentile_approx(col, 0.5, 10_000)


def trip_duration_model(curated: DataFrame, test_start: str = "2024-12-01", year: int = 2024) -> DataFrame:
    """Fit a duration model on trips before ``test_start`` and score December.

    The model predicts the median duration of training trips with the same
    distance band, pickup hour and weekend flag, falling back to the band's
    median and then to the overall median, so every test trip gets a finite
    prediction.  Medians minimise absolute error, the measure reported.  The
    baseline predicts the training mean of the trip's pickup hour.

    Training trips are first counted per cell and duration, of which there are
    a bounded number; the grouping sets and exact medians work on those counts.
    The fitted table is small (bands x hours x 2) and is checkpointed, so the
    trips are read once for fitting and once for scoring.
    """
    start = dt.date.fromisoformat(test_start)
    rows = curated.where(F.year("pickup_date") == year).withColumn("_band", distance_band(F.col("trip_distance")))
    train = rows.where(F.col("pickup_date") < F.lit(start))
    test = rows.where(F.col("pickup_date") >= F.lit(start))
    keys = ["_band", "pickup_hour", "is_weekend"]
    counted = train.groupBy(*keys, "trip_duration_min").agg(F.count(F.lit(1)).alias("_trips"))
    trips = F.sum("_trips")
    fitted = (
        counted.groupingSets([keys, ["_band"], ["pickup_hour"], []], *keys)
        .agg(
            F.grouping_id().alias("_gid"),
            F.percentile("trip_duration_min", 0.5, F.col("_trips")).alias("_median"),
            (F.sum(F.col("trip_duration_min") * F.col("_trips")) / trips).alias("_mean"),
            trips.alias("_n"),
        )
        .checkpoint(eager=True)
    )
    # grouping_id bits follow the key order: band, hour, weekend.
    cell = fitted.where(F.col("_gid") == 0).select(*keys, F.col("_median").alias("_m_cell"))
    band = fitted.where(F.col("_gid") == 3).select("_band", F.col("_median").alias("_m_band"))
    hour_mean = fitted.where(F.col("_gid") == 5).select("pickup_hour", F.col("_mean").alias("_base"))
    total = fitted.where(F.col("_gid") == 7)
    overall = total.select("_median").scalar()
    overall_mean = total.select("_mean").scalar()
    n_train = total.select("_n").scalar()
    # The fitted lookups are bounded by construction: at most 49 distance
    # bands x 24 hours x 2 weekend flags rows, so they are broadcast.
    scored = (
        test.join(F.broadcast(cell), keys, "left")
        .join(F.broadcast(band), "_band", "left")
        .join(F.broadcast(hour_mean), "pickup_hour", "left")
    )
    pred = F.coalesce("_m_cell", "_m_band", overall)
    base = F.coalesce("_base", overall_mean)
    y = F.col("trip_duration_min")
    errors = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(y - base)).alias("mae_baseline"),
        F.avg(F.abs(y - pred)).alias("mae_model"),
    )
    return errors.select(F.coalesce(n_train, F.lit(0)).cast("long").alias("n_train"), "n_test", "mae_baseline", "mae_model")


def hourly_counts(counts: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Trips per ``key`` value and clock hour in [start, end), 0 where none.

    ``counts`` holds (key, pickup_date, pickup_hour, y) for hours with trips.
    The hour grid is generated per key value, so it grows with the number of
    hours, never with the trips.
    """
    lo, hi = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    keys = counts.select(key).distinct()
    grid = keys.select(
        F.col(key).alias("_k"),
        F.explode(
            F.sequence(
                F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"),
                F.lit((hi - dt.timedelta(hours=1)).isoformat(sep=" ")).cast("timestamp_ntz"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("_t"),
    ).select("_k", F.to_date("_t").alias("pickup_date"), F.hour("_t").alias("pickup_hour"))
    cond = grid["_k"].eqNullSafe(counts[key]) & (grid["pickup_date"] == counts["pickup_date"]) & (
        grid["pickup_hour"] == counts["pickup_hour"]
    )
    full = grid.join(counts, cond, "left").select(
        grid["_k"].alias(key), grid["pickup_date"], grid["pickup_hour"], F.coalesce("y", F.lit(0)).alias("y")
    )
    return full.withColumn("dow", F.dayofweek("pickup_date"))


def demand_forecast(curated: DataFrame, key: str = "PU_Borough", year: int = 2024) -> DataFrame:
    """Forecast hourly trips per ``key`` for December from earlier months.

    The forecast of an hour is the median count of the same weekday and hour
    over all earlier months of the year.  The median is the point
    forecast with the least absolute error, it ignores single unusual weeks,
    and for a sparse series it predicts the usual zero instead of chasing
    last week's rare trip.  The naive baseline repeats the last week of
    November.

    The trips are read once: their counts per key and hour of the year are
    small (keys x hours) and are checkpointed for the steps that follow.
    """
    dec = dt.date(year, 12, 1)
    hist_start = dt.date(year, 1, 1)
    naive_start = dec - dt.timedelta(days=7)
    counts = (
        curated.where(F.year("pickup_date") == year)
        .groupBy(key, "pickup_date", "pickup_hour")
        .agg(F.count(F.lit(1)).alias("y"))
        .checkpoint(eager=True)
    )
    hist = hourly_counts(counts.where(F.col("pickup_date") < F.lit(dec)), key,
                         hist_start.isoformat() + " 00:00:00", dec.isoformat() + " 00:00:00")
    hist = hist.where(F.col("pickup_date") >= F.lit(hist_start))
    model = hist.groupBy(key, "dow", "pickup_hour").agg(_median("y").cast("double").alias("_f"))
    naive = hist.where(F.col("pickup_date") >= F.lit(naive_start)).select(
        F.col(key).alias("_nk"), F.col("dow").alias("_nd"), F.col("pickup_hour").alias("_nh"), F.col("y").alias("_n")
    )
    owners = counts.select(F.col(key).alias("_o")).distinct()
    target = hourly_counts(counts.where(F.col("pickup_date") >= F.lit(dec)), key,
                           dec.isoformat() + " 00:00:00", f"{year + 1}-01-01 00:00:00")
    m = model.select(F.col(key).alias("_mk"), F.col("dow").alias("_md"), F.col("pickup_hour").alias("_mh"), "_f")
    grid = owners.select(
        "_o",
        F.explode(F.sequence(F.lit(dec.isoformat() + " 00:00:00").cast("timestamp_ntz"),
                             F.lit(f"{year}-12-31 23:00:00").cast("timestamp_ntz"),
                             F.expr("INTERVAL 1 HOUR"))).alias("_t"),
    ).select("_o", F.to_date("_t").alias("_d"), F.hour("_t").alias("_h"), F.dayofweek("_t").alias("_w"))
    t = target.select(F.col(key).alias("_tk"), F.col("pickup_date").alias("_td"), F.col("pickup_hour").alias("_th"), "y")
    scored = (
        grid.join(t, grid["_o"].eqNullSafe(t["_tk"]) & (grid["_d"] == t["_td"]) & (grid["_h"] == t["_th"]), "left")
        .join(m, grid["_o"].eqNullSafe(m["_mk"]) & (grid["_w"] == m["_md"]) & (grid["_h"] == m["_mh"]), "left")
        .join(naive, grid["_o"].eqNullSafe(naive["_nk"]) & (grid["_w"] == naive["_nd"]) & (grid["_h"] == naive["_nh"]), "left")
    )
    y = F.coalesce(F.col("y"), F.lit(0))
    return scored.groupBy(F.col("_o").alias(key)).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(F.abs(y - F.coalesce("_n", F.lit(0)))).alias("mae_naive"),
        F.avg(F.abs(y - F.coalesce("_f", F.lit(0.0)))).alias("mae_model"),
    )


def demand_forecast_by_zone(clean: DataFrame, year: int = 2024) -> DataFrame:
    """Hourly trips per pickup zone in December: forecast, real count and last week's.

    The forecast is the zone's mean count at the same weekday and hour from
    January to November, the estimate with the least squared error.  The
    trips are read once, into counts per zone and hour.
    """
    december, naive_start = dt.date(year, 12, 1), dt.date(year, 11, 24)
    day = F.to_date("pickup_datetime")
    counts = (
        clean.where(F.year("pickup_datetime") == year)
        .groupBy(F.col("PULocationID").alias("_zone"), day.alias("_date"), F.hour("pickup_datetime").alias("_hour"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .checkpoint(eager=True)
    )
    past = [dt.date(year, 1, 1) + dt.timedelta(days=k) for k in range((december - dt.date(year, 1, 1)).days)]
    # Days of each weekday in the months learned from; Spark's weekdays begin with Sunday = 1.
    days = F.lit([float(sum(d.isoweekday() % 7 == k for d in past)) for k in range(7)])
    last_week = (F.col("_date") >= F.lit(naive_start)) & (F.col("_date") < F.lit(naive_start + dt.timedelta(days=7)))
    learnt = (
        counts.where(F.col("_date") < F.lit(december))
        .groupBy(F.col("_zone").alias("_z"), F.dayofweek("_date").alias("_w"), F.col("_hour").alias("_h"))
        .agg(F.sum("_n").alias("_sum"), F.sum(F.when(last_week, F.col("_n"))).alias("_naive"))
    )
    first, last = (F.lit(f"{year}-12-{d}:00:00").cast("timestamp_ntz") for d in ("01 00", "31 23"))
    grid = counts.select(F.col("_zone").alias("PULocationID")).distinct().select(
        "PULocationID", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    hour = F.hour("hour_start")
    real = F.col("PULocationID").eqNullSafe(F.col("_zone")) & (F.to_date("hour_start") == F.col("_date")) & (hour == F.col("_hour"))
    alike = F.col("PULocationID").eqNullSafe(F.col("_z")) & (F.dayofweek("hour_start") == F.col("_w")) & (hour == F.col("_h"))
    joined = grid.join(counts, real, "left").join(learnt, alike, "left")
    return joined.select(
        "PULocationID",
        "hour_start",
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_trips"),
        F.coalesce("_naive", F.lit(0)).cast("long").alias("naive_trips"),
        (F.coalesce("_sum", F.lit(0)) / days[F.dayofweek("hour_start") - 1]).alias("forecast"),
    )


def weekly_shape(curated: DataFrame) -> DataFrame:
    """Per pickup zone: trips and its share of trips in each of the 168
    weekday-hours, as a 168-long array."""
    zoned = curated.where(F.col("PULocationID").isNotNull())
    slot = (F.dayofweek("pickup_date") - 1) * 24 + F.col("pickup_hour")
    counts = zoned.groupBy("PULocationID", slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    per_zone = counts.groupBy("PULocationID").agg(
        F.sum("n").alias("n_trips"), F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("_m")
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(167)),
        lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0)).cast("double") / F.col("n_trips"),
    )
    return per_zone.select("PULocationID", "n_trips", shares.alias("shape"))


def zone_demand_clusters(curated: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster pickup zones by the shape of their weekly demand (k-means).

    Each zone is a point of 168 shares (its trips per weekday-hour divided by
    its trips), so busy and quiet zones with the same rhythm fall together.
    Output: zone, cluster, trips, weekend share and its busiest weekday-hour.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    # One row per zone: small, and read by every k-means pass, so it is
    # checkpointed once instead of recomputed from the trips.
    shapes = weekly_shape(curated).withColumn("features", array_to_vector("shape")).checkpoint(eager=True)
    n_zones = shapes.count()
    kk = max(1, min(k, n_zones))
    fitted = KMeans(k=kk, seed=seed, featuresCol="features", predictionCol="cluster").fit(shapes)
    scored = fitted.transform(shapes)
    weekend = F.aggregate(F.slice("shape", 1, 24), F.lit(0.0), lambda a, b: a + b) + F.aggregate(
        F.slice("shape", 145, 24), F.lit(0.0), lambda a, b: a + b
    )
    peak = F.array_position("shape", F.array_max("shape")) - 1
    return scored.select(
        F.col("PULocationID").alias("zone_id"),
        F.col("cluster").cast("int").alias("cluster"),
        "n_trips",
        weekend.alias("weekend_share"),
        (F.floor(peak / 24) + 1).cast("int").alias("peak_weekday"),
        (peak % 24).cast("int").alias("peak_hour"),
    )
