"""Trips measured against the clock and against their own route."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwx.config import DEFAULTS, JobSettings
from tripwx.functions.timefns import instant_micros, to_wall_clock
from tripwx.operators.joins import broadcast_if_small

HOUR = 3_600_000_000


def trips_under_way(clean: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Peak and mean number of trips under way in every clock hour that has any.

    A trip counts from its pickup up to, but not including, its dropoff.  It is
    cut at the hours it touches, so an hour needs nothing from the one before.
    Starts and ends are summed per moment before the running count: however
    many trips an hour holds, its window sees each moment once.
    """
    tz = settings.local_tz
    times = clean.select(instant_micros(F.col("pickup_datetime"), tz).alias("_from"), instant_micros(F.col("dropoff_datetime"), tz).alias("_to"))
    first, last = (F.col(t) - F.pmod(F.col(t), F.lit(HOUR)) for t in ("_from", "_to"))
    parts = times.select("_from", "_to", F.explode(F.sequence(first, last, F.lit(HOUR))).alias("_hour"))
    start = F.greatest(F.col("_from") - F.col("_hour"), F.lit(0))
    end = F.least(F.col("_to") - F.col("_hour"), F.lit(HOUR))
    changes = F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    moments = (
        parts.where(end > start)
        .select("_hour", F.inline(changes))
        .groupBy("_hour", "at")
        .agg(F.sum("change").alias("change"))
    )
    running = F.sum("change").over(Window.partitionBy("_hour").orderBy("at"))
    hours = moments.withColumn("_n", running).groupBy("_hour").agg(
        F.max(F.struct("_n", (-F.col("at")).alias("at"))).alias("_peak"),
        (F.sum(-F.col("change") * F.col("at")) / F.lit(float(HOUR))).alias("avg_trips"),
    )
    utc = lambda micros: F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return hours.select(
        utc(F.col("_hour")).alias("hour_utc"),
        to_wall_clock(F.timestamp_micros("_hour"), T.TimestampType(), tz).alias("hour_local"),
        F.col("_peak._n").alias("peak_trips"),
        utc(F.col("_hour") - F.col("_peak.at")).alias("peak_at_utc"),
        "avg_trips",
    )


ROUTE = ("PULocationID", "DOLocationID")
# Measure of a trip, the route's median of it, and the flag of a trip far above it.
ROUTE_MEASURES = (
    ("trip_distance", "median_distance", "far"),
    ("trip_duration_min", "median_duration", "slow"),
    ("fare_amount", "median_fare", "dear"),
)


def route_medians(clean: DataFrame) -> DataFrame:
    """Trips and exact medians of distance, duration and fare per route.

    Equal values are counted first, so the busiest route costs a row per
    distinct value and not per trip.  They are shuffled before that, so a task
    holds the values of one shuffle partition and not all of its part of the
    files.  NaN is greater than every number.
    """
    values = F.array(*(F.struct(F.lit(k).alias("measure"), F.col(name).cast("double").alias("value")) for k, (name, _, _) in enumerate(ROUTE_MEASURES)))
    value = [*ROUTE, "measure", "value"]
    counts = clean.select(*ROUTE, F.inline(values)).repartition(*value).groupBy(*value).agg(F.count(F.lit(1)).alias("n"))
    one = Window.partitionBy(*ROUTE, "measure")
    ranked = counts.withColumn("upto", F.sum("n").over(one.orderBy("value"))).withColumn("n_trips", F.sum("n").over(one))
    # The values at positions ceil(n / 2) and floor(n / 2) + 1, counted from 1.
    holds = lambda place: (F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)
    lower, upper = F.ceil(F.col("n_trips") / 2), F.floor(F.col("n_trips") / 2) + 1
    out = []
    for k, (_, median, _) in enumerate(ROUTE_MEASURES):
        mine = F.col("measure") == k
        low, high = (F.max(F.when(mine & holds(place), F.col("value"))) for place in (lower, upper))
        out.append(F.when(low == high, low).otherwise((low + high) / 2).alias(median))
    return ranked.groupBy(*ROUTE).agg(F.max("n_trips").alias("n_trips"), *out)


def route_outlier_trips(clean: DataFrame, factor: float = 5.0, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Trips more than ``factor`` times as long, slow or dear as their route's median.

    The medians, one row per route, are checkpointed and broadcast when few
    enough, so the trips themselves are not shuffled.
    """
    routed = clean.where(F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull())
    medians = broadcast_if_small(route_medians(routed).checkpoint(eager=True), settings.max_broadcast_rows)
    trips = routed.select(*ROUTE, "pickup_datetime", "dropoff_datetime", *(name for name, _, _ in ROUTE_MEASURES))
    flags = {flag: F.col(name) > F.lit(factor) * F.col(median) for name, median, flag in ROUTE_MEASURES}
    return trips.join(medians, list(ROUTE)).withColumns(flags).where(reduce(lambda a, b: a | b, map(F.col, flags)))
