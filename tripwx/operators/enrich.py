"""Attaching hourly weather to trips and imputing their temperature.

The trip side is never shuffled: the hourly readings are bounded by the hours
of the weather span and are broadcast after a size check, the weekday-hour
profile is bounded by construction, and the overall mean is a scalar
subquery.  Enrichment is therefore one map-only stage over the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwx.config import DEFAULTS, JobSettings
from tripwx.functions.weather_rules import resolve_category
from tripwx.operators.cleaning import fill_late_defaults
from tripwx.operators.joins import broadcast_if_small
from tripwx.operators.weather import global_mean_value, weather_profile

WEATHER_COLUMNS = ("weather_date", "weather_hour", "temperature", "conditions", "weather_category")
HELPER_COLUMNS = ("avg_temp_dow_hour", "pattern_dow", "pattern_hour", "weather_dayofweek", "pickup_dayofweek")


READING_RANK = "reading_rank"


def readings_lookup(hourly: DataFrame, settings: JobSettings = DEFAULTS, with_rank: bool = False) -> DataFrame:
    """Hourly readings keyed by date and hour, broadcast after a size check.

    With ``with_rank`` each reading also gets its position 1..k among the k
    readings of its date-hour, so the copies a repeated hour makes of a trip
    can be told apart (exactly one copy has rank 1).
    """
    readings = hourly.select(*WEATHER_COLUMNS)
    if with_rank:
        order = Window.partitionBy("weather_date", "weather_hour").orderBy(
            "temperature", "conditions", "weather_category"
        )
        readings = readings.withColumn(READING_RANK, F.row_number().over(order))
    return broadcast_if_small(readings, settings.max_broadcast_rows)


def join_hourly(trips: DataFrame, hourly: DataFrame, settings: JobSettings = DEFAULTS,
                readings: DataFrame | None = None) -> DataFrame:
    """Left join trips to every reading of their pickup date and hour.

    A repeated date-hour repeats the trip; a trip without a reading is kept
    once with NULL weather values.  An 08:59 pickup gets the 08:00 reading.
    ``readings`` is a prepared ``readings_lookup``, built here when absent.
    """
    readings = readings if readings is not None else readings_lookup(hourly, settings)
    cond = (trips["pickup_date"] == readings["weather_date"]) & (
        trips["pickup_hour"] == readings["weather_hour"]
    )
    return trips.join(readings, cond, "left")


def join_profile(trips: DataFrame, profile: DataFrame) -> DataFrame:
    """Left join trips to the weekday-hour temperature profile."""
    p = F.broadcast(profile)
    cond = (trips["pickup_dayofweek"] == p["pattern_dow"]) & (trips["pickup_hour"] == p["pattern_hour"])
    return trips.join(p, cond, "left")


def enrich_trips(
    zoned: DataFrame,
    hourly: DataFrame,
    settings: JobSettings = DEFAULTS,
    with_source: bool = False,
    readings: DataFrame | None = None,
    profile: DataFrame | None = None,
    overall: Column | None = None,
) -> DataFrame:
    """Trips with hourly weather and an always-filled temperature.

    temperature is the matched reading, else the profile mean of the trip's
    weekday and hour, else the overall mean.  Fallback means use every
    reading, also of later dates, so imputed values look ahead in time.
    Unmatched trips take weather_date and weather_hour from the pickup and
    keep NULL conditions and category.  With ``with_source`` a
    ``temperature_source`` column tells which of the three was used.
    ``readings``, ``profile`` and ``overall`` may be passed in prepared, as a
    stream does once for all its micro-batches.
    """
    profile = profile if profile is not None else weather_profile(hourly)
    overall = overall if overall is not None else global_mean_value(hourly, settings)
    joined = join_profile(join_hourly(zoned, hourly, settings, readings), profile)
    reading = F.col("temperature")
    profile_mean = F.col("avg_temp_dow_hour")
    cols = {
        "temperature": F.coalesce(reading, profile_mean, overall),
        "weather_date": F.coalesce(F.col("weather_date"), F.col("pickup_date")),
        "weather_hour": F.coalesce(F.col("weather_hour"), F.col("pickup_hour")),
    }
    if with_source:
        cols["temperature_source"] = (
            F.when(reading.isNotNull(), F.lit("reading"))
            .when(profile_mean.isNotNull(), F.lit("profile"))
            .otherwise(F.lit("global"))
        )
    out = joined.withColumns(cols).drop(*HELPER_COLUMNS)
    extra = ("temperature_source", READING_RANK)
    lead = [c for c in out.columns if c not in WEATHER_COLUMNS and c not in extra]
    tail = [c for c in extra if c in out.columns]
    return out.select(*lead, *WEATHER_COLUMNS, *tail)


def curate(enriched: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Enriched trips with the late defaults and 'Unknown' for missing weather.

    A matched reading whose conditions were NULL keeps category Clear and
    shows conditions 'Unknown'; an unmatched trip shows 'Unknown' for both.
    """
    filled = fill_late_defaults(enriched, settings)
    unknown = settings.unknown_label
    category = resolve_category(
        F.col("weather_category"),
        F.col("conditions"),
        settings.category_rules,
        settings.default_category,
        unknown,
    )
    return filled.withColumns(
        {
            "conditions": F.coalesce(F.col("conditions"), F.lit(unknown)),
            "weather_category": category,
        }
    )


STAGING_COLUMNS = (
    "VendorID",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "fare_amount",
    "trip_duration_min",
    "temperature",
    "weather_category",
    "pickup_date",
)


def staging_view(enriched: DataFrame) -> DataFrame:
    """The nine staging columns of the published enriched trips."""
    return enriched.select(*STAGING_COLUMNS)


def location_summary(staging: DataFrame) -> DataFrame:
    """Per pickup location (NULL one group): trips and mean distance, fare
    and duration, unrounded.  Partial aggregation runs before the shuffle, so
    a location holding a large share of trips costs no more than others."""
    return staging.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_duration_min").alias("avg_duration"),
    )
