"""Cleaning of raw trips: local times, validity rules, defaults and duration.

A row is kept when both times are readable, trip_distance > 0 and
fare_amount > 0 (NULL fails; NaN counts as larger than every number), and its
rounded duration lies in (0, max_duration_min].  ``clean_trips`` and
``rejected_trips`` use the same rules, so every raw row lands in exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwx.config import DEFAULTS, JobSettings
from tripwx.functions.timefns import (
    duration_seconds,
    local_instant,
    max_seconds_within,
    minutes_of,
    seconds_between,
    to_wall_clock,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Outcome labels, in the order the rules are tried.
REASONS = ("no_pickup", "no_dropoff", "bad_distance", "bad_fare", "bad_duration")
KEPT = "kept"


def _wall_clock(trips: DataFrame, name: str, tz: str) -> Column:
    return to_wall_clock(F.col(name), trips.schema[name].dataType, tz)


def pickup_time(trips: DataFrame, settings: JobSettings = DEFAULTS) -> Column:
    """The raw pickup time as a local wall-clock time."""
    return _wall_clock(trips, PICKUP, settings.local_tz)


def dropoff_time(trips: DataFrame, settings: JobSettings = DEFAULTS) -> Column:
    """The raw dropoff time as a local wall-clock time."""
    return _wall_clock(trips, DROPOFF, settings.local_tz)


def in_wall_clock(trips: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """``trips`` with both raw times as local wall-clock times, whatever type they had."""
    return trips.withColumns({name: _wall_clock(trips, name, settings.local_tz) for name in (PICKUP, DROPOFF)})


def _seconds(trips: DataFrame, tz: str) -> Column:
    """Whole seconds of a trip.

    Zoned times are instants already; taking them as such keeps the second
    pass of the hour that the clocks repeat apart from the first.
    """
    if all(isinstance(trips.schema[c].dataType, T.TimestampType) for c in (PICKUP, DROPOFF)):
        return F.unix_seconds(F.col(DROPOFF)) - F.unix_seconds(F.col(PICKUP))
    return duration_seconds(_wall_clock(trips, PICKUP, tz), _wall_clock(trips, DROPOFF, tz), tz)


def with_duration(trips: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Add pickup_datetime, dropoff_datetime and trip_duration_min."""
    tz = settings.local_tz
    start = _wall_clock(trips, PICKUP, tz)
    end = _wall_clock(trips, DROPOFF, tz)
    return trips.withColumns(
        {
            "pickup_datetime": local_instant(start, tz),
            "dropoff_datetime": local_instant(end, tz),
            "trip_duration_min": minutes_of(_seconds(trips, tz)),
        }
    )


def valid_measures(trips: DataFrame, settings: JobSettings = DEFAULTS) -> Column:
    """Both times present, distance and fare positive (pushed to the scan)."""
    tz = settings.local_tz
    return (
        _wall_clock(trips, PICKUP, tz).isNotNull()
        & _wall_clock(trips, DROPOFF, tz).isNotNull()
        & (F.col("trip_distance") > 0)
        & (F.col("fare_amount") > 0)
    )


def duration_in_range(trips: DataFrame, settings: JobSettings = DEFAULTS) -> Column:
    """Rounded duration in (0, max_duration_min], over the raw time columns.

    The duration is a whole number of seconds before rounding, so the test
    runs on the seconds: a rounded duration above 0 means at least one
    second, and the upper bound becomes the largest whole number of seconds
    that rounds to at most the limit.  No row is rounded, and the seconds
    are computed once per row.
    """
    tz = settings.local_tz
    seconds = _seconds(trips, tz)
    return seconds_between(seconds, 1, max_seconds_within(settings.max_duration_min))


def fill_early_defaults(trips: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with the early defaults."""
    exprs = {}
    for name, value in settings.early_defaults:
        dtype = trips.schema[name].dataType
        col = F.col(name)
        fill = F.lit(value).cast(dtype)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            exprs[name] = F.when(col.isNull() | F.isnan(col), fill).otherwise(col)
        else:
            exprs[name] = F.coalesce(col, fill)
    return trips.withColumns(exprs)


def clean_trips(trips: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Valid trips with local instants, defaults filled and duration in minutes.

    Repeated rows stay repeated.  All input columns pass through in order,
    followed by pickup_datetime, dropoff_datetime and trip_duration_min.
    """
    kept = trips.where(valid_measures(trips, settings))
    kept = fill_early_defaults(kept, settings)
    return with_duration(kept, settings).where(duration_in_range(trips, settings))


def outcome(trips: DataFrame, settings: JobSettings = DEFAULTS) -> Column:
    """The first rule a raw row fails, or 'kept' (needs trip_duration_min)."""
    tz = settings.local_tz
    dist = F.col("trip_distance")
    fare = F.col("fare_amount")
    return (
        F.when(_wall_clock(trips, PICKUP, tz).isNull(), F.lit("no_pickup"))
        .when(_wall_clock(trips, DROPOFF, tz).isNull(), F.lit("no_dropoff"))
        .when(dist.isNull() | (dist <= 0), F.lit("bad_distance"))
        .when(fare.isNull() | (fare <= 0), F.lit("bad_fare"))
        .when(~duration_in_range(trips, settings), F.lit("bad_duration"))
        .otherwise(F.lit(KEPT))
    )


def with_outcome(trips: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Raw rows with an ``outcome`` column and the rounded duration."""
    tz = settings.local_tz
    timed = trips.withColumn("trip_duration_min", minutes_of(_seconds(trips, tz)))
    return timed.withColumn("outcome", outcome(trips, settings))


def rejected_trips(trips: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Raw rows that cleaning drops, with the first rule each fails.

    trip_duration_min is the rounded duration for 'bad_duration' rows and
    NULL otherwise.
    """
    tagged = with_outcome(trips, settings).where(F.col("outcome") != F.lit(KEPT))
    return tagged.select(
        *[F.col(c) for c in trips.columns],
        F.col("outcome").alias("reason"),
        F.when(F.col("outcome") == "bad_duration", F.col("trip_duration_min"))
        .cast("double")
        .alias("trip_duration_min"),
    )


def fill_late_defaults(df: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Replace NULL (only NULL; NaN stays) with the late defaults."""
    exprs = {
        name: F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType))
        for name, value in settings.late_defaults
    }
    return df.withColumns(exprs)
