"""Jobs that bring two inputs together by time or by content instead of by id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwx.config import DEFAULTS
from tripwx.functions.timefns import epoch_seconds, wall_seconds
from tripwx.operators import cleaning, deliveries, linkage, timejoin
from tripwx.plans.core import raw_trips, raw_weather
from tripwx.schemas import REQUIRED_TRIP_COLUMNS, TRIP_COLUMNS
from tripwx.sources.readers import read_dispatches, read_redelivery
from tripwx.streaming.jobs import readings_aggregate

TRIP_VALUES = ("VendorID", "PULocationID", "DOLocationID", "pickup_datetime", "dropoff_datetime", "trip_distance")


def nearest_reading_trips(spark: SparkSession, data_dir: str, max_gap_hours: float = 3.0) -> DataFrame:
    """Clean trips with the weather reading closest to their pickup, before or after it.

    Where an hour was read twice the newer fetch counts.  A trip without a
    reading within ``max_gap_hours`` keeps NULLs.  ``gap_s`` is negative for an earlier reading.
    """
    readings = readings_aggregate(raw_weather(spark, data_dir)).where(F.col("temperature").isNotNull())
    trips = cleaning.clean_trips(raw_trips(spark, data_dir)).select(
        *TRIP_VALUES, "trip_duration_min", "fare_amount", epoch_seconds(F.col("pickup_datetime"), DEFAULTS.local_tz).alias("_at")
    )
    found = timejoin.nearest_in_time(
        trips, "_at", readings.select("datetime_epoch", "temperature", "conditions"), "datetime_epoch", int(max_gap_hours * 3600), DEFAULTS.max_broadcast_rows
    )
    return found.select(
        "VendorID", "PULocationID", "DOLocationID", "pickup_datetime", "dropoff_datetime", "trip_distance", "trip_duration_min",
        "fare_amount", "datetime_epoch", (F.col("datetime_epoch") - F.col("_at")).alias("gap_s"), "temperature", "conditions",
    )


def trips_reported_twice(spark: SparkSession, data_dir: str, seconds: int = 120) -> DataFrame:
    """Trips that the trip files and the dispatch log both hold, each with its ride.

    A pair agrees in vendor and both zones, starts and ends at most ``seconds``
    apart, and is closer than any other pair of the same trip or ride.  Repeated
    trip rows are one trip.  Most trips have no ride, so trips go to the join with
    the few columns that cleaning and the result need, and only pairs are cleaned
    and merged.  A hash of the whole row tells repeated rows from different trips.
    """
    tz = DEFAULTS.local_tz
    raw = raw_trips(spark, data_dir)
    # The hash skips NULLs, so which columns are NULL is hashed as well.
    row_hash = F.xxhash64(*raw.columns, *(F.isnull(c) for c in raw.columns))
    trips = raw.select(
        *(c for c, _ in REQUIRED_TRIP_COLUMNS), "VendorID", "DOLocationID", "total_amount", row_hash.alias("_row"),
        epoch_seconds(cleaning.pickup_time(raw), tz).alias("_start"), epoch_seconds(cleaning.dropoff_time(raw), tz).alias("_end"),
    )
    rides = read_dispatches(spark, data_dir).select(
        "log_id", "VendorID", "PULocationID", "DOLocationID",
        wall_seconds(F.col("pickup_utc")).alias("_ride_start"), wall_seconds(F.col("dropoff_utc")).alias("_ride_end"),
    )
    pairs = linkage.close_pairs(trips, rides, ["VendorID", "PULocationID", "DOLocationID"], {"_start": "_ride_start", "_end": "_ride_end"}, seconds)
    trip = [*TRIP_VALUES, "total_amount", "_row"]
    clean = cleaning.clean_trips(pairs).select("log_id", *trip, "gap_s").distinct()
    return linkage.mutual_best(clean, trip, ["log_id"]).drop("_row")


def delivery_changes(spark: SparkSession, data_dir: str, month: str = "2024-02") -> DataFrame:
    """Trip rows that the revised delivery of a month adds or removes against the first one, with their number."""
    raw = raw_trips(spark, data_dir)
    return deliveries.delivery_changes(raw.where(in_month(raw, month)), read_redelivery(spark, data_dir), list(TRIP_COLUMNS))


def in_month(trips: DataFrame, month: str):
    """Whether the raw pickup time lies in a month (``yyyy-MM``); false if it is NULL."""
    first = dt.date.fromisoformat(f"{month}-01")
    following = (first + dt.timedelta(days=32)).replace(day=1)
    pickup = cleaning.pickup_time(trips)
    time = lambda day: F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    return pickup.isNotNull() & (pickup >= time(first)) & (pickup < time(following))
