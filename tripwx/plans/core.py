"""The core chain of the trip-and-weather job, from raw inputs to the mart.

Each function takes a session and the folder holding ``trip_records``,
``taxi_zones`` and ``weather_feed`` and returns a lazy DataFrame.  The
``*_from`` variants take DataFrames, for callers that read their own inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwx.config import DEFAULTS, JobSettings
from tripwx.operators import cleaning, enrich, weather, zones
from tripwx.operators.quality import require_trip_schema
from tripwx.sources.readers import input_paths, read_trips, read_weather, read_zones


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips of an input folder, with the files' own schema.

    Stops before any row is read when a required column is missing.  Columns of
    another type are accepted, since times may arrive as text.
    """
    return require_trip_schema(read_trips(spark, input_paths(data_dir)["trip_records"]), accepted=("ok", "wrong_type"))


def raw_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup of an input folder."""
    return read_zones(spark, input_paths(data_dir)["taxi_zones"])


def raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather documents of an input folder."""
    return read_weather(spark, input_paths(data_dir)["weather_feed"])


def enrich_from(
    trips: DataFrame,
    zone_rows: DataFrame,
    weather_docs: DataFrame,
    settings: JobSettings = DEFAULTS,
    with_source: bool = False,
) -> DataFrame:
    """Enriched trips from raw DataFrames (the scheduled flow's result)."""
    clean = cleaning.clean_trips(trips, settings)
    zoned = zones.trips_with_zones(clean, zone_rows, settings)
    hourly = weather.flatten_hourly(weather_docs, settings)
    return enrich.enrich_trips(zoned, hourly, settings, with_source=with_source)


def curate_from(
    trips: DataFrame, zone_rows: DataFrame, weather_docs: DataFrame, settings: JobSettings = DEFAULTS
) -> DataFrame:
    """Curated trips from raw DataFrames (the notebook's result)."""
    return enrich.curate(enrich_from(trips, zone_rows, weather_docs, settings), settings)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw trips with local instants, three defaults and duration."""
    return cleaning.clean_trips(raw_trips(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips cleaning drops, each with the first rule it fails."""
    return cleaning.rejected_trips(raw_trips(spark, data_dir))


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with pickup borough and zone text and calendar features."""
    clean = cleaning.clean_trips(raw_trips(spark, data_dir))
    return zones.trips_with_zones(clean, raw_zones(spark, data_dir))


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hourly weather reading."""
    return weather.flatten_hourly(raw_weather(spark, data_dir))


def weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per weekday and hour of day over all readings."""
    return weather.weather_profile(weather_hourly(spark, data_dir))


def global_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall mean temperature, the last fallback for trips without one."""
    return weather.global_mean(weather_hourly(spark, data_dir))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with zone, calendar, hourly weather and a filled temperature."""
    return enrich_from(raw_trips(spark, data_dir), raw_zones(spark, data_dir), raw_weather(spark, data_dir))


def curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips with late defaults and 'Unknown' for missing weather."""
    return curate_from(raw_trips(spark, data_dir), raw_zones(spark, data_dir), raw_weather(spark, data_dir))


def staging_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-column staging view, registered as ``stg_taxi_weather``."""
    staging = enrich.staging_view(enrich_trips(spark, data_dir))
    staging.createOrReplaceTempView("stg_taxi_weather")
    return staging


def location_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean distance, fare and duration per pickup location."""
    return enrich.location_summary(enrich.staging_view(enrich_trips(spark, data_dir)))
