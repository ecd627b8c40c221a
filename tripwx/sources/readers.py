"""Scans of the three raw inputs.

Each reader takes a path and an optional format, declares the schema it
needs, and returns a lazy DataFrame.  Parquet is the native layout; the zone
lookup also arrives as CSV with a header and the weather as multi-line JSON
documents, which is how the upstream systems deliver them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripwx.schemas import DISPATCH_SCHEMA, TRIP_SCHEMA, WEATHER_SCHEMA, ZONE_SCHEMA

# File names of the three raw inputs inside one input folder.
TRIP_FILE = "trip_records.parquet"
ZONE_FILE = "taxi_zones.parquet"
WEATHER_FILE = "weather_feed.parquet"
# Live trip reports, which only some folders hold.
FEED_FILE = "trip_feed.parquet"
# A month delivered again with revisions, and rides booked by phone.
REDELIVERY_FILE = "trip_redelivery.parquet"
DISPATCH_FILE = "dispatch_log.parquet"


def input_paths(data_dir: str) -> dict[str, str]:
    """Paths of the trip, zone and weather inputs kept together in one folder."""
    base = data_dir.rstrip("/")
    return {
        "trip_records": f"{base}/{TRIP_FILE}",
        "taxi_zones": f"{base}/{ZONE_FILE}",
        "weather_feed": f"{base}/{WEATHER_FILE}",
    }


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    return {".csv": "csv", ".json": "json"}.get(ext, "parquet")


def read_trips(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan a Parquet file or folder of raw trips.

    With ``schema`` the files are read with that declared schema; without it
    the files' own schema is used, so extra columns pass through.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_trips_declared(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw trips with the declared nineteen-column schema."""
    return read_trips(spark, path, TRIP_SCHEMA)


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the live trip reports of an input folder, with the files' own schema."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{FEED_FILE}")


def read_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the revised delivery of an input folder, with the files' own schema."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{REDELIVERY_FILE}")


def read_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the rides booked by phone of an input folder."""
    return spark.read.schema(DISPATCH_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{DISPATCH_FILE}")


def read_zones(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Scan the zone lookup; every column is text, as in the hand-kept file."""
    kind = _format_of(path, fmt)
    if kind == "csv":
        # Columns are matched with the header, so a reordered file fails
        # instead of swapping its values.
        return spark.read.schema(ZONE_SCHEMA).option("header", True).option("enforceSchema", False).csv(path)
    return spark.read.schema(ZONE_SCHEMA).parquet(path)


def read_weather(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Scan weather documents (``days[].hours[]``) with a declared nested schema."""
    kind = _format_of(path, fmt)
    if kind == "json":
        return spark.read.schema(WEATHER_SCHEMA).option("multiLine", True).json(path)
    return spark.read.schema(WEATHER_SCHEMA).parquet(path)


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Trips (their own schema), zones and weather from one input folder."""
    paths = input_paths(data_dir)
    return (
        read_trips(spark, paths["trip_records"]),
        read_zones(spark, paths["taxi_zones"]),
        read_weather(spark, paths["weather_feed"]),
    )
