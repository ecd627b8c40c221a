"""Declared schemas of the three raw inputs and the trip column list.

Reading with a declared schema avoids inference passes over the data and makes
a changed upstream file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nineteen columns of a raw trip record, in file order.
TRIP_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
)

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)

# Rides booked by phone; their times are UTC.
DISPATCH_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("logged_utc", T.TimestampNTZType()),
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("pickup_utc", T.TimestampNTZType()),
        T.StructField("dropoff_utc", T.TimestampNTZType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
    ]
)

# The zone lookup is a hand-kept text file: every column is text.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.StringType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

HOUR_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.StringType()),
        T.StructField("datetimeEpoch", T.LongType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("precip", T.DoubleType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("conditions", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]
)

DAY_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.StringType()),
        T.StructField("datetimeEpoch", T.LongType()),
        T.StructField("tempmax", T.DoubleType()),
        T.StructField("tempmin", T.DoubleType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("precip", T.DoubleType()),
        T.StructField("conditions", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("hours", T.ArrayType(HOUR_SCHEMA)),
    ]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("query_cost", T.LongType()),
        T.StructField("resolved_address", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("tzoffset", T.DoubleType()),
        T.StructField("days", T.ArrayType(DAY_SCHEMA)),
    ]
)

# Required trip columns and the type family each must have before any work.
REQUIRED_TRIP_COLUMNS = (
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "integer"),
    ("trip_distance", "number"),
    ("PULocationID", "integer"),
    ("fare_amount", "number"),
    ("tip_amount", "number"),
    ("congestion_surcharge", "number"),
)
