"""Builders of small inputs for tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tripwx.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from tripwx.sources.readers import read_weather, read_zones


def ts(text):
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def trips_frame(spark: SparkSession, rows: list[dict], with_id: bool = True):
    """Raw trips with the full nineteen columns (missing values NULL) plus ``id``."""
    base = {c: None for c in TRIP_COLUMNS}
    data = []
    for r in rows:
        full = dict(base)
        full.update({k: v for k, v in r.items() if k != "id"})
        full["tpep_pickup_datetime"] = ts(full["tpep_pickup_datetime"]) if isinstance(full["tpep_pickup_datetime"], str) else full["tpep_pickup_datetime"]
        full["tpep_dropoff_datetime"] = ts(full["tpep_dropoff_datetime"]) if isinstance(full["tpep_dropoff_datetime"], str) else full["tpep_dropoff_datetime"]
        values = [full[c] for c in TRIP_COLUMNS]
        if with_id:
            values.append(r.get("id"))
        data.append(tuple(values))
    fields = list(TRIP_SCHEMA.fields)
    if with_id:
        fields.append(T.StructField("id", T.IntegerType()))
    schema = T.StructType(fields)
    return spark.createDataFrame(data, schema)


def zones_csv(spark: SparkSession, folder: str, lines: list[str]):
    path = os.path.join(folder, "zones.csv")
    with open(path, "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n")
        for line in lines:
            f.write(line + "\n")
    return read_zones(spark, path)


def weather_json(spark: SparkSession, folder: str, docs: list[dict]):
    path = os.path.join(folder, "weather.json")
    with open(path, "w") as f:
        json.dump(docs if len(docs) != 1 else docs[0], f, indent=1)
    return read_weather(spark, path)
