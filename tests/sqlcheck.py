"""Running reference SQL in DuckDB and comparing it with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import types as T

TABLES = ("trip_records", "taxi_zones", "weather_feed", "trip_redelivery", "dispatch_log")


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _plain(v):
    if isinstance(v, np.ndarray):
        return [_plain(x) for x in v.tolist()]
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def _norm(v, dtype):
    v = _plain(v)
    if v is None:
        return ("null",)
    if isinstance(v, float) and math.isnan(v):
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return ("nan",)
        return ("null",)
    if isinstance(dtype, T.ArrayType):
        return ("seq", tuple(_norm(x, dtype.elementType) for x in v))
    if isinstance(dtype, T.DateType):
        if isinstance(v, (pd.Timestamp, dt.datetime)):
            v = v.date()
        return ("date", str(v))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime()
        return ("ts", v.isoformat(sep=" "))
    if isinstance(dtype, T.BooleanType):
        return ("bool", bool(v))
    if isinstance(dtype, T.NumericType):
        return ("num", round(float(v), 6) + 0.0)  # 0.0 and -0.0 are equal
    return ("val", str(v))


def rows_of(df: pd.DataFrame, schema: T.StructType) -> list:
    types = [f.dataType for f in schema.fields]
    out = []
    for rec in df[[f.name for f in schema.fields]].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, t) for x, t in zip(rec, types)))
    return sorted(out, key=repr)


def assert_same(spark_df, sql_df: pd.DataFrame) -> None:
    """Same column names and the same multiset of rows (floats to 6 places)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(sql_df.columns), (list(got.columns), list(sql_df.columns))
    a, b = rows_of(got, spark_df.schema), rows_of(sql_df, spark_df.schema)
    assert len(a) == len(b), (len(a), len(b))
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, mismatches[:3]
