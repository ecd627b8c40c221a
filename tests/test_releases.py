"""Releases of several tables, restated months, arranged files and uneven layouts."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same, rows_of
from tripwx.operators.enrich import staging_view
from tripwx.plans import core, releases, reports


def bag(df) -> Counter:
    return Counter(rows_of(df.toPandas(), df.schema))


def test_release_of_all_tables(spark, sf001):
    trips = core.enrich_trips(spark, sf001).count()
    for _ in range(2):
        rows = {r["table_name"]: r for r in releases.nightly_release(spark, sf001).collect()}
        assert len(rows) == 7 and {r["n_trips"] for r in rows.values()} == {trips}
        assert rows["taxi_weather"]["row_count"] == rows["stg_taxi_weather"]["row_count"] == trips
        assert_same(spark.table("temperature_impact"), reports.temperature_impact(spark, sf001).toPandas())
        assert bag(spark.table("stg_taxi_weather")) == bag(staging_view(core.enrich_trips(spark, sf001)))


def test_failed_release_leaves_the_tables(spark, sf001, monkeypatch):
    releases.nightly_release(spark, sf001)
    location = lambda: spark.table("taxi_weather").inputFiles()
    before = location()

    def broken(df):
        raise RuntimeError("no dashboard today")

    monkeypatch.setitem(releases.DASHBOARDS, "temperature_impact", broken)
    with pytest.raises(RuntimeError, match="no dashboard today"):
        releases.nightly_release(spark, sf001)
    assert location() == before


def test_restated_month(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/restated"
    days = releases.restate_month(spark, sf001, path=path).orderBy("pickup_date").collect()
    table = spark.read.parquet(path)
    old, columns = core.enrich_trips(spark, sf001), core.enrich_trips(spark, sf001).columns
    february = F.date_format("pickup_date", "yyyy-MM") == "2024-02"
    assert bag(table.select(columns).where(~february)) == bag(old.where(~february))

    revised = spark.read.parquet(os.path.join(sf001, "trip_redelivery.parquet"))
    inside = F.date_format("tpep_pickup_datetime", "yyyy-MM") == "2024-02"
    new = core.enrich_from(revised.where(inside), core.raw_zones(spark, sf001), core.raw_weather(spark, sf001))
    assert bag(table.select(columns).where(february)) == bag(new)
    assert spark.read.parquet(f"{path}_quarantine").count() == revised.count() - revised.where(inside).count()

    assert all(row["pickup_date"].month == 2 for row in days)
    assert sum(row["old_trips"] for row in days) == old.where(february).count()
    assert sum(row["new_trips"] for row in days) == new.count()
    assert sum(row["new_revenue"] for row in days) == pytest.approx(new.agg(F.sum("total_amount")).first()[0])
    assert releases.restate_month(spark, sf001, path=path).orderBy("pickup_date").collect() == days


def test_files_hold_stretches_of_dates_and_zones(spark, sf01):
    files = releases.clustered_table(spark, sf01, name="clustered_test").collect()
    trips = core.enrich_trips(spark, sf01)
    total = sum(f["n_rows"] for f in files)
    assert [f["file_no"] for f in files] == list(range(1, 65)) and total == trips.count()
    assert max(f["n_rows"] for f in files) <= math.ceil(total / 16)
    assert bag(spark.table("clustered_test")) == bag(trips)

    def share(values, low, high):
        return sum(sum(f[low] is not None and f[low] <= v <= f[high] for f in files) / 64 for v in values) / len(values)

    zones = [r[0] for r in trips.select("PULocationID").where("PULocationID IS NOT NULL").distinct().collect()]
    assert share([dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(366)], "min_date", "max_date") <= 0.25
    assert share(zones, "min_zone", "max_zone") <= 0.25


def test_one_frequent_date_and_zone_fill_several_files(spark):
    from tripwx.operators.clustering import in_files

    rows = spark.range(20_000).select(F.lit(dt.date(2024, 5, 1)).alias("day"), F.when(F.col("id") > 9, 161).alias("zone"), "id")
    sizes = [r[0] for r in in_files(rows, 8, "day", "zone", 1000).groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert len(sizes) == 8 and max(sizes) < 1.2 * 20_000 / 8


def test_files_of_different_layouts(spark, sf001, scratch_dir):
    trips = core.raw_trips(spark, sf001)
    other = trips.withColumns({"VendorID": F.col("VendorID").cast("long"), "passenger_count": F.col("passenger_count").cast("double")})
    other = other.withColumnRenamed("Airport_fee", "airport_fee").withColumn("trip_note", F.lit("x"))
    other = other.select(*other.columns[::-1])
    paths = [f"{scratch_dir}/{name}" for name in ("a", "b", "c")]
    for path, part in zip(paths, (trips.where("PULocationID < 100"), other.where("PULocationID >= 100"), trips.where("PULocationID IS NULL"))):
        part.write.parquet(path)
    for order in (paths, paths[::-1]):
        loaded = releases.load_trip_files(spark, order, "loaded_test")
        assert loaded.dtypes == trips.dtypes and bag(loaded) == bag(trips)
    trips.drop("fare_amount").write.parquet(f"{scratch_dir}/short")
    with pytest.raises(ValueError, match="short lacks the column fare_amount"):
        releases.load_trip_files(spark, [*paths, f"{scratch_dir}/short"], "loaded_test")
    trips.withColumn("fare_amount", F.lit("12")).write.parquet(f"{scratch_dir}/text")
    with pytest.raises(ValueError, match="text holds fare_amount as string"):
        releases.load_trip_files(spark, [f"{scratch_dir}/text"], "loaded_test")
