"""Trip files whose columns or time types differ from the usual ones, and checks that must notice changes."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from tripwx.__main__ import main
from tripwx.operators import graph
from tripwx.plans import checks, core, publishing
from tripwx.sources.readers import read_zones

TIMES = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]


def variant(spark, source, target, change):
    """A copy of the inputs with changed trips."""
    for name in ("taxi_zones", "weather_feed"):
        shutil.copy(f"{source}/{name}.parquet", f"{target}/{name}.parquet")
    change(spark.read.parquet(f"{source}/trip_records.parquet")).write.parquet(f"{target}/trip_records.parquet")
    return str(target)


def with_fee(trips):
    return trips.withColumn("zone_entry_fee", F.lit(0.75))


def test_extra_columns_reach_the_published_table(spark, sf001, tmp_path):
    changed = variant(spark, sf001, tmp_path, with_fee)
    publishing.publish_table(spark, sf001)
    described = publishing.describe_schema(spark, changed)
    enriched = core.enrich_trips(spark, changed)
    assert described.count() == len(enriched.columns)
    report = publishing.daily_refresh(spark, changed).first()
    assert report["column_count"] == len(enriched.columns) and "zone_entry_fee" in spark.table("taxi_weather").columns
    assert report["rows_read"] == spark.read.parquet(f"{changed}/trip_records.parquet").count()
    assert report["row_count"] == enriched.count()


@pytest.mark.parametrize("kind", ["zoned", "text"])
def test_time_types_and_session_zones_give_the_same_trips(spark, sf001, tmp_path, kind):
    own = lambda d: core.clean_trips(spark, d).select(F.hour("pickup_datetime").alias("h"), "trip_duration_min", "total_amount")
    # Times in the hour that clocks skip or repeat have no single instant, so they stay out.
    normal = lambda t: t.filter(~F.to_date(TIMES[0]).isin("2024-03-10", "2024-11-03") & ~F.to_date(TIMES[1]).isin("2024-03-10", "2024-11-03"))
    zoned = lambda c: F.to_utc_timestamp(F.col(c).cast("timestamp"), "America/New_York")
    cast = {"zoned": zoned, "text": lambda c: F.col(c).cast("string")}[kind]
    (tmp_path / "plain").mkdir()
    (tmp_path / "changed").mkdir()
    plain = variant(spark, sf001, tmp_path / "plain", normal)
    changed = variant(spark, sf001, tmp_path / "changed", lambda t: normal(t).withColumns({c: cast(c) for c in TIMES}))
    want = sorted(own(plain).collect())
    try:
        for zone in ("UTC", "Europe/London", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert sorted(own(changed).collect()) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_shape_counts_the_files_own_columns(spark, sf001, tmp_path):
    changed = variant(spark, sf001, tmp_path, with_fee)
    zones = spark.read.parquet(f"{sf001}/taxi_zones.parquet").withColumn("note", F.lit("x"))
    zones.write.mode("overwrite").parquet(f"{changed}/more.parquet")
    (tmp_path / "taxi_zones.parquet").rename(tmp_path / "old.parquet")
    (tmp_path / "more.parquet").rename(tmp_path / "taxi_zones.parquet")
    shape = {r["table_name"]: r["column_count"] for r in checks.table_shape(spark, changed).collect()}
    assert shape["taxi_zones"] == 5 and shape["trip_records"] == 20


def test_reordered_zone_file_fails(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text("Borough,LocationID,Zone,service_zone\nQueens,1,A,B\n")
    with pytest.raises(Exception, match="header|schema"):
        read_zones(spark, str(path)).collect()


def test_pagerank_raises_when_it_has_not_converged(spark):
    edges = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (3, 1, 2), (1, 3, 1)], "src int, dst int, w long")
    with pytest.raises(RuntimeError, match="after 2 steps"):
        graph.pagerank(edges, max_iter=2)


def test_dates_from_the_command_line(spark, sf001, capsys):
    assert publishing.partitioned_refresh(spark, sf001, dates=[]).count() == 0
    assert main(["partitioned_refresh", sf001, "--dates", "2024-05-01,2024-05-02", "--show", "500"]) == 0
    shown = capsys.readouterr().out
    assert "2024-05-01" in shown and "2024-06" not in shown
    with pytest.raises(SystemExit):
        main(["clean_trips", sf001, "--dates", "2024-05-01"])
