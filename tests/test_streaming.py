"""Streaming jobs: final results equal the batch results; restarts are exactly once."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from tripwx.operators import cleaning
from tripwx.plans import core
from tripwx.sources.readers import input_paths
from tripwx.streaming import jobs
from tripwx.streaming.updates import batches, start_table


def _multiset(df):
    return sorted(map(repr, df.collect()))


def _split_trips(spark, data_dir, folder, parts=3):
    raw = spark.read.parquet(input_paths(data_dir)["trip_records"])
    pieces = raw.randomSplit([1.0] * parts, seed=11)
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"part{i}")
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return raw, paths


def _land(spark, src, inbox, name):
    """Move one prepared file into the watched folder, as an upstream system would."""
    files = [f for f in os.listdir(src) if f.endswith(".parquet")]
    for f in files:
        os.link(os.path.join(src, f), os.path.join(inbox, f"{name}-{f}"))


def test_enrichment_resumes_exactly_once(spark, sf001, scratch_dir):
    raw, parts = _split_trips(spark, sf001, scratch_dir)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    paths = input_paths(sf001)
    sink, quarantine, ckpt = (os.path.join(scratch_dir, n) for n in ("sink", "quarantine", "ckpt"))
    table = f"enriched_{uuid.uuid4().hex}"
    _land(spark, parts[0], inbox, "a")
    for q in jobs.start_enrichment(spark, inbox, paths["taxi_zones"], paths["weather_feed"], sink, quarantine, ckpt, table=table):
        q.awaitTermination()
    assert spark.table(table).count() == jobs.read_sink(spark, sink).count()
    _land(spark, parts[1], inbox, "b")
    _land(spark, parts[2], inbox, "c")
    for q in jobs.start_enrichment(spark, inbox, paths["taxi_zones"], paths["weather_feed"], sink, quarantine, ckpt,
                                   max_files_per_trigger=1, table=table):
        q.awaitTermination()
    for q in jobs.start_enrichment(spark, inbox, paths["taxi_zones"], paths["weather_feed"], sink, quarantine, ckpt):
        q.awaitTermination()
    assert _multiset(jobs.read_sink(spark, sink)) == _multiset(core.enrich_trips(spark, sf001))
    assert _multiset(spark.table(table).drop("batch_id")) == _multiset(core.enrich_trips(spark, sf001))
    assert _multiset(jobs.read_sink(spark, quarantine)) == _multiset(cleaning.rejected_trips(raw))


def test_table_is_current_after_every_restart(spark, sf001, scratch_dir):
    raw, parts = _split_trips(spark, sf001, scratch_dir)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    folder, ckpt, table = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt"), f"counts_{uuid.uuid4().hex}"
    for i, part in enumerate(parts):
        _land(spark, part, inbox, f"p{i}")
        agg = jobs.quality_aggregate(jobs.trip_stream(spark, inbox, max_files_per_trigger=1))
        start_table(agg, table, folder, ckpt).awaitTermination()
        expected = cleaning.with_outcome(spark.read.parquet(inbox)).groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))
        assert _multiset(spark.table(table)) == _multiset(expected)
    assert spark.table(table).agg(F.sum("n_rows")).first()[0] == raw.count()


def test_named_run_goes_on_where_it_stopped(spark, sf001):
    run = uuid.uuid4().hex
    first = _multiset(jobs.weather_upsert(spark, sf001, run=run))
    home, _ = jobs._run_home(spark, "weather_upsert", sf001, run)
    done = batches(spark, home)
    spark.sql(f"DROP TABLE `streamed_weather_upsert_{run}`")
    assert _multiset(jobs.weather_upsert(spark, sf001, run=run)) == first
    assert batches(spark, home) == done
    assert _multiset(spark.table(f"`streamed_weather_upsert_{run}`")) == first


def test_streaming_jobs_equal_batch(spark, sf001):
    from tripwx.operators import enrich, reports, weather
    from tripwx.plans import checks

    hourly = jobs.streaming_hourly_demand(spark, sf001)
    batch = reports.zone_hour_demand(core.curate_trips(spark, sf001))
    assert hourly.count() == batch.count()
    assert hourly.agg(F.sum("n_trips")).first()[0] == core.clean_trips(spark, sf001).count()
    assert _multiset(jobs.streaming_weather_profile(spark, sf001)) == _multiset(core.weather_profile(spark, sf001))
    mart = core.location_mart(spark, sf001)
    assert _multiset(jobs.streaming_location_summary(spark, sf001).select(mart.columns)) == _multiset(mart)
    del enrich, weather, checks


def test_weather_upsert_keeps_latest_fetch(spark, sf001):
    readings = jobs.weather_upsert(spark, sf001)
    docs = spark.read.parquet(input_paths(sf001)["weather_feed"])
    from tripwx.operators.weather import flatten_hourly

    flat = flatten_hourly(docs, keep=("doc_id", "fetched_at"), epoch=True).where(F.col("datetime_epoch").isNotNull())
    assert readings.count() == flat.select("datetime_epoch").distinct().count()
    latest = flat.groupBy("datetime_epoch").agg(F.max(F.struct("fetched_at", "doc_id")).alias("m"))
    joined = readings.join(latest, "datetime_epoch")
    assert joined.where((F.col("m.fetched_at") != F.col("fetched_at")) | (F.col("m.doc_id") != F.col("doc_id"))).count() == 0


def test_late_alerts_match_sequential_walk(spark, sf001):
    alerts = jobs.streaming_late_trip_alerts(spark, sf001, delay_minutes=60.0)
    got = {r.arrival_row for r in alerts.collect()}
    raw = spark.read.parquet(input_paths(sf001)["trip_records"]).select("*", F.col("_metadata.row_index").alias("_row"))
    clean = cleaning.clean_trips(raw).select("_row", "pickup_datetime").orderBy("_row").collect()
    newest, expected = None, set()
    for r in clean:
        if newest is not None and (newest - r.pickup_datetime).total_seconds() / 60.0 > 60.0:
            expected.add(r._row)
        newest = r.pickup_datetime if newest is None else max(newest, r.pickup_datetime)
    assert got == expected
    assert expected


def test_batches_are_not_kept_in_memory(spark, sf001, monkeypatch):
    def persist(self, *level):
        raise AssertionError("a batch was persisted")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    assert jobs.streaming_enrichment(spark, sf001).count() > 0
