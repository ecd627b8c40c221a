"""Streaming jobs over arriving trip files and weather documents.

Trip files are read as a stream with the declared schema; the zone lookup and
the weather readings are fixed tables read in full before the first trip.
No watermark is set: trips arrive hours to weeks late and every one must
count, so aggregates keep their keys in Spark's state store and publish a
current table after every batch (see ``tripwx.streaming.updates``).

Each ``start_*`` function takes explicit sink and checkpoint folders, which
is how a deployment resumes exactly once after a stop.  The ``(spark,
data_dir)`` jobs run a stream to completion over the current files and return
the final table.  Given a ``run`` name they keep sink, checkpoint and table
under it, and go on where the last call of that name stopped; without one they
start afresh.
"""

from __future__ import annotations

import dataclasses
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwx.config import DEFAULTS, JobSettings
from tripwx.operators import cleaning, enrich, weather, zones
from tripwx.operators.joins import broadcast_if_small
from tripwx.schemas import TRIP_SCHEMA, WEATHER_SCHEMA
from tripwx.sources.readers import DISPATCH_FILE, input_paths, read_weather, read_zones
from tripwx.sources.sinks import show_partitions
from tripwx.sources.storage import checkpoint_root, output_root
from tripwx.streaming.updates import BATCH, current_table, start_table


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders and patterns are kept,
    a single file becomes a one-name pattern."""
    base = path.rstrip("/")
    head, _, last = base.rpartition("/")
    if last.endswith(".parquet") and not any(ch in last for ch in "*?[{"):
        return f"{head}/{{{last}}}"
    return base


#: Files that one micro-batch takes at most, so a backlog is worked off in parts.
FILES_PER_BATCH = 1000


def _arrived_schema(spark: SparkSession, path: str):
    """Schema of the trip files that are there already; before the first one, the declared schema."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return TRIP_SCHEMA


def trip_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = FILES_PER_BATCH, schema=None) -> DataFrame:
    """Trip files arriving under ``path`` (a folder or a file pattern), with all their columns or those of ``schema``."""
    path = stream_path(path)
    reader = spark.readStream.schema(schema or _arrived_schema(spark, path))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def weather_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Weather documents arriving under ``path``."""
    path = stream_path(path)
    reader = spark.readStream.schema(WEATHER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclasses.dataclass(frozen=True)
class StaticLookups:
    """Zone lookup, hourly readings, profile and overall mean, read in full
    once before the first trip and shared by every micro-batch."""

    zones: DataFrame
    readings: DataFrame
    profile: DataFrame
    overall: float


def prepare_lookups(zone_rows: DataFrame, weather_docs: DataFrame, settings: JobSettings = DEFAULTS) -> StaticLookups:
    """Read the fixed tables once.  Each lookup is checkpointed, so every
    micro-batch joins against the same rows, then broadcast after its size
    check; the overall mean becomes one number."""
    hourly = weather.flatten_hourly(weather_docs, settings)
    zone_lookup = zones.zone_lookup(zone_rows).checkpoint(eager=True)
    readings = hourly.select(*enrich.WEATHER_COLUMNS).checkpoint(eager=True)
    profile = weather.weather_profile(hourly).checkpoint(eager=True)
    overall = weather.global_mean(hourly, settings).first()["global_avg_temp"]
    return StaticLookups(
        zones=broadcast_if_small(zone_lookup, settings.max_broadcast_rows),
        readings=broadcast_if_small(readings, settings.max_broadcast_rows),
        profile=profile,
        overall=float(overall),
    )


def enrich_stream(trips: DataFrame, lookups: StaticLookups, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Enrichment of a stream (or of one micro-batch) against fixed lookups."""
    clean = cleaning.clean_trips(trips, settings)
    zoned = zones.trips_with_zones(clean, None, settings, lookup=lookups.zones)
    return enrich.enrich_trips(zoned, None, settings, readings=lookups.readings, profile=lookups.profile,
                               overall=F.lit(lookups.overall))


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a per-batch sink, without its batch_id folders' column."""
    return spark.read.parquet(path).drop(BATCH)


def start_enrichment(spark: SparkSession, trips_path: str, zones_path: str, weather_path: str,
                     sink: str, quarantine: str, checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = FILES_PER_BATCH, table: str | None = None) -> list[StreamingQuery]:
    """Enrich trips continuously into the Parquet folder ``sink``, shown as catalog table ``table`` if that is given.

    Of every micro-batch the enriched rows are written to ``sink`` and the rows
    cleaning drops, with their reason, to ``quarantine``, each under
    ``batch_id=N``.  Both read the batch's files, whose columns are far smaller
    than a copy of the rows kept in memory.  A restart replays an unfinished batch with the same id
    and the same files, and the overwrite of its folders makes the result
    exactly once.  Each batch is a partition that is added to the table.
    """
    checkpoint_root(spark)
    lookups = prepare_lookups(read_zones(spark, zones_path), read_weather(spark, weather_path))
    shown = False

    def handle(batch: DataFrame, batch_id: int) -> None:
        enrich_stream(batch, lookups).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        cleaning.rejected_trips(batch).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        nonlocal shown
        if table and shown:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({BATCH}={batch_id})")
            spark.catalog.refreshTable(table)
        elif table:
            show_partitions(spark, table, sink)
            shown = True

    stream = trip_stream(spark, trips_path, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return [writer.start()]


def hourly_demand_aggregate(trips: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Clean trips per pickup zone and clock hour of the pickup."""
    clean = cleaning.clean_trips(trips, settings)
    w = F.window("pickup_datetime", "1 hour")
    return clean.groupBy("PULocationID", w.alias("w")).agg(F.count(F.lit(1)).alias("n_trips")).select(
        "PULocationID",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_trips",
    )


def quality_aggregate(trips: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Rows per cleaning outcome: 'kept' or the first rule failed."""
    return cleaning.with_outcome(trips, settings).groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))


def profile_aggregate(docs: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Weekday-hour temperature profile kept as sums and counts."""
    hourly = weather.flatten_hourly(docs, settings)
    return hourly.groupBy(
        F.col("weather_dayofweek").alias("pattern_dow"), F.col("weather_hour").alias("pattern_hour")
    ).agg(F.avg("temperature").alias("avg_temp_dow_hour"))


def readings_aggregate(docs: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """One current reading per hour (UTC epoch): the latest fetch wins, ties
    to the larger document id; a document holding the same hour twice keeps
    the larger date, hour, temperature and text, in that order.  The maximum
    of (fetched_at, doc_id, reading) does not depend on the order documents
    arrive in."""
    hourly = weather.flatten_hourly(docs, settings, keep=("doc_id", "fetched_at"), epoch=True)
    best = F.max(F.struct("fetched_at", "doc_id", "weather_date", "weather_hour", "temperature", "conditions"))
    return (
        hourly.where(F.col("datetime_epoch").isNotNull())
        .groupBy("datetime_epoch")
        .agg(best.alias("_b"))
        .select(
            "datetime_epoch",
            "_b.weather_date",
            "_b.weather_hour",
            "_b.temperature",
            "_b.conditions",
            "_b.doc_id",
            "_b.fetched_at",
        )
    )


def summary_aggregate(enriched: DataFrame) -> DataFrame:
    """Per pickup location: trips and mean distance, fare and duration."""
    return enrich.location_summary(enrich.staging_view(enriched))


def _run_home(spark: SparkSession, name: str, data_dir: str, run: str | None) -> tuple[str, str]:
    """Sink and checkpoint folder of a named run, or of a new one."""
    tag = run or hashlib.sha1(data_dir.encode()).hexdigest()[:8] + "-" + uuid.uuid4().hex[:8]
    return f"{output_root(spark)}/streams/{name}/{tag}", f"{checkpoint_root(spark)}/streams/{name}/{tag}"


def _finish(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def streaming_enrichment(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Enriched trips appended to table ``streamed_enrichment`` (of a named run: ``streamed_enrichment_<run>``)."""
    paths = input_paths(data_dir)
    home, ckpt = _run_home(spark, "enrichment", data_dir, run)
    table = _table_name("enrichment", run)
    _finish(start_enrichment(spark, paths["trip_records"], paths["taxi_zones"], paths["weather_feed"],
                             f"{home}/enriched", f"{home}/quarantine", ckpt, table=table))
    return show_partitions(spark, table, f"{home}/enriched").drop(BATCH)


def _table_name(name: str, run: str | None) -> str:
    return f"`streamed_{name}_{run}`" if run else f"streamed_{name}"


def _aggregate_job(spark: SparkSession, name: str, data_dir: str, aggregate: DataFrame, run: str | None, derive=None) -> DataFrame:
    """Keeps table ``streamed_<name>`` (of a named run: ``streamed_<name>_<run>``) current and returns it."""
    home, ckpt = _run_home(spark, name, data_dir, run)
    table = _table_name(name, run)
    _finish([start_table(aggregate, table, home, ckpt, derive=derive)])
    return current_table(spark, table, home, aggregate.schema)


def streaming_hourly_demand(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Trips per pickup zone per clock hour, kept current from the trip stream."""
    agg = hourly_demand_aggregate(trip_stream(spark, input_paths(data_dir)["trip_records"]))
    return _aggregate_job(spark, "hourly_demand", data_dir, agg, run)


def streaming_quality_counts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Running counts of kept and rejected trips by reason."""
    agg = quality_aggregate(trip_stream(spark, input_paths(data_dir)["trip_records"]))
    return _aggregate_job(spark, "quality_counts", data_dir, agg, run)


def streaming_weather_profile(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The weekday-hour temperature profile kept current as documents arrive."""
    agg = profile_aggregate(weather_stream(spark, input_paths(data_dir)["weather_feed"]))
    return _aggregate_job(spark, "weather_profile", data_dir, agg, run)


def weather_upsert(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """One current reading per hour, merged from the weather documents."""
    agg = readings_aggregate(weather_stream(spark, input_paths(data_dir)["weather_feed"]))
    return _aggregate_job(spark, "weather_upsert", data_dir, agg, run)


def streaming_location_summary(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The per-pickup-location mart kept current from the enriched trip stream."""
    paths = input_paths(data_dir)
    checkpoint_root(spark)
    lookups = prepare_lookups(read_zones(spark, paths["taxi_zones"]), read_weather(spark, paths["weather_feed"]))
    enriched = enrich_stream(trip_stream(spark, paths["trip_records"]), lookups)
    return _aggregate_job(spark, "location_summary", data_dir, summary_aggregate(enriched), run)


def streaming_late_trip_alerts(spark: SparkSession, data_dir: str, delay_minutes: float = 60.0, run: str | None = None) -> DataFrame:
    """Clean trips that arrived more than ``delay_minutes`` after a newer trip."""
    from tripwx.streaming.alerts import start_late_alerts

    home, ckpt = _run_home(spark, "late_alerts", data_dir, run)
    stream = trip_stream(spark, input_paths(data_dir)["trip_records"])
    _finish([start_late_alerts(spark, stream, f"{home}/alerts", f"{home}/marks", ckpt, delay_minutes)])
    return spark.read.parquet(f"{home}/alerts").drop("batch_id")


def surge_alerts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Hours from which a zone's demand was far above its usual level, each with its all-clear.

    The table follows every micro-batch, and trips that arrive late correct earlier alerts.
    """
    from tripwx.streaming.surges import surges

    agg = hourly_demand_aggregate(trip_stream(spark, input_paths(data_dir)["trip_records"]))
    return _aggregate_job(spark, "surge_alerts", data_dir, agg, run, derive=surges)


def live_trip_check(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Rides booked by phone whose trip is in none of the trip files that have arrived."""
    from tripwx.streaming.arrivals import missing_rides, start_watch

    home, ckpt = _run_home(spark, "live_trip_check", data_dir, run)
    _finish(start_watch(spark, input_paths(data_dir)["trip_records"], f"{data_dir.rstrip('/')}/{DISPATCH_FILE}", home, ckpt))
    return missing_rides(spark, home)
