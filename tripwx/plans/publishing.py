"""Refresh, publish and export jobs: the scheduled flow and the notebook run.

Outputs go under the session's output root (see ``tripwx.sources.storage``).
Every job reads its inputs in full, so a rerun with the same inputs gives
the same datasets, tables and reports.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripwx.operators import cleaning, enrich, feed, quality, weather, zones
from tripwx.plans.core import raw_trips, raw_weather, raw_zones, curate_from, enrich_from
from tripwx.sources import sinks
from tripwx.sources.readers import input_paths, read_reports, read_trips, read_weather, read_zones
from tripwx.sources.storage import fresh_path, output_root

log = logging.getLogger(__name__)

TABLE = "taxi_weather"
ALL_TABLE = "taxi_weather_all_sources"
STAGING_VIEW = "stg_taxi_weather"
MART_TABLE = "mart_trips_summary"
DATED_TABLE = "taxi_weather_by_date"
NOT_NULL_FAILURES = "pickup_not_null_failures"


def _table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/tables/{name}"


def _one_row(spark: SparkSession, values: tuple, schema: str) -> DataFrame:
    return spark.createDataFrame([values], schema)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled full refresh: read, check, enrich, stage, publish, report.

    The required trip columns are checked before any row is read; all other
    columns of the trip files pass through.  Enriched trips are written once,
    as the dataset that table ``taxi_weather`` then shows.  Raw rows are counted
    from the files' footers, so filters still reach the scan; clean rows are
    observed during the write.
    """
    paths = input_paths(data_dir)
    # The files' own schema comes from their footers; no row is read before
    # the required columns are known to be there with usable types.
    raw = quality.require_trip_schema(read_trips(spark, paths["trip_records"]))
    clean_seen = Observation("clean")
    clean = cleaning.clean_trips(raw).observe(clean_seen, F.count(F.lit(1)).alias("n"))
    zoned = zones.trips_with_zones(clean, read_zones(spark, paths["taxi_zones"]))
    enriched = enrich.enrich_trips(zoned, weather.flatten_hourly(read_weather(spark, paths["weather_feed"])))
    table = sinks.publish_table(enriched, TABLE, _table_path(spark, TABLE))
    sinks.show_sample(table)
    row_count = table.count()
    values = (raw.count(), int(clean_seen.get["n"]), row_count, len(table.columns))
    return _one_row(spark, values, "rows_read bigint, rows_clean bigint, row_count bigint, column_count int")


def publish_table(spark: SparkSession, data_dir: str, name: str = TABLE) -> DataFrame:
    """Write enriched trips and create or replace table ``name`` from them."""
    enriched = enrich_from(raw_trips(spark, data_dir), raw_zones(spark, data_dir), raw_weather(spark, data_dir))
    table = sinks.publish_table(enriched, name, _table_path(spark, name))
    sinks.show_sample(table)
    return _one_row(spark, (name, table.count(), len(table.columns)), "table_name string, row_count bigint, column_count int")


def multi_source_refresh(spark: SparkSession, data_dir: str, name: str = ALL_TABLE) -> DataFrame:
    """Publish enriched trips of the trip files and of the live reports as one table.

    Reports count once per trip, as last received.  The columns are those of
    enriched trips, then trip_id, zone_entry_fee and source ('file' or 'feed');
    columns that a source lacks are NULL in its rows.
    """
    filed = cleaning.in_wall_clock(cleaning.clean_trips(raw_trips(spark, data_dir))).withColumn("source", F.lit("file"))
    reported = feed.clean_reports(read_reports(spark, data_dir)).withColumn("source", F.lit("feed"))
    both = filed.unionByName(reported, allowMissingColumns=True)
    enriched = enrich.enrich_trips(zones.trips_with_zones(both, raw_zones(spark, data_dir)), weather.flatten_hourly(raw_weather(spark, data_dir)))
    added = ["trip_id", "zone_entry_fee", "source"]
    ordered = enriched.select(*[c for c in enriched.columns if c not in added], *added)
    return sinks.publish_table(ordered, name, _table_path(spark, name))


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column positions, names, types and nullability of the published table.

    The table is published first when the catalog does not hold it yet, or
    when its columns differ from those the inputs in ``data_dir`` give.
    """
    # Columns follow from the inputs' own columns, so none of their rows are needed to compare them.
    no_zones, no_weather = raw_zones(spark, data_dir).limit(0), raw_weather(spark, data_dir).limit(0)
    wanted = enrich_from(raw_trips(spark, data_dir), no_zones, no_weather).dtypes
    if not spark.catalog.tableExists(TABLE) or spark.table(TABLE).dtypes != wanted:
        publish_table(spark, data_dir, TABLE)
    return quality.describe_schema(spark, spark.table(TABLE))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view, location mart table and the not-NULL test on pickup location.

    The staging view ``stg_taxi_weather`` selects nine columns of the
    enriched trips; the mart ``mart_trips_summary`` is published as a table;
    staging rows with a NULL pickup location are registered as the view
    ``pickup_not_null_failures`` and their number is logged.
    """
    enriched = enrich_from(raw_trips(spark, data_dir), raw_zones(spark, data_dir), raw_weather(spark, data_dir))
    staging = enrich.staging_view(enriched)
    staging.createOrReplaceTempView(STAGING_VIEW)
    mart = enrich.location_summary(spark.table(STAGING_VIEW))
    mart.write.mode("overwrite").format("parquet").option("path", _table_path(spark, MART_TABLE)).saveAsTable(MART_TABLE)
    failures = spark.table(STAGING_VIEW).where(F.col("PULocationID").isNull())
    failures.createOrReplaceTempView(NOT_NULL_FAILURES)
    # The mart's NULL group holds exactly the failing rows, so the test needs
    # no second pass over the trips.
    null_group = spark.table(MART_TABLE).where(F.col("PULocationID").isNull()).select("total_trips").take(1)
    n_failing = null_group[0][0] if null_group else 0
    if n_failing:
        log.warning("not-NULL test on %s.PULocationID failed for %d rows", STAGING_VIEW, n_failing)
    return spark.table(MART_TABLE)


def export_compacted(spark: SparkSession, data_dir: str, n_files: int = 1) -> DataFrame:
    """Rewrite enriched trips as exactly ``n_files`` Parquet files and verify the copy."""
    enriched = enrich_from(raw_trips(spark, data_dir), raw_zones(spark, data_dir), raw_weather(spark, data_dir))
    target = fresh_path(f"{output_root(spark)}/exports", "enriched")
    source_rows = sinks.export_files(enriched, target, n_files)
    files = len(sinks.data_files(spark, target))
    written = spark.read.parquet(target).count()
    return _one_row(spark, (n_files, files, written, source_rows),
                    "n_files int, files_written int, rows_written bigint, source_rows bigint")


class ExportCheckError(RuntimeError):
    """Raised when an export does not reconcile with its source."""


def reconcile(spark: SparkSession, source_rows: int, source_columns: list[str], exported: DataFrame) -> DataFrame:
    """Compare an export's row count and set of column names with its source."""
    exported_rows = exported.count()
    same = set(source_columns) == set(exported.columns)
    passed = same and exported_rows == source_rows
    return _one_row(spark, (source_rows, exported_rows, same, passed),
                    "source_rows bigint, exported_rows bigint, same_columns boolean, passed boolean")


def notebook_export_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export curated trips as one Parquet file, read it back and reconcile.

    The export replaces the previous one; the run fails when the copy does
    not reconcile.
    """
    curated = curate_from(raw_trips(spark, data_dir), raw_zones(spark, data_dir), raw_weather(spark, data_dir))
    target = f"{output_root(spark)}/exports/curated_single"
    source_rows = sinks.export_files(curated, target, 1)
    result = reconcile(spark, source_rows, curated.columns, spark.read.parquet(target))
    if not result.first().passed:
        raise ExportCheckError(f"export at {target} does not match its source")
    return result


def notebook_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook run: profile, curate, stage, load as a table, verify, export.

    Input shapes and samples are logged, the NULL profile of every stage is
    saved as table ``stage_null_report``, curated trips replace the curated
    dataset and table ``taxi_weather``, and a one-file export is reconciled.
    Returns the loaded table's row count and exact distinct pickup dates.
    """
    from tripwx.plans import checks

    for row in checks.table_shape(spark, data_dir).collect():
        log.info("input shape: %s", row)
    trips, zone_rows, docs = raw_trips(spark, data_dir), raw_zones(spark, data_dir), raw_weather(spark, data_dir)
    for df in (trips, zone_rows, docs):
        sinks.show_sample(df)
    report = checks.stage_null_report(spark, data_dir)
    report.write.mode("overwrite").format("parquet").option(
        "path", _table_path(spark, "stage_null_report")).saveAsTable("stage_null_report")
    curated = curate_from(trips, zone_rows, docs)
    table = sinks.publish_table(curated, TABLE, _table_path(spark, TABLE))
    # The one-file export copies the published table, so the enrichment is
    # not computed a second time.
    target = f"{output_root(spark)}/exports/curated_single"
    exported_from = sinks.export_files(table, target, 1)
    check = reconcile(spark, exported_from, table.columns, spark.read.parquet(target)).first()
    if not check.passed:
        raise ExportCheckError(f"export at {target} does not match its source")
    return quality.date_coverage(table).select("row_count", "distinct_dates")


def _dates_filter(dates) -> tuple:
    days = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates})
    return days, F.col("pickup_date").isin(days)


def partitioned_refresh(spark: SparkSession, data_dir: str, dates=None, table_path: str | None = None,
                        table: str = DATED_TABLE) -> DataFrame:
    """Rebuild enriched trips for the pickup dates in ``dates`` and replace
    only those partitions of catalog table ``table``, partitioned by pickup_date.

    Its data lie in ``table_path``, by default a folder named after the table.
    ``dates`` of None rebuilds the whole table.  Fallback temperatures
    still use every weather reading.  Raw trips are first narrowed by a
    conservative range on the raw pickup time, which lets the Parquet scan
    skip row groups, then filtered exactly on pickup_date.  Dynamic partition
    overwrite makes a rerun, or a rerun after a stop, give the same table; a
    requested date that no longer has trips is emptied.  An empty list of
    dates changes nothing and returns no rows.
    """
    target = table_path or _table_path(spark, table)
    raw = raw_trips(spark, data_dir)
    if dates is not None:
        days, exact = _dates_filter(dates)
        if not days:
            return enrich_from(raw, raw_zones(spark, data_dir), raw_weather(spark, data_dir)).limit(0)
        lo = (days[0] - dt.timedelta(days=1)).isoformat() + " 00:00:00"
        hi = (days[-1] + dt.timedelta(days=2)).isoformat() + " 00:00:00"
        pickup = cleaning.pickup_time(raw)
        raw = raw.where((pickup >= F.lit(lo).cast("timestamp_ntz")) & (pickup < F.lit(hi).cast("timestamp_ntz")))
    enriched = enrich_from(raw, raw_zones(spark, data_dir), raw_weather(spark, data_dir))
    write_by_date(enriched if dates is None else enriched.where(exact), target, None if dates is None else days)
    written = sinks.show_partitions(spark, table, target).select(enriched.columns)
    return written if dates is None else written.where(exact)


def write_by_date(enriched: DataFrame, path: str, days: list[dt.date] | None = None) -> DataFrame:
    """Write enriched trips partitioned by pickup date and return the whole dataset.

    Without ``days`` they replace all of it, so dates that are no longer in the
    input disappear.  With ``days`` only these dates are replaced; one without
    trips gets an empty partition, so rows of an earlier run do not survive.
    """
    # Rebalance by date: each date's rows go to few writers, so a date gets
    # few files, while adaptive execution splits a date holding a large share
    # of the trips over several tasks and merges small dates.
    out = enriched.hint("rebalance", "pickup_date")
    written = Observation("dates")
    if days is not None:
        out = out.observe(written, F.collect_set("pickup_date").alias("dates"))
    mode = "static" if days is None else "dynamic"
    out.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("pickup_date").parquet(path)
    if days is not None:
        present = set(written.get["dates"] or [])
        empty = enriched.sparkSession.createDataFrame([], enriched.drop("pickup_date").schema)
        for day in days:
            if day not in present:
                empty.write.mode("overwrite").parquet(f"{path}/pickup_date={day.isoformat()}")
    return enriched.sparkSession.read.schema(enriched.schema).parquet(path).select(*enriched.columns)
