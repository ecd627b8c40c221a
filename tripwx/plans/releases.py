"""Jobs that publish several tables together, replace part of one, or load uneven files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwx.config import DEFAULTS
from tripwx.operators import clustering, enrich, quality, reports
from tripwx.plans.comparisons import in_month
from tripwx.plans.core import enrich_from, enrich_trips, raw_trips, raw_weather, raw_zones
from tripwx.plans.publishing import MART_TABLE, STAGING_VIEW, TABLE, write_by_date
from tripwx.schemas import TRIP_SCHEMA
from tripwx.sources import sinks
from tripwx.sources.readers import read_redelivery
from tripwx.sources.storage import fresh_path, output_root

log = logging.getLogger(__name__)

#: Dashboard tables of a release, each made from curated trips.
DASHBOARDS = {
    "demand_by_hour_weekday": reports.demand_by_hour_weekday,
    "duration_by_weather": reports.duration_by_weather,
    "weekday_vs_weekend": reports.weekday_vs_weekend,
    "temperature_impact": reports.temperature_impact,
}



def _folder(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/tables/{name}"


def nightly_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build enriched trips, both models and the dashboards from one state of the inputs, then publish them together.

    All datasets are written before the first table moves to its new one, so a
    run that fails while building leaves the earlier release whole.  Trips are
    enriched once; everything else reads the written rows.  Staging rows without
    a pickup location are logged.
    """
    raw = quality.require_trip_schema(raw_trips(spark, data_dir))
    built: dict[str, str] = {}

    def build(name: str, df: DataFrame) -> DataFrame:
        built[name] = fresh_path(_folder(spark, name), "version")
        df.write.parquet(built[name])
        return spark.read.parquet(built[name])

    enriched = build(TABLE, enrich_from(raw, raw_zones(spark, data_dir), raw_weather(spark, data_dir)))
    staging = build(STAGING_VIEW, enrich.staging_view(enriched))
    build(MART_TABLE, enrich.location_summary(staging))
    curated = enrich.curate(enriched)
    for name, report in DASHBOARDS.items():
        build(name, report(curated))
    failing = staging.where(F.col("PULocationID").isNull()).count()
    if failing:
        log.warning("not-NULL test on %s.PULocationID failed for %d rows", STAGING_VIEW, failing)
    # Sessions that built the models alone have a view of this name, which would hide the table.
    spark.catalog.dropTempView(STAGING_VIEW)
    for name, path in built.items():
        sinks.point_table(spark, name, path)
    counts = []
    for name in built:
        table = spark.table(name)
        trips = next((F.sum(c) for c in ("total_trips", "n_trips") if c in table.columns), F.count("*"))
        counts.append(table.agg(F.count("*").alias("row_count"), F.coalesce(trips, F.lit(0)).alias("n_trips")).select(F.lit(name).alias("table_name"), "*"))
    return quality.union_all(counts)


def restate_month(spark: SparkSession, data_dir: str, month: str = "2024-02", path: str | None = None) -> DataFrame:
    """Replace one month of the published trips by its revised delivery; trips and revenue per day before and after.

    The table is first published from the first delivery, so a rerun starts from
    the same state.  Then only the month's dates are replaced.  Rows of the revised
    delivery from outside the month are kept aside in a dataset of their own.
    """
    target = path or _folder(spark, "taxi_weather_restated")
    revised = quality.require_trip_schema(read_redelivery(spark, data_dir))
    missing = set(raw_trips(spark, data_dir).columns) - set(revised.columns)
    if missing:
        raise ValueError(f"the revised delivery lacks {sorted(missing)}")
    inside = in_month(revised, month)
    revised.where(~inside).write.mode("overwrite").parquet(f"{target}_quarantine")

    def per_day(table: DataFrame, prefix: str) -> DataFrame:
        days = table.where(F.date_format("pickup_date", "yyyy-MM") == month).groupBy("pickup_date")
        return days.agg(F.count("*").alias(f"{prefix}_trips"), F.sum("total_amount").alias(f"{prefix}_revenue"))

    enriched = enrich_trips(spark, data_dir)
    before = per_day(write_by_date(enriched, target), "old").collect()
    new = enrich_from(revised.where(inside), raw_zones(spark, data_dir), raw_weather(spark, data_dir)).select(*enriched.columns)
    after = per_day(write_by_date(new, target, [row["pickup_date"] for row in before]), "new")
    # At most one row per day of the month.
    old = spark.createDataFrame(before, "pickup_date date, old_trips bigint, old_revenue double")
    both = old.join(after, "pickup_date", "full")
    amounts = {c: F.coalesce(c, F.lit(0)) for c in ("old_trips", "new_trips")} | {c: F.coalesce(c, F.lit(0.0)) for c in ("old_revenue", "new_revenue")}
    return both.select("pickup_date", *(value.alias(name) for name, value in amounts.items()))


def clustered_table(spark: SparkSession, data_dir: str, n_files: int = 64, name: str = "taxi_weather_clustered") -> DataFrame:
    """Publish enriched trips in ``n_files`` files so that filters on date, zone or both read few; the range of each file."""
    enriched = enrich_trips(spark, data_dir)
    arranged = clustering.in_files(enriched, n_files, "pickup_date", "PULocationID", DEFAULTS.max_broadcast_rows)
    table = sinks.publish_table(arranged, name, _folder(spark, name))
    ranges = table.groupBy(F.col("_metadata.file_name").alias("_name")).agg(
        F.count("*").alias("n_rows"), F.min("pickup_date").alias("min_date"), F.max("pickup_date").alias("max_date"),
        F.min("PULocationID").alias("min_zone"), F.max("PULocationID").alias("max_zone"),
    )
    return ranges.select(F.row_number().over(Window.orderBy("_name")).alias("file_no"), *ranges.columns[1:])


def load_trip_files(spark: SparkSession, paths: list[str], name: str = "trip_records_loaded") -> DataFrame:
    """Publish trip files of different layouts as one table with the declared trip columns.

    Each file's own columns are matched by name, whatever their order and case,
    and converted to the declared types; further columns are dropped.  A file
    that lacks a column or holds one of an unusable type stops the job before any row is read.
    """
    layouts: dict[tuple, list[str]] = {}
    for path in paths:
        schema = spark.read.parquet(path).schema
        found = {field.name.lower(): field for field in schema.fields}
        for wanted in TRIP_SCHEMA.fields:
            field = found.get(wanted.name.lower())
            if field is None:
                raise ValueError(f"{path} lacks the column {wanted.name}")
            kinds = {type(field.dataType).__name__, type(wanted.dataType).__name__}
            if len(kinds) > 1 and not kinds <= {"IntegerType", "LongType", "FloatType", "DoubleType", "ShortType"}:
                raise ValueError(f"{path} holds {field.name} as {field.dataType.simpleString()}, not {wanted.dataType.simpleString()}")
        # Files of the same layout are read in one scan.
        layouts.setdefault(tuple((f.name, f.dataType.simpleString()) for f in schema.fields), []).append(path)
    parts = []
    for same in layouts.values():
        part = spark.read.parquet(*same)
        own = {c.lower(): c for c in part.columns}
        parts.append(part.select(*(F.col(own[f.name.lower()]).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA.fields)))
    return sinks.publish_table(quality.union_all(parts), name, _folder(spark, name))
