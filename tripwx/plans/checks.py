"""Profiling and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwx.operators import cleaning, enrich, quality, weather, zones
from tripwx.plans.core import raw_trips, raw_weather, raw_zones, curate_from, enrich_from
from tripwx.sources.readers import input_paths, read_trips


def check_trip_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each required trip column: present with the expected type, missing or mistyped."""
    return quality.check_trip_schema(spark, read_trips(spark, input_paths(data_dir)["trip_records"]))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every raw trip column, in one row."""
    return quality.null_profile(raw_trips(spark, data_dir))


def critical_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the five late-filled columns on curated trips."""
    curated = curate_from(raw_trips(spark, data_dir), raw_zones(spark, data_dir), raw_weather(spark, data_dir))
    cols = ["RatecodeID", "store_and_fwd_flag", "Airport_fee", "conditions", "weather_category"]
    return quality.null_profile(curated, cols)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw input, as the files hold them."""
    paths = input_paths(data_dir)
    return quality.union_all(
        [
            quality.table_shape(raw_trips(spark, data_dir), "trip_records"),
            quality.table_shape(spark.read.parquet(paths["taxi_zones"]), "taxi_zones"),
            quality.table_shape(spark.read.parquet(paths["weather_feed"]), "weather_feed"),
        ]
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact distinct pickup dates and the date range of enriched trips."""
    return quality.date_coverage(enrich_from(raw_trips(spark, data_dir), raw_zones(spark, data_dir), raw_weather(spark, data_dir)))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of enriched trips."""
    return quality.preview(enrich_from(raw_trips(spark, data_dir), raw_zones(spark, data_dir), raw_weather(spark, data_dir)))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip rows that occur more than once, with their copies."""
    return quality.duplicate_rows(raw_trips(spark, data_dir))


def duplicate_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather date-hours read more than once."""
    hourly = weather.flatten_hourly(raw_weather(spark, data_dir), keep=("doc_id",))
    return quality.duplicate_weather_hours(hourly)


def zone_id_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids that are padded, not integers, or repeated."""
    return quality.zone_id_issues(raw_zones(spark, data_dir))


def join_fanout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after the zone and weather joins."""
    clean = cleaning.clean_trips(raw_trips(spark, data_dir))
    lookup = zones.zone_lookup(raw_zones(spark, data_dir))
    return quality.join_fanout_counts(clean, lookup, weather.flatten_hourly(raw_weather(spark, data_dir)))


def unmatched_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup date-hours with trips but no weather reading."""
    zoned = zones.trips_with_zones(cleaning.clean_trips(raw_trips(spark, data_dir)), raw_zones(spark, data_dir))
    return quality.unmatched_weather_hours(zoned, weather.flatten_hourly(raw_weather(spark, data_dir)))


def unknown_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose pickup id has no zone row, counted by id."""
    return quality.unknown_zone_trips(
        cleaning.clean_trips(raw_trips(spark, data_dir)), zones.zone_lookup(raw_zones(spark, data_dir))
    )


def out_of_span_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips dated outside the weather span, per year and month."""
    return quality.out_of_span_trips(
        cleaning.clean_trips(raw_trips(spark, data_dir)), weather.flatten_hourly(raw_weather(spark, data_dir))
    )


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in the weather span with no reading or only NULL temperatures."""
    return quality.weather_gaps(weather.flatten_hourly(raw_weather(spark, data_dir)))


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday-hour profile cells and whether they have a usable reading."""
    return quality.profile_coverage(spark, weather.flatten_hourly(raw_weather(spark, data_dir)))


def temperature_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips by where their temperature came from."""
    enriched = enrich_from(raw_trips(spark, data_dir), raw_zones(spark, data_dir), raw_weather(spark, data_dir), with_source=True)
    return enriched.groupBy(F.col("temperature_source").alias("source")).agg(F.count(F.lit(1)).alias("n_trips"))


def dst_edge_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips touching the skipped or repeated daylight-saving hour."""
    return quality.dst_edge_trips(cleaning.in_wall_clock(raw_trips(spark, data_dir)))


def stage_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and NULL counts of every column after each stage of the job.

    Two passes over the trips instead of five.  Raw and clean stages share
    one: clean rows are the raw rows that pass the rules, with values that
    are expressions of the raw ones.  The zone, weather and curated stages
    share the other: curated values are expressions of the enriched ones, and
    a zone-stage row appears among the enriched rows once per reading of its
    date-hour, so it is counted on the copy whose reading ranks first (or on
    its only row when no reading matched).
    """
    raw = raw_trips(spark, data_dir)
    raw_cols = raw.columns
    keep = [F.col(c).alias(f"_raw{i}") for i, c in enumerate(raw_cols)]
    prepared = cleaning.with_duration(cleaning.fill_early_defaults(raw.select("*", *keep)))
    kept = cleaning.valid_measures(raw) & cleaning.duration_in_range(raw)
    clean = cleaning.clean_trips(raw)
    first = quality.multi_stage_nulls(
        prepared,
        [
            ("raw", None, [(c, F.col(f"_raw{i}")) for i, c in enumerate(raw_cols)]),
            ("clean", kept, [(c, F.col(c)) for c in clean.columns]),
        ],
    )
    zoned = zones.trips_with_zones(clean, raw_zones(spark, data_dir))
    hourly = weather.flatten_hourly(raw_weather(spark, data_dir))
    readings = enrich.readings_lookup(hourly, with_rank=True)
    enriched = enrich.enrich_trips(zoned, hourly, readings=readings)
    enriched_cols = [c for c in enriched.columns if c != enrich.READING_RANK]
    copies = [F.col(c).alias(f"_enr{i}") for i, c in enumerate(enriched_cols)]
    both = enrich.curate(enriched.select("*", *copies))
    rank = F.col(enrich.READING_RANK)
    once = rank.isNull() | (rank == 1)
    # Zone-stage values: every zone-stage column survives enrichment except
    # the weekday, which is the weekday of the pickup date.
    zone_values = {c: F.col(f"_enr{enriched_cols.index(c)}") for c in zoned.columns if c in enriched_cols}
    zone_values["pickup_dayofweek"] = F.dayofweek(F.col(f"_enr{enriched_cols.index('pickup_date')}"))
    second = quality.multi_stage_nulls(
        both,
        [
            ("zones", once, [(c, zone_values[c]) for c in zoned.columns]),
            ("weather", None, [(c, F.col(f"_enr{i}")) for i, c in enumerate(enriched_cols)]),
            ("curated", None, [(c, F.col(c)) for c in enriched_cols]),
        ],
    )
    return quality.union_all([first, second])


def pickup_not_null_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared data test: staging rows whose pickup location is NULL."""
    staging = enrich.staging_view(enrich_from(raw_trips(spark, data_dir), raw_zones(spark, data_dir), raw_weather(spark, data_dir)))
    return staging.where(F.col("PULocationID").isNull())


def mart_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the published location mart account for every staging row?

    The mart is published from the same inputs first and then read back.
    """
    from tripwx.plans.publishing import build_models

    mart = build_models(spark, data_dir)
    staging = enrich.staging_view(enrich_from(raw_trips(spark, data_dir), raw_zones(spark, data_dir), raw_weather(spark, data_dir)))
    return quality.mart_totals_check(staging, mart)


def condition_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct conditions text with its readings and categories."""
    from tripwx.config import DEFAULTS

    hourly = weather.flatten_hourly(raw_weather(spark, data_dir))
    agg = hourly.groupBy("conditions").agg(
        F.count(F.lit(1)).alias("n_readings"), F.first("weather_category").alias("flow_category")
    )
    return agg.select(
        "conditions",
        "n_readings",
        "flow_category",
        F.coalesce(F.col("conditions"), F.lit(DEFAULTS.unknown_label)).alias("curated_conditions"),
        F.col("flow_category").alias("curated_category"),
    )


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per reported pickup date and cleaning outcome.

    The outcome is 'kept' or the first rule a row fails, as in cleaning; the
    date is the wall-clock date of the raw pickup time (NULL when missing).
    A day whose rejected share jumps points at a bad upstream delivery.
    """
    raw = raw_trips(spark, data_dir)
    tagged = cleaning.with_outcome(raw)
    return tagged.groupBy(F.to_date(cleaning.pickup_time(raw)).alias("pickup_date"), "outcome").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


# Money columns that make up a trip's total, in the order they are added.
FARE_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
)


def fare_component_mismatch(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Clean trips whose total differs from the sum of its parts, per vendor
    and payment type.

    Parts that are NULL or NaN count as 0; a trip mismatches when its total
    is NULL or NaN or lies more than ``tolerance`` from the sum.  sum_gap adds
    total minus parts over the mismatching trips.
    """
    clean = cleaning.clean_trips(raw_trips(spark, data_dir))
    parts = None
    for name in FARE_PARTS:
        c = F.col(name)
        v = F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
        parts = v if parts is None else parts + v
    total = F.col("total_amount")
    gap = total - parts
    bad = total.isNull() | F.isnan(total) | (F.abs(gap) > F.lit(tolerance))
    agg = clean.groupBy("VendorID", "payment_type").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(bad).alias("n_mismatch"),
        F.sum(F.when(bad & total.isNotNull() & ~F.isnan(total), gap)).alias("sum_gap"),
    )
    return agg.select(
        "VendorID", "payment_type", "n_trips", "n_mismatch",
        (F.col("n_mismatch") / F.col("n_trips")).alias("mismatch_share"), "sum_gap",
    )


def refund_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw refund rows (negative fare) per reported pickup month and vendor,
    with their number and summed total amount.  Cleaning drops them, so
    this is where refunds stay visible."""
    raw = raw_trips(spark, data_dir)
    refunds = raw.where(F.col("fare_amount") < 0)
    month = F.trunc(F.to_date(cleaning.pickup_time(raw)), "month").alias("month")
    return refunds.groupBy(month, "VendorID").agg(
        F.count(F.lit(1)).alias("n_refunds"), F.sum("total_amount").alias("refunded_total")
    )
