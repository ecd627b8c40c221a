"""Profiling and data-quality checks that return DataFrames.

Checks return their findings as rows so they can be stored, compared across
runs and alerted on, instead of being printed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwx.config import DEFAULTS, JobSettings
from tripwx.functions.timefns import duration_minutes, dst_edge
from tripwx.operators.joins import broadcast_if_small
from tripwx.operators.zones import ZONE_KEY, add_calendar, zone_id
from tripwx.schemas import REQUIRED_TRIP_COLUMNS


class SchemaCheckError(ValueError):
    """Raised when required trip columns are missing or mistyped."""


def null_profile(df: DataFrame, columns=None) -> DataFrame:
    """One row holding the NULL count of every column (NaN is not NULL)."""
    cols = list(columns) if columns is not None else df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: the table's name, rows and top-level columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
    )


def stage_nulls(df: DataFrame, stage: str) -> DataFrame:
    """Long form of a stage's profile: one row per column with the stage's
    row count and the column's NULL count, from one pass over the stage."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("null_count")) for i, c in enumerate(cols)]
    return wide.select(
        F.lit(stage).alias("stage"), F.col("_rows").alias("row_count"), F.explode(F.array(*pairs)).alias("_p")
    ).select("stage", "_p.column_name", "row_count", "_p.null_count")


def multi_stage_nulls(df: DataFrame, stages) -> DataFrame:
    """Row and NULL counts of several stages computed in one pass over ``df``.

    ``stages`` lists (stage name, row condition or None, [(column name,
    column expression)]): a stage's rows are those of ``df`` meeting the
    condition, and its columns are expressions over ``df``.  Stages whose
    rows are a subset of one another, or whose values are expressions of one
    another, then cost a single scan.
    """
    aggs, entries = [], []
    for si, (stage, cond, cols) in enumerate(stages):
        aggs.append((F.count(F.lit(1)) if cond is None else F.count_if(cond)).alias(f"_r{si}"))
        for ci, (name, expr) in enumerate(cols):
            missing = expr.isNull() if cond is None else (cond & expr.isNull())
            aggs.append(F.count_if(missing).alias(f"_n{si}_{ci}"))
            entries.append(
                F.struct(
                    F.lit(stage).alias("stage"),
                    F.lit(name).alias("column_name"),
                    F.col(f"_r{si}").alias("row_count"),
                    F.col(f"_n{si}_{ci}").alias("null_count"),
                )
            )
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def spark_type_name(dtype: T.DataType) -> str:
    """Spark SQL name of a type: int, bigint, double, string, date, ..."""
    return dtype.simpleString()


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Position (from 1), name, Spark SQL type and nullability of each column."""
    rows = [
        (i + 1, f.name, spark_type_name(f.dataType), f.nullable) for i, f in enumerate(df.schema.fields)
    ]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def _family_ok(dtype: T.DataType, family: str) -> bool:
    if family == "timestamp":
        return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
    if family == "integer":
        return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if family == "number":
        return isinstance(dtype, T.NumericType)
    return False


def trip_schema_findings(schema: T.StructType, required=REQUIRED_TRIP_COLUMNS) -> list[tuple]:
    """(column_name, found_type, status) for each required trip column."""
    fields = {f.name: f.dataType for f in schema.fields}
    out = []
    for name, family in required:
        if name not in fields:
            out.append((name, None, "missing"))
        else:
            dtype = fields[name]
            out.append((name, spark_type_name(dtype), "ok" if _family_ok(dtype, family) else "wrong_type"))
    return out


def check_trip_schema(spark: SparkSession, trips: DataFrame, required=REQUIRED_TRIP_COLUMNS) -> DataFrame:
    """Report of the required trip columns; looks only at the schema."""
    schema = "column_name string, found_type string, status string"
    return spark.createDataFrame(trip_schema_findings(trips.schema, required), schema)


def require_trip_schema(trips: DataFrame, required=REQUIRED_TRIP_COLUMNS, accepted=("ok",)) -> DataFrame:
    """Stop before any row is read when a required column's status is not among ``accepted``."""
    bad = [f for f in trip_schema_findings(trips.schema, required) if f[2] not in accepted]
    if bad:
        detail = ", ".join(f"{n} ({s}{': ' + t if t else ''})" for n, t, s in bad)
        raise SchemaCheckError(f"trip input fails the schema check: {detail}")
    return trips


def date_coverage(df: DataFrame, date_col: str = "pickup_date") -> DataFrame:
    """Rows, exact distinct dates and the date range."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(date_col).alias("distinct_dates"),
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows, for a quick look; the scan stops once n rows are found."""
    return df.limit(n)


def duplicate_rows(df: DataFrame, columns=None) -> DataFrame:
    """Distinct full rows occurring more than once, with their copy count.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.  Most rows
    occur once, so they are shuffled before they are grouped: a task then holds
    the groups of one shuffle partition, not all rows of its part of the files.
    """
    cols = list(columns) if columns is not None else df.columns
    return (
        df.repartition(*cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def duplicate_weather_hours(hourly_with_doc: DataFrame) -> DataFrame:
    """Date-hours read more than once, with their documents and reading spread."""
    keyed = hourly_with_doc.where(F.col("weather_date").isNotNull() & F.col("weather_hour").isNotNull())
    return (
        keyed.groupBy("weather_date", "weather_hour")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_distinct("doc_id").alias("n_documents"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
        )
        .where(F.col("n_readings") >= 2)
    )


def zone_id_issues(zones: DataFrame) -> DataFrame:
    """Zone id texts that are padded, not integers, or share their integer value."""
    ids = zones.select(F.col("LocationID").alias("location_text"), zone_id(F.col("LocationID")).alias("location_id"))
    per_id = ids.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(F.count(F.lit(1)).alias("_id_rows"))
    per_text = ids.groupBy("location_text").agg(F.count(F.lit(1)).alias("_text_rows"))
    tagged = ids.join(per_id, "location_id", "left").join(per_text, "location_text", "left")
    issues = F.array(
        F.when(F.col("location_text") != F.trim(F.col("location_text")), F.lit("padded")),
        F.when(F.col("location_id").isNull(), F.lit("not_integer")),
        F.when(F.col("_id_rows") >= 2, F.lit("repeated")),
    )
    exploded = tagged.select("*", F.explode(issues).alias("issue")).where(F.col("issue").isNotNull())
    n_rows = F.when(F.col("location_id").isNull(), F.col("_text_rows")).otherwise(F.col("_id_rows"))
    return exploded.select("location_text", "issue", "location_id", n_rows.cast("long").alias("n_rows")).distinct()


def count_of(df: DataFrame):
    """The row count of ``df`` as a lazy scalar subquery."""
    return df.select(F.count(F.lit(1))).scalar()


def join_fanout_counts(clean: DataFrame, zone_lookup: DataFrame, hourly: DataFrame) -> DataFrame:
    """Rows before and after the zone and weather joins, in one row.

    A trip meets every row with its zone id, then every reading of its hour.
    Trips are counted once per zone and hour, and each count is multiplied by
    the rows it meets, so the joins themselves never run.
    """
    trips = add_calendar(clean).groupBy("PULocationID", "pickup_date", "pickup_hour").agg(F.count(F.lit(1)).alias("_n"))
    zone_rows = zone_lookup.groupBy(ZONE_KEY).agg(F.count(F.lit(1)).alias("_zones"))
    readings = hourly.groupBy("weather_date", "weather_hour").agg(F.count(F.lit(1)).alias("_readings"))
    met = trips.join(zone_rows, trips["PULocationID"] == zone_rows[ZONE_KEY], "left").join(
        readings, (trips["pickup_date"] == readings["weather_date"]) & (trips["pickup_hour"] == readings["weather_hour"]), "left"
    )
    after_zones = F.col("_n") * F.coalesce("_zones", F.lit(1))
    after_weather = after_zones * F.coalesce("_readings", F.lit(1))
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    return met.agg(
        total(F.col("_n")).alias("clean_rows"), total(after_zones).alias("zone_rows"), total(after_weather).alias("weather_rows")
    )


def unmatched_weather_hours(zoned: DataFrame, hourly: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Pickup date-hours with trips but no reading, with their trip counts."""
    counts = zoned.groupBy("pickup_date", "pickup_hour").agg(F.count(F.lit(1)).alias("n_trips"))
    keys = hourly.select(F.col("weather_date").alias("pickup_date"), F.col("weather_hour").alias("pickup_hour")).distinct()
    keys = broadcast_if_small(keys, settings.max_broadcast_rows)
    return counts.join(keys, ["pickup_date", "pickup_hour"], "left_anti")


def unknown_zone_trips(clean: DataFrame, zone_lookup: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Clean trips whose pickup id finds no zone row (NULL one value), by id."""
    ids = broadcast_if_small(zone_lookup.select("_zone_id").distinct(), settings.max_broadcast_rows)
    counts = clean.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n_trips"))
    return counts.join(ids, counts["PULocationID"] == ids["_zone_id"], "left_anti")


def out_of_span_trips(clean: DataFrame, hourly: DataFrame) -> DataFrame:
    """Clean trips dated outside the weather span, per pickup year and month."""
    span = hourly.agg(F.min("weather_date").alias("lo"), F.max("weather_date").alias("hi"))
    lo = span.select("lo").scalar()
    hi = span.select("hi").scalar()
    d = F.to_date("pickup_datetime")
    outside = clean.where((d < lo) | (d > hi))
    return outside.groupBy(F.year(d).alias("pickup_year"), F.month(d).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )


def weather_gaps(hourly: DataFrame) -> DataFrame:
    """Date-hours of the weather span with no reading or only NULL temperatures.

    The grid of the span grows with its number of days, not with readings.
    """
    dated = hourly.where(F.col("weather_date").isNotNull())
    span = dated.agg(F.min("weather_date").alias("lo"), F.max("weather_date").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("weather_date")).select(
        "weather_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("weather_hour")
    )
    seen = dated.groupBy("weather_date", "weather_hour").agg(F.count("temperature").alias("_temps"))
    joined = grid.join(seen, ["weather_date", "weather_hour"], "left")
    gap = F.when(F.col("_temps").isNull(), F.lit("missing")).when(F.col("_temps") == 0, F.lit("null_temp"))
    return joined.select("weather_date", "weather_hour", gap.alias("gap")).where(F.col("gap").isNotNull())


def profile_coverage(spark: SparkSession, hourly: DataFrame) -> DataFrame:
    """All 168 weekday-hour cells with their usable readings and profile mean."""
    cells = spark.range(1, 8).select(F.col("id").cast("int").alias("pattern_dow")).select(
        "pattern_dow", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("pattern_hour")
    )
    prof = hourly.groupBy(
        F.col("weather_dayofweek").alias("pattern_dow"), F.col("weather_hour").alias("pattern_hour")
    ).agg(F.count("temperature").alias("_n"), F.avg("temperature").alias("_avg"))
    joined = cells.join(prof, ["pattern_dow", "pattern_hour"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select(
        "pattern_dow",
        "pattern_hour",
        n.alias("n_readings"),
        F.when(n > 0, F.col("_avg")).alias("avg_temp_dow_hour"),
        (n > 0).alias("covered"),
    )


def mart_totals_check(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Does the location mart account for every staging row?  Reads the staging rows once."""
    per_location = staging.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("_n"))
    found = per_location.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("staging_rows"), F.count(F.lit(1)).alias("distinct_locations"))
    mart_trips = mart.select(F.sum("total_trips")).scalar()
    out = found.select(
        "staging_rows",
        mart_trips.cast("long").alias("mart_trips"),
        count_of(mart).alias("mart_rows"),
        "distinct_locations",
    )
    return out.withColumn(
        "passed",
        (F.col("staging_rows") == F.col("mart_trips")) & (F.col("mart_rows") == F.col("distinct_locations")),
    )


def dst_edge_trips(trips: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Raw trips with a time in an hour the clocks skip or repeat.

    edge is the kind of hour touched ('skipped' or 'repeated'), or 'both'
    when the two times touch different kinds.
    """
    tz = settings.local_tz
    pu = F.col("tpep_pickup_datetime")
    do = F.col("tpep_dropoff_datetime")
    tagged = trips.select(
        pu, do, dst_edge(pu, tz).alias("_pe"), dst_edge(do, tz).alias("_de"),
        duration_minutes(pu, do, tz).alias("trip_duration_min"),
    ).where(F.col("_pe").isNotNull() | F.col("_de").isNotNull())
    edge = (
        F.when(F.col("_pe").isNotNull() & F.col("_de").isNotNull() & (F.col("_pe") != F.col("_de")), F.lit("both"))
        .otherwise(F.coalesce(F.col("_pe"), F.col("_de")))
    )
    return tagged.select("tpep_pickup_datetime", "tpep_dropoff_datetime", edge.alias("edge"), "trip_duration_min")


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
