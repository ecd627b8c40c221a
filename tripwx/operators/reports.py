"""Demand, duration, revenue and weather reports over curated trips.

Every report is a grouped aggregate, so Spark runs a partial aggregate on each
task before the shuffle; a pickup zone holding a large share of all trips
sends one partial row per task, not its trips.  Lookups joined after the
aggregate are small because the aggregate is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwx.config import DEFAULTS, JobSettings
from tripwx.operators.joins import broadcast_if_small

ADVERSE = ("Rain", "Snow")


def _weekday() -> Column:
    return F.dayofweek("pickup_date").alias("weekday")


def demand_by_hour_weekday(curated: DataFrame) -> DataFrame:
    """Trips per weekday (1 = Sunday) and hour of day."""
    return curated.groupBy(_weekday(), "pickup_hour").agg(F.count(F.lit(1)).alias("n_trips"))


def demand_by_borough(curated: DataFrame) -> DataFrame:
    """Trips per pickup borough, weekday and hour of day."""
    return curated.groupBy("PU_Borough", _weekday(), "pickup_hour").agg(F.count(F.lit(1)).alias("n_trips"))


def duration_by_weather(curated: DataFrame) -> DataFrame:
    """Trips and mean duration per weather category."""
    return curated.groupBy("weather_category").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("trip_duration_min").alias("avg_duration_min")
    )


def weekday_vs_weekend(curated: DataFrame) -> DataFrame:
    """Trips, distinct pickup days and trips per day, weekdays against weekends."""
    agg = curated.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_distinct("pickup_date").alias("distinct_days")
    )
    return agg.withColumn("trips_per_day", F.try_divide(F.col("n_trips"), F.col("distinct_days")).cast("double"))


def temperature_impact(curated: DataFrame, width: float = 5.0) -> DataFrame:
    """Trips and mean duration per temperature band [band, band + width)."""
    band = (F.floor(F.col("temperature") / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return curated.groupBy(band.alias("temp_band")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("trip_duration_min").alias("avg_duration_min")
    )


def peak_hours(curated: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest pickup hours per (weekend, adverse weather) group,
    ties going to the earlier hour."""
    adverse = F.coalesce(F.col("weather_category").isin(*ADVERSE), F.lit(False))
    counts = curated.groupBy("is_weekend", adverse.alias("adverse"), "pickup_hour").agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    w = Window.partitionBy("is_weekend", "adverse").orderBy(F.desc("n_trips"), F.asc("pickup_hour"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("is_weekend", "adverse", "rank", "pickup_hour", "n_trips")


def revenue_congestion_by_weather(curated: DataFrame) -> DataFrame:
    """Per pickup date and category: fares, tips, congestion charges and
    distance per trip hour."""
    agg = curated.groupBy("pickup_date", "weather_category").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("tip_amount").alias("total_tip"),
        F.sum("congestion_surcharge").alias("total_congestion"),
        F.sum("trip_distance").alias("_dist"),
        F.sum("trip_duration_min").alias("_mins"),
    )
    return agg.select(
        "pickup_date",
        "weather_category",
        "n_trips",
        "total_fare",
        "total_tip",
        "total_congestion",
        (F.col("_dist") / (F.col("_mins") / F.lit(60.0))).alias("distance_per_trip_hour"),
    )


def demand_per_weather_hour(enriched: DataFrame, hourly: DataFrame) -> DataFrame:
    """Trips per hour of exposure to each weather category of the readings."""
    hours = hourly.groupBy("weather_category").agg(
        F.count_distinct("weather_date", "weather_hour").alias("n_hours")
    )
    trips = (
        enriched.where(F.col("weather_category").isNotNull())
        .groupBy("weather_category")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    joined = hours.join(trips, "weather_category", "left")
    n_trips = F.coalesce(F.col("n_trips"), F.lit(0)).cast("long")
    return joined.select(
        "weather_category",
        "n_hours",
        n_trips.alias("n_trips"),
        F.try_divide(n_trips, F.col("n_hours")).cast("double").alias("trips_per_hour"),
    )


def borough_flow_matrix(with_boroughs: DataFrame) -> DataFrame:
    """Trips, mean fare and mean duration per (pickup, dropoff) borough pair."""
    return with_boroughs.groupBy("pu_borough", "do_borough").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_duration_min").alias("avg_duration_min"),
    )


def category_labels(settings: JobSettings = DEFAULTS) -> list[str]:
    """Every weather category a curated trip can carry, sorted."""
    labels = {label for _, label in settings.category_rules}
    return sorted(labels | {settings.default_category, settings.unknown_label})


def zone_hour_demand(curated: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Hourly demand per pickup zone with the weather of those trips.

    The sorted list of categories is built from one presence flag per known
    category, plain maxima that stay in the hash aggregate; collecting a set
    per group would fall back to a sort-based aggregate once a task holds
    more than a hundred or so groups.
    """
    labels = category_labels(settings)
    cat = F.col("weather_category")
    flags = [F.max((cat == F.lit(label)).cast("int")).alias(f"_has{i}") for i, label in enumerate(labels)]
    agg = curated.groupBy("PULocationID", "pickup_date", "pickup_hour").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("trip_duration_min").alias("avg_duration_min"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("temperature").alias("avg_temperature"),
        *flags,
    )
    present = F.array(*[F.when(F.col(f"_has{i}") == 1, F.lit(label)) for i, label in enumerate(labels)])
    return agg.select(
        "PULocationID", "pickup_date", "pickup_hour", "n_trips", "avg_duration_min", "avg_fare", "avg_temperature",
        F.filter(present, lambda x: x.isNotNull()).alias("weather_categories"),
    )


def weather_day_summary(hourly: DataFrame) -> DataFrame:
    """Per reading date: readings, temperature range and mean, hours per category."""

    def hours_of(label: str) -> Column:
        return F.count_distinct(F.when(F.col("weather_category") == label, F.col("weather_hour")))

    return (
        hourly.where(F.col("weather_date").isNotNull())
        .groupBy("weather_date")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
            F.avg("temperature").alias("avg_temp"),
            hours_of("Rain").alias("rain_hours"),
            hours_of("Snow").alias("snow_hours"),
            hours_of("Cloudy").alias("cloudy_hours"),
            hours_of("Clear").alias("clear_hours"),
        )
    )


def tip_rate_by_weather(curated: DataFrame) -> DataFrame:
    """Card trips with a positive fare: tips as a share of fares per category."""
    card = curated.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    agg = card.groupBy("weather_category").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("tip_amount").alias("total_tip"),
        F.sum("fare_amount").alias("total_fare"),
    )
    return agg.withColumn("tip_rate", F.col("total_tip") / F.col("total_fare"))


def rain_effect_by_hour(curated: DataFrame) -> DataFrame:
    """Mean duration in rain against clear weather for each pickup hour."""
    cat = F.col("weather_category")
    dur = F.col("trip_duration_min")
    agg = curated.groupBy("pickup_hour").agg(
        F.count_if(cat == "Rain").alias("rain_trips"),
        F.count_if(cat == "Clear").alias("clear_trips"),
        F.avg(F.when(cat == "Rain", dur)).alias("rain_avg_min"),
        F.avg(F.when(cat == "Clear", dur)).alias("clear_avg_min"),
    )
    return agg.where((F.col("rain_trips") + F.col("clear_trips")) > 0).withColumn(
        "duration_ratio", F.col("rain_avg_min") / F.col("clear_avg_min")
    )


def speed_by_borough_hour(curated: DataFrame) -> DataFrame:
    """Average speed (total miles over total hours) per borough, weekend flag and hour."""
    d = F.col("trip_distance")
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
    agg = (
        curated.where(finite)
        .groupBy("PU_Borough", "is_weekend", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.sum("trip_distance").alias("_dist"),
            F.sum("trip_duration_min").alias("_mins"),
        )
    )
    return agg.select(
        "PU_Borough",
        "is_weekend",
        "pickup_hour",
        "n_trips",
        (F.col("_dist") / (F.col("_mins") / F.lit(60.0))).alias("avg_mph"),
    )


def monthly_zone_trend(curated: DataFrame) -> DataFrame:
    """Trips per pickup zone and month with the change from the month before."""
    month = F.trunc("pickup_date", "month").alias("month")
    counts = curated.groupBy("PULocationID", month).agg(F.count(F.lit(1)).alias("n_trips"))
    zone = Window.partitionBy("PULocationID").orderBy("month")
    adjacent = F.lag("month").over(zone) == F.add_months("month", -1)
    with_prev = counts.withColumn("_prev", F.when(adjacent, F.lag("n_trips").over(zone)))
    prev_n = F.coalesce(F.col("_prev"), F.lit(0)).cast("long")
    change = F.when(prev_n != 0, F.lit(100.0) * (F.col("n_trips") - prev_n) / prev_n)
    return with_prev.select("PULocationID", "month", "n_trips", prev_n.alias("prev_n_trips"), change.alias("change_pct"))


def rolling_daily_demand(curated: DataFrame) -> DataFrame:
    """Daily trips per pickup borough over every calendar day of the
    borough's span (0 when none) with a trailing seven-day mean.

    The calendar per borough grows with the number of days in the span, not
    with the trips, and the window runs per borough.  The daily counts are
    small (boroughs x days) and are checkpointed, so the trips are read once
    although the spans, the calendar and the join all use the counts.
    """
    daily = curated.groupBy("PU_Borough", "pickup_date").agg(F.count(F.lit(1)).alias("n_trips"))
    daily = daily.checkpoint(eager=True)
    spans = daily.groupBy("PU_Borough").agg(F.min("pickup_date").alias("_lo"), F.max("pickup_date").alias("_hi"))
    calendar = spans.select(
        F.col("PU_Borough").alias("_b"), F.explode(F.sequence("_lo", "_hi")).alias("_d")
    )
    cond = calendar["_b"].eqNullSafe(daily["PU_Borough"]) & (calendar["_d"] == daily["pickup_date"])
    full = calendar.join(daily, cond, "left").select(
        F.col("_b").alias("PU_Borough"),
        F.col("_d").alias("pickup_date"),
        F.coalesce(F.col("n_trips"), F.lit(0)).cast("long").alias("n_trips"),
    )
    w = Window.partitionBy("PU_Borough").orderBy("pickup_date").rowsBetween(-6, 0)
    return full.withColumn("avg_7d", F.avg("n_trips").over(w))


def top_zones_by_month(curated: DataFrame, zone_lookup: DataFrame, k: int = 10,
                       settings: JobSettings = DEFAULTS) -> DataFrame:
    """The k busiest pickup zones of each month, ties to the smaller id, with
    the zone's text when exactly one zone row carries its id."""
    month = F.trunc("pickup_date", "month").alias("month")
    counts = (
        curated.where(F.col("PULocationID").isNotNull())
        .groupBy(month, "PULocationID")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("n_trips"), F.asc("PULocationID"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = zone_lookup.groupBy("_zone_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("PU_Borough").alias("_b"),
        F.first("Zone").alias("_z"),
    )
    names = broadcast_if_small(names, settings.max_broadcast_rows)
    joined = top.join(names, top["PULocationID"] == names["_zone_id"], "left")
    single = F.col("_n") == 1
    return joined.select(
        "month",
        "rank",
        "PULocationID",
        "n_trips",
        F.when(single, F.col("_b")).alias("PU_Borough"),
        F.when(single, F.col("_z")).alias("Zone"),
    )


def top_routes(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest (pickup, dropoff) zone pairs, ties to the smaller ids.

    The global top-k keeps k rows per task before the final merge, so no
    task ever holds more than k candidate pairs from another task.
    """
    both = clean.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    pairs = both.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("trip_duration_min").alias("avg_duration_min")
    )
    order = [F.desc("n_trips"), F.asc("PULocationID"), F.asc("DOLocationID")]
    top = pairs.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "PULocationID", "DOLocationID", "n_trips", "avg_duration_min")


def demand_temperature_correlation(curated: DataFrame, hourly: DataFrame) -> DataFrame:
    """Pearson correlation of hourly trip counts with temperature per borough.

    Hours are the date-hours with a temperature reading.  Hours without trips
    count 0, but they are never materialised: they add nothing to the sums
    of y and y * t, so the correlation comes from per-borough sums over the
    hours that have trips plus global sums over all hours.
    """
    hours = (
        hourly.where(F.col("temperature").isNotNull() & F.col("weather_date").isNotNull()
                     & F.col("weather_hour").isNotNull())
        .groupBy("weather_date", "weather_hour")
        .agg(F.avg("temperature").alias("t"))
    )
    stats = hours.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("t").alias("t_mean"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
    )
    n = stats.select("n").scalar()
    t_mean = stats.select("t_mean").scalar()
    s_tt = stats.select(F.col("stt") - F.col("n") * F.col("t_mean") * F.col("t_mean")).scalar()
    counts = curated.groupBy("PU_Borough", "pickup_date", "pickup_hour").agg(F.count(F.lit(1)).alias("y"))
    cond = (counts["pickup_date"] == hours["weather_date"]) & (counts["pickup_hour"] == hours["weather_hour"])
    # Trips in hours without a reading keep their borough but add nothing.
    y = F.when(F.col("t").isNotNull(), F.col("y").cast("double"))
    joined = counts.join(hours, cond, "left").groupBy("PU_Borough").agg(
        F.sum(y).alias("sy"), F.sum(y * y).alias("syy"), F.sum(y * (F.col("t") - t_mean)).alias("syt")
    )
    sy = F.coalesce(F.col("sy"), F.lit(0.0))
    syy = F.coalesce(F.col("syy"), F.lit(0.0))
    syt = F.coalesce(F.col("syt"), F.lit(0.0))
    # try_divide: with no temperature hours at all, n is 0 and there is no
    # correlation to report.
    s_yy = syy - F.try_divide(sy * sy, n)
    denom = F.sqrt(s_yy * s_tt)
    r = F.when((s_yy > F.lit(1e-9) * F.greatest(syy, F.lit(1.0))) & (denom > 0), syt / denom)
    return joined.select("PU_Borough", n.cast("long").alias("n_hours"), r.alias("pearson_r"))


def weather_demand_uplift(curated: DataFrame, hourly: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Demand in each category against clear weather, within (weekday, hour) cells.

    Hours whose readings all share one category are compared; a cell holding
    both category hours and clear hours gives the ratio of their mean trip
    counts, and the per-category uplift is the mean of cell ratios weighted
    by the category hours in them.
    """
    clear = settings.default_category
    hours = (
        hourly.where(F.col("weather_date").isNotNull() & F.col("weather_hour").isNotNull())
        .groupBy("weather_date", "weather_hour")
        .agg(F.count_distinct("weather_category").alias("_k"), F.first("weather_category").alias("cat"))
        .where(F.col("_k") == 1)
    )
    counts = curated.groupBy("pickup_date", "pickup_hour").agg(F.count(F.lit(1)).alias("_y"))
    cond = (hours["weather_date"] == counts["pickup_date"]) & (hours["weather_hour"] == counts["pickup_hour"])
    with_y = hours.join(counts, cond, "left").select(
        "cat",
        F.dayofweek("weather_date").alias("dow"),
        F.col("weather_hour").alias("hour"),
        F.coalesce(F.col("_y"), F.lit(0)).alias("y"),
    )
    cells = with_y.groupBy("cat", "dow", "hour").agg(F.avg("y").alias("mean_y"), F.count(F.lit(1)).alias("n_h"))
    base = cells.where(F.col("cat") == clear).select(
        F.col("dow").alias("_dow"), F.col("hour").alias("_hour"), F.col("mean_y").alias("_clear")
    )
    other = cells.where(F.col("cat") != clear)
    paired = other.join(base, (other["dow"] == base["_dow"]) & (other["hour"] == base["_hour"]), "inner").where(
        F.col("_clear") != 0
    )
    ratio = F.col("mean_y") / F.col("_clear")
    return paired.groupBy(F.col("cat").alias("weather_category")).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("n_h").alias("n_hours"),
        (F.sum(ratio * F.col("n_h")) / F.sum("n_h")).alias("uplift"),
    )
