"""Hourly weather: flattening documents, the temperature profile and the mean.

A weather document holds ``days[]``, each with ``hours[]``.  Flattening gives
one row per hourly reading; NULL or empty arrays give no rows, and an hour
read twice (overlapping fetches, the repeated autumn hour) gives two rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwx.config import DEFAULTS, JobSettings
from tripwx.functions.weather_rules import categorize

HOURLY_COLUMNS = (
    "weather_date",
    "weather_hour",
    "temperature",
    "conditions",
    "weather_category",
    "weather_dayofweek",
)


def date_of_text(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL when unreadable."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(ok, F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))))


def hour_of_text(text: Column) -> Column:
    """The hour written in ``HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` text."""
    digits = F.regexp_extract(text, r"^(?:\d{4}-\d{2}-\d{2}T)?(\d{2}):\d{2}(?::\d{2}(?:\.\d+)?)?$", 1)
    hour = F.when(digits != "", digits.try_cast("int"))
    return F.when((hour >= 0) & (hour <= 23), hour)


def flatten_hourly(raw: DataFrame, settings: JobSettings = DEFAULTS, keep=(), epoch: bool = False) -> DataFrame:
    """One row per hourly reading with date, hour, weekday, temperature,
    conditions and weather category.

    ``keep`` names document columns to carry along (such as doc_id);
    ``epoch`` adds the reading's ``datetime_epoch``.
    """
    keep = list(keep)
    days = raw.select(*keep, F.explode("days").alias("day"))
    hours = days.select(
        *keep,
        F.col("day.datetime").alias("_day_text"),
        F.explode("day.hours").alias("_h"),
    )
    extra = [F.col("_h.datetimeEpoch").alias("datetime_epoch")] if epoch else []
    weather_date = date_of_text(F.col("_day_text"))
    return hours.select(
        *keep,
        *extra,
        weather_date.alias("weather_date"),
        hour_of_text(F.col("_h.datetime")).alias("weather_hour"),
        F.col("_h.temp").alias("temperature"),
        F.col("_h.conditions").alias("conditions"),
        categorize(F.col("_h.conditions"), settings.category_rules, settings.default_category).alias(
            "weather_category"
        ),
        F.dayofweek(weather_date).alias("weather_dayofweek"),
    )


def weather_profile(hourly: DataFrame) -> DataFrame:
    """Mean non-NULL temperature per (weekday, hour) pair of the readings.

    At most 7 x 24 pairs plus NULL keys, so the result is small by
    construction and safe to broadcast.
    """
    return hourly.groupBy(
        F.col("weather_dayofweek").alias("pattern_dow"),
        F.col("weather_hour").alias("pattern_hour"),
    ).agg(F.avg("temperature").alias("avg_temp_dow_hour"))


def global_mean(hourly: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """One row: mean of all non-NULL temperatures (default when there are
    none; a mean of exactly 0.0 stays 0.0) and the number of readings."""
    agg = hourly.agg(
        F.avg("temperature").alias("_avg"),
        F.count("temperature").alias("n_readings"),
    )
    return agg.select(
        F.coalesce(F.col("_avg"), F.lit(float(settings.fallback_temperature))).alias("global_avg_temp"),
        F.col("n_readings"),
    )


def global_mean_value(hourly: DataFrame, settings: JobSettings = DEFAULTS) -> Column:
    """The overall mean as a lazy scalar subquery, usable on every row
    without collecting it or joining against it."""
    return global_mean(hourly, settings).select("global_avg_temp").scalar()
