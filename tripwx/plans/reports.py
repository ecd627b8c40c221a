"""Report jobs over curated trips, one per dashboard or business question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwx.operators import activity, cleaning, reports, weather, zones
from tripwx.plans.core import raw_trips, raw_weather, raw_zones, curate_trips, enrich_trips
from tripwx.sources.storage import checkpoint_root


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate_trips(spark, data_dir)


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.flatten_hourly(raw_weather(spark, data_dir))


def demand_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday and hour of day."""
    return reports.demand_by_hour_weekday(_curated(spark, data_dir))


def demand_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup borough, weekday and hour of day."""
    return reports.demand_by_borough(_curated(spark, data_dir))


def duration_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean duration per weather category."""
    return reports.duration_by_weather(_curated(spark, data_dir))


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday against weekend demand: trips, distinct days, trips per day."""
    return reports.weekday_vs_weekend(_curated(spark, data_dir))


def temperature_impact(spark: SparkSession, data_dir: str, width: float = 5.0) -> DataFrame:
    """Trips and mean duration per temperature band."""
    return reports.temperature_impact(_curated(spark, data_dir), width)


def peak_hours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Busiest hours for weekends/weekdays and adverse/other weather."""
    return reports.peak_hours(_curated(spark, data_dir), k)


def revenue_congestion_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, tips, congestion and distance per trip hour by date and category."""
    return reports.revenue_congestion_by_weather(_curated(spark, data_dir))


def demand_per_weather_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour of exposure to each weather category."""
    return reports.demand_per_weather_hour(enrich_trips(spark, data_dir), _hourly(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and duration between pickup and dropoff boroughs."""
    clean = cleaning.clean_trips(raw_trips(spark, data_dir))
    zone_rows = raw_zones(spark, data_dir)
    both = zones.borough_of(clean, zone_rows, "PULocationID", "pu_borough")
    both = zones.borough_of(both, zone_rows, "DOLocationID", "do_borough")
    return reports.borough_flow_matrix(both)


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand per pickup zone with weather attached."""
    return reports.zone_hour_demand(_curated(spark, data_dir))


def weather_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather summary from hourly readings."""
    return reports.weather_day_summary(_hourly(spark, data_dir))


def tip_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card tipping by weather category."""
    return reports.tip_rate_by_weather(_curated(spark, data_dir))


def rain_effect_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration in rain against clear weather per pickup hour."""
    return reports.rain_effect_by_hour(_curated(spark, data_dir))


def speed_by_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speed per borough and hour, weekdays and weekends apart."""
    return reports.speed_by_borough_hour(_curated(spark, data_dir))


def monthly_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per zone and month with the change from the month before."""
    return reports.monthly_zone_trend(_curated(spark, data_dir))


def rolling_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips per borough with a trailing seven-day mean."""
    checkpoint_root(spark)
    return reports.rolling_daily_demand(_curated(spark, data_dir))


def top_zones_by_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The busiest pickup zones of each month."""
    return reports.top_zones_by_month(_curated(spark, data_dir), zones.zone_lookup(raw_zones(spark, data_dir)), k)


def top_routes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The busiest pickup-to-dropoff zone pairs."""
    return reports.top_routes(cleaning.clean_trips(raw_trips(spark, data_dir)), k)


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and mean number of taxis carrying passengers, per clock hour."""
    return activity.trips_under_way(cleaning.clean_trips(raw_trips(spark, data_dir)))


def route_outlier_trips(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Trips far longer, slower or dearer than usual on their route."""
    checkpoint_root(spark)
    return activity.route_outlier_trips(cleaning.clean_trips(raw_trips(spark, data_dir)), factor)


def demand_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of hourly trip counts with temperature per borough."""
    return reports.demand_temperature_correlation(_curated(spark, data_dir), _hourly(spark, data_dir))


def weather_demand_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand change per weather category against clear weather."""
    return reports.weather_demand_uplift(_curated(spark, data_dir), _hourly(spark, data_dir))
