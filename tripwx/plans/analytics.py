"""Approximate summaries, the flow graph and learned models of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwx.config import DEFAULTS
from tripwx.operators import approx, breaks, cleaning, communities, cube, graph, models, regression, zones
from tripwx.plans.core import raw_trips, curate_trips
from tripwx.sources import sinks
from tripwx.sources.storage import checkpoint_root, output_root


def duration_percentiles_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration percentiles per weather category."""
    return approx.duration_percentiles_by_weather(curate_trips(spark, data_dir))


def fare_percentiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles and 95th percentile per pickup borough."""
    return approx.fare_percentiles_by_borough(curate_trips(spark, data_dir))


def approx_active_periods_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active days and clock hours per pickup zone."""
    return approx.approx_active_periods_by_zone(cleaning.clean_trips(raw_trips(spark, data_dir)))


def approx_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones with at least one percent of clean trips."""
    return approx.approx_top_pickup_zones(cleaning.clean_trips(raw_trips(spark, data_dir)))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of zones over pickup-to-dropoff trips."""
    checkpoint_root(spark)
    return graph.zone_flow_rank(cleaning.clean_trips(raw_trips(spark, data_dir)))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones grouped by the shape of their weekly demand."""
    checkpoint_root(spark)
    return models.zone_demand_clusters(zones.add_calendar(cleaning.clean_trips(raw_trips(spark, data_dir))))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration model trained before December and scored on December trips."""
    checkpoint_root(spark)
    return models.trip_duration_model(curate_trips(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """December hourly demand forecast per borough against a last-week baseline."""
    checkpoint_root(spark)
    return models.demand_forecast(curate_trips(spark, data_dir))


def demand_forecast_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """December forecast of every pickup zone's hourly trips, beside the real and last week's counts."""
    checkpoint_root(spark)
    return models.demand_forecast_by_zone(cleaning.clean_trips(raw_trips(spark, data_dir)))


def trip_cube(spark: SparkSession, data_dir: str, table: str = "trip_summaries") -> DataFrame:
    """Trips, revenue, median duration and active days over any mix of borough, month and weather.

    Mergeable summaries are stored as ``table``; every answer comes from them.
    """
    summaries = cube.trip_summaries(curate_trips(spark, data_dir))
    return cube.trip_cube(sinks.publish_table(summaries, table, f"{output_root(spark)}/tables/{table}"))


def fare_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What distance, time, temperature and weather each add to the metered fare, the others being equal.

    Read from standard-rate trips of known weather at 1 to 100 miles an hour; clear weather is the baseline.
    """
    fare, weather = F.col("fare_amount"), F.col("weather_category")
    speed = F.col("trip_distance") / (F.col("trip_duration_min") / 60)
    usual = (F.col("RatecodeID") == 1) & ~F.isnan(fare) & (F.abs(fare) < float("inf")) & speed.between(1, 100)
    trips = curate_trips(spark, data_dir).where(usual & (weather != DEFAULTS.unknown_label))
    measures = {name: F.col(name) for name in ("trip_distance", "trip_duration_min", "temperature")}
    kinds = {kind.lower(): (weather == kind).cast("int") for kind in ("Rain", "Snow", "Cloudy")}
    return regression.least_squares(trips, fare, measures | kinds)


def demand_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of 2024 on which a pickup zone's daily demand changed for good."""
    return breaks.demand_breaks(cleaning.clean_trips(raw_trips(spark, data_dir)))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of zones that mostly exchange trips with each other."""
    return communities.zone_communities(cleaning.clean_trips(raw_trips(spark, data_dir)))
