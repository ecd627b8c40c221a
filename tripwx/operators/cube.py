"""Trip summaries that can be merged along any attribute.

A summary holds counts, sums, a KLL sketch of durations and a theta sketch of
active days.  Summaries of small groups are stored once; any coarser question
merges them and never reads trips again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = {"PU_Borough": "all_boroughs", "month": "all_months", "weather_category": "all_weather"}
#: Size of the quantile sketch: ranks are off by about 0.7% of the rows at most.
QUANTILE_SIZE = 400
#: Distinct days up to 2 to this power are counted exactly.
LOG_DAYS = 12


def trip_summaries(trips: DataFrame) -> DataFrame:
    """One summary per borough, month and weather category of enriched trips."""
    keyed = trips.withColumn("month", F.trunc("pickup_date", "month"))
    return keyed.groupBy(*ATTRIBUTES).agg(
        F.count("*").alias("n_trips"),
        F.sum("total_amount").alias("revenue"),
        F.kll_sketch_agg_double("trip_duration_min", QUANTILE_SIZE).alias("durations"),
        F.theta_sketch_agg(F.unix_date("pickup_date"), LOG_DAYS).alias("days"),
    )


def trip_cube(summaries: DataFrame) -> DataFrame:
    """Merged summaries for each set of attributes, from all three to none.

    An attribute that a set leaves out is NULL and flagged; a NULL borough is a value of its own.
    """
    merged = summaries.cube(*ATTRIBUTES).agg(
        *(F.grouping(c).cast("boolean").alias(flag) for c, flag in ATTRIBUTES.items()),
        F.sum("n_trips").alias("n_trips"),
        F.sum("revenue").alias("revenue"),
        F.kll_merge_agg_double("durations", QUANTILE_SIZE).alias("_durations"),
        F.theta_union_agg("days", LOG_DAYS).alias("_days"),
    )
    return merged.select(
        *ATTRIBUTES,
        *ATTRIBUTES.values(),
        "n_trips",
        "revenue",
        F.kll_sketch_get_quantile_double("_durations", F.lit(0.5)).alias("median_duration_min"),
        F.theta_sketch_estimate("_days").alias("active_days"),
    )
