"""Linking records of two sources that share no id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwx.operators.timejoin import bucket


def close_pairs(trips: DataFrame, rides: DataFrame, same: list[str], times: dict[str, str], seconds: int) -> DataFrame:
    """Trips and rides that agree in the columns ``same`` and lie at most ``seconds`` apart in all ``times``.

    ``times`` maps time columns of the trips (whole seconds) to those of the
    rides.  Records are compared only within equal columns and neighbouring
    buckets of the first time.  NULLs match nothing.  ``gap_s`` sums the differences.
    Rides are the smaller side: tasks keep theirs in memory, so trips are neither sorted nor spilled.
    """
    width = max(1, seconds)
    (first, other), *_ = times.items()
    around = F.explode(F.array(*(bucket(F.col(other), width) + k for k in (-1, 0, 1)))).alias("_bucket")
    near = rides.select("*", around).withColumnsRenamed({c: f"_{c}" for c in same})
    gaps = [F.abs(F.col(a) - F.col(b)) for a, b in times.items()]
    keys: Column = bucket(trips[first], width) == near["_bucket"]
    for c in same:
        keys = keys & (trips[c] == near[f"_{c}"])
    found = trips.join(near.hint("shuffle_hash"), keys)
    for gap in gaps:
        found = found.where(gap <= seconds)
    return found.withColumn("gap_s", sum(gaps[1:], gaps[0])).drop("_bucket", *(f"_{c}" for c in same))


def _closest_alone(keys: list[str], gap: str) -> Column:
    """Whether a pair has a smaller gap than all others with the same ``keys``."""
    order = Window.partitionBy(*keys).orderBy(gap)
    following = F.lead(gap).over(order)
    return (F.row_number().over(order) == 1) & (following.isNull() | (following > F.col(gap)))


def mutual_best(pairs: DataFrame, left: list[str], right: list[str], gap: str = "gap_s") -> DataFrame:
    """Pairs closer than every other pair of the same left and of the same right record.

    No record is in two of them; where the smallest gap is shared, none is reported.
    """
    flagged = pairs.withColumn("_left", _closest_alone(left, gap)).withColumn("_right", _closest_alone(right, gap))
    return flagged.where(F.col("_left") & F.col("_right")).drop("_left", "_right")
