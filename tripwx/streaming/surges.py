"""Alerts for zones whose hourly demand is far above its usual level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
#: Hours in a week, and how many earlier weeks make the usual level.
WEEK, WEEKS = 168, 4
#: A surge has at least so many trips and is so many times the usual level; it is over at the last factor.
LEAST_TRIPS, START_FACTOR, END_FACTOR = 3, 3.0, 1.5
SURGES = "PULocationID int, surge_start timestamp_ntz, all_clear timestamp_ntz, n_trips bigint, peak_trips bigint"


def zone_surges(hours: np.ndarray, trips: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(start, all-clear, trips, most trips in an hour) of one zone's surges.

    ``hours`` numbers the clock hours that have trips, ascending.  Hours
    without trips end every surge, so the time after the last trip does too.
    """
    before = np.subtract.outer(hours, WEEK * np.arange(1, WEEKS + 1))
    at = np.minimum(np.searchsorted(hours, before), len(hours) - 1)
    usual = np.where(hours[at] == before, trips[at], 0).mean(axis=1)
    starts = (trips >= LEAST_TRIPS) & (trips >= START_FACTOR * usual)
    goes_on = np.append((np.diff(hours) == 1) & (trips[1:] > END_FACTOR * usual[1:]), False)
    found, clear = [], -1
    for k in np.flatnonzero(starts).tolist():
        if k <= clear:
            continue
        clear = k + int((~goes_on[k:]).argmax())
        found.append((int(hours[k]), int(hours[clear]) + 1, int(trips[k : clear + 1].sum()), int(trips[k : clear + 1].max())))
    return found


def surges(demand: DataFrame) -> DataFrame:
    """Surges from the whole table of trips per zone and clock hour (PULocationID, window_start, n_trips).

    A zone has at most one row per hour, whatever its number of trips.
    """
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("window_start"))
    counted = demand.where(F.col("PULocationID").isNotNull()).select("PULocationID", hour.alias("hour"), "n_trips")

    def watch(zone: pa.Table) -> pa.Table:
        zone = zone.sort_by("hour")
        found = np.array(zone_surges(zone["hour"].to_numpy(), zone["n_trips"].to_numpy()), np.int64).reshape(-1, 4).T
        times = [pa.array(found[k] * HOUR_US).cast(pa.timestamp("us")) for k in (0, 1)]
        zones = pa.array([zone["PULocationID"][0].as_py()] * found.shape[1], pa.int32())
        return pa.table([zones, *times, pa.array(found[2]), pa.array(found[3])], names=["PULocationID", "surge_start", "all_clear", "n_trips", "peak_trips"])

    return counted.groupBy("PULocationID").applyInArrow(watch, SURGES)
