"""Lasting changes of a zone's daily demand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest period in days, and what a further period must save, in units of the usual noise.
LEAST_DAYS, PENALTY = 28, 20
PERIODS = "PULocationID int, first_day date, last_day date, n_trips bigint, avg_trips double, change double"


def cheapest_division(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Starts of the periods that cost least: squared distances to each period's mean, and ``penalty`` for each period.

    Of equally cheap divisions the one with fewer periods holds, then the one
    whose first differing period starts earlier.  Solved from the end, one day at a time.
    """
    n = len(values)
    values = values.astype(np.longdouble) - round(float(values.mean()))
    total, squares = np.append(0, values.cumsum()), np.append(0, (values**2).cumsum())
    cost, periods, following = np.full(n + 1, np.inf, np.longdouble), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0
    for start in range(n - least, -1, -1):
        ends = np.arange(start + least, n + 1)
        own = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start) + penalty + cost[ends]
        equal = np.flatnonzero(own <= own.min() + 1e-9)
        best = equal[periods[ends[equal]].argmin()]
        cost[start], following[start] = own[best], ends[best]
        periods[start] = periods[following[start]] + 1
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def usual_noise(values: np.ndarray) -> float:
    """Half the mean squared difference to the same weekday of the week before."""
    return float(((values[7:] - values[:-7]) ** 2).mean() / 2)


def demand_breaks(clean: DataFrame, year: int = 2024) -> DataFrame:
    """Periods of steady demand of every pickup zone in a year, and the change from one to the next.

    Trips are counted per zone and day first, so a zone is at most 366 rows.
    """
    first = dt.date(year, 1, 1)
    days = (dt.date(year + 1, 1, 1) - first).days
    day = F.datediff(F.to_date("pickup_datetime"), F.lit(first))
    counted = clean.where(F.col("PULocationID").isNotNull() & day.between(0, days - 1)).groupBy("PULocationID", day.alias("day")).count()

    def divide(zone: pa.Table) -> pa.Table:
        daily = np.zeros(days, np.int64)
        daily[zone["day"].to_numpy()] = zone["count"].to_numpy()
        starts = np.array(cheapest_division(daily, LEAST_DAYS, PENALTY * usual_noise(daily)))
        ends = np.append(starts[1:], days)
        trips = np.add.reduceat(daily, starts)
        means = trips / (ends - starts)
        date = lambda at: pa.array([first + dt.timedelta(int(k)) for k in at], pa.date32())
        change = pa.array([None, *np.diff(means).tolist()], pa.float64())
        zones = pa.array([zone["PULocationID"][0].as_py()] * len(starts), pa.int32())
        return pa.table([zones, date(starts), date(ends - 1), pa.array(trips), pa.array(means), change], names=["PULocationID", "first_day", "last_day", "n_trips", "avg_trips", "change"])

    return counted.groupBy("PULocationID").applyInArrow(divide, PERIODS)
