"""Groups of zones that mostly exchange trips with each other.

Spark reduces the trips to one number per pair of zones.  The search itself
works on this table, whose size is checked: it depends on the list of zones
and not on the trips.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Zones that the search accepts at most.
MOST_ZONES = 4000
#: A change must raise the quality by more than this.
LEAST_GAIN = 1e-9


def exchanged_trips(clean: DataFrame) -> DataFrame:
    """Trips between each two different zones (a < b), whatever their direction."""
    pair = F.array_sort(F.array("PULocationID", "DOLocationID"))
    between = clean.where("PULocationID != DOLocationID").select(pair[0].alias("a"), pair[1].alias("b"))
    return between.groupBy("a", "b").agg(F.count("*").alias("n"))


def communities(trips: np.ndarray) -> np.ndarray:
    """Community of every zone (from 0), given the symmetric matrix of trips between zones.

    The quality of a grouping is the share of trips inside its communities,
    less what chance would give.  The best move of one zone, then the best
    merger of two communities, is made until neither raises it.
    """
    n, total = len(trips), trips.sum() / 2
    own, ends = np.arange(n), trips.sum(axis=1)
    while True:
        # One community more than there are zones stays empty, for a zone to move out.
        member = np.zeros((n, n + 1))
        member[np.arange(n), own] = 1
        links, size = trips @ member, ends @ member
        # What a zone's ties to each community are worth, without the zone itself.
        worth = links / total - ends[:, None] * (size - ends[:, None] * member) / (2 * total**2)
        gain = worth - worth[np.arange(n), own][:, None]
        gain[np.arange(n), own] = 0
        zone, to = np.unravel_index(gain.argmax(), gain.shape)
        if gain[zone, to] > LEAST_GAIN:
            own[zone] = to if to < n else np.setdiff1d(np.arange(n), own)[0]
            continue
        merged = (member.T @ links) / total - np.outer(size, size) / (2 * total**2)
        np.fill_diagonal(merged, 0)
        a, b = np.unravel_index(merged.argmax(), merged.shape)
        if merged[a, b] <= LEAST_GAIN:
            return np.unique(own, return_inverse=True)[1]
        own[own == a] = b


def zone_communities(clean: DataFrame) -> DataFrame:
    """(zone_id, community, n_trips, inside_trips) of every zone with trips to or from another one."""
    pairs = exchanged_trips(clean).persist()
    try:
        zones = [row[0] for row in pairs.select(F.explode(F.array("a", "b")).alias("zone")).distinct().orderBy("zone").limit(MOST_ZONES + 1).collect()]
        if len(zones) > MOST_ZONES:
            raise ValueError(f"communities are searched among {MOST_ZONES} zones at most")
        trips = np.zeros((len(zones), len(zones)))
        place = {zone: k for k, zone in enumerate(zones)}
        for a, b, n in pairs.collect():
            trips[place[a], place[b]] = trips[place[b], place[a]] = n
    finally:
        pairs.unpersist()
    group = communities(trips) if zones else np.zeros(0, int)
    inside = (trips * (group[:, None] == group)).sum(axis=1)
    rows = [(zone, int(group[k]) + 1, int(trips[k].sum()), int(inside[k])) for k, zone in enumerate(zones)]
    return clean.sparkSession.createDataFrame(rows, "zone_id int, community int, n_trips bigint, inside_trips bigint")
