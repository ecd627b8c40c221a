"""Joins by closeness in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwx.operators.joins import broadcast_if_small


def bucket(seconds: Column, width: int) -> Column:
    """Number of the ``width`` seconds long stretch of time that holds a whole number of seconds."""
    return F.floor(seconds / F.lit(width)).cast("long")


def nearest_in_time(rows: DataFrame, at: str, events: DataFrame, event_at: str, max_gap: int, max_broadcast_rows: int) -> DataFrame:
    """Left join of ``rows`` to the event closest to ``at``, at most ``max_gap`` seconds away; of two equally close the earlier.

    Both times are whole seconds.  Every event owns the stretch of time that is
    closer to it than to its neighbours.  Stretches are listed by the buckets
    of time they touch (three at most), so a row finds its event by an equal
    bucket and a range test, and meets no other event.  Events are one series
    for all rows, such as the readings of one station; only they are put in
    order.  They are broadcast if proven few, else both sides are shuffled by bucket.
    """
    width = max(1, max_gap)
    time, order = F.col(event_at), Window.orderBy(event_at, *(c for c in events.columns if c != event_at))
    middle = lambda neighbour: F.shiftright(neighbour + time, 1)
    owned = events.where(time.isNotNull()).withColumns(
        {
            "_first": F.greatest(time - max_gap, middle(F.lag(time).over(order)) + 1),
            "_last": F.least(time + max_gap, middle(F.lead(time).over(order))),
        }
    )
    owned = owned.where("_first <= _last").withColumn(
        "_bucket", F.explode(F.sequence(bucket(F.col("_first"), width), bucket(F.col("_last"), width)))
    )
    lookup = broadcast_if_small(owned, max_broadcast_rows)
    same = (bucket(rows[at], width) == lookup["_bucket"]) & rows[at].between(lookup["_first"], lookup["_last"])
    return rows.join(lookup, same, "left").drop("_bucket", "_first", "_last")
