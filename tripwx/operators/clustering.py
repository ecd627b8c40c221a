"""Arranging rows in files so that filters on date and zone read few of them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwx.operators.joins import broadcast_if_small


def in_files(rows: DataFrame, n_files: int, date: str, zone: str, max_broadcast_rows: int) -> DataFrame:
    """``rows`` dealt to ``n_files`` partitions of nearly equal size, each a stretch of dates and of zones.

    Dates are cut into about as many slices of equal size as there are files in
    a slice, and each slice is ordered by zone.  The order is worked out on
    one count per date and zone; a date and zone with many rows is spread over several files.
    """
    slices = max(1, round(math.sqrt(n_files)))
    counts = rows.groupBy(F.col(date).alias("_date"), F.col(zone).alias("_zone")).agg(F.count("*").alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    cut = counts.withColumn("_slice", F.floor((F.sum("_n").over(Window.orderBy("_date")) - 1) * slices / total))
    order = Window.orderBy("_slice", "_zone", "_date").rowsBetween(Window.unboundedPreceding, -1)
    placed = cut.select("_date", "_zone", "_n", F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_first"), total.alias("_total"))
    lookup = broadcast_if_small(placed, max_broadcast_rows)
    numbered = rows.withColumn("_id", F.monotonically_increasing_id())
    found = numbered.join(lookup, numbered[date].eqNullSafe(lookup["_date"]) & numbered[zone].eqNullSafe(lookup["_zone"]))
    place = F.col("_first") + F.pmod(F.xxhash64("_id"), F.col("_n"))
    file = F.least(F.lit(n_files - 1), F.floor(place * n_files / F.col("_total"))).cast("int")
    return found.withColumn("_file", file).repartitionById(n_files, "_file").select(*rows.columns)
