"""Zone lookup and calendar features of clean trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwx.config import DEFAULTS, JobSettings
from tripwx.functions.timefns import day_of_week, is_weekend
from tripwx.operators.joins import broadcast_if_small

ZONE_KEY = "_zone_id"


def zone_id(text: Column) -> Column:
    """Integer value of a zone id text with blanks trimmed; NULL unless the
    trimmed text is an integer."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def zone_lookup(zones: DataFrame, borough_name: str = "PU_Borough") -> DataFrame:
    """Zone rows keyed by their integer id; text columns stay as they are.

    Borough is renamed to ``borough_name``; other zone columns keep their
    names and file order.  Rows whose id is not an integer can match nothing.
    """
    others = [c for c in zones.columns if c not in ("LocationID", "Borough")]
    return zones.select(
        zone_id(F.col("LocationID")).alias(ZONE_KEY),
        F.col("Borough").alias(borough_name),
        *[F.col(c) for c in others],
    ).where(F.col(ZONE_KEY).isNotNull())


def prepared_zone_lookup(zones: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """The zone lookup, broadcast after its size is checked."""
    return broadcast_if_small(zone_lookup(zones), settings.max_broadcast_rows)


def attach_zone(
    trips: DataFrame,
    zones: DataFrame | None,
    key: str = "PULocationID",
    settings: JobSettings = DEFAULTS,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Left join trips to the zone lookup on ``key``.

    Each trip meets every zone row with its id, so a repeated id repeats the
    trip; a trip with no match or a NULL id is kept once with NULL zone
    columns.  The lookup is broadcast after its size is checked, so the trips
    are never shuffled.  ``key`` moves to the front.  ``lookup`` is a
    prepared ``prepared_zone_lookup``, built from ``zones`` when absent.
    """
    lookup = lookup if lookup is not None else prepared_zone_lookup(zones, settings)
    joined = trips.join(lookup, trips[key] == lookup[ZONE_KEY], "left").drop(ZONE_KEY)
    rest = [c for c in joined.columns if c != key]
    return joined.select(key, *rest)


def add_calendar(df: DataFrame, ts: str = "pickup_datetime", prefix: str = "pickup") -> DataFrame:
    """Add {prefix}_date, {prefix}_hour, {prefix}_dayofweek (1 = Sunday) and is_weekend."""
    t = F.col(ts)
    return df.withColumns(
        {
            f"{prefix}_date": F.to_date(t),
            f"{prefix}_hour": F.hour(t),
            f"{prefix}_dayofweek": day_of_week(t),
            "is_weekend": is_weekend(t),
        }
    )


def trips_with_zones(clean: DataFrame, zones: DataFrame | None, settings: JobSettings = DEFAULTS,
                     lookup: DataFrame | None = None) -> DataFrame:
    """Clean trips with pickup borough, zone text and calendar features."""
    return add_calendar(attach_zone(clean, zones, "PULocationID", settings, lookup))


def borough_of(
    trips: DataFrame,
    zones: DataFrame,
    key: str,
    name: str,
    settings: JobSettings = DEFAULTS,
) -> DataFrame:
    """Attach only the borough text of ``key`` as column ``name``."""
    lookup = zone_lookup(zones, borough_name=name).select(ZONE_KEY, name)
    lookup = broadcast_if_small(lookup, settings.max_broadcast_rows)
    return trips.join(lookup, trips[key] == lookup[ZONE_KEY], "left").drop(ZONE_KEY)
