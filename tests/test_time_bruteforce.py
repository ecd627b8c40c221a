"""Local instants and durations against Python's zoneinfo on random times.

zoneinfo with fold=0 reads a skipped wall time with the offset before the
change (so it moves forward) and a repeated one as its first occurrence,
the rule the cleaning follows.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from tripwx.functions.timefns import duration_minutes, local_instant

NY = ZoneInfo("America/New_York")
UTC = dt.timezone.utc


def _transitions(year):
    # Second Sunday of March and first Sunday of November, 02:00 local.
    march = dt.date(year, 3, 8)
    march += dt.timedelta(days=(6 - march.weekday()) % 7)
    nov = dt.date(year, 11, 1)
    nov += dt.timedelta(days=(6 - nov.weekday()) % 7)
    return [dt.datetime.combine(march, dt.time(2)), dt.datetime.combine(nov, dt.time(1, 30))]


def _random_times(n, seed=5):
    rng = random.Random(seed)
    anchors = [t for y in range(2008, 2027) for t in _transitions(y)]
    out = []
    for i in range(n):
        if i % 4 == 0:
            start = dt.datetime(2008, 1, 1) + dt.timedelta(seconds=rng.randrange(19 * 365 * 86400))
        else:
            start = rng.choice(anchors) + dt.timedelta(seconds=rng.randrange(-3 * 3600, 3 * 3600))
        start += dt.timedelta(microseconds=rng.choice([0, 0, 250_000, 900_000]))
        end = start + dt.timedelta(seconds=rng.randrange(-1800, 5 * 3600), microseconds=rng.choice([0, 100_000]))
        out.append((i, start, end))
    return out


def _epoch(wall):
    return int(wall.replace(microsecond=0, tzinfo=NY, fold=0).timestamp())


def _shown(wall):
    instant = wall.replace(tzinfo=NY, fold=0).astimezone(UTC)
    return instant.astimezone(NY).replace(tzinfo=None)


def _minutes(a, b):
    seconds = Decimal(_epoch(b) - _epoch(a))
    return float((seconds / Decimal(60)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_durations_and_instants_match_zoneinfo(spark):
    rows = _random_times(3000)
    df = spark.createDataFrame(rows, "id int, a timestamp_ntz, b timestamp_ntz")
    tz = "America/New_York"
    got = df.select(
        "id",
        duration_minutes(F.col("a"), F.col("b"), tz).alias("d"),
        local_instant(F.col("a"), tz).alias("la"),
    ).collect()
    by_id = {r.id: r for r in got}
    for i, a, b in rows:
        r = by_id[i]
        assert math.isclose(r.d, _minutes(a, b), abs_tol=1e-9), (a, b, r.d, _minutes(a, b))
        assert r.la == _shown(a), (a, r.la, _shown(a))
