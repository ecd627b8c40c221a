"""Time expressions for wall-clock trip times.

Raw trip times are local wall-clock readings with no zone stored.  Durations
must follow daylight saving: a time inside the hour the clocks skip moves one
hour forward, and a time inside the repeated hour means its first occurrence.
Wall times are turned into numbers of seconds from their date and clock
fields and converted with ``to_utc_timestamp``, which resolves both cases that
way and caches the zone rules; no step consults the session time zone, so
results are the same wherever the job runs.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UTC = "UTC"


def to_wall_clock(col: Column, data_type: T.DataType, tz: str) -> Column:
    """A trip time column as a ``timestamp_ntz`` wall-clock time in ``tz``.

    Zone-free times are kept; zoned times are converted to ``tz`` rather than
    cast; text is parsed, and unreadable text becomes NULL.
    """
    if isinstance(data_type, T.TimestampNTZType):
        return col
    if isinstance(data_type, T.TimestampType):
        # The shifted instant, read as UTC, shows the wall clock of ``tz``
        # whatever the session zone is.
        shown = F.unix_micros(F.from_utc_timestamp(col, tz))
        return F.timestamp_add("MICROSECOND", shown, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if isinstance(data_type, T.DateType):
        return col.cast("timestamp_ntz")
    return col.cast("string").try_cast("timestamp_ntz")


def wall_seconds(col: Column) -> Column:
    """Whole seconds of a wall-clock time counted as if it were UTC.

    Built from the day number and clock fields, which are plain field reads
    on ``timestamp_ntz``; the fraction of a second is cut off.
    """
    days = F.unix_date(F.to_date(col)).cast("long")
    return days * 86400 + F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)


def _instant(wall: Column, tz: str) -> Column:
    # timestamp_seconds reads the number as a UTC instant without consulting
    # the session zone; to_utc_timestamp then reads that wall time in ``tz``.
    return F.to_utc_timestamp(F.timestamp_seconds(wall), tz)


def _shown(instant_seconds: Column, tz: str) -> Column:
    """Wall-clock seconds (as if UTC) at which ``tz`` shows an instant."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(instant_seconds), tz))


def epoch_seconds(col: Column, tz: str) -> Column:
    """Whole seconds since 1970-01-01 UTC of a local wall-clock time in ``tz``.

    A time in the skipped hour moves forward; a time in the repeated hour
    means its first occurrence.
    """
    return F.unix_seconds(_instant(wall_seconds(col), tz))


def instant_micros(col: Column, tz: str) -> Column:
    """As ``epoch_seconds``, in microseconds and with the fraction of a second."""
    fraction = (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("long") % 1_000_000
    return epoch_seconds(col, tz) * 1_000_000 + fraction


def local_instant(col: Column, tz: str) -> Column:
    """The instant a local wall-clock time denotes, shown again in ``tz``.

    Equal to the input except inside the skipped hour, which moves forward
    by the length of the gap.
    """
    wall = wall_seconds(col)
    shift = _shown(epoch_seconds(col, tz), tz) - wall
    return F.when(shift == 0, col).otherwise(F.timestamp_add("SECOND", shift, col))


def duration_seconds(start: Column, end: Column, tz: str) -> Column:
    """Whole seconds between two local wall-clock times.

    Each end is cut to whole seconds first, then the two instants are
    subtracted, so a trip over a daylight-saving change gets its real length.
    """
    return epoch_seconds(end, tz) - epoch_seconds(start, tz)


def duration_minutes(start: Column, end: Column, tz: str) -> Column:
    """Minutes between two local wall-clock times, rounded half up to 2 places."""
    return minutes_of(duration_seconds(start, end, tz))


def minutes_of(seconds: Column) -> Column:
    """Whole seconds as minutes, rounded half up to 2 places."""
    return F.round(seconds / F.lit(60.0), 2)


def rounded_minutes(seconds: int) -> Decimal:
    """``duration_minutes`` of a whole number of seconds, computed in Python."""
    return Decimal(repr(seconds / 60.0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def max_seconds_within(limit_min: float) -> int:
    """The largest whole number of seconds whose rounded minutes are at most
    ``limit_min`` (-1 when even 0 seconds are over it).

    Rounded minutes grow with the seconds, so a bound on the rounded value is
    a bound on the whole seconds, which avoids rounding every row.
    """
    limit = Decimal(repr(float(limit_min)))
    s = max(math.floor(float(limit_min) * 60) + 2, -1)
    while s >= 0 and rounded_minutes(s) > limit:
        s -= 1
    return s


def seconds_between(seconds: Column, low: int, high: int) -> Column:
    """``low <= seconds <= high`` with ``seconds`` read once: the distance
    from the middle of the range is at most half its width.  A filter does
    not share repeated subexpressions, so an expensive ``seconds`` expression
    is then computed once per row instead of twice."""
    return F.abs(seconds * 2 - F.lit(low + high)) <= F.lit(high - low)


def day_of_week(col: Column) -> Column:
    """1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(col)


def is_weekend(col: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(col).isin(1, 7)


def dst_edge(col: Column, tz: str) -> Column:
    """'skipped' or 'repeated' when a local time falls in a daylight-saving
    hour the clocks skip or repeat, else NULL.

    A skipped wall time is not shown again by its instant; a repeated one is
    shown again one hour later (the length of the zone's autumn repeat).
    """
    wall = wall_seconds(col)
    instant = epoch_seconds(col, tz)
    return (
        F.when(_shown(instant, tz) != wall, F.lit("skipped"))
        .when(_shown(instant + 3600, tz) == wall, F.lit("repeated"))
    )
