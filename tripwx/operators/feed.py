"""Live trip reports brought into the layout of the trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwx.config import DEFAULTS, JobSettings
from tripwx.functions.timefns import instant_micros
from tripwx.operators.cleaning import DROPOFF, PICKUP, clean_trips, in_wall_clock


def latest_reports(reports: DataFrame) -> DataFrame:
    """One report per trip: the last received, ties to the larger report id."""
    newest = F.max_by(F.struct(*reports.columns), F.struct("received_utc", "report_id"))
    return reports.groupBy("trip_id").agg(newest.alias("_report")).select("_report.*")


def clean_reports(reports: DataFrame, settings: JobSettings = DEFAULTS) -> DataFrame:
    """Clean trips from the latest reports, with local times as in the trip files.

    Report times are UTC.  Durations come from these instants, so a trip in
    the hour that the clocks repeat keeps its real length.
    """
    at = lambda name: F.timestamp_micros(instant_micros(F.col(name), "UTC"))
    latest = latest_reports(reports).withColumns({PICKUP: at("pickup_utc"), DROPOFF: at("dropoff_utc")})
    clean = clean_trips(latest.drop("pickup_utc", "dropoff_utc", "received_utc", "report_id"), settings)
    return in_wall_clock(clean, settings)
