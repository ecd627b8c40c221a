"""tripwx: trip-and-weather analytics on Spark.

Cleans city taxi trips, attaches pickup zones, calendar features and hourly
weather, imputes missing temperatures, and publishes curated tables, location
summaries, demand reports and data-quality checks.  Every operator is a lazy
DataFrame transformation, so Catalyst can push filters into the scans, prune
columns and plan the joins; nothing collects rows to the driver.
"""

from tripwx.config import DEFAULTS, JobSettings

__all__ = ["DEFAULTS", "JobSettings"]
