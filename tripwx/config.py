"""Settings of the trip-and-weather job: zone, thresholds, defaults and rules.

All taxi-specific values live in one frozen object so that operators take
them as parameters and a caller can change any of them without editing code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class JobSettings:
    # Wall-clock zone of the raw trip times and of the weather readings.
    local_tz: str = "America/New_York"
    # Longest trip kept, in minutes (a trip must also last more than 0).
    max_duration_min: float = 1440.0
    # Defaults filled right after cleaning; NULL and NaN are both replaced.
    early_defaults: tuple = (
        ("passenger_count", 1),
        ("tip_amount", 0.0),
        ("congestion_surcharge", 0.0),
    )
    # Defaults the curated result fills after the joins; only NULL is
    # replaced, a NaN stays NaN.
    late_defaults: tuple = (
        ("RatecodeID", 1),
        ("store_and_fwd_flag", "N"),
        ("Airport_fee", 0.0),
    )
    # Weather keyword rules: the first case-insensitive substring found wins.
    category_rules: tuple = (("rain", "Rain"), ("snow", "Snow"), ("cloud", "Cloudy"))
    # Category of a reading that matches no rule, including NULL text.
    default_category: str = "Clear"
    # Label the curated result uses for missing conditions and categories.
    unknown_label: str = "Unknown"
    # Last temperature fallback when no reading exists at all.
    fallback_temperature: float = 10.0
    # Largest lookup (in rows) that is shipped to every task as a broadcast;
    # half a million hourly readings is about 57 years of one place.
    max_broadcast_rows: int = 500_000


DEFAULTS = JobSettings()
