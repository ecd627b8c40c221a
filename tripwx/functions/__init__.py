"""Column expressions: local times, durations, calendar features, weather rules."""
