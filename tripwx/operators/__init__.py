"""DataFrame operators: cleaning, lookups, weather, enrichment, reports, checks."""
