"""Reference SQL (DuckDB dialect) for the analytic jobs whose result is exact."""

from tripwx.plans.core_sql import CLEAN_ONLY

APPROX_ACTIVE_PERIODS_BY_ZONE_SQL = CLEAN_ONLY + """
SELECT PULocationID, count(*) AS n_trips,
       count(DISTINCT CAST(pickup_datetime AS DATE)) AS active_days,
       count(DISTINCT (CAST(pickup_datetime AS DATE), hour(pickup_datetime))) AS active_hours
FROM clean GROUP BY 1"""
