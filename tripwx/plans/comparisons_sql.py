"""Reference SQL (DuckDB dialect) for the jobs that bring two inputs together.

Besides the core views it reads ``trip_redelivery`` and ``dispatch_log``.
"""

from tripwx.plans.core_sql import CLEAN_CTES
from tripwx.schemas import TRIP_COLUMNS
from tripwx.streaming.streaming_sql import WEATHER_UPSERT_SQL

_KEPT = """tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND trip_distance > 0 AND fare_amount > 0 AND _dur > 0 AND _dur <= 1440"""

# The last reading up to the pickup and the first one after it; the closer of the two counts.
NEAREST_READING_TRIPS_SQL = f"""WITH {CLEAN_CTES},
readings AS (SELECT * FROM ({WEATHER_UPSERT_SQL}) WHERE temperature IS NOT NULL),
t AS (
  SELECT VendorID, PULocationID, DOLocationID, timezone('America/New_York', _pu_i) AS pickup_datetime,
    timezone('America/New_York', _do_i) AS dropoff_datetime, trip_distance, _dur AS trip_duration_min, fare_amount,
    CAST(floor(epoch(_pu_i)) AS BIGINT) AS _at
  FROM _timed WHERE {_KEPT}
),
sided AS (
  SELECT t.*, b.datetime_epoch AS _before, a.datetime_epoch AS _after
  FROM t ASOF LEFT JOIN readings b ON t._at >= b.datetime_epoch
  ASOF LEFT JOIN readings a ON t._at < a.datetime_epoch
),
chosen AS (
  SELECT *, CASE WHEN _after IS NULL OR _at - _before <= _after - _at THEN _before ELSE _after END AS _best FROM sided
)
SELECT c.* EXCLUDE (_at, _before, _after, _best), r.datetime_epoch, r.datetime_epoch - c._at AS gap_s, r.temperature, r.conditions
FROM chosen c LEFT JOIN readings r ON r.datetime_epoch = c._best AND abs(c._best - c._at) <= 10800"""

# All possible pairs, then those that beat every other pair of the same trip or ride.
TRIPS_REPORTED_TWICE_SQL = f"""WITH {CLEAN_CTES.replace("FROM trip_records", "FROM (SELECT DISTINCT * FROM trip_records)")},
t AS (
  SELECT *, row_number() OVER () AS _trip, floor(epoch(_pu_i)) AS _start, floor(epoch(_do_i)) AS _end
  FROM _timed WHERE {_KEPT}
),
pairs AS MATERIALIZED (
  SELECT r.log_id, t.*, CAST(abs(t._start - floor(epoch(r.pickup_utc))) + abs(t._end - floor(epoch(r.dropoff_utc))) AS BIGINT) AS gap_s
  FROM t JOIN dispatch_log r USING (VendorID, PULocationID, DOLocationID)
  WHERE abs(t._start - floor(epoch(r.pickup_utc))) <= 120 AND abs(t._end - floor(epoch(r.dropoff_utc))) <= 120
)
SELECT log_id, VendorID, PULocationID, DOLocationID, timezone('America/New_York', _pu_i) AS pickup_datetime,
  timezone('America/New_York', _do_i) AS dropoff_datetime, trip_distance, total_amount, gap_s
FROM pairs p
WHERE NOT EXISTS (
  SELECT 1 FROM pairs q WHERE q.gap_s <= p.gap_s AND (q._trip = p._trip) != (q.log_id = p.log_id)
)"""

_COLUMNS = ", ".join(TRIP_COLUMNS)

DELIVERY_CHANGES_SQL = f"""
WITH both_deliveries AS (
  SELECT {_COLUMNS}, -1 AS n FROM trip_records
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-02-01' AND tpep_pickup_datetime < TIMESTAMP '2024-03-01'
  UNION ALL SELECT {_COLUMNS}, 1 FROM trip_redelivery
)
SELECT {_COLUMNS}, CASE WHEN sum(n) > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(sum(n)) AS BIGINT) AS n_rows
FROM both_deliveries GROUP BY {_COLUMNS} HAVING sum(n) != 0"""
