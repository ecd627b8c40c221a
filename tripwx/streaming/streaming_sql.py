"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

After every input row has been read, each streaming job equals a batch
result; these statements give that result.
"""

from tripwx.plans.core_sql import ALL_CTES, CLEAN_ONLY, CLEAN_CTES, WEATHER_ONLY

STREAMING_HOURLY_DEMAND_SQL = CLEAN_ONLY + """
SELECT PULocationID, date_trunc('hour', pickup_datetime) AS window_start,
       date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end, count(*) AS n_trips
FROM clean GROUP BY 1, 2, 3"""

STREAMING_QUALITY_COUNTS_SQL = "WITH " + CLEAN_CTES + """
SELECT CASE
    WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
    WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff'
    WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'bad_distance'
    WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 'bad_fare'
    WHEN NOT (_dur > 0 AND _dur <= 1440) THEN 'bad_duration' ELSE 'kept' END AS outcome,
  count(*) AS n_rows
FROM _timed GROUP BY 1"""

STREAMING_WEATHER_PROFILE_SQL = WEATHER_ONLY + "\nSELECT * FROM profile"

STREAMING_ENRICHMENT_SQL = ALL_CTES + "\nSELECT * EXCLUDE (_source) FROM enriched"

STREAMING_LOCATION_SUMMARY_SQL = ALL_CTES + """
SELECT PULocationID, count(*) AS total_trips, avg(trip_distance) AS avg_distance,
       avg(fare_amount) AS avg_fare, avg(trip_duration_min) AS avg_duration
FROM staging GROUP BY PULocationID"""

# The newest fetch wins, ties to the larger document id; a document holding
# the same hour twice keeps the larger date, hour, temperature and text, in
# that order, so the result never depends on arrival order.
WEATHER_UPSERT_SQL = r"""
WITH d AS (SELECT doc_id, fetched_at, unnest(days) AS d FROM weather_feed),
h AS (SELECT doc_id, fetched_at, d.datetime AS day_text, unnest(d.hours) AS h FROM d),
r AS (
  SELECT h.datetimeEpoch AS datetime_epoch,
    CASE WHEN regexp_full_match(day_text, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(day_text AS DATE) END AS weather_date,
    CASE WHEN regexp_full_match(h.datetime, '(\d{4}-\d{2}-\d{2}T)?\d{2}:\d{2}(:\d{2}(\.\d+)?)?')
         THEN TRY_CAST(regexp_extract(h.datetime, '^(\d{4}-\d{2}-\d{2}T)?(\d{2})', 2) AS INTEGER) END AS _hr,
    h.temp AS temperature, h.conditions AS conditions, doc_id, fetched_at
  FROM h WHERE h.datetimeEpoch IS NOT NULL),
ranked AS (
  SELECT *, CASE WHEN _hr BETWEEN 0 AND 23 THEN _hr END AS weather_hour,
    row_number() OVER (PARTITION BY datetime_epoch ORDER BY fetched_at DESC, doc_id DESC,
      weather_date DESC NULLS LAST, weather_hour DESC NULLS LAST, temperature DESC NULLS LAST,
      conditions DESC NULLS LAST) AS _rank
  FROM r)
SELECT datetime_epoch, weather_date, weather_hour, temperature, conditions, doc_id, fetched_at
FROM ranked WHERE _rank = 1"""


LIVE_TRIP_CHECK_SQL = "WITH " + CLEAN_CTES + """
SELECT log_id, VendorID, pickup_utc, PULocationID, DOLocationID
FROM dispatch_log r
WHERE VendorID IS NOT NULL AND pickup_utc IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM _inst t
    WHERE t.VendorID = r.VendorID AND t.PULocationID = r.PULocationID AND t.DOLocationID = r.DOLocationID
      AND abs(floor(epoch(t._pu_i)) - floor(epoch(r.pickup_utc))) <= 120)"""
