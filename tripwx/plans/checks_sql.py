"""Reference SQL (DuckDB dialect) stating what the check jobs return."""

from tripwx.plans.core_sql import ALL_CTES, CLEAN_CTES, CLEAN_ONLY, WEATHER_ONLY, ZONE_CTES
from tripwx.schemas import TRIP_COLUMNS

NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in TRIP_COLUMNS
) + " FROM trip_records"

CRITICAL_NULL_PROFILE_SQL = ALL_CTES + "\nSELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
    for c in ("RatecodeID", "store_and_fwd_flag", "Airport_fee", "conditions", "weather_category")
) + " FROM curated"

TABLE_SHAPE_SQL = """
SELECT 'trip_records' AS table_name, count(*) AS row_count, 19 AS column_count FROM trip_records
UNION ALL SELECT 'taxi_zones', count(*), 4 FROM taxi_zones
UNION ALL SELECT 'weather_feed', count(*), 7 FROM weather_feed"""

DATE_COVERAGE_SQL = ALL_CTES + """
SELECT count(*) AS row_count, count(DISTINCT pickup_date) AS distinct_dates,
       min(pickup_date) AS min_date, max(pickup_date) AS max_date
FROM enriched"""

DUPLICATE_TRIP_ROWS_SQL = "SELECT " + ", ".join(TRIP_COLUMNS) + ", count(*) AS n_copies FROM trip_records GROUP BY ALL HAVING count(*) > 1"

DUPLICATE_WEATHER_HOURS_SQL = WEATHER_ONLY + """
SELECT weather_date, weather_hour, count(*) AS n_readings, count(DISTINCT doc_id) AS n_documents,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM hourly WHERE weather_date IS NOT NULL AND weather_hour IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2"""

JOIN_FANOUT_COUNTS_SQL = ALL_CTES + """
SELECT (SELECT count(*) FROM clean) AS clean_rows, (SELECT count(*) FROM zoned) AS zone_rows,
       (SELECT count(*) FROM enriched) AS weather_rows"""

UNMATCHED_WEATHER_HOURS_SQL = ALL_CTES + """
SELECT pickup_date, pickup_hour, count(*) AS n_trips FROM zoned z
WHERE NOT EXISTS (SELECT 1 FROM hourly h WHERE h.weather_date = z.pickup_date AND h.weather_hour = z.pickup_hour)
GROUP BY 1, 2"""

UNKNOWN_ZONE_TRIPS_SQL = "WITH " + CLEAN_CTES + "," + ZONE_CTES + """
SELECT PULocationID, count(*) AS n_trips FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM zone_lookup z WHERE z._zone_id = c.PULocationID)
GROUP BY 1"""

OUT_OF_SPAN_TRIPS_SQL = ALL_CTES + """
SELECT CAST(year(pickup_date) AS INTEGER) AS pickup_year, CAST(month(pickup_date) AS INTEGER) AS pickup_month,
       count(*) AS n_trips
FROM (SELECT CAST(pickup_datetime AS DATE) AS pickup_date FROM clean)
WHERE pickup_date < (SELECT min(weather_date) FROM hourly) OR pickup_date > (SELECT max(weather_date) FROM hourly)
GROUP BY 1, 2"""

WEATHER_GAPS_SQL = WEATHER_ONLY + """
, grid AS (
  SELECT CAST(unnest(generate_series(min(weather_date), max(weather_date), INTERVAL 1 DAY)) AS DATE) AS weather_date
  FROM hourly),
cells AS (SELECT weather_date, CAST(unnest(range(0, 24)) AS INTEGER) AS weather_hour FROM grid),
seen AS (SELECT weather_date, weather_hour, count(temperature) AS temps FROM hourly
         WHERE weather_date IS NOT NULL GROUP BY 1, 2)
SELECT c.weather_date, c.weather_hour,
       CASE WHEN s.temps IS NULL THEN 'missing' ELSE 'null_temp' END AS gap
FROM cells c LEFT JOIN seen s USING (weather_date, weather_hour)
WHERE s.temps IS NULL OR s.temps = 0"""

PROFILE_COVERAGE_SQL = WEATHER_ONLY + """
, cells AS (SELECT CAST(d AS INTEGER) AS pattern_dow, CAST(h AS INTEGER) AS pattern_hour
            FROM range(1, 8) t(d), range(0, 24) u(h)),
p AS (SELECT weather_dayofweek AS pattern_dow, weather_hour AS pattern_hour,
             count(temperature) AS n, avg(temperature) AS a FROM hourly GROUP BY 1, 2)
SELECT c.pattern_dow, c.pattern_hour, coalesce(p.n, 0) AS n_readings,
       CASE WHEN coalesce(p.n, 0) > 0 THEN p.a END AS avg_temp_dow_hour, coalesce(p.n, 0) > 0 AS covered
FROM cells c LEFT JOIN p USING (pattern_dow, pattern_hour)"""

TEMPERATURE_SOURCE_COUNTS_SQL = ALL_CTES + """
SELECT _source AS source, count(*) AS n_trips FROM enriched GROUP BY 1"""

PICKUP_NOT_NULL_TEST_SQL = ALL_CTES + "\nSELECT * FROM staging WHERE PULocationID IS NULL"

MART_TOTALS_CHECK_SQL = ALL_CTES + """
, mart AS (SELECT PULocationID, count(*) AS total_trips FROM staging GROUP BY 1),
v AS (SELECT (SELECT count(*) FROM staging) AS staging_rows,
             CAST((SELECT sum(total_trips) FROM mart) AS BIGINT) AS mart_trips,
             (SELECT count(*) FROM mart) AS mart_rows,
             (SELECT count(*) FROM (SELECT DISTINCT PULocationID FROM staging)) AS distinct_locations)
SELECT *, staging_rows = mart_trips AND mart_rows = distinct_locations AS passed FROM v"""

CONDITION_CATEGORIES_SQL = WEATHER_ONLY + """
SELECT conditions, count(*) AS n_readings, min(weather_category) AS flow_category,
       coalesce(conditions, 'Unknown') AS curated_conditions, min(weather_category) AS curated_category
FROM hourly GROUP BY conditions"""

DST_EDGE_TRIPS_SQL = "WITH " + CLEAN_CTES + """
, edges AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
    CASE WHEN tpep_pickup_datetime IS NULL THEN NULL
         WHEN timezone('America/New_York', _pu_a) <> tpep_pickup_datetime THEN 'skipped'
         WHEN timezone('America/New_York', _pu_a - INTERVAL 1 HOUR) = tpep_pickup_datetime THEN 'repeated' END AS pe,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN NULL
         WHEN timezone('America/New_York', _do_a) <> tpep_dropoff_datetime THEN 'skipped'
         WHEN timezone('America/New_York', _do_a - INTERVAL 1 HOUR) = tpep_dropoff_datetime THEN 'repeated' END AS de,
    _dur AS trip_duration_min
  FROM _timed)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
  CASE WHEN pe IS NOT NULL AND de IS NOT NULL AND pe <> de THEN 'both' ELSE coalesce(pe, de) END AS edge,
  trip_duration_min
FROM edges WHERE pe IS NOT NULL OR de IS NOT NULL"""

DAILY_QUALITY_TREND_SQL = "WITH " + CLEAN_CTES + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CASE
    WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
    WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff'
    WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'bad_distance'
    WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 'bad_fare'
    WHEN NOT (_dur > 0 AND _dur <= 1440) THEN 'bad_duration' ELSE 'kept' END AS outcome,
  count(*) AS n_rows
FROM _timed GROUP BY 1, 2"""

_PARTS = " + ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"
    for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
              "improvement_surcharge", "congestion_surcharge", "Airport_fee")
)

FARE_COMPONENT_MISMATCH_SQL = CLEAN_ONLY + f"""
, g AS (SELECT VendorID, payment_type, total_amount, total_amount - ({_PARTS}) AS gap FROM clean),
b AS (SELECT *, total_amount IS NULL OR isnan(total_amount) OR abs(gap) > 0.01 AS bad FROM g)
SELECT VendorID, payment_type, count(*) AS n_trips, count(*) FILTER (WHERE bad) AS n_mismatch,
       (count(*) FILTER (WHERE bad)) / count(*) AS mismatch_share,
       sum(CASE WHEN bad AND total_amount IS NOT NULL AND NOT isnan(total_amount) THEN gap END) AS sum_gap
FROM b GROUP BY 1, 2"""

REFUND_TRIPS_SQL = """
SELECT CAST(date_trunc('month', CAST(tpep_pickup_datetime AS DATE)) AS DATE) AS month, VendorID,
       count(*) AS n_refunds, sum(total_amount) AS refunded_total
FROM trip_records WHERE fare_amount < 0 GROUP BY 1, 2"""
