"""Reference SQL (DuckDB dialect) stating what the core jobs return.

Each constant computes one job's result from the raw tables registered as
views ``trip_records``, ``taxi_zones`` and ``weather_feed``.  They are an
independent statement of the rules, used to test the Spark jobs.

Local times: DuckDB resolves a wall time inside the repeated autumn hour to
its second occurrence, so the instant one hour earlier is taken whenever it
shows the same wall time (the first occurrence).
"""

TZ = "America/New_York"

# Clean trips: instants, validity rules, early defaults and duration.
CLEAN_CTES = f"""
_conv AS (
  SELECT *,
    timezone('{TZ}', tpep_pickup_datetime) AS _pu_a,
    timezone('{TZ}', tpep_dropoff_datetime) AS _do_a
  FROM trip_records
),
_inst AS (
  SELECT *,
    CASE WHEN timezone('{TZ}', _pu_a - INTERVAL 1 HOUR) = tpep_pickup_datetime
         THEN _pu_a - INTERVAL 1 HOUR ELSE _pu_a END AS _pu_i,
    CASE WHEN timezone('{TZ}', _do_a - INTERVAL 1 HOUR) = tpep_dropoff_datetime
         THEN _do_a - INTERVAL 1 HOUR ELSE _do_a END AS _do_i
  FROM _conv
),
_timed AS (
  SELECT *, round((floor(epoch(_do_i)) - floor(epoch(_pu_i))) / 60.0, 2) AS _dur
  FROM _inst
),
clean AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    coalesce(passenger_count, 1) AS passenger_count, trip_distance, RatecodeID,
    store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
    CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 0.0 ELSE tip_amount END AS tip_amount,
    tolls_amount, improvement_surcharge, total_amount,
    CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0.0
         ELSE congestion_surcharge END AS congestion_surcharge,
    Airport_fee,
    timezone('{TZ}', _pu_i) AS pickup_datetime,
    timezone('{TZ}', _do_i) AS dropoff_datetime,
    _dur AS trip_duration_min
  FROM _timed
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND trip_distance > 0 AND fare_amount > 0 AND _dur > 0 AND _dur <= 1440
)"""

# Zone lookup keyed by the integer value of the trimmed id text.
ZONE_CTES = """
zone_lookup AS (
  SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(LocationID) AS INTEGER) END AS _zone_id,
         Borough AS PU_Borough, Zone, service_zone
  FROM taxi_zones
),
zoned AS (
  SELECT c.PULocationID, c.* EXCLUDE (PULocationID),
    z.PU_Borough, z.Zone, z.service_zone,
    CAST(c.pickup_datetime AS DATE) AS pickup_date,
    CAST(hour(c.pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(dayofweek(c.pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek,
    dayofweek(c.pickup_datetime) IN (0, 6) AS is_weekend
  FROM clean c LEFT JOIN zone_lookup z ON c.PULocationID = z._zone_id
)"""

# Hourly readings, the weekday-hour profile and the overall mean.
WEATHER_CTES = r"""
_days AS (SELECT doc_id, unnest(days) AS d FROM weather_feed),
_hours AS (SELECT doc_id, d.datetime AS _day_text, unnest(d.hours) AS h FROM _days),
_parsed AS (
  SELECT doc_id,
    CASE WHEN regexp_full_match(_day_text, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(_day_text AS DATE) END AS weather_date,
    CASE WHEN regexp_full_match(h.datetime, '(\d{4}-\d{2}-\d{2}T)?\d{2}:\d{2}(:\d{2}(\.\d+)?)?')
         THEN TRY_CAST(regexp_extract(h.datetime, '^(\d{4}-\d{2}-\d{2}T)?(\d{2})', 2) AS INTEGER) END AS _hr,
    h.temp AS temperature, h.conditions AS conditions
  FROM _hours
),
hourly AS (
  SELECT weather_date,
    CASE WHEN _hr BETWEEN 0 AND 23 THEN _hr END AS weather_hour,
    temperature, conditions,
    CASE WHEN lower(conditions) LIKE '%rain%' THEN 'Rain'
         WHEN lower(conditions) LIKE '%snow%' THEN 'Snow'
         WHEN lower(conditions) LIKE '%cloud%' THEN 'Cloudy'
         ELSE 'Clear' END AS weather_category,
    CAST(dayofweek(weather_date) + 1 AS INTEGER) AS weather_dayofweek,
    doc_id
  FROM _parsed
),
profile AS (
  SELECT weather_dayofweek AS pattern_dow, weather_hour AS pattern_hour,
         avg(temperature) AS avg_temp_dow_hour
  FROM hourly GROUP BY 1, 2
),
overall AS (
  SELECT coalesce(avg(temperature), 10.0) AS global_avg_temp, count(temperature) AS n_readings
  FROM hourly
)"""

ENRICH_CTES = """
enriched AS (
  SELECT t.* EXCLUDE (pickup_dayofweek),
    coalesce(w.weather_date, t.pickup_date) AS weather_date,
    coalesce(w.weather_hour, t.pickup_hour) AS weather_hour,
    coalesce(w.temperature, p.avg_temp_dow_hour, (SELECT global_avg_temp FROM overall)) AS temperature,
    w.conditions, w.weather_category,
    CASE WHEN w.temperature IS NOT NULL THEN 'reading'
         WHEN p.avg_temp_dow_hour IS NOT NULL THEN 'profile' ELSE 'global' END AS _source
  FROM zoned t
  LEFT JOIN hourly w ON t.pickup_date = w.weather_date AND t.pickup_hour = w.weather_hour
  LEFT JOIN profile p ON t.pickup_dayofweek = p.pattern_dow AND t.pickup_hour = p.pattern_hour
),
curated AS (
  SELECT * EXCLUDE (_source) REPLACE (
    coalesce(RatecodeID, 1) AS RatecodeID,
    coalesce(store_and_fwd_flag, 'N') AS store_and_fwd_flag,
    coalesce(Airport_fee, 0.0) AS Airport_fee,
    coalesce(conditions, 'Unknown') AS conditions,
    coalesce(weather_category, 'Unknown') AS weather_category)
  FROM enriched
),
staging AS (
  SELECT VendorID, PULocationID, DOLocationID, trip_distance, fare_amount,
         trip_duration_min, temperature, weather_category, pickup_date
  FROM enriched
)"""

ALL_CTES = "WITH " + ",".join([CLEAN_CTES, ZONE_CTES, WEATHER_CTES, ENRICH_CTES])
CLEAN_ONLY = "WITH " + CLEAN_CTES
WEATHER_ONLY = "WITH " + WEATHER_CTES

CLEAN_TRIPS_SQL = CLEAN_ONLY + "\nSELECT * FROM clean"

REJECTED_TRIPS_SQL = CLEAN_ONLY + """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
  Airport_fee, reason,
  CASE WHEN reason = 'bad_duration' THEN _dur END AS trip_duration_min
FROM (
  SELECT *, CASE
    WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
    WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff'
    WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'bad_distance'
    WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 'bad_fare'
    WHEN NOT (_dur > 0 AND _dur <= 1440) THEN 'bad_duration' END AS reason
  FROM _timed
) WHERE reason IS NOT NULL"""

TRIPS_WITH_ZONES_SQL = "WITH " + CLEAN_CTES + "," + ZONE_CTES + "\nSELECT * FROM zoned"

WEATHER_HOURLY_SQL = WEATHER_ONLY + """
SELECT weather_date, weather_hour, temperature, conditions, weather_category, weather_dayofweek
FROM hourly"""

WEATHER_PROFILE_SQL = WEATHER_ONLY + "\nSELECT * FROM profile"

GLOBAL_MEAN_TEMPERATURE_SQL = WEATHER_ONLY + "\nSELECT global_avg_temp, n_readings FROM overall"

ENRICH_TRIPS_SQL = ALL_CTES + "\nSELECT * EXCLUDE (_source) FROM enriched"

CURATE_TRIPS_SQL = ALL_CTES + "\nSELECT * FROM curated"

STAGING_MODEL_SQL = ALL_CTES + "\nSELECT * FROM staging"

LOCATION_MART_SQL = ALL_CTES + """
SELECT PULocationID, count(*) AS total_trips, avg(trip_distance) AS avg_distance,
       avg(fare_amount) AS avg_fare, avg(trip_duration_min) AS avg_duration
FROM staging GROUP BY PULocationID"""
