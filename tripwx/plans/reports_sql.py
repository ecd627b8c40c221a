"""Reference SQL (DuckDB dialect) stating what the report jobs return."""

from tripwx.plans.core_sql import ALL_CTES, CLEAN_CTES, WEATHER_ONLY, ZONE_CTES

DEMAND_BY_HOUR_WEEKDAY_SQL = ALL_CTES + """
SELECT CAST(dayofweek(pickup_date) + 1 AS INTEGER) AS weekday, pickup_hour, count(*) AS n_trips
FROM curated GROUP BY 1, 2"""

DEMAND_BY_BOROUGH_SQL = ALL_CTES + """
SELECT PU_Borough, CAST(dayofweek(pickup_date) + 1 AS INTEGER) AS weekday, pickup_hour, count(*) AS n_trips
FROM curated GROUP BY 1, 2, 3"""

DURATION_BY_WEATHER_SQL = ALL_CTES + """
SELECT weather_category, count(*) AS n_trips, avg(trip_duration_min) AS avg_duration_min
FROM curated GROUP BY 1"""

WEEKDAY_VS_WEEKEND_SQL = ALL_CTES + """
SELECT is_weekend, count(*) AS n_trips, count(DISTINCT pickup_date) AS distinct_days,
       count(*) / count(DISTINCT pickup_date) AS trips_per_day
FROM curated GROUP BY 1"""

TEMPERATURE_IMPACT_SQL = ALL_CTES + """
SELECT CAST(floor(temperature / 5.0) * 5.0 AS DOUBLE) AS temp_band, count(*) AS n_trips,
       avg(trip_duration_min) AS avg_duration_min
FROM curated GROUP BY 1"""

PEAK_HOURS_SQL = ALL_CTES + """
SELECT is_weekend, adverse, CAST(rank AS INTEGER) AS rank, pickup_hour, n_trips FROM (
  SELECT *, row_number() OVER (PARTITION BY is_weekend, adverse ORDER BY n_trips DESC, pickup_hour) AS rank
  FROM (SELECT is_weekend, coalesce(weather_category IN ('Rain', 'Snow'), false) AS adverse,
               pickup_hour, count(*) AS n_trips
        FROM curated GROUP BY 1, 2, 3)
) WHERE rank <= 3"""

REVENUE_CONGESTION_BY_WEATHER_SQL = ALL_CTES + """
SELECT pickup_date, weather_category, count(*) AS n_trips, sum(fare_amount) AS total_fare,
       sum(tip_amount) AS total_tip, sum(congestion_surcharge) AS total_congestion,
       sum(trip_distance) / (sum(trip_duration_min) / 60.0) AS distance_per_trip_hour
FROM curated GROUP BY 1, 2"""

DEMAND_PER_WEATHER_HOUR_SQL = ALL_CTES + """
SELECT h.weather_category, h.n_hours, coalesce(t.n_trips, 0) AS n_trips,
       coalesce(t.n_trips, 0) / h.n_hours AS trips_per_hour
FROM (SELECT weather_category, count(DISTINCT (weather_date, weather_hour)) AS n_hours
      FROM hourly WHERE weather_date IS NOT NULL AND weather_hour IS NOT NULL GROUP BY 1) h
LEFT JOIN (SELECT weather_category, count(*) AS n_trips FROM enriched
           WHERE weather_category IS NOT NULL GROUP BY 1) t USING (weather_category)"""

BOROUGH_FLOW_MATRIX_SQL = "WITH " + CLEAN_CTES + "," + ZONE_CTES + """
SELECT pu.PU_Borough AS pu_borough, dz.PU_Borough AS do_borough, count(*) AS n_trips,
       avg(c.fare_amount) AS avg_fare, avg(c.trip_duration_min) AS avg_duration_min
FROM clean c
LEFT JOIN zone_lookup pu ON c.PULocationID = pu._zone_id
LEFT JOIN zone_lookup dz ON c.DOLocationID = dz._zone_id
GROUP BY 1, 2"""

ZONE_HOUR_DEMAND_SQL = ALL_CTES + """
SELECT PULocationID, pickup_date, pickup_hour, count(*) AS n_trips,
       avg(trip_duration_min) AS avg_duration_min, avg(fare_amount) AS avg_fare,
       avg(temperature) AS avg_temperature, list_sort(list_distinct(list(weather_category))) AS weather_categories
FROM curated GROUP BY 1, 2, 3"""

WEATHER_DAY_SUMMARY_SQL = WEATHER_ONLY + """
SELECT weather_date, count(*) AS n_readings, min(temperature) AS min_temp, max(temperature) AS max_temp,
  avg(temperature) AS avg_temp,
  count(DISTINCT CASE WHEN weather_category = 'Rain' THEN weather_hour END) AS rain_hours,
  count(DISTINCT CASE WHEN weather_category = 'Snow' THEN weather_hour END) AS snow_hours,
  count(DISTINCT CASE WHEN weather_category = 'Cloudy' THEN weather_hour END) AS cloudy_hours,
  count(DISTINCT CASE WHEN weather_category = 'Clear' THEN weather_hour END) AS clear_hours
FROM hourly WHERE weather_date IS NOT NULL GROUP BY 1"""

TIP_RATE_BY_WEATHER_SQL = ALL_CTES + """
SELECT weather_category, count(*) AS n_trips, sum(tip_amount) AS total_tip, sum(fare_amount) AS total_fare,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM curated WHERE payment_type = 1 AND fare_amount > 0 GROUP BY 1"""

RAIN_EFFECT_BY_HOUR_SQL = ALL_CTES + """
SELECT pickup_hour, rain_trips, clear_trips, rain_avg_min, clear_avg_min,
       rain_avg_min / clear_avg_min AS duration_ratio FROM (
  SELECT pickup_hour,
    count(*) FILTER (WHERE weather_category = 'Rain') AS rain_trips,
    count(*) FILTER (WHERE weather_category = 'Clear') AS clear_trips,
    avg(trip_duration_min) FILTER (WHERE weather_category = 'Rain') AS rain_avg_min,
    avg(trip_duration_min) FILTER (WHERE weather_category = 'Clear') AS clear_avg_min
  FROM curated GROUP BY 1
) WHERE rain_trips + clear_trips > 0"""

SPEED_BY_BOROUGH_HOUR_SQL = ALL_CTES + """
SELECT PU_Borough, is_weekend, pickup_hour, count(*) AS n_trips,
       sum(trip_distance) / (sum(trip_duration_min) / 60.0) AS avg_mph
FROM curated WHERE isfinite(trip_distance) GROUP BY 1, 2, 3"""

MONTHLY_ZONE_TREND_SQL = ALL_CTES + """
, m AS (SELECT PULocationID, CAST(date_trunc('month', pickup_date) AS DATE) AS month, count(*) AS n_trips
       FROM curated GROUP BY 1, 2)
SELECT a.PULocationID, a.month, a.n_trips, coalesce(b.n_trips, 0) AS prev_n_trips,
       CASE WHEN coalesce(b.n_trips, 0) <> 0 THEN 100.0 * (a.n_trips - b.n_trips) / b.n_trips END AS change_pct
FROM m a LEFT JOIN m b ON a.PULocationID IS NOT DISTINCT FROM b.PULocationID
  AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

ROLLING_DAILY_DEMAND_SQL = ALL_CTES + """
, d AS (SELECT PU_Borough, pickup_date, count(*) AS n FROM curated GROUP BY 1, 2),
span AS (SELECT PU_Borough, min(pickup_date) AS lo, max(pickup_date) AS hi FROM d GROUP BY 1),
cal AS (SELECT PU_Borough, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS pickup_date FROM span),
full_ AS (SELECT c.PU_Borough, c.pickup_date, coalesce(d.n, 0) AS n_trips
          FROM cal c LEFT JOIN d ON c.PU_Borough IS NOT DISTINCT FROM d.PU_Borough AND c.pickup_date = d.pickup_date)
SELECT PU_Borough, pickup_date, n_trips,
       avg(n_trips) OVER (PARTITION BY PU_Borough ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM full_"""

TOP_ZONES_BY_MONTH_SQL = ALL_CTES + """
, m AS (SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, PULocationID, count(*) AS n_trips
       FROM curated WHERE PULocationID IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY n_trips DESC, PULocationID) AS INTEGER) AS rank FROM m),
names AS (SELECT _zone_id, count(*) AS n, min(PU_Borough) AS b, min(Zone) AS z FROM zone_lookup
          WHERE _zone_id IS NOT NULL GROUP BY 1)
SELECT r.month, r.rank, r.PULocationID, r.n_trips,
       CASE WHEN names.n = 1 THEN names.b END AS PU_Borough, CASE WHEN names.n = 1 THEN names.z END AS Zone
FROM r LEFT JOIN names ON r.PULocationID = names._zone_id WHERE r.rank <= 10"""

TOP_ROUTES_SQL = "WITH " + CLEAN_CTES + """
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, PULocationID, DOLocationID) AS INTEGER) AS rank,
       PULocationID, DOLocationID, n_trips, avg_duration_min
FROM (SELECT PULocationID, DOLocationID, count(*) AS n_trips, avg(trip_duration_min) AS avg_duration_min
      FROM clean WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2)
ORDER BY rank LIMIT 20"""

DEMAND_TEMPERATURE_CORRELATION_SQL = ALL_CTES + """
, hrs AS (SELECT weather_date, weather_hour, avg(temperature) AS t FROM hourly
          WHERE temperature IS NOT NULL AND weather_date IS NOT NULL AND weather_hour IS NOT NULL GROUP BY 1, 2),
b AS (SELECT DISTINCT PU_Borough FROM curated),
cnt AS (SELECT PU_Borough, pickup_date, pickup_hour, count(*) AS y FROM curated GROUP BY 1, 2, 3),
grid AS (SELECT b.PU_Borough, h.weather_date, h.weather_hour, h.t FROM b, hrs h),
full_ AS (SELECT g.PU_Borough, g.t, coalesce(c.y, 0) AS y FROM grid g LEFT JOIN cnt c
          ON g.PU_Borough IS NOT DISTINCT FROM c.PU_Borough AND g.weather_date = c.pickup_date AND g.weather_hour = c.pickup_hour)
SELECT PU_Borough, count(*) AS n_hours,
       CASE WHEN var_pop(y) > 0 THEN corr(y, t) END AS pearson_r
FROM full_ GROUP BY 1"""

WEATHER_DEMAND_UPLIFT_SQL = ALL_CTES + """
, hrs AS (SELECT weather_date, weather_hour, min(weather_category) AS cat FROM hourly
          WHERE weather_date IS NOT NULL AND weather_hour IS NOT NULL
          GROUP BY 1, 2 HAVING count(DISTINCT weather_category) = 1),
cnt AS (SELECT pickup_date, pickup_hour, count(*) AS y FROM curated GROUP BY 1, 2),
hy AS (SELECT h.cat, dayofweek(h.weather_date) + 1 AS dow, h.weather_hour AS hour, coalesce(c.y, 0) AS y
       FROM hrs h LEFT JOIN cnt c ON h.weather_date = c.pickup_date AND h.weather_hour = c.pickup_hour),
cells AS (SELECT cat, dow, hour, avg(y) AS mean_y, count(*) AS n_h FROM hy GROUP BY 1, 2, 3),
paired AS (SELECT o.cat, o.n_h, o.mean_y / c.mean_y AS ratio FROM cells o JOIN cells c
           ON o.dow = c.dow AND o.hour = c.hour AND c.cat = 'Clear' AND o.cat <> 'Clear' AND c.mean_y <> 0)
SELECT cat AS weather_category, count(*) AS n_cells, sum(n_h) AS n_hours, sum(ratio * n_h) / sum(n_h) AS uplift
FROM paired GROUP BY 1"""
