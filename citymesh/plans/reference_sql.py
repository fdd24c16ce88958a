"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a complete statement over the project's tables registered
as views under their own names.  The test suite runs them in DuckDB and
compares the results with the Spark queries.
"""

# Harmonised trips of the four feeds, NaN as null, and the clean trips of 2025, as CTEs.
TRIP_CTES = """
h AS (
  SELECT 'yellow' AS trip_mode, file_month, tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime, CAST(PULocationID AS BIGINT) AS pickup_location_id,
    CAST(DOLocationID AS BIGINT) AS dropoff_location_id, CAST(tpep_pickup_datetime AS DATE) AS date,
    CASE WHEN isfinite(trip_distance) OR isinf(trip_distance) THEN trip_distance END AS trip_distance,
    CASE WHEN isfinite(fare_amount) OR isinf(fare_amount) THEN fare_amount END AS fare_amount,
    CASE WHEN isfinite(total_amount) OR isinf(total_amount) THEN total_amount END AS total_amount,
    CASE WHEN isfinite(passenger_count) OR isinf(passenger_count) THEN passenger_count END AS passenger_count,
    CAST(NULL AS DOUBLE) AS trip_time, CAST(NULL AS DOUBLE) AS base_passenger_fare,
    CAST(NULL AS DOUBLE) AS tolls, CAST(NULL AS DOUBLE) AS tips, CAST(NULL AS DOUBLE) AS driver_pay,
    CASE WHEN isfinite(congestion_surcharge) OR isinf(congestion_surcharge) THEN congestion_surcharge END AS congestion_surcharge,
    CASE WHEN isfinite(cbd_congestion_fee) OR isinf(cbd_congestion_fee) THEN cbd_congestion_fee END AS cbd_congestion_fee
  FROM yellow_trips
  UNION ALL
  SELECT 'green', file_month, lpep_pickup_datetime, lpep_dropoff_datetime, CAST(PULocationID AS BIGINT),
    CAST(DOLocationID AS BIGINT), CAST(lpep_pickup_datetime AS DATE),
    CASE WHEN isfinite(trip_distance) OR isinf(trip_distance) THEN trip_distance END,
    CASE WHEN isfinite(fare_amount) OR isinf(fare_amount) THEN fare_amount END,
    CASE WHEN isfinite(total_amount) OR isinf(total_amount) THEN total_amount END,
    CASE WHEN isfinite(passenger_count) OR isinf(passenger_count) THEN passenger_count END,
    NULL, NULL, NULL, NULL, NULL,
    CASE WHEN isfinite(congestion_surcharge) OR isinf(congestion_surcharge) THEN congestion_surcharge END,
    CASE WHEN isfinite(cbd_congestion_fee) OR isinf(cbd_congestion_fee) THEN cbd_congestion_fee END
  FROM green_trips
  UNION ALL
  SELECT 'fhv', file_month, pickup_datetime, dropOff_datetime,
    CAST(CASE WHEN isfinite(PUlocationID) OR isinf(PUlocationID) THEN PUlocationID END AS BIGINT),
    CAST(CASE WHEN isfinite(DOlocationID) OR isinf(DOlocationID) THEN DOlocationID END AS BIGINT),
    CAST(pickup_datetime AS DATE), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM fhv_trips
  UNION ALL
  SELECT 'hvfhv', file_month, pickup_datetime, dropoff_datetime, CAST(PULocationID AS BIGINT),
    CAST(DOLocationID AS BIGINT), CAST(pickup_datetime AS DATE),
    CASE WHEN isfinite(trip_miles) OR isinf(trip_miles) THEN trip_miles END, NULL, NULL, NULL,
    CAST(trip_time AS DOUBLE),
    CASE WHEN isfinite(base_passenger_fare) OR isinf(base_passenger_fare) THEN base_passenger_fare END,
    CASE WHEN isfinite(tolls) OR isinf(tolls) THEN tolls END,
    CASE WHEN isfinite(tips) OR isinf(tips) THEN tips END,
    CASE WHEN isfinite(driver_pay) OR isinf(driver_pay) THEN driver_pay END,
    CASE WHEN isfinite(congestion_surcharge) OR isinf(congestion_surcharge) THEN congestion_surcharge END,
    CASE WHEN isfinite(cbd_congestion_fee) OR isinf(cbd_congestion_fee) THEN cbd_congestion_fee END
  FROM hvfhv_trips
),
clean AS (
  SELECT * REPLACE (CASE WHEN dropoff_location_id BETWEEN 1 AND 263 THEN dropoff_location_id END
                    AS dropoff_location_id)
  FROM h
  WHERE date >= DATE '2025-01-01' AND date < DATE '2026-01-01'
    AND pickup_location_id BETWEEN 1 AND 263
    AND coalesce(trip_distance, 0) >= 0 AND coalesce(fare_amount, 0) >= 0
    AND coalesce(total_amount, 0) >= 0 AND coalesce(passenger_count, 0) >= 0
    AND coalesce(trip_time, 0) >= 0 AND coalesce(base_passenger_fare, 0) >= 0
    AND coalesce(tolls, 0) >= 0 AND coalesce(tips, 0) >= 0 AND coalesce(driver_pay, 0) >= 0
    AND coalesce(congestion_surcharge, 0) >= 0 AND coalesce(cbd_congestion_fee, 0) >= 0
    AND NOT coalesce(dropoff_datetime < pickup_datetime, false)
)
"""
HARMONIZED_TRIPS_CTE = "WITH " + TRIP_CTES

# Zone-date facts per mode over clean trips of 2025.
CLEAN_ZONE_DATE_FACTS_SQL = HARMONIZED_TRIPS_CTE + """
SELECT date, pickup_location_id AS taxi_zone_id, trip_mode, count(*) AS trips_pickup,
  avg(trip_distance) AS trip_distance, avg(fare_amount) AS fare_amount, avg(total_amount) AS total_amount
FROM clean GROUP BY ALL
"""

# Zone-date facts per mode over all trips with a date and pickup zone.
RAW_ZONE_DATE_FACTS_SQL = HARMONIZED_TRIPS_CTE + """
SELECT date, pickup_location_id AS taxi_zone_id, trip_mode, count(*) AS trips_pickup,
  avg(trip_distance) AS trip_distance, avg(fare_amount) AS fare_amount, avg(total_amount) AS total_amount
FROM h WHERE date IS NOT NULL AND pickup_location_id IS NOT NULL GROUP BY ALL
"""

# Per mode, rows before and after cleaning and the clean date range.
CLEANING_AUDIT_SQL = HARMONIZED_TRIPS_CTE + """
SELECT a.trip_mode, a.rows_before, coalesce(b.rows_after, 0) AS rows_after, b.min_date, b.max_date
FROM (SELECT trip_mode, count(*) AS rows_before FROM h GROUP BY ALL) a
LEFT JOIN (SELECT trip_mode, count(*) AS rows_after, min(date) AS min_date, max(date) AS max_date
           FROM clean GROUP BY ALL) b USING (trip_mode)
"""

# Clean trips per zone and day, all modes, with the number of modes.
ZONE_DAILY_TOTALS_SQL = HARMONIZED_TRIPS_CTE + """
SELECT date, pickup_location_id AS taxi_zone_id, count(*) AS trips,
  CAST(count(DISTINCT trip_mode) AS INTEGER) AS modes
FROM clean GROUP BY ALL
"""

# Each mode's share of a zone's clean pickups over the year.
MODE_SHARE_SQL = HARMONIZED_TRIPS_CTE + """
SELECT taxi_zone_id, trip_mode, trips, trips / sum(trips) OVER (PARTITION BY taxi_zone_id) AS share
FROM (SELECT pickup_location_id AS taxi_zone_id, trip_mode, count(*) AS trips FROM clean GROUP BY ALL)
"""

# Origin-destination flows of clean trips per mode.
OD_FLOWS_SQL = HARMONIZED_TRIPS_CTE + """
SELECT pickup_location_id AS pickup_zone, dropoff_location_id AS dropoff_zone, trip_mode,
  count(*) AS trips,
  avg(epoch(dropoff_datetime - pickup_datetime) / 60.0) AS mean_minutes,
  avg(trip_distance) AS mean_distance
FROM clean WHERE dropoff_location_id IS NOT NULL GROUP BY ALL
"""

# Nearest-rank duration percentiles per mode over clean trips.
DURATION_PERCENTILES_SQL = HARMONIZED_TRIPS_CTE + """
, d AS (
  SELECT trip_mode, epoch(dropoff_datetime - pickup_datetime) / 60.0 AS m,
    row_number() OVER (PARTITION BY trip_mode ORDER BY epoch(dropoff_datetime - pickup_datetime)) AS rn,
    count(*) OVER (PARTITION BY trip_mode) AS n
  FROM clean WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
)
SELECT trip_mode, any_value(n) AS trips,
  max(CASE WHEN rn = ceil(0.5 * n) THEN m END) AS p50,
  max(CASE WHEN rn = ceil(0.9 * n) THEN m END) AS p90,
  max(CASE WHEN rn = ceil(0.99 * n) THEN m END) AS p99
FROM d GROUP BY trip_mode
"""

# Per feed and monthly file, rows whose pickup lies in another month.
LATE_TRIPS_SQL = HARMONIZED_TRIPS_CTE + """
SELECT trip_mode, file_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows
FROM h WHERE pickup_datetime IS NOT NULL AND strftime(pickup_datetime, '%Y-%m') <> file_month
GROUP BY ALL
"""

# Clean pickups per hour of day, zone and mode.
HOURLY_PROFILE_SQL = HARMONIZED_TRIPS_CTE + """
SELECT pickup_location_id AS taxi_zone_id, trip_mode, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
  count(*) AS trips
FROM clean GROUP BY ALL
"""

# Monthly clean pickups per zone and mode with the previous month's count.
ZONE_MONTH_TREND_SQL = HARMONIZED_TRIPS_CTE + """
, m AS (SELECT pickup_location_id AS taxi_zone_id, trip_mode, strftime(date, '%Y-%m') AS month,
          count(*) AS trips FROM clean GROUP BY ALL)
SELECT a.taxi_zone_id, a.trip_mode, a.month, a.trips,
  CASE WHEN a.month = '2025-01' THEN NULL ELSE coalesce(b.trips, 0) END AS prev_month_trips
FROM m a LEFT JOIN m b ON a.taxi_zone_id = b.taxi_zone_id AND a.trip_mode = b.trip_mode
  AND b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

# Feed records of the main station in 2025 with their delivery position, sanitised and flagged.
WEATHER_CTES = """
f AS (SELECT row_number() OVER () - 1 AS seq, * FROM weather_records),
r AS (
  SELECT seq, STATION AS station,
    CASE WHEN regexp_matches(DATE, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?$')
         THEN try_cast(substr(DATE, 1, 10) AS DATE) END AS date,
    TMAX, TMIN, PRCP, AWND, SNOW
  FROM f
),
s AS (
  SELECT * FROM r WHERE station = 'ZZW00090001' AND date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
),
n AS (
  SELECT seq, date,
    CASE WHEN regexp_matches(trim(TMAX), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(TMAX) AS DOUBLE) END AS tmax,
    CASE WHEN regexp_matches(trim(TMIN), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(TMIN) AS DOUBLE) END AS tmin,
    CASE WHEN regexp_matches(trim(PRCP), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(PRCP) AS DOUBLE) END AS prcp,
    CASE WHEN regexp_matches(trim(AWND), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(AWND) AS DOUBLE) END AS awnd,
    CASE WHEN regexp_matches(trim(SNOW), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(SNOW) AS DOUBLE) END AS snow
  FROM s
),
c AS (
  SELECT seq, date,
    CASE WHEN coalesce(tmax < tmin, false) THEN NULL ELSE tmax END AS tmax,
    CASE WHEN coalesce(tmax < tmin, false) THEN NULL ELSE tmin END AS tmin,
    CASE WHEN prcp >= 0 THEN prcp END AS prcp,
    CASE WHEN awnd >= 0 THEN awnd END AS awnd,
    CASE WHEN snow >= 0 THEN snow END AS snow
  FROM n
),
fl AS (
  SELECT *, (tmax + tmin) / 2 AS temp_avg,
    CASE WHEN prcp > 0 THEN 1 ELSE 0 END AS rainy_day,
    CASE WHEN prcp >= 10 THEN 1 ELSE 0 END AS heavy_rain_day,
    CASE WHEN (tmax + tmin) / 2 BETWEEN 15 AND 27 THEN 1 ELSE 0 END AS pleasant_temp_day
  FROM c
),
dw AS (
  SELECT * FROM fl QUALIFY row_number() OVER (PARTITION BY date ORDER BY seq DESC) = 1
)
"""
MAIN_STATION_RECORDS_CTE = "WITH " + WEATHER_CTES

# One cleaned weather row per 2025 date of the main station, last revision kept.
DAILY_WEATHER_SQL = MAIN_STATION_RECORDS_CTE + """
SELECT date, tmax, tmin, prcp, awnd, snow, temp_avg,
  CAST(rainy_day AS INTEGER) AS rainy_day, CAST(heavy_rain_day AS INTEGER) AS heavy_rain_day,
  CAST(pleasant_temp_day AS INTEGER) AS pleasant_temp_day
FROM dw
"""

# Dates of 2025 without a usable record of the main station.
WEATHER_GAPS_SQL = MAIN_STATION_RECORDS_CTE + """
SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT date FROM s)
"""

# One row per 2025 day: clean pickups per mode and the day's weather flags.
DAILY_CITYWIDE_SQL = "WITH " + TRIP_CTES + "," + WEATHER_CTES + """
, days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
per AS (SELECT date, count(*) FILTER (WHERE trip_mode = 'yellow') AS y, count(*) FILTER (WHERE trip_mode = 'green') AS g,
          count(*) FILTER (WHERE trip_mode = 'fhv') AS f, count(*) FILTER (WHERE trip_mode = 'hvfhv') AS hv
        FROM clean GROUP BY date)
SELECT days.date, coalesce(y, 0) AS trips_yellow, coalesce(g, 0) AS trips_green, coalesce(f, 0) AS trips_fhv,
  coalesce(hv, 0) AS trips_hvfhv, coalesce(y, 0) + coalesce(g, 0) + coalesce(f, 0) + coalesce(hv, 0) AS trips_total,
  dw.tmax, dw.prcp, CAST(dw.rainy_day AS INTEGER) AS rainy_day, CAST(dw.pleasant_temp_day AS INTEGER) AS pleasant_temp_day
FROM days LEFT JOIN per USING (date) LEFT JOIN dw USING (date)
"""

# The ten busiest pickup zones of each day.
TOP_ZONES_SQL = HARMONIZED_TRIPS_CTE + """
, per AS (SELECT date, pickup_location_id AS taxi_zone_id, count(*) AS trips FROM clean GROUP BY ALL)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY trips DESC, taxi_zone_id) AS INTEGER) AS rank,
  taxi_zone_id, trips
FROM per QUALIFY rank <= 10
"""

# Lower median minutes per zone pair over clean trips with both times and a dropoff zone.
OD_MEDIAN_SQL = HARMONIZED_TRIPS_CTE + """
, d AS (
  SELECT pickup_location_id AS pickup_zone, dropoff_location_id AS dropoff_zone,
    epoch(dropoff_datetime - pickup_datetime) / 60.0 AS m,
    row_number() OVER (PARTITION BY pickup_location_id, dropoff_location_id
                       ORDER BY epoch(dropoff_datetime - pickup_datetime)) AS rn,
    count(*) OVER (PARTITION BY pickup_location_id, dropoff_location_id) AS n
  FROM clean WHERE dropoff_location_id IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
)
SELECT pickup_zone, dropoff_zone, any_value(n) AS trips, max(CASE WHEN rn = ceil(n / 2) THEN m END) AS median_minutes
FROM d GROUP BY ALL
"""

# Every (date, zone) of 2025 with clean pickups per mode, zero-filled.
CALENDAR_FILL_SQL = HARMONIZED_TRIPS_CTE + """
, grid AS (SELECT CAST(d AS DATE) AS date, z AS taxi_zone_id
           FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d), range(1, 264) u(z)),
per AS (SELECT date, pickup_location_id AS taxi_zone_id,
          count(*) FILTER (WHERE trip_mode = 'yellow') AS y, count(*) FILTER (WHERE trip_mode = 'green') AS g,
          count(*) FILTER (WHERE trip_mode = 'fhv') AS f, count(*) FILTER (WHERE trip_mode = 'hvfhv') AS hv
        FROM clean GROUP BY ALL)
SELECT grid.date, grid.taxi_zone_id, coalesce(y, 0) AS trips_yellow, coalesce(g, 0) AS trips_green,
  coalesce(f, 0) AS trips_fhv, coalesce(hv, 0) AS trips_hvfhv,
  coalesce(y, 0) + coalesce(g, 0) + coalesce(f, 0) + coalesce(hv, 0) AS trips_total
FROM grid LEFT JOIN per USING (date, taxi_zone_id)
"""

# Congestion fees per pickup zone and month over clean yellow, green and hvfhv trips.
CONGESTION_FEES_SQL = HARMONIZED_TRIPS_CTE + """
SELECT pickup_location_id AS taxi_zone_id, strftime(date, '%Y-%m') AS month, sum(cbd_congestion_fee) AS fee_sum,
  count(*) FILTER (WHERE cbd_congestion_fee > 0) AS fee_trips
FROM clean WHERE trip_mode <> 'fhv' GROUP BY ALL
"""

# Keyword category of every place.
POI_CATEGORIES_SQL = """
SELECT place_id, CASE
  WHEN regexp_matches(t, 'museum|theater|library|culture|historic|landmark') THEN 'culture_attraction'
  WHEN regexp_matches(t, 'park|garden|recreation|playground|beach') THEN 'park_recreation'
  WHEN regexp_matches(t, 'station|terminal|airport|ferry|transit|transport') THEN 'transport_hub'
  WHEN regexp_matches(t, 'school|college|education|university') THEN 'education'
  WHEN regexp_matches(t, 'hospital|clinic|health') THEN 'health'
  WHEN regexp_matches(t, 'government|civic|court|police|fire') THEN 'civic_public_service'
  ELSE 'other' END AS poi_category
FROM (SELECT place_id, lower(concat_ws(' | ', FACI_DOM, FACILITY_T, THEME)) AS t FROM poi_places)
"""

# Data-quality profile per feed and monthly file (exact repeats counted on the feed's own columns).
DEFECTS_BY_FILE_MONTH_SQL = HARMONIZED_TRIPS_CTE + """
, rep AS (
  SELECT 'yellow' AS trip_mode, file_month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY ALL
  UNION ALL
  SELECT 'green' AS trip_mode, file_month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM green_trips) GROUP BY ALL
  UNION ALL
  SELECT 'fhv' AS trip_mode, file_month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM fhv_trips) GROUP BY ALL
  UNION ALL
  SELECT 'hvfhv' AS trip_mode, file_month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM hvfhv_trips) GROUP BY ALL
),
d AS (
  SELECT trip_mode, file_month, count(*) AS rows,
    count(*) FILTER (WHERE date < CAST(file_month || '-01' AS DATE)) AS late_rows,
    count(*) FILTER (WHERE date > last_day(CAST(file_month || '-01' AS DATE))) AS early_rows,
    count(*) FILTER (WHERE pickup_location_id IS NULL) AS null_pickup_zone,
    count(*) FILTER (WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT BETWEEN 1 AND 263) AS unknown_pickup_zone,
    count(*) FILTER (WHERE coalesce(trip_distance < 0, false) OR coalesce(fare_amount < 0, false)
      OR coalesce(total_amount < 0, false) OR coalesce(passenger_count < 0, false) OR coalesce(trip_time < 0, false)
      OR coalesce(base_passenger_fare < 0, false) OR coalesce(tolls < 0, false) OR coalesce(tips < 0, false)
      OR coalesce(driver_pay < 0, false) OR coalesce(congestion_surcharge < 0, false)
      OR coalesce(cbd_congestion_fee < 0, false)) AS negative_money,
    count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS reversed_times
  FROM h GROUP BY ALL
)
SELECT d.trip_mode, d.file_month, rows, CAST(rows - coalesce(distinct_rows, 0) AS BIGINT) AS repeated_rows, late_rows,
  early_rows, null_pickup_zone, unknown_pickup_zone, negative_money, reversed_times
FROM d LEFT JOIN rep USING (trip_mode, file_month)
"""

# Clean for-hire trips per normalised dispatching base and service month.
FHV_BASE_VOLUME_SQL = """
SELECT upper(trim(dispatching_base_num)) AS base, strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS month,
  count(*) AS trips, count(DISTINCT CAST(PUlocationID AS BIGINT)) AS pickup_zones
FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMP '2025-01-01' AND pickup_datetime < TIMESTAMP '2026-01-01'
  AND PUlocationID BETWEEN 1 AND 263 AND NOT coalesce(dropOff_datetime < pickup_datetime, false)
GROUP BY ALL
"""

# Per high-volume operator and month: trips, fare and pay totals and the drivers' share.
HVFHV_PAY_SHARE_SQL = """
WITH v AS (
  SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime, PULocationID,
    CASE WHEN isfinite(trip_miles) OR isinf(trip_miles) THEN trip_miles END AS d,
    CAST(trip_time AS DOUBLE) AS tt,
    CASE WHEN isfinite(base_passenger_fare) OR isinf(base_passenger_fare) THEN base_passenger_fare END AS fare,
    CASE WHEN isfinite(tolls) OR isinf(tolls) THEN tolls END AS tolls,
    CASE WHEN isfinite(tips) OR isinf(tips) THEN tips END AS tips,
    CASE WHEN isfinite(driver_pay) OR isinf(driver_pay) THEN driver_pay END AS pay,
    CASE WHEN isfinite(congestion_surcharge) OR isinf(congestion_surcharge) THEN congestion_surcharge END AS cs,
    CASE WHEN isfinite(cbd_congestion_fee) OR isinf(cbd_congestion_fee) THEN cbd_congestion_fee END AS cbd
  FROM hvfhv_trips
)
SELECT hvfhs_license_num, strftime(CAST(pickup_datetime AS DATE), '%Y-%m') AS month, count(*) AS trips,
  sum(fare) AS fare_sum, sum(pay) AS pay_sum,
  CASE WHEN sum(fare) <> 0 THEN sum(pay) / sum(fare) END AS pay_share
FROM v
WHERE pickup_datetime >= TIMESTAMP '2025-01-01' AND pickup_datetime < TIMESTAMP '2026-01-01'
  AND PULocationID BETWEEN 1 AND 263 AND coalesce(d, 0) >= 0 AND coalesce(tt, 0) >= 0 AND coalesce(fare, 0) >= 0
  AND coalesce(tolls, 0) >= 0 AND coalesce(tips, 0) >= 0 AND coalesce(pay, 0) >= 0 AND coalesce(cs, 0) >= 0
  AND coalesce(cbd, 0) >= 0 AND NOT coalesce(dropoff_datetime < pickup_datetime, false)
GROUP BY ALL
"""


# Average fare per mile per mode and month over clean trips that moved and carry a fare.
FARE_PER_MILE_SQL = HARMONIZED_TRIPS_CTE + """
SELECT trip_mode, strftime(date, '%Y-%m') AS month, count(*) AS trips,
  sum(CASE WHEN trip_mode = 'hvfhv' THEN base_passenger_fare ELSE fare_amount END) / sum(trip_distance) AS fare_per_mile
FROM clean
WHERE trip_mode <> 'fhv' AND trip_distance > 0
  AND (CASE WHEN trip_mode = 'hvfhv' THEN base_passenger_fare ELSE fare_amount END) IS NOT NULL
GROUP BY ALL
"""

# The main station's 2025 records with parsed date, readings as text.
STATION_RECORDS_SQL = MAIN_STATION_RECORDS_CTE + """
SELECT seq, station, date, TMAX, TMIN, PRCP, AWND, SNOW FROM s
"""

# Clean pickups per borough of the zone layer, day and mode.
BOROUGH_DAILY_SQL = HARMONIZED_TRIPS_CTE + """
, b AS (SELECT CAST(LocationID AS BIGINT) AS taxi_zone_id, min(borough) AS borough FROM taxi_zones GROUP BY ALL)
SELECT b.borough, date, trip_mode, count(*) AS trips
FROM clean LEFT JOIN b ON b.taxi_zone_id = clean.pickup_location_id
GROUP BY ALL
"""

# Mean clean pickups per weekday for each zone with trips.
WEEKDAY_PROFILE_SQL = HARMONIZED_TRIPS_CTE + """
, days AS (SELECT CAST(isodow(d) AS INTEGER) AS weekday, CAST(count(*) AS INTEGER) AS days
           FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d) GROUP BY ALL),
z AS (SELECT DISTINCT pickup_location_id AS taxi_zone_id FROM clean),
per AS (SELECT pickup_location_id AS taxi_zone_id, CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS trips
        FROM clean GROUP BY ALL)
SELECT z.taxi_zone_id, days.weekday, coalesce(per.trips, 0) AS trips, days.days,
  coalesce(per.trips, 0) / days.days AS mean_daily_trips
FROM z CROSS JOIN days LEFT JOIN per ON per.taxi_zone_id = z.taxi_zone_id AND per.weekday = days.weekday
"""

# Zone-days far above the zone's usual daily level.
DEMAND_ANOMALIES_SQL = CALENDAR_FILL_SQL.replace("SELECT grid.date, grid.taxi_zone_id,", ", g AS (SELECT grid.date, grid.taxi_zone_id,", 1) + """
)
SELECT date, taxi_zone_id, trips_total, mean, std, (trips_total - mean) / std AS z
FROM (SELECT *, avg(trips_total) OVER (PARTITION BY taxi_zone_id) AS mean,
        stddev_pop(trips_total) OVER (PARTITION BY taxi_zone_id) AS std FROM g)
WHERE std > 0 AND trips_total > mean + 3 * std
"""

# Places located from their WKT point and inside the city box.
POI_COORDINATES_SQL = """
SELECT place_id, lat AS latitude, lon AS longitude FROM (
  SELECT place_id,
    try_cast(regexp_extract(the_geom, 'POINT\\s*\\(([-0-9.]+)\\s+([-0-9.]+)\\)', 1) AS DOUBLE) AS lon,
    try_cast(regexp_extract(the_geom, 'POINT\\s*\\(([-0-9.]+)\\s+([-0-9.]+)\\)', 2) AS DOUBLE) AS lat
  FROM poi_places)
WHERE lat BETWEEN 40.4 AND 41.0 AND lon BETWEEN -74.3 AND -73.6
"""

# The main station's 2025 readings as numbers, impossible values nulled.
WEATHER_SANITIZED_SQL = MAIN_STATION_RECORDS_CTE + """
SELECT seq, date, tmax, tmin, prcp, awnd, snow FROM c
"""

# Average temperature and weather flags per sanitised record.
WEATHER_FLAGS_SQL = MAIN_STATION_RECORDS_CTE + """
SELECT seq, date, temp_avg, CAST(rainy_day AS INTEGER) AS rainy_day, CAST(heavy_rain_day AS INTEGER) AS heavy_rain_day,
  CAST(pleasant_temp_day AS INTEGER) AS pleasant_temp_day
FROM fl
"""

# One cleaned row per station and 2025 date, the last revision kept.
ALL_STATIONS_DAILY_SQL = "WITH " + WEATHER_CTES.replace(
    "WHERE station = 'ZZW00090001' AND date BETWEEN", "WHERE date BETWEEN"
).replace("SELECT seq, date,\n    CASE WHEN regexp_matches(trim(TMAX)", "SELECT seq, station, date,\n    CASE WHEN regexp_matches(trim(TMAX)").replace(
    "SELECT seq, date,\n    CASE WHEN coalesce(tmax < tmin, false)", "SELECT seq, station, date,\n    CASE WHEN coalesce(tmax < tmin, false)"
).replace("PARTITION BY date ORDER BY seq DESC", "PARTITION BY station, date ORDER BY seq DESC") + """
SELECT station, date, tmax, tmin, prcp, awnd, snow, temp_avg,
  CAST(rainy_day AS INTEGER) AS rainy_day, CAST(heavy_rain_day AS INTEGER) AS heavy_rain_day,
  CAST(pleasant_temp_day AS INTEGER) AS pleasant_temp_day
FROM dw
"""

# Every unclean trip with the first cleaning rule it breaks.
REJECTED_TRIPS_SQL = HARMONIZED_TRIPS_CTE + """
SELECT trip_mode, file_month, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, reject_reason
FROM (
  SELECT *, CASE
    WHEN date IS NULL THEN 'null_date'
    WHEN date < DATE '2025-01-01' OR date >= DATE '2026-01-01' THEN 'wrong_year'
    WHEN pickup_location_id IS NULL OR pickup_location_id NOT BETWEEN 1 AND 263 THEN 'bad_pickup_zone'
    WHEN coalesce(trip_distance < 0, false) OR coalesce(fare_amount < 0, false) OR coalesce(total_amount < 0, false)
      OR coalesce(passenger_count < 0, false) OR coalesce(trip_time < 0, false)
      OR coalesce(base_passenger_fare < 0, false) OR coalesce(tolls < 0, false) OR coalesce(tips < 0, false)
      OR coalesce(driver_pay < 0, false) OR coalesce(congestion_surcharge < 0, false)
      OR coalesce(cbd_congestion_fee < 0, false) THEN 'negative_measure'
    WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup'
  END AS reject_reason
  FROM h
) WHERE reject_reason IS NOT NULL
"""

# Per feed: rows, distinct rows and removed exact copies.
EXACT_COPIES_SQL = """
WITH c AS (
  SELECT 'yellow' AS trip_mode, (SELECT count(*) FROM yellow_trips) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM yellow_trips)) AS distinct_rows
  UNION ALL SELECT 'green', (SELECT count(*) FROM green_trips), (SELECT count(*) FROM (SELECT DISTINCT * FROM green_trips))
  UNION ALL SELECT 'fhv', (SELECT count(*) FROM fhv_trips), (SELECT count(*) FROM (SELECT DISTINCT * FROM fhv_trips))
  UNION ALL SELECT 'hvfhv', (SELECT count(*) FROM hvfhv_trips), (SELECT count(*) FROM (SELECT DISTINCT * FROM hvfhv_trips))
)
SELECT trip_mode, rows, distinct_rows, rows - distinct_rows AS removed FROM c
"""

# Every trip row of the four feeds on the harmonised schema.
HARMONIZED_ROWS_SQL = HARMONIZED_TRIPS_CTE + """
SELECT * FROM h
"""

# The clean trips of 2025, dropoff zones outside 1..263 nulled.
CLEAN_ROWS_SQL = HARMONIZED_TRIPS_CTE + """
SELECT * FROM clean
"""

# One row per zone feature: id, geometry type, shape counts and bounding box.
ZONE_SHAPES_SQL = """
WITH z AS (
  SELECT object_id, CAST(LocationID AS BIGINT) AS taxi_zone_id, json_extract_string(geometry, '$.type') AS geometry_type,
    CAST(CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
              THEN json('[' || CAST(json_extract(geometry, '$.coordinates') AS VARCHAR) || ']')
              ELSE json_extract(geometry, '$.coordinates') END AS DOUBLE[][][][]) AS polys
  FROM taxi_zones
), p AS (SELECT *, flatten(flatten(polys)) AS pts FROM z)
SELECT object_id, taxi_zone_id, geometry_type, CAST(len(polys) AS INTEGER) AS polygon_count,
  CAST(list_sum(list_transform(polys, lambda q: len(q))) AS INTEGER) AS ring_count,
  CAST(len(pts) AS INTEGER) AS vertex_count,
  list_min(list_transform(pts, lambda q: q[1])) AS xmin, list_max(list_transform(pts, lambda q: q[1])) AS xmax,
  list_min(list_transform(pts, lambda q: q[2])) AS ymin, list_max(list_transform(pts, lambda q: q[2])) AS ymax
FROM p
"""

# Fares, tips and totals of clean yellow and green trips per pickup zone and month, NaN skipped.
ZONE_MONTH_REVENUE_SQL = """
WITH t AS (
  SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID AS z, trip_distance, fare_amount,
    total_amount, passenger_count, congestion_surcharge, cbd_congestion_fee, tip_amount FROM yellow_trips
  UNION ALL
  SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, trip_distance, fare_amount,
    total_amount, passenger_count, congestion_surcharge, cbd_congestion_fee, tip_amount FROM green_trips
)
SELECT CAST(z AS BIGINT) AS taxi_zone_id, strftime(p, '%Y-%m') AS month,
  sum(fare_amount) FILTER (WHERE NOT isnan(fare_amount)) AS fare_sum,
  sum(tip_amount) FILTER (WHERE NOT isnan(tip_amount)) AS tip_sum,
  sum(total_amount) FILTER (WHERE NOT isnan(total_amount)) AS total_sum
FROM t
WHERE year(p) = 2025 AND z BETWEEN 1 AND 263 AND coalesce(d >= p, true)
  AND coalesce(least(trip_distance, fare_amount, total_amount, passenger_count, congestion_surcharge, cbd_congestion_fee) >= 0, true)
GROUP BY ALL
"""

# Clean trips between boroughs of the zone layer per mode and month.
BOROUGH_FLOWS_SQL = HARMONIZED_TRIPS_CTE + """
, b AS (SELECT CAST(LocationID AS BIGINT) AS id, min(borough) AS borough FROM taxi_zones GROUP BY ALL)
SELECT p.borough AS pickup_borough, q.borough AS dropoff_borough, trip_mode, strftime(date, '%Y-%m') AS month, count(*) AS trips
FROM clean LEFT JOIN b p ON p.id = pickup_location_id LEFT JOIN b q ON q.id = dropoff_location_id
WHERE dropoff_location_id IS NOT NULL
GROUP BY ALL
"""

# Spread of the stations' readings per 2025 date, the main station's value and the others' median.
STATION_AGREEMENT_SQL = "SELECT date, reading, CAST(count(*) AS INTEGER) AS stations, max(v) - min(v) AS spread," + """
  max(v) FILTER (WHERE station = 'ZZW00090001') AS main_value, median(v) FILTER (WHERE station <> 'ZZW00090001') AS others_median
FROM (UNPIVOT (""" + ALL_STATIONS_DAILY_SQL + """) ON tmax, tmin, prcp, awnd, snow INTO NAME reading VALUE v)
GROUP BY ALL
"""
