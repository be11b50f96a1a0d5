"""Reference SQL for the fleet reports, for DuckDB over ``trips`` and ``trip_receipts``."""

from tripkit.plans.trip_sql import CLEAN_TRIPS_WHERE

LATE_RECORD_SHARE_SQL = """
SELECT CAST(date_trunc('month', dropoff) AS DATE) AS month, COUNT(*) AS records,
       COUNT(*) FILTER (received >= dropoff + INTERVAL 24 HOUR) AS late_records,
       COUNT(*) FILTER (received >= dropoff + INTERVAL 24 HOUR) / COUNT(*) AS late_share
FROM (SELECT DISTINCT trip_id, tpep_dropoff_datetime AS dropoff FROM trips WHERE tpep_dropoff_datetime IS NOT NULL) t
JOIN (SELECT trip_id, MIN(received_at) AS received FROM trip_receipts
      GROUP BY trip_id HAVING COUNT(*) = COUNT(received_at)) r USING (trip_id)
GROUP BY 1
"""

# Counts the trips under way at every pickup and at every midnight that a trip passes.
DAILY_PEAK_TRIPS_SQL = f"""
WITH t AS (
  SELECT DISTINCT trip_id, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b
  FROM trips WHERE {CLEAN_TRIPS_WHERE} AND tpep_dropoff_datetime > tpep_pickup_datetime
), moments AS (
  SELECT a AS moment FROM t
  UNION
  SELECT unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM t
), counts AS (
  SELECT moment, COUNT(*) AS n FROM moments JOIN t ON a <= moment AND b > moment GROUP BY 1
)
SELECT CAST(moment AS DATE) AS trip_date, n AS peak_trips, moment AS peak_at FROM counts
QUALIFY ROW_NUMBER() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""

TAXI_PLACEMENT_SQL = f"""
WITH t AS (
  SELECT DISTINCT trip_id, PULocationID, DOLocationID, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b
  FROM trips WHERE {CLEAN_TRIPS_WHERE} AND tpep_dropoff_datetime > tpep_pickup_datetime
), changes AS (
  SELECT PULocationID AS location_id, a AS moment, 1 AS pickup FROM t UNION ALL SELECT DOLocationID, b, 0 FROM t
), days AS (
  SELECT *, CAST(moment AS DATE) AS trip_date,
         SUM(2 * pickup - 1) OVER (PARTITION BY location_id, CAST(moment AS DATE) ORDER BY moment) AS short
  FROM changes WHERE location_id IS NOT NULL
), plan AS (
  SELECT location_id, trip_date, SUM(pickup) AS pickups, SUM(1 - pickup) AS dropoffs, GREATEST(MAX(short), 0) AS taxis_needed,
         GREATEST(MAX(short), 0) + SUM(1 - 2 * pickup) AS taxis_left
  FROM days GROUP BY 1, 2
)
SELECT *, taxis_needed - LAG(taxis_left, 1, 0) OVER (PARTITION BY location_id ORDER BY trip_date) AS bring_in FROM plan
"""
