"""Reference SQL for the closed-form fare queries, for DuckDB over ``trips``."""

TRAINING_ROWS_SQL = """
SELECT trip_id, passenger_count, PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       trip_distance, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_time,
       dayname(tpep_pickup_datetime) AS day_of_week, total_amount
FROM trips
WHERE total_amount > 0 AND total_amount < 5000 AND trip_distance > 0 AND trip_distance < 500
  AND passenger_count < 5
  AND tpep_pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2021-08-01 00:00:00'
"""

FARE_TRAINING_ROWS_SQL = f"""
SELECT passenger_count, pickup_location_id, dropoff_location_id, trip_distance, pickup_time, day_of_week,
       total_amount FROM ({TRAINING_ROWS_SQL}) t
"""

FARE_DISTANCE_REGRESSION_SQL = f"""
SELECT COUNT(*) AS rows, regr_slope(total_amount, trip_distance) AS slope,
       regr_intercept(total_amount, trip_distance) AS intercept,
       sqrt(var_pop(total_amount) * (1 - regr_r2(total_amount, trip_distance))) AS rmse,
       regr_r2(total_amount, trip_distance) AS r2
FROM ({TRAINING_ROWS_SQL}) t
"""

SCORE_DISTANCE_SCENARIOS_SQL = f"""
SELECT d.trip_distance, l.intercept + l.slope * d.trip_distance AS prediction
FROM (SELECT regr_slope(total_amount, trip_distance) AS slope,
             regr_intercept(total_amount, trip_distance) AS intercept FROM ({TRAINING_ROWS_SQL}) t) l,
     (VALUES (CAST(1.1 AS DOUBLE)), (CAST(5.5 AS DOUBLE)), (CAST(10.5 AS DOUBLE)), (CAST(30.0 AS DOUBLE))) AS d(trip_distance)
"""

ZONE_CATEGORY_INDEX_SQL = f"""
SELECT feature, value, rows,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS index
FROM (
  SELECT feature, value, COUNT(*) AS rows FROM (
    SELECT 'pickup_location_id' AS feature, CAST(pickup_location_id AS VARCHAR) AS value FROM ({TRAINING_ROWS_SQL}) a
    UNION ALL SELECT 'dropoff_location_id', CAST(dropoff_location_id AS VARCHAR) FROM ({TRAINING_ROWS_SQL}) b
    UNION ALL SELECT 'day_of_week', day_of_week FROM ({TRAINING_ROWS_SQL}) c
  ) v WHERE value IS NOT NULL GROUP BY 1, 2
) counted
"""

FARE_FEATURE_SCALES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, COUNT(*) AS rows, AVG(CAST({c} AS DOUBLE)) AS mean, "
    f"STDDEV_SAMP(CAST({c} AS DOUBLE)) AS stddev FROM ({TRAINING_ROWS_SQL}) t"
    for c in ("passenger_count", "trip_distance", "pickup_time"))
