"""Reference SQL for the trip reports, written for DuckDB over views named ``trips`` and
``zones``. Tests run each statement and compare its rows with the Spark report's."""

from tripkit.functions.labels import PAYMENT_LABELS
from tripkit.plans.trips import ENRICHED_COLUMNS, PROFILED_NUMERIC, TRIP_COLUMNS

CLEAN_TRIPS_WHERE = """
    total_amount > 0 AND total_amount < 5000 AND trip_distance < 100 AND passenger_count < 5
    AND tpep_pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2021-08-01 00:00:00'
"""

PAYMENT_LABEL_CASE = "CASE payment_type " + " ".join(
    f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_LABELS.items()) + " END"

ENRICHED_TRIPS_SQL = """
SELECT CAST(t.VendorID AS INTEGER) AS vendor_id,
       CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(t.tpep_dropoff_datetime AS DATE) AS dropoff_date,
       CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_time,
       CAST(hour(t.tpep_dropoff_datetime) AS INTEGER) AS dropoff_time,
       t.passenger_count, t.trip_distance, t.fare_amount, t.tip_amount, t.tolls_amount,
       t.total_amount, t.payment_type, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone
FROM trips t
LEFT JOIN zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN zones dz ON t.DOLocationID = dz.LocationID
"""

CLEAN_ENRICHED_TRIPS_SQL = f"""
SELECT * FROM ({ENRICHED_TRIPS_SQL}) e
WHERE total_amount > 0 AND total_amount < 5000 AND trip_distance < 100 AND passenger_count < 5
  AND pickup_date >= DATE '2021-01-01' AND pickup_date < DATE '2021-08-01'
"""

CLEAN_FACTS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_time,
       passenger_count, trip_distance, fare_amount, total_amount, payment_type,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id
FROM trips WHERE {CLEAN_TRIPS_WHERE}
"""

OUT_OF_RANGE_PICKUPS_SQL = """
SELECT trip_id, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_time
FROM trips
WHERE CAST(tpep_pickup_datetime AS DATE) < DATE '2020-12-31'
   OR CAST(tpep_pickup_datetime AS DATE) > DATE '2021-07-31'
"""

TRIPS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS TIMESTAMP) AS month, COUNT(*) AS trips
FROM trips GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""

TRIPS_BY_HOUR_SQL = f"""
SELECT pickup_time, COUNT(*) AS trip_count FROM ({CLEAN_FACTS_SQL}) c GROUP BY 1 ORDER BY 1
"""

PASSENGER_STATS_SQL = f"""
SELECT passenger_count, AVG(trip_distance) AS avg_trip_distance, AVG(total_amount) AS avg_total_amount
FROM ({CLEAN_FACTS_SQL}) c GROUP BY 1 ORDER BY 1
"""

TRIPS_BY_DAY_SQL = f"""
SELECT pickup_date, COUNT(*) AS trips FROM ({CLEAN_FACTS_SQL}) c GROUP BY 1
"""

TRIPS_BY_DAY_WEEKDAY_SQL = f"""
SELECT pickup_date, dayname(pickup_date) AS day_of_week, COUNT(*) AS trips
FROM ({CLEAN_FACTS_SQL}) c GROUP BY 1, 2
"""

WEEKDAY_MEDIAN_TRIPS_SQL = f"""
SELECT dayname(pickup_date) AS day_of_week, CAST(dayofweek(pickup_date) AS INTEGER) AS day_order,
       COUNT(*) AS days, CAST(median(trips) AS DOUBLE) AS median_trips
FROM ({TRIPS_BY_DAY_SQL}) d GROUP BY 1, 2 ORDER BY 2
"""

PAYMENT_STATS_SQL = f"""
SELECT payment_type, {PAYMENT_LABEL_CASE} AS payment_label, COUNT(*) AS trips,
       AVG(fare_amount) AS mean_fare_amount, STDDEV_SAMP(fare_amount) AS stdev_fare_amount
FROM ({CLEAN_FACTS_SQL}) c GROUP BY 1, 2
"""

HOURLY_DEMAND_BY_WEEKDAY_SQL = f"""
SELECT dayname(pickup_date) AS day_of_week, pickup_time, COUNT(*) AS trips,
       AVG(total_amount) AS avg_total_amount
FROM ({CLEAN_FACTS_SQL}) c GROUP BY 1, 2
"""

BOROUGH_FLOW_SQL = f"""
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, COUNT(*) AS trips,
       SUM(c.total_amount) AS total_amount
FROM ({CLEAN_FACTS_SQL}) c
LEFT JOIN zones pz ON c.pickup_location_id = pz.LocationID
LEFT JOIN zones dz ON c.dropoff_location_id = dz.LocationID
GROUP BY 1, 2
"""

PICKUP_ZONE_REVENUE_SQL = f"""
SELECT pickup_location_id, COUNT(*) AS trips, SUM(total_amount) AS revenue
FROM ({CLEAN_FACTS_SQL}) c GROUP BY 1
"""

ZONE_COVERAGE_SQL = f"""
SELECT z.LocationID AS location_id, z.Zone AS zone, COALESCE(p.pickups, 0) AS pickups
FROM zones z
LEFT JOIN (SELECT pickup_location_id, COUNT(*) AS pickups FROM ({CLEAN_FACTS_SQL}) c GROUP BY 1) p
  ON z.LocationID = p.pickup_location_id
"""

MONTHLY_PAYMENT_MIX_SQL = f"""
SELECT month, payment_label, trips, trips / SUM(trips) OVER (PARTITION BY month) AS share
FROM (SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month,
             {PAYMENT_LABEL_CASE} AS payment_label, COUNT(*) AS trips
      FROM ({CLEAN_FACTS_SQL}) c GROUP BY 1, 2) m
"""

_RULES = {
    "total_amount": "COALESCE(total_amount > 0 AND total_amount < 5000, FALSE)",
    "trip_distance": "COALESCE(trip_distance < 100, FALSE)",
    "passenger_count": "COALESCE(passenger_count < 5, FALSE)",
    "pickup_date": ("COALESCE(tpep_pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00' "
                    "AND tpep_pickup_datetime < TIMESTAMP '2021-08-01 00:00:00', FALSE)"),
}

CLEAN_TRIP_REJECTS_SQL = " UNION ALL ".join(
    [f"""SELECT '{rule}' AS rule, COUNT(*) FILTER (WHERE NOT {ok}) AS failed,
         COUNT(*) FILTER (WHERE NOT {ok} AND {' AND '.join(o for r, o in _RULES.items() if r != rule)}) AS only_failure
         FROM trips""" for rule, ok in _RULES.items()]
    + [f"""SELECT 'any' AS rule, COUNT(*) FILTER (WHERE NOT ({' AND '.join(_RULES.values())})) AS failed,
           CAST(NULL AS BIGINT) AS only_failure FROM trips"""]
)

_ENRICHED_CLEAN_FLAG = """(COALESCE(total_amount > 0 AND total_amount < 5000, FALSE)
    AND COALESCE(trip_distance < 100, FALSE) AND COALESCE(passenger_count < 5, FALSE)
    AND COALESCE(pickup_date >= DATE '2021-01-01' AND pickup_date < DATE '2021-08-01', FALSE))"""

TRIP_NULL_PROFILE_SQL = " UNION ALL ".join(
    [f"""SELECT 'enriched' AS stage, '{c}' AS column_name, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls FROM ({ENRICHED_TRIPS_SQL}) e""" for c in ENRICHED_COLUMNS]
    + [f"""SELECT 'clean' AS stage, '{c}' AS column_name, COUNT(*) FILTER (WHERE {_ENRICHED_CLEAN_FLAG}) AS rows,
         COUNT(*) FILTER (WHERE {c} IS NULL AND {_ENRICHED_CLEAN_FLAG}) AS nulls
         FROM ({ENRICHED_TRIPS_SQL}) e""" for c in ENRICHED_COLUMNS]
)

TRIP_NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    [f"""SELECT '{stage}' AS stage, '{c}' AS column_name, COUNT(v) AS n, AVG(v) AS mean,
         STDDEV_SAMP(v) AS stddev, MIN(v) AS min, MAX(v) AS max
         FROM (SELECT CAST({c} AS DOUBLE) AS v FROM ({ENRICHED_TRIPS_SQL}) e {where}) s"""
     for stage, where in (("enriched", ""), ("clean", f"WHERE {_ENRICHED_CLEAN_FLAG}"))
     for c in PROFILED_NUMERIC]
)

_ALL_TRIP_COLUMNS = ", ".join(TRIP_COLUMNS)

DEDUPE_TRIPS_SQL = f"SELECT DISTINCT {_ALL_TRIP_COLUMNS} FROM trips"

REPEATED_TRIP_RECORDS_SQL = f"""
SELECT trip_id, COUNT(*) AS copies FROM trips GROUP BY {_ALL_TRIP_COLUMNS} HAVING COUNT(*) >= 2
"""

TRIP_ROUTE_KEYS_SQL = """
SELECT trip_id, {'pickup_id': PULocationID, 'dropoff_id': DOLocationID} AS route,
       date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS duration_s,
       CASE WHEN trip_distance <> 0 THEN fare_amount / trip_distance END AS fare_per_mile
FROM trips
"""

TRIP_AMOUNT_TOTALS_SQL = """
SELECT COUNT(*) AS rows, COUNT(total_amount) AS priced_rows,
       COALESCE(SUM(total_amount), 0) AS total_amount_sum,
       COALESCE(SUM(tolls_amount), 0) AS tolls_amount_sum,
       COALESCE(SUM(tip_amount), 0) AS tip_amount_sum
FROM trips
"""

EARLIEST_PICKUPS_SQL = """
SELECT trip_id, tpep_pickup_datetime, PULocationID, total_amount,
       CAST(row_number() OVER (ORDER BY tpep_pickup_datetime ASC NULLS LAST, trip_id) AS INTEGER) AS rank
FROM trips ORDER BY tpep_pickup_datetime ASC NULLS LAST, trip_id LIMIT 10
"""

AIRPORT_PICKUPS_SQL = f"SELECT {_ALL_TRIP_COLUMNS} FROM trips WHERE PULocationID IN (1, 132, 138)"

PAYMENT_LABEL_LOOKUP_SQL = f"SELECT trip_id, payment_type, {PAYMENT_LABEL_CASE} AS payment_label FROM trips"

TRIP_INGEST_SQL = f"""
SELECT DISTINCT {_ALL_TRIP_COLUMNS}, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month
FROM trips
"""

ALL_TRIP_ROWS_SQL = f"SELECT {_ALL_TRIP_COLUMNS} FROM trips"

TIP_RATE_BY_ZONE_HOUR_SQL = f"""
SELECT PULocationID AS pickup_location_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_time,
       COUNT(*) AS trips, SUM(tip_amount) AS tips, SUM(fare_amount) AS fares,
       CASE WHEN SUM(fare_amount) <> 0 THEN SUM(tip_amount) / SUM(fare_amount) END AS tip_rate
FROM trips WHERE {CLEAN_TRIPS_WHERE} AND payment_type = 1 GROUP BY 1, 2
"""

AIRPORT_TRIP_PROFILE_SQL = f"""
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month,
       CASE WHEN COALESCE(PULocationID IN (1, 132, 138), FALSE) OR COALESCE(DOLocationID IN (1, 132, 138), FALSE)
            THEN 'airport' ELSE 'other' END AS trip_group,
       COUNT(*) AS trips, AVG(trip_distance) AS mean_distance,
       AVG(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime)) AS mean_duration_s,
       AVG(tolls_amount) AS mean_tolls, AVG(total_amount) AS mean_total
FROM trips WHERE {CLEAN_TRIPS_WHERE} GROUP BY 1, 2
"""

LAST_ROUTE_FARE_SQL = f"""
SELECT request_id, trip_id, tpep_dropoff_datetime AS dropped_off_at, t.trip_distance, total_amount
FROM fare_requests r LEFT JOIN (SELECT DISTINCT * FROM trips WHERE {CLEAN_TRIPS_WHERE}) t
  ON r.PULocationID = t.PULocationID AND r.DOLocationID = t.DOLocationID AND tpep_dropoff_datetime <= requested_at
QUALIFY ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY tpep_dropoff_datetime DESC, trip_id DESC) = 1
"""
