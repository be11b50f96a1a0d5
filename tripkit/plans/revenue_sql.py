"""Reference SQL for the booked revenue, for DuckDB over ``trips`` and ``trip_receipts``."""

REVENUE_CLOSE_SQL = """
SELECT CAST(date_trunc('month', received) AS DATE) AS booked_month, CAST(date_trunc('month', pickup) AS DATE) AS trip_month,
       COUNT(*) AS trips, COALESCE(SUM(total) FILTER (total > 0), 0) AS charged, COALESCE(SUM(total) FILTER (total < 0), 0) AS refunded
FROM (SELECT trip_id, ANY_VALUE(tpep_pickup_datetime) AS pickup, ANY_VALUE(total_amount) AS total FROM trips GROUP BY 1) t
LEFT JOIN (SELECT trip_id, MIN(received_at) AS received FROM trip_receipts GROUP BY 1) r USING (trip_id)
GROUP BY 1, 2
"""
