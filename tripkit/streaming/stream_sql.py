"""Reference SQL for the final state of the streams, for DuckDB over the source tables."""

from tripkit.plans.rating_sql import RATING_STATS_SQL
from tripkit.plans.trip_sql import CLEAN_FACTS_SQL

STREAMING_TRIP_INGEST_SQL = """
SELECT DISTINCT trip_id, tpep_pickup_datetime, PULocationID, total_amount,
       CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month
FROM trips
"""

STREAMING_HOURLY_DEMAND_SQL = f"""
SELECT pickup_date, pickup_time, COUNT(*) AS trips, SUM(total_amount) AS total_amount
FROM ({CLEAN_FACTS_SQL}) c GROUP BY 1, 2
"""

STREAMING_RATING_STATS_SQL = RATING_STATS_SQL

STREAMING_TRIP_RECEIPTS_SQL = """
SELECT trip_id, received_at, tpep_dropoff_datetime, PULocationID, total_amount
FROM trip_receipts JOIN (SELECT DISTINCT trip_id, tpep_dropoff_datetime, PULocationID, total_amount FROM trips) t USING (trip_id)
"""
