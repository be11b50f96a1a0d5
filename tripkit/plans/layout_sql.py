"""Reference SQL for the partition profile, for DuckDB over ``trips``."""

TRIP_PARTITION_PROFILE_SQL = """
SELECT CAST(COALESCE(((PULocationID % 8) + 8) % 8, 0) AS INTEGER) AS bucket, COUNT(*) AS rows,
       MIN(PULocationID) AS min_key, MAX(PULocationID) AS max_key, COUNT(DISTINCT PULocationID) AS keys
FROM trips GROUP BY 1
"""
