"""Table schemas, readers, writers, SQL over named views and per-row export."""

from tripkit.sources.tables import (
    FARE_REQUESTS_SCHEMA, LINES_SCHEMA, SCHEMAS, TRIPS_SCHEMA, ZONES_SCHEMA,
    csv_scan, literal_table, parquet_scan, parquet_sink, read_table, sql_over_views, text_scan,
)

__all__ = [
    "FARE_REQUESTS_SCHEMA", "LINES_SCHEMA", "SCHEMAS", "TRIPS_SCHEMA", "ZONES_SCHEMA",
    "csv_scan", "literal_table", "parquet_scan", "parquet_sink", "read_table",
    "sql_over_views", "text_scan",
]
