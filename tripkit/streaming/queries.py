"""Streaming entry points over a folder of tables: each runs its stream until the input is
consumed (resuming from its checkpoint if it ran before) and returns the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.session import work_dir
from tripkit.sources.tables import parquet_scan, table_path
from tripkit.streaming.receipt_match import MATCH_SCHEMA, start_receipt_match
from tripkit.streaming.running_reports import read_rating_stats, start_hourly_demand, start_rating_stats
from tripkit.streaming.trip_ingest import read_ingested, start_trip_ingest


def streaming_trip_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Trips ingested as a stream into the deduplicated table by pickup month."""
    root = work_dir(spark, "streaming_trip_ingest", table_path(base, "trips"))
    start_trip_ingest(spark, table_path(base, "trips"), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_ingested(spark, f"{root}/table").select(
        "trip_id", "tpep_pickup_datetime", "PULocationID", "total_amount", "pickup_month")


def streaming_hourly_demand(spark: SparkSession, base: str) -> DataFrame:
    """Clean trips and total per pickup date and hour, maintained by a stream."""
    root = work_dir(spark, "streaming_hourly_demand", table_path(base, "trips"))
    start_hourly_demand(spark, table_path(base, "trips"), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return parquet_scan(spark, f"{root}/table")


def streaming_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count and mean per rating value, maintained by a stream over the rating lines."""
    root = work_dir(spark, "streaming_rating_stats", table_path(base, "rating_lines"))
    start_rating_stats(spark, table_path(base, "rating_lines"), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_rating_stats(spark, f"{root}/table")


def streaming_trip_receipts(spark: SparkSession, base: str) -> DataFrame:
    """Every receipt with its trip, matched while both tables stream in."""
    trips, receipts = table_path(base, "trips"), table_path(base, "trip_receipts")
    root = work_dir(spark, "streaming_trip_receipts", trips, receipts)
    start_receipt_match(spark, trips, receipts, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return parquet_scan(spark, f"{root}/table", MATCH_SCHEMA)
