"""Match the receiver's log with the trip records while both stream in.

A join of two streams keeps what has not been matched as state. Any time may lie between a record and its
receipts, and a trip may be re-sent at any time, so nothing leaves the state. It lives on the executors' disks and in the
checkpoint, not in memory. The file sink lists its finished files, so a match is written once whatever
was stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.sources.tables import TRIP_RECEIPTS_SCHEMA, TRIPS_SCHEMA
from tripkit.streaming.sources import BATCH_BYTES, parquet_stream, state_on_disk

MATCH_SCHEMA = "trip_id bigint, received_at timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, total_amount double"


def matched_receipts(spark: SparkSession, trips_path: str, receipts_path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Every receipt with its trip, as a stream; copies of a re-sent trip count as one."""
    trips = parquet_stream(spark, trips_path, TRIPS_SCHEMA, batch_bytes).select(
        "trip_id", "tpep_dropoff_datetime", "PULocationID", "total_amount").dropDuplicates(["trip_id"])
    return parquet_stream(spark, receipts_path, TRIP_RECEIPTS_SCHEMA, batch_bytes).join(trips, "trip_id")


def start_receipt_match(spark: SparkSession, trips_path: str, receipts_path: str, table: str, checkpoint: str,
                        batch_bytes: int = BATCH_BYTES, available_now: bool = True):
    """Start writing matches to ``table``; with ``available_now`` the stream stops once both inputs are consumed."""
    writer = matched_receipts(spark, trips_path, receipts_path, batch_bytes).writeStream.format("parquet").option(
        "path", table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_on_disk(spark):
        return writer.start()
