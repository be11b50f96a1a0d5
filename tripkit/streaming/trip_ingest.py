"""Streaming ingest of trip records into the deduplicated trip table.

The stream remembers every trip id it has met as state on the executors' disks and drops those that come again, so a
micro-batch costs as much as its own rows, however large the table is. The table is partitioned by pickup month. Late records
land in their own month; nothing is dropped for lateness, so there is no watermark. The sink lists the files of finished
batches, and a batch that is repeated after a crash adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tripkit.functions.calendar import month_start
from tripkit.sources.tables import TRIPS_SCHEMA, parquet_scan
from tripkit.streaming.sources import BATCH_BYTES, parquet_stream, state_on_disk


def start_trip_ingest(spark: SparkSession, trips_path: str, table: str, checkpoint: str,
                      batch_bytes: int = BATCH_BYTES, available_now: bool = True):
    """Start the ingest stream; with ``available_now`` it stops once the input is consumed."""
    trips = parquet_stream(spark, trips_path, TRIPS_SCHEMA, batch_bytes).dropDuplicates(["trip_id"])
    writer = trips.withColumn("pickup_month", month_start(F.col("tpep_pickup_datetime"))).writeStream.format("parquet").partitionBy(
        "pickup_month").option("path", table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_on_disk(spark):
        return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested trips with their pickup month."""
    return parquet_scan(spark, table, StructType([*TRIPS_SCHEMA, StructField("pickup_month", DateType())]))
