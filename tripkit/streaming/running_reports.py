"""Running aggregates kept up to date as records stream in.

Both reports are small keyed aggregates (one row per date and hour, or per rating value),
so the stream keeps them in its state store in complete mode and every micro-batch
rewrites the whole result table. Rewriting is idempotent, so a replayed batch cannot
count anything twice, and the state restored from the checkpoint holds every count
already made. No watermark is set: a record weeks late still updates its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.plans import ratings as R
from tripkit.plans.trips import REPORT_BOUNDS, TripBounds, clean_raw, trip_facts
from tripkit.sources.tables import LINES_SCHEMA, TRIPS_SCHEMA, parquet_sink
from tripkit.streaming.sources import BATCH_BYTES, parquet_stream


def _overwrite(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parquet_sink(batch, table, "overwrite")
    return write


def _start(agg: DataFrame, table: str, checkpoint: str, available_now: bool):
    writer = (agg.writeStream.outputMode("complete").foreachBatch(_overwrite(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def hourly_demand_stream(spark: SparkSession, trips_path: str, batch_bytes: int = BATCH_BYTES,
                         bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """Clean trips and their total per pickup date and hour, as a streaming aggregate."""
    facts = trip_facts(clean_raw(parquet_stream(spark, trips_path, TRIPS_SCHEMA, batch_bytes), bounds))
    return facts.groupBy("pickup_date", "pickup_time").agg(F.count(F.lit(1)).alias("trips"),
                                                          F.sum("total_amount").alias("total_amount"))


def start_hourly_demand(spark: SparkSession, trips_path: str, table: str, checkpoint: str,
                        batch_bytes: int = BATCH_BYTES, available_now: bool = True, bounds: TripBounds = REPORT_BOUNDS):
    return _start(hourly_demand_stream(spark, trips_path, batch_bytes, bounds), table, checkpoint, available_now)


def rating_stats_stream(spark: SparkSession, lines_path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Count and rating sum per rating value over the parsed lines, as a streaming aggregate."""
    ratings = R.ratings(parquet_stream(spark, lines_path, LINES_SCHEMA, batch_bytes))
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"),
                                         F.sum(F.col("rating").cast("long")).alias("rating_sum"))


def start_rating_stats(spark: SparkSession, lines_path: str, table: str, checkpoint: str,
                       batch_bytes: int = BATCH_BYTES, available_now: bool = True):
    return _start(rating_stats_stream(spark, lines_path, batch_bytes), table, checkpoint, available_now)


def read_rating_stats(spark: SparkSession, table: str) -> DataFrame:
    stats = spark.read.parquet(table)
    return stats.select("rating", "ratings", (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))
