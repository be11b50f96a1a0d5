"""Monthly revenue, booked in the month in which a trip's record first came in."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.calendar import day_start, month_start
from tripkit.operators.layout import bucketed_copy
from tripkit.session import work_dir
from tripkit.sources.tables import parquet_scan, parquet_sink, read_table, table_path

REVENUE_SCHEMA = "trip_month date, trips bigint, charged double, refunded double, booked_month date"
#: Rows of the larger table in one bucket of the trip id: a task sorts and groups a bucket of both tables in memory.
BUCKET_ROWS = 500_000
#: Buckets at least, so that small tables use several cores, and at most, which is Spark's limit.
BUCKETS = (8, 100_000)
#: The folder that Parquet tables use for a partition value of null.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def booked_revenue(trips: DataFrame, receipts: DataFrame) -> DataFrame:
    """Trips, charges and refunds per booked month and month of the pickup.

    Re-sent records are copies and count once. A trip without a known receipt is booked in the month null. Both tables are
    reduced to one row a trip before they are joined on it.
    """
    total = F.col("total_amount")
    once = trips.groupBy("trip_id").agg(F.max("tpep_pickup_datetime").alias("pickup"), F.max("total_amount").alias("total_amount"))
    received = receipts.groupBy("trip_id").agg(F.min("received_at").alias("received"))
    return once.join(received, "trip_id", "left").groupBy(
        month_start(F.col("received")).alias("booked_month"), month_start(F.col("pickup")).alias("trip_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.when(total > 0, total).otherwise(0.0)).alias("charged"),
        F.sum(F.when(total < 0, total).otherwise(0.0)).alias("refunded"))


def close_all_months(trips: DataFrame, receipts: DataFrame, table: str) -> DataFrame:
    """Store the revenue of all months anew; returns the table."""
    parquet_sink(booked_revenue(trips, receipts), table, partition_by=["booked_month"])
    return read_revenue(trips.sparkSession, table)


def close_month(trips: DataFrame, receipts: DataFrame, table: str, month: dt.date | None) -> DataFrame:
    """Store the revenue booked in ``month`` (its first day; null for trips without a known receipt); returns the table.

    Other months stay as they are stored. Receipts after the month cannot change it and are not read.
    """
    if month is not None:
        after = (month + dt.timedelta(days=31)).replace(day=1)
        receipts = receipts.filter(F.col("received_at") < day_start(after))
    rows = booked_revenue(trips, receipts).filter(F.col("booked_month").eqNullSafe(F.lit(month)))
    parquet_sink(rows.drop("booked_month"), f"{table}/booked_month={month or NULL_FOLDER}")
    return read_revenue(trips.sparkSession, table)


def read_revenue(spark: SparkSession, table: str) -> DataFrame:
    """The stored revenue of all closed months."""
    return parquet_scan(spark, table, REVENUE_SCHEMA).select("booked_month", "trip_month", "trips", "charged", "refunded")


def by_trip(trips: DataFrame, receipts: DataFrame, out_dir: str, bucket_rows: int = BUCKET_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both tables stored in buckets of the trip id, so that every closing after that joins them without a shuffle.

    The number of buckets follows the number of rows, so that a bucket stays as small when the tables grow.
    """
    least, most = BUCKETS
    buckets = min(max(least, math.ceil(max(trips.count(), receipts.count()) / bucket_rows)), most)
    return (bucketed_copy(trips.select("trip_id", "tpep_pickup_datetime", "total_amount"), "trips_by_trip", f"{out_dir}/trips", ["trip_id"], buckets),
            bucketed_copy(receipts, "receipts_by_trip", f"{out_dir}/receipts", ["trip_id"], buckets))


# Entry points over a folder of tables --------------------------------------------------------

def revenue_close_job(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per month of the receipt and month of the trip, all months closed."""
    out = work_dir(spark, "revenue_close", table_path(base, "trips"), table_path(base, "trip_receipts"))
    return close_all_months(read_table(spark, base, "trips"), read_table(spark, base, "trip_receipts"), f"{out}/revenue")


def bucketed_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The same revenue from tables stored in buckets of the trip id."""
    out = work_dir(spark, "bucketed_revenue", table_path(base, "trips"), table_path(base, "trip_receipts"))
    return booked_revenue(*by_trip(read_table(spark, base, "trips"), read_table(spark, base, "trip_receipts"), out))
