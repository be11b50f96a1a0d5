"""Small daily profiles of the trips, from which typical fares and routes of any period follow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.calendar import date_of, month_start
from tripkit.plans.trips import REPORT_BOUNDS, TripBounds, clean_raw
from tripkit.session import work_dir
from tripkit.sources.tables import parquet_scan, read_table, table_path

PROFILE_SCHEMA = "trips bigint, amounts binary, routes binary, pickup_date date"
#: Size of the sketches: quantiles of a period are off by some 0.3 % of its trips, routes by 1 % (one standard error).
QUANTILE_SIZE, DISTINCT_BITS = 2000, 14


def daily_profiles(trips: DataFrame, bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """One row per pickup date of the clean trips: their number and sketches of the totals and of the routes."""
    route = F.concat_ws(">", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in ("PULocationID", "DOLocationID")])
    return clean_raw(trips, bounds).groupBy(date_of(F.col("tpep_pickup_datetime")).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.kll_sketch_agg_double("total_amount", QUANTILE_SIZE).alias("amounts"),
        F.hll_sketch_agg(route, DISTINCT_BITS).alias("routes"))


def store_profiles(trips: DataFrame, table: str, bounds: TripBounds = REPORT_BOUNDS) -> None:
    """Store the profiles of the dates in ``trips``; a stored date is replaced, all others stay."""
    daily_profiles(trips, bounds).hint("rebalance", "pickup_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("pickup_date").parquet(table)


def profile_periods(spark: SparkSession, table: str, period: Column, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Trips, median and 90th percentile of the totals and number of routes per ``period`` of ``pickup_date``, from stored profiles only.

    ``first`` and ``last`` date limit what is read.
    """
    days = parquet_scan(spark, table, PROFILE_SCHEMA)
    if first is not None:
        days = days.filter(F.col("pickup_date") >= F.lit(first))
    if last is not None:
        days = days.filter(F.col("pickup_date") <= F.lit(last))
    merged = days.groupBy(period).agg(
        F.sum("trips").alias("trips"), F.kll_merge_agg_double("amounts").alias("amounts"), F.hll_union_agg("routes").alias("routes"))
    at = lambda share: F.kll_sketch_get_quantile_double("amounts", F.lit(share))
    return merged.select(merged.columns[0], "trips", at(0.5).alias("p50"), at(0.9).alias("p90"), F.hll_sketch_estimate("routes").alias("routes"))


# Entry points over a folder of tables --------------------------------------------------------

def trip_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """Typical totals and routes per month, from the stored profiles of its dates."""
    table = work_dir(spark, "trip_profile", table_path(base, "trips")) + "/daily"
    store_profiles(read_table(spark, base, "trips"), table)
    return profile_periods(spark, table, month_start(F.col("pickup_date")).alias("month"))
