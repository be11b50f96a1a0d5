"""Sampling, splitting and physical layout of trips, as entry points over ``trips``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.layout import hash_bucket, modulo_bucket, partition_by_expr, partition_profile
from tripkit.operators.sampling import sample_bernoulli, sample_of_each, sample_replacement, train_test_split
from tripkit.plans.fare_rows import training_rows
from tripkit.plans.trips import TRIP_COLUMNS
from tripkit.session import work_dir
from tripkit.sources.tables import read_table, stored_copy, table_path

SAMPLE_SEED = 17
BOOTSTRAP_SEED = 23
SPLIT_SEED = 42
ZONE_SEED = 31
SPLIT_WEIGHTS = {"train": 0.8, "test": 0.2}


def trip_sample(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable 10% sample of trip ids; every copy of a kept trip is kept."""
    return sample_bernoulli(read_table(spark, base, "trips"), fraction, seed, key=["trip_id"])


def trip_bootstrap_sample(spark: SparkSession, base: str, fraction: float = 0.7,
                          seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Each input row drawn k ~ Poisson(0.7) times, numbered 1..k.

    Re-sent copies are separate input rows but indistinguishable, so rows are first counted
    per trip id (a partial aggregate) and the copies numbered 1..c; the draw for a copy
    then depends only on (seed, trip id, copy number).
    """
    copies = read_table(spark, base, "trips").groupBy("trip_id").agg(F.count(F.lit(1)).alias("__c"))
    rows = copies.select("trip_id", F.explode(F.sequence(F.lit(1), F.col("__c").cast("int"))).alias("__copy"))
    drawn = sample_replacement(rows, fraction, seed, key=["trip_id", "__copy"])
    return drawn.select("trip_id", F.col("draw").cast("int").alias("draw"))


def zone_trip_sample(spark: SparkSession, base: str, size: int = 100, seed: int = ZONE_SEED) -> DataFrame:
    """A hundred different trips from every pickup zone, or all if it has fewer."""
    return sample_of_each(read_table(spark, base, "trips"), "PULocationID", size, seed, key=["trip_id"])


def trip_train_test_split(spark: SparkSession, base: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Training rows tagged 'train' or 'test' (80/20) by a keyed draw on trip id."""
    rows = training_rows(read_table(spark, base, "trips"))
    return train_test_split(rows, SPLIT_WEIGHTS, seed, key=["trip_id"]).select("trip_id", "split")


def trips_partitioned_by_zone(spark: SparkSession, base: str, n: int = 16) -> DataFrame:
    """Trips stored in ``n`` folders by a hash of the pickup zone, with the bucket number.

    All trips of one zone share a bucket. The write uses a rebalance on the bucket column:
    adaptive execution splits an oversized bucket (the airport zone) over several tasks and
    files inside the same folder and merges small ones, so no task writes a hot zone alone.
    """
    trips = read_table(spark, base, "trips")
    bucketed = trips.withColumn("bucket", hash_bucket(n, "PULocationID").cast("int"))
    out = work_dir(spark, "trips_partitioned_by_zone", table_path(base, "trips")) + f"/n={n}"
    return stored_copy(bucketed.hint("rebalance", "bucket"), out, ["bucket"]).select(*TRIP_COLUMNS, "bucket")


def trips_partitioned_by_expr(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Trip ids placed so that partition i holds exactly the rows with bucket i, where
    bucket = pickup zone id mod n (null ids in bucket 0)."""
    trips = read_table(spark, base, "trips").select("trip_id", "PULocationID")
    return partition_by_expr(trips, n, modulo_bucket(F.col("PULocationID"), n))


def trip_partition_profile(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Rows and key range per bucket of pickup zone id mod n."""
    trips = read_table(spark, base, "trips")
    return partition_profile(trips, modulo_bucket(F.col("PULocationID"), n), "PULocationID")
