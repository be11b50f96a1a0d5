import math

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripkit.operators.layout import hash_bucket, partition_by_expr
from tripkit.operators.sampling import poisson_thresholds, sample_bernoulli, sample_replacement
from tripkit.plans import layout_queries as Q
from tripkit.plans import layout_sql as S
from tripkit.sources.tables import read_table


def test_trip_sample_keeps_whole_ids_and_ignores_partitioning(spark, sf01):
    trips = read_table(spark, sf01, "trips")
    a = sample_bernoulli(trips, 0.1, 5, key=["trip_id"])
    b = sample_bernoulli(trips.repartition(7), 0.1, 5, key=["trip_id"])
    assert sorted(r[0] for r in a.select("trip_id").collect()) == sorted(r[0] for r in b.select("trip_id").collect())
    kept = a.groupBy("trip_id").count()
    all_ = trips.groupBy("trip_id").count().withColumnRenamed("count", "all")
    assert kept.join(all_, "trip_id").filter(F.col("count") != F.col("all")).count() == 0
    n = trips.select("trip_id").distinct().count()
    k = a.select("trip_id").distinct().count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def test_trip_sample_query_is_repeatable(spark, sf001):
    first = sorted(r[0] for r in Q.trip_sample(spark, sf001).select("trip_id").collect())
    again = sorted(r[0] for r in Q.trip_sample(spark, sf001).select("trip_id").collect())
    assert first == again and first


def test_poisson_thresholds_cover_the_unit_interval():
    t = poisson_thresholds(0.7)
    assert abs(t[0] - math.exp(-0.7)) < 1e-15
    assert 1.0 - t[-1] < 2 ** -60
    assert all(a <= b for a, b in zip(t, t[1:]))


def test_bootstrap_sample_counts_and_draw_numbers(spark, sf01):
    out = Q.trip_bootstrap_sample(spark, sf01)
    n = read_table(spark, sf01, "trips").count()
    total = out.count()
    assert abs(total - 0.7 * n) <= 4 * math.sqrt(0.7 * n)
    again = Q.trip_bootstrap_sample(spark, sf01)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
    per_trip = out.groupBy("trip_id").agg(F.max("draw").alias("m"), F.count(F.lit(1)).alias("c"))
    assert per_trip.filter(F.col("m") > F.col("c")).count() == 0


def test_keyed_replacement_sample_mean(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    out = sample_replacement(df, 0.7, 3, key=["k"])
    total = out.count()
    assert abs(total - 14000) <= 4 * math.sqrt(14000)


def test_split_is_disjoint_complete_and_keyed(spark, sf01):
    split = Q.trip_train_test_split(spark, sf01)
    per_id = split.groupBy("trip_id").agg(F.countDistinct("split").alias("s"))
    assert per_id.filter(F.col("s") > 1).count() == 0
    n = per_id.count()
    train = split.filter(F.col("split") == "train").select("trip_id").distinct().count()
    assert abs(train / n - 0.8) <= 4 * math.sqrt(0.16 / n)
    from tripkit.plans.fare_rows import training_rows
    assert split.count() == training_rows(read_table(spark, sf01, "trips")).count()


def test_partitioned_by_zone_keeps_zone_together(spark, sf001):
    out = Q.trips_partitioned_by_zone(spark, sf001)
    assert out.count() == read_table(spark, sf001, "trips").count()
    per_zone = out.groupBy("PULocationID").agg(F.countDistinct("bucket").alias("b"))
    assert per_zone.filter(F.col("b") != 1).count() == 0
    layout = read_table(spark, sf001, "trips").repartition(16, "PULocationID").select(
        (F.spark_partition_id() == hash_bucket(16, "PULocationID")).alias("same"))
    assert layout.filter(~F.col("same")).count() == 0


def test_partitioned_by_expr_places_each_bucket_alone(spark, sf001):
    out = Q.trips_partitioned_by_expr(spark, sf001)
    mism = out.select((F.spark_partition_id() == F.col("bucket")).alias("ok")).filter(~F.col("ok")).count()
    assert mism == 0
    assert out.count() == read_table(spark, sf001, "trips").count()


def test_partition_by_expr_on_small_rows(spark):
    df = spark.createDataFrame([(k,) for k in [-3, 10, None, 7, 10, -8]], "k int")
    out = partition_by_expr(df, 2, F.coalesce(F.pmod("k", F.lit(2)), F.lit(0)))
    parts = sorted((r["pid"], r["k"]) for r in out.select(F.spark_partition_id().alias("pid"), "k").collect()
                   if r["k"] is not None)
    assert [k for p, k in parts if p == 0] == [-8, 10, 10]
    assert [k for p, k in parts if p == 1] == [-3, 7]


def test_partition_profile_matches_sql(spark, sf01):
    assert_same_rows(Q.trip_partition_profile(spark, sf01), sf01, S.TRIP_PARTITION_PROFILE_SQL)


def test_partition_profile_matches_sql_on_odd_rows(spark, odd):
    assert_same_rows(Q.trip_partition_profile(spark, odd), odd, S.TRIP_PARTITION_PROFILE_SQL)


def test_unit_hash_separates_keys_that_differ_only_in_null_position(spark):
    from tripkit.operators.sampling import unit_hash
    df = spark.createDataFrame([(None, 5), (5, None)], "a int, b int")
    u = [r[0] for r in df.select(unit_hash(7, "a", "b")).collect()]
    assert u[0] != u[1] and all(0 <= x < 1 for x in u)
