import tempfile

from pyspark.sql import functions as F

from tripkit.functions.labels import register_lookup_function, register_payment_label
from tripkit.operators.layout import hash_bucket, partition_profile, persist_reuse
from tripkit.plans import jobs as J
from tripkit.plans import trips as T
from tripkit.sources.tables import (
    TRIPS_SCHEMA, ZONES_SCHEMA, csv_scan, literal_table, load, parquet_scan, parquet_sink, read_table,
    sql_over_views, table_path, text_scan,
)


def test_csv_round_trip_with_fixed_schema(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tripkit-csv-") + "/trips.csv"
    trips = read_table(spark, sf001, "trips")
    trips.write.option("header", True).csv(folder)
    back = csv_scan(spark, folder, TRIPS_SCHEMA)
    assert [f.dataType for f in back.schema] == [f.dataType for f in TRIPS_SCHEMA]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, trips.collect()), key=repr)
    assert load(spark, folder, TRIPS_SCHEMA).count() == trips.count()


def test_report_job_reads_csv_input(spark, sf001):
    root = tempfile.mkdtemp(prefix="tripkit-csv-job-")
    read_table(spark, sf001, "trips").write.option("header", True).csv(f"{root}/trips.csv")
    read_table(spark, sf001, "zones").write.option("header", True).csv(f"{root}/zones.csv")
    clean = J.trip_report(spark, f"{root}/trips.csv", f"{root}/zones.csv", f"{root}/out")
    expected = T.clean_trips(T.enrich_zones(read_table(spark, sf001, "trips"), read_table(spark, sf001, "zones")))
    assert clean.count() == expected.count()


def test_text_scan_and_parquet_sink(spark):
    root = tempfile.mkdtemp(prefix="tripkit-text-")
    with open(f"{root}/lines.txt", "w", encoding="utf-8") as f:
        f.write("a,1\r\nb,2\r\n\r\n")
    lines = text_scan(spark, f"{root}/lines.txt")
    assert lines.count() == 3
    parquet_sink(lines, f"{root}/out")
    parquet_sink(lines, f"{root}/out")
    assert parquet_scan(spark, f"{root}/out").count() == 3
    parquet_sink(lines.withColumn("k", F.length("value")), f"{root}/parts", partition_by=["k"])
    assert parquet_scan(spark, f"{root}/parts").filter("k = 0").count() == 1


def test_literal_table_may_be_empty(spark):
    assert literal_table(spark, [], ZONES_SCHEMA).count() == 0
    zones = literal_table(spark, [(1, "B", "Z", None)], ZONES_SCHEMA)
    assert zones.first()["Zone"] == "Z"


def test_sql_over_views_and_registered_lookup(spark, sf001):
    name = register_payment_label(spark, "payment_label_test")
    out = sql_over_views(spark, f"SELECT {name}(payment_type) AS label, COUNT(*) AS n FROM t GROUP BY 1",
                         t=read_table(spark, sf001, "trips"))
    labels = {r["label"] for r in out.collect()}
    assert "Cash" in labels and None in labels
    register_lookup_function(spark, "weekday_ordinal_test", {"Sunday": 0, "Monday": 1}, "STRING", "INT")
    assert spark.sql("SELECT weekday_ordinal_test('Monday') AS o").first()["o"] == 1


def test_partition_by_key_and_profile(spark, sf001):
    trips = read_table(spark, sf001, "trips")
    laid = trips.repartition(5, "PULocationID").withColumn("bucket", hash_bucket(5, "PULocationID"))
    per_key = laid.select("PULocationID", F.spark_partition_id().alias("p")).groupBy("PULocationID").agg(
        F.countDistinct("p").alias("n"))
    assert per_key.filter("n > 1").count() == 0
    profile = partition_profile(laid, F.spark_partition_id(), "PULocationID")
    assert profile.agg(F.sum("rows")).first()[0] == trips.count()
    with persist_reuse(trips.select("trip_id")) as cached:
        assert cached.count() == cached.count() == trips.count()
    assert table_path(sf001, "trips").endswith("trips.parquet")


def test_work_dir_is_stable_and_versioned_for_changed_inputs(spark):
    import os
    import time

    from tripkit.session import work_dir
    root = tempfile.mkdtemp(prefix="tripkit-wd-")
    path = os.path.join(root, "t.parquet")
    with open(path, "w") as f:
        f.write("a")
    a = work_dir(spark, "job", path, versioned=True)
    assert a == work_dir(spark, "job", path, versioned=True)
    time.sleep(0.01)
    with open(path, "w") as f:
        f.write("bb")
    assert work_dir(spark, "job", path, versioned=True) != a
    assert work_dir(spark, "job", path) == work_dir(spark, "job", path)
