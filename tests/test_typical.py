"""The robust model of fares and durations, on made-up trips with a known rule and on the sample tables."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tripkit.plans import typical
from tripkit.plans.fare_rows import training_rows
from tripkit.session import work_dir
from tripkit.sources.tables import read_table, table_path

ROW = "trip_distance double, pickup_time int, pickup_location_id int, dropoff_location_id int, passenger_count int, day_of_week string, cost double"


def test_rule_is_found_among_absurd_values(spark, tmp_path):
    def cost(distance, hour):
        return (3 + 2 * distance) * (1.5 if hour == 8 else 1.0)
    rows = [(d := 0.1 + k * 7 % 200 / 10, h := k % 5 + 5, k % 7, None, 1, "Monday", cost(d, h) if k % 11 else 5000.0) for k in range(6000)]
    typical.learn_typical(spark.createDataFrame(rows, ROW), "cost", str(tmp_path))
    asked = [(d, h, 99, 99, 1, "Sunday", 0.0) for d in (1.0, 5.0, 12.0) for h in (6, 8)] + [(None, 8, 1, 1, 1, "Monday", 0.0), (3.0, 8, 1, 1, None, "Monday", 0.0)]
    got = typical.with_typical(spark.createDataFrame(asked, ROW), str(tmp_path), "found").collect()
    assert len(got) == 8
    for r in got:
        if r["trip_distance"] is None or r["passenger_count"] is None:
            assert r["found"] is None
        else:
            assert r["found"] == pytest.approx(cost(r["trip_distance"], r["pickup_time"]), rel=0.08)


def test_few_trips_and_none(spark, tmp_path):
    row = spark.createDataFrame([(2.0, 8, 1, 1, 1, "Monday", 10.0)], ROW)
    typical.learn_typical(row, "cost", f"{tmp_path}/one")
    assert typical.with_typical(row, f"{tmp_path}/one", "found").first()["found"] == pytest.approx(10.0)
    typical.learn_typical(row.limit(0), "cost", f"{tmp_path}/none")
    assert typical.with_typical(row, f"{tmp_path}/none", "found").first()["found"] == 0.0


def test_durations_beat_the_line_on_later_trips(spark, sf01):
    rows = typical.trip_duration_job(spark, sf01)
    assert rows.filter("expected_minutes IS NULL OR expected_minutes < 0 OR isnan(expected_minutes)").isEmpty()
    trips = read_table(spark, sf01, "trips").filter("tpep_dropoff_datetime > tpep_pickup_datetime")
    taken = training_rows(trips).select("trip_id", "trip_distance").distinct()
    later = rows.join(taken, "trip_id")
    assert later.count() == rows.count() == rows.select("trip_id").distinct().count()
    earlier = training_rows(trips.filter("tpep_pickup_datetime < '2021-07-01'"), more=[
        F.expr("timestampdiff(SECOND, tpep_pickup_datetime, tpep_dropoff_datetime) / 60").alias("minutes")]).distinct()
    x, y = F.col("trip_distance"), F.col("minutes")
    line = earlier.agg((F.covar_pop(x, y) / F.var_pop(x)).alias("slope"), F.avg(x).alias("x"), F.avg(y).alias("y")).first()
    errors = later.agg(F.avg(F.abs(y - F.col("expected_minutes"))).alias("model"), F.avg(F.abs(y - line["y"] - line["slope"] * (x - line["x"]))).alias("line")).first()
    assert errors["model"] < 0.8 * errors["line"]
    out = work_dir(spark, "trip_duration", table_path(sf01, "trips"), table_path(sf01, "fare_requests"))
    requests, unknown = spark.read.parquet(f"{out}/requests"), "passenger_count IS NULL OR trip_distance IS NULL"
    assert requests.count() == read_table(spark, sf01, "fare_requests").count()
    assert requests.filter("expected_minutes IS NULL").count() == read_table(spark, sf01, "fare_requests").filter(unknown).count()


def test_the_better_fare_model_makes_the_quotes(spark, sf01, tmp_path):
    rows = typical.fare_upgrade(spark, table_path(sf01, "trips"), str(tmp_path), dt.date(2021, 6, 1))
    assert rows.filter("linear IS NULL OR upgrade IS NULL OR isnan(linear) OR isnan(upgrade)").isEmpty()
    chosen = spark.read.parquet(f"{tmp_path}/chosen").first()
    assert chosen["model"] == ("upgrade" if chosen["upgrade_rmse"] < chosen["linear_rmse"] else "linear")
    assert chosen["upgrade_mae"] < 0.95 * chosen["linear_mae"]
    requests = read_table(spark, sf01, "fare_requests")
    quotes = typical.quoted_fares(spark, requests, str(tmp_path))
    assert quotes.count() == requests.count()
    assert quotes.filter("total_amount IS NULL").count() == requests.filter("passenger_count IS NULL OR trip_distance IS NULL").count()


def test_upgrade_without_earlier_trips_says_so(spark, sf001, tmp_path):
    with pytest.raises(PySparkException, match="no usable trips"):
        typical.fare_upgrade(spark, table_path(sf001, "trips"), str(tmp_path), dt.date(2021, 1, 1))
