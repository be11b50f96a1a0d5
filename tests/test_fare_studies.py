"""The backtest and the fare ranges over the sample trips."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripkit.plans import fare_model, fare_studies, fare_sums
from tripkit.plans.fare_jobs import FarePaths
from tripkit.plans.fare_rows import training_rows
from tripkit.session import work_dir
from tripkit.sources.tables import read_table, table_path


def test_backtest_uses_earlier_months_only(spark, sf01, tmp_path):
    rows = {r["month"]: r for r in fare_studies.fare_backtest_job(spark, sf01).collect()}
    months = fare_studies.BACKTEST_MONTHS
    assert list(rows) == months
    assert all(r["model_rmse"] <= 1.1 * r["line_rmse"] for r in rows.values() if r["train_rows"] >= 10_000)
    trips = read_table(spark, sf01, "trips")
    trips.filter("tpep_pickup_datetime < '2021-04-01'").write.option("header", True).csv(f"{tmp_path}/trips.csv")
    early = fare_studies.fare_backtest(spark, f"{tmp_path}/trips.csv", f"{tmp_path}/out").collect()
    assert [r["month"] for r in early] == months[:2]
    for r in early:
        assert all(math.isclose(float(a), float(b), rel_tol=1e-6) for a, b in zip(r[1:], rows[r["month"]][1:]))
    all_rows = training_rows(trips, month=True)
    before, now = all_rows.filter("month < '2021-02-01'").toPandas(), all_rows.filter("month = '2021-02-01'").toPandas()
    x, y = before.trip_distance, before.total_amount
    slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
    off = now.total_amount - (y.mean() + slope * (now.trip_distance - x.mean()))
    assert rows[months[0]]["line_rmse"] == pytest.approx((off ** 2).mean() ** 0.5)


def test_fits_from_sums_equal_fits_from_rows(spark, sf01):
    rows = training_rows(read_table(spark, sf01, "trips"), month=True).filter("month < '2021-04-01'").cache()
    sums = fare_sums.monthly_sums(rows).toPandas()
    weights = [(dt.date(2021, 4, 1), *w) for w in fare_sums.fit_sums(sums, 0.3, 0.03)]
    later = training_rows(read_table(spark, sf01, "trips"), month=True).filter("month = '2021-04-01'")
    ours = fare_sums.predicted(later, spark.createDataFrame(weights, fare_sums.MODEL_SCHEMA))
    both = fare_model.score(fare_model.fare_pipeline(0.3, 0.03, 500).fit(rows), ours.withColumnRenamed("prediction", "ours"), ["ours"])
    off = both.agg(F.max(F.abs(F.col("ours") - F.col("prediction"))).alias("most"), F.count(F.lit(1)).alias("rows")).first()
    assert off["rows"] == later.count() and off["most"] < 0.05
    rows.unpersist()


def test_ranges_hold_four_of_five_totals(spark, sf01):
    ranges = fare_studies.fare_range_job(spark, sf01)
    figures = ranges.agg(F.avg(F.expr("int(total_amount between low and high)")).alias("held"), F.avg(F.expr("high - low")).alias("width"),
                         F.count_if(F.expr("low <= high and low > -1e9 and high < 1e9")).alias("right"), F.count(F.lit(1)).alias("rows")).first()
    paths = FarePaths(work_dir(spark, "fare", table_path(sf01, "trips"), versioned=True))
    low, high = spark.read.parquet(paths.train).approxQuantile("total_amount", [0.1, 0.9], 0.001)
    assert abs(figures["held"] - 0.8) < 0.03 and figures["width"] <= (high - low) / 2 and figures["right"] == figures["rows"]
    requests, asked = spark.read.parquet(f"{paths.root}/ranges/requests"), read_table(spark, sf01, "fare_requests")
    unknown = asked.filter("passenger_count is null or trip_distance is null").count()
    assert requests.count() == asked.count() and requests.filter("low is null and high is null").count() == unknown
