import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripkit.plans import fare_jobs as J
from tripkit.plans import fare_model as M
from tripkit.plans.fare_rows import training_rows
from tripkit.sources.tables import parquet_scan, read_table, table_path


@pytest.fixture(scope="module")
def daily(spark, sf001):
    out = tempfile.mkdtemp(prefix="tripkit-fare-")
    summary = J.fare_daily(spark, table_path(sf001, "trips"), out).first()
    return out, summary


def test_daily_summary_is_consistent(spark, sf001, daily):
    out, s = daily
    paths = J.FarePaths(out)
    n = training_rows(read_table(spark, sf001, "trips")).count()
    assert s["train_rows"] + s["test_rows"] == n
    stored = M.regression_metrics(parquet_scan(spark, paths.predictions)).first()
    assert math.isclose(stored["rmse"], s["test_rmse"], rel_tol=1e-9)
    assert math.isclose(stored["r2"], s["test_r2"], rel_tol=1e-9)
    assert (s["alpha"], s["reg_param"]) in J.TUNING_GRID


def test_tuning_table_has_one_best_row(spark, daily):
    out, s = daily
    rows = parquet_scan(spark, J.FarePaths(out).tuning).collect()
    assert len(rows) == 4 and sum(r["best"] for r in rows) == 1
    assert all(r["mean_rmse"] > 0 and math.isfinite(r["mean_rmse"]) for r in rows)
    best = min(rows, key=lambda r: (r["mean_rmse"], J.TUNING_GRID.index((r["alpha"], r["reg_param"]))))
    assert best["best"] and (best["alpha"], best["reg_param"]) == (s["alpha"], s["reg_param"])


def test_rerun_after_a_stop_gives_the_same_results(spark, sf001, daily):
    out, s = daily
    again = tempfile.mkdtemp(prefix="tripkit-fare-restart-")
    paths = J.FarePaths(again)
    J.fare_prepare(read_table(spark, sf001, "trips"), paths)
    J.fare_prepare(read_table(spark, sf001, "trips"), paths)
    second = J.fare_daily(spark, table_path(sf001, "trips"), again).first()
    assert second.asDict() == pytest.approx(s.asDict(), rel=1e-9)
    assert parquet_scan(spark, paths.train).count() == s["train_rows"]


def test_penalised_model_is_close_to_least_squares_on_test(spark, daily):
    out, _ = daily
    paths = J.FarePaths(out)
    lsq = M.fit_least_squares(parquet_scan(spark, paths.train))
    lsq_rmse = M.regression_metrics(M.score(lsq, parquet_scan(spark, paths.test), [M.LABEL])).first()["rmse"]
    tuned_rmse = M.regression_metrics(parquet_scan(spark, paths.predictions)).first()["rmse"]
    assert tuned_rmse <= 1.05 * lsq_rmse


def test_roundtrip_predictions_agree(spark, daily):
    out, _ = daily
    rows = J.fare_model_roundtrip(spark, J.FarePaths(out)).collect()
    assert rows
    for r in rows:
        assert math.isclose(r["prediction_before"], r["prediction_after"], rel_tol=1e-12, abs_tol=1e-12)


def test_request_quotes(spark, daily):
    out, _ = daily
    requests = spark.createDataFrame(
        [(1, "2021-03-01 08:00:00", 132, 1, 1, 3.0), (2, "2021-03-01 08:00:00", 132, 1, 1, 3.0),
         (3, "2021-03-01 08:00:00", None, 266, 1, 3.0), (4, "2021-03-01 08:00:00", 1, 1, None, 3.0),
         (5, "2021-03-01 08:00:00", 1, 1, 2, None)],
        "request_id bigint, requested_at string, PULocationID int, DOLocationID int, passenger_count int, trip_distance double"
    ).withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz"))
    quotes = {r["request_id"]: r["prediction"] for r in J.score_requests(spark, requests, J.FarePaths(out)).collect()}
    assert quotes[1] == quotes[2] and quotes[1] is not None
    assert quotes[3] is not None and math.isfinite(quotes[3])
    assert quotes[4] is None and quotes[5] is None


def test_study_distance_train_matches_closed_form(spark, sf001):
    out = tempfile.mkdtemp(prefix="tripkit-study-")
    study = {(r["model"], r["split"]): r for r in J.fare_model_study(spark, read_table(spark, sf001, "trips"), out).collect()}
    train = parquet_scan(spark, J.FarePaths(out).train)
    closed = M.distance_line(train).first()
    assert math.isclose(study[("distance", "train")]["rmse"], closed["rmse"], rel_tol=1e-6)
    assert math.isclose(study[("distance", "train")]["r2"], closed["r2"], rel_tol=1e-6)
    assert study[("full", "train")]["rmse"] <= study[("distance", "train")]["rmse"] + 1e-9
    assert os.path.isdir(os.path.join(out, "study"))


def test_residuals_by_zone_add_up(spark, daily):
    out, summary = daily
    paths = J.FarePaths(out)
    by_zone = J.residuals_by_zone(spark, paths).collect()
    assert sum(r["trips"] for r in by_zone) == summary["test_rows"]
    total_sq = sum(r["rmse"] ** 2 * r["trips"] for r in by_zone)
    assert math.isclose((total_sq / summary["test_rows"]) ** 0.5, summary["test_rmse"], rel_tol=1e-9)


def test_cross_validation_skips_an_empty_fold(spark, daily):
    out, _ = daily
    sample = parquet_scan(spark, J.FarePaths(out).train).withColumn(
        "fold", (F.col("trip_id") % 2).cast("int"))
    metrics = J.cross_validate(sample, J.TUNING_GRID[:2], folds=3, max_iter=10, parallelism=2)
    assert len(metrics) == 2 and all(m > 0 and math.isfinite(m) for m in metrics)
