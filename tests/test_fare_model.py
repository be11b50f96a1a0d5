import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripkit.plans import fare_jobs as J
from tripkit.plans import fare_model as M
from tripkit.plans import fare_sql as S
from tripkit.plans.fare_rows import training_rows
from tripkit.sources.tables import read_table

CASES = [
    (J.fare_training_rows, S.FARE_TRAINING_ROWS_SQL),
    (J.fare_distance_regression, S.FARE_DISTANCE_REGRESSION_SQL),
    (J.score_distance_scenarios, S.SCORE_DISTANCE_SCENARIOS_SQL),
    (J.zone_category_index, S.ZONE_CATEGORY_INDEX_SQL),
    (J.fare_feature_scales, S.FARE_FEATURE_SCALES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_fare_query_matches_sql(spark, sf01, query, sql):
    assert_same_rows(query(spark, sf01), sf01, sql, rel=1e-7)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_fare_query_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql, rel=1e-7)


def test_category_index_agrees_with_the_fitted_indexer(spark, sf001):
    rows = training_rows(read_table(spark, sf001, "trips"))
    labels = M.fit_features(rows).stages[0].labelsArray
    index = M.category_index(rows)
    for feature, feature_labels in zip(M.CATEGORICAL, labels):
        got = [r["value"] for r in index.filter(F.col("feature") == feature).orderBy("index").collect()]
        assert got == list(feature_labels)


def test_text_ties_put_ten_before_nine(spark):
    rows = spark.createDataFrame([(10, 1, "Monday"), (9, 1, "Monday")],
                                 "pickup_location_id int, dropoff_location_id int, day_of_week string")
    got = {r["value"]: r["index"] for r in M.category_index(rows).filter("feature = 'pickup_location_id'").collect()}
    assert got == {"10": 0, "9": 1}


def test_full_regression_matches_numpy_least_squares(spark, sf001):
    rows = training_rows(read_table(spark, sf001, "trips"))
    model = M.fit_least_squares(rows)
    features = M.fit_features(rows)
    scored = model.transform(rows).select("trip_id", M.LABEL, "prediction")
    design = features.transform(rows).select(vector_to_array(M.FEATURES).alias("f"), M.LABEL)
    pdf = design.toPandas()
    a = np.column_stack([np.stack(pdf.f.values), np.ones(len(pdf))])
    coef, *_ = np.linalg.lstsq(a, pdf[M.LABEL].values, rcond=None)
    expected = np.sort(a @ coef)
    got = np.sort(np.array([r["prediction"] for r in scored.collect()]))
    assert np.allclose(got, expected, rtol=1e-8, atol=1e-8)


def test_distance_line_on_an_exact_line(spark):
    rows = spark.createDataFrame([(float(x), 2.5 + 3.0 * x) for x in range(1, 20)], "trip_distance double, total_amount double")
    r = M.distance_line(rows).first()
    assert math.isclose(r["slope"], 3.0) and math.isclose(r["intercept"], 2.5)
    assert r["rmse"] < 1e-6 and math.isclose(r["r2"], 1.0)


def test_scaled_numbers_divide_without_centring(spark, sf001):
    rows = training_rows(read_table(spark, sf001, "trips"))
    features = M.fit_features(rows)
    std = features.stages[3].std.toArray()
    first = features.transform(rows.limit(5)).select(vector_to_array("numeric_scaled").alias("s"),
                                                     *M.NUMERIC).collect()
    for r in first:
        for j, c in enumerate(M.NUMERIC):
            assert math.isclose(r["s"][j], r[c] / std[j], rel_tol=1e-12)


def test_unseen_and_null_values_share_the_extra_slot(spark, sf001):
    rows = training_rows(read_table(spark, sf001, "trips"))
    features = M.fit_features(rows)
    k = len(features.stages[0].labelsArray[0])
    odd = spark.createDataFrame([(1, None, 1, 1.0, 3, "Monday"), (1, 99999, 1, 1.0, 3, "Monday")],
                                "passenger_count int, pickup_location_id int, dropoff_location_id int, "
                                "trip_distance double, pickup_time int, day_of_week string")
    out = features.transform(odd).select(vector_to_array(M._onehot("pickup_location_id")).alias("v")).collect()
    for r in out:
        assert len(r["v"]) == k + 1 and r["v"][k] == 1.0 and sum(r["v"]) == 1.0


def test_fold_feature_models_equal_fitting_on_each_training_part(spark, sf001):
    from tripkit.operators.sampling import unit_hash
    rows = training_rows(read_table(spark, sf001, "trips"))
    sample = rows.withColumn("fold", F.floor(unit_hash(5, "trip_id") * 3).cast("int"))
    models = M.fold_feature_models(sample, 3)
    for fold, model in enumerate(models):
        part = sample.filter(F.col("fold") != fold)
        fitted = M.fit_features(part)
        assert [list(model.stages[i].labels) for i in range(3)] == [list(x) for x in fitted.stages[0].labelsArray]
        a = model.transform(sample).select(vector_to_array(M.FEATURES).alias("f")).collect()
        b = fitted.transform(sample).select(vector_to_array(M.FEATURES).alias("f")).collect()
        assert all(np.allclose(x["f"], y["f"], rtol=1e-12, atol=1e-12) for x, y in zip(a, b))


def test_constant_numeric_feature_scales_to_zero(spark):
    rows = spark.createDataFrame([(2, 1, 1, float(d), 8, "Monday", 10.0 + d) for d in range(1, 6)],
                                 "passenger_count int, pickup_location_id int, dropoff_location_id int, "
                                 "trip_distance double, pickup_time int, day_of_week string, total_amount double")
    scaled = M.fit_features(rows).transform(rows).select(vector_to_array("numeric_scaled").alias("s")).collect()
    assert all(r["s"][0] == 0.0 and r["s"][2] == 0.0 and r["s"][1] > 0 for r in scaled)
    model = M.fit_least_squares(rows)
    preds = sorted(r["prediction"] for r in model.transform(rows).collect())
    assert np.allclose(preds, [11.0, 12.0, 13.0, 14.0, 15.0])


def test_centred_numbers_change_the_intercept_only(spark, sf001):
    rows = training_rows(read_table(spark, sf001, "trips"))
    plain, centred = (M.fare_pipeline(0.3, 0.03, center=c).fit(rows) for c in (False, True))
    assert plain.stages[-1].intercept != pytest.approx(centred.stages[-1].intercept, rel=1e-3)
    both = M.score(centred, M.score(plain, rows, rows.columns).withColumnRenamed("prediction", "plain"), ["plain"]).collect()
    assert both and all(r["plain"] == pytest.approx(r["prediction"], rel=1e-3) for r in both)


def test_penalised_fit_needs_few_rows_however_many_trips_there_are(spark):
    rows = spark.range(6000).select(
        F.expr("int(id % 3)").alias("fold"), F.expr("int(id % 4)").alias("passenger_count"),
        F.expr("if(id % 7 = 0, null, int(id % 7))").alias("pickup_location_id"), F.expr("int(id % 5)").alias("dropoff_location_id"),
        F.expr("if(id % 2 = 0, 'Monday', 'Sunday')").alias("day_of_week"), F.expr("1 + (id * id % 997) / 50").alias("trip_distance"),
        F.expr("int(id * 31 % 24)").alias("pickup_time"),
        F.expr("3 + (id * id % 997) / 20 + id % 7 + (id * 37 % 101) / 25").alias(M.LABEL)).cache()
    sums = M.category_sums(rows, ["fold"]).cache()
    weighted = M.weighted_rows(sums, ["fold"])
    assert sums.count() == 210 and weighted.count() == 210 + 3 * 7
    part, weighted_part = rows.filter("fold != 1"), weighted.filter("fold != 1")
    from_rows = M.fare_pipeline(0.3, 0.03).fit(part)
    from_sums = M.fit_penalised(part, weighted_part, 0.3, 0.03)
    assert from_sums.stages[-1].intercept == pytest.approx(from_rows.stages[-1].intercept, rel=1e-6)
    assert np.allclose(from_sums.stages[-1].coefficients.toArray(), from_rows.stages[-1].coefficients.toArray(), rtol=1e-6, atol=1e-6)
    of_rows = M.regression_metrics(M.score(from_sums, part, [M.LABEL])).first()
    of_sums = M.weighted_metrics(M.score(from_sums, weighted_part, [M.LABEL, M.WEIGHT])).first()
    assert of_sums["rows"] == 4000 and of_sums.asDict() == pytest.approx(of_rows.asDict(), rel=1e-9)
