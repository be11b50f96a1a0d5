"""The fare-model jobs: prepare, tune, train, the daily run that chains them, and the
studies and scoring built on their stored outputs.

Every stage reads its inputs from storage and writes its outputs with ``overwrite``: a
stage that stopped part-way is simply run again, a finished stage rerun replaces its
output, and no stage ever appends. All randomness is keyed on ``trip_id`` with fixed seeds,
so a rerun reproduces the same splits, folds, parameters and model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.keyed import reduce_all
from tripkit.operators.layout import persist_reuse
from tripkit.operators.sampling import sample_bernoulli, train_test_split, unit_hash
from tripkit.plans import fare_model as M
from tripkit.plans.fare_rows import FEATURE_COLUMNS, LABEL, request_rows, training_rows
from tripkit.plans.trips import MODEL_BOUNDS, TripBounds
from tripkit.session import is_complete, work_dir
from tripkit.sources.export import spread
from tripkit.sources.tables import (
    TRIPS_SCHEMA, literal_table, load, parquet_scan, parquet_sink, read_table, stored_copy, table_path,
)

SPLIT_SEED = 42
TUNE_SAMPLE_SEED = 1017
FOLD_SEED = 2029
SPLIT_WEIGHTS = {"train": 0.8, "test": 0.2}
# The tuning grid, in the order ties are broken: (elastic-net mixing alpha, penalty strength).
TUNING_GRID = [(0.3, 0.03), (0.3, 0.05), (0.5, 0.03), (0.5, 0.05)]


@dataclass(frozen=True)
class FarePaths:
    """Where the fare jobs keep their outputs under one root folder."""

    root: str

    @property
    def splits(self) -> str:
        return f"{self.root}/splits"

    @property
    def train(self) -> str:
        return f"{self.splits}/split=train"

    @property
    def test(self) -> str:
        return f"{self.splits}/split=test"

    @property
    def tuning_sample(self) -> str:
        return f"{self.root}/tuning_sample"

    @property
    def tuning(self) -> str:
        return f"{self.root}/tuning"

    @property
    def params(self) -> str:
        """The one place the best alpha and reg_param are stored and read from."""
        return f"{self.root}/params"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def train_sums(self) -> str:
        return f"{self.root}/train_sums"

    @property
    def predictions(self) -> str:
        return f"{self.root}/predictions"

    @property
    def quotes(self) -> str:
        return f"{self.root}/quotes"

    @property
    def roundtrip_model(self) -> str:
        return f"{self.root}/roundtrip_model"

    @property
    def study(self) -> str:
        return f"{self.root}/study"


# Stage 1 --------------------------------------------------------------------------------

def fare_prepare(trips: DataFrame, paths: FarePaths, seed: int = SPLIT_SEED,
                 bounds: TripBounds = MODEL_BOUNDS) -> DataFrame:
    """Training rows split 80/20 by a keyed draw on trip id, stored as two Parquet splits.

    One pass writes both: the split is the partition column, so ``split=train`` and
    ``split=test`` are separate Parquet folders, and ``overwrite`` replaces both on rerun.
    """
    rows = train_test_split(training_rows(trips, bounds), SPLIT_WEIGHTS, seed, key=["trip_id"])
    return stored_copy(rows, paths.splits, ["split"]).select(*FEATURE_COLUMNS, LABEL, "split")


# Stage 2 --------------------------------------------------------------------------------

def cross_validate(sample: DataFrame, grid, folds: int, max_iter: int, parallelism: int = 4) -> list[float]:
    """Mean held-out RMSE of the penalised model for each (alpha, reg_param) in ``grid``.

    ``sample`` carries a ``fold`` column. The features of every fold are fitted on that
    fold's training part (the other folds) from one aggregation pass, and shared by every
    grid point, since they do not depend on the penalty. The grid points are fitted
    concurrently, on weighted rows that stand for the training part, and all of them are scored on the
    held-out fold in a single pass. A fold without rows (possible only for tiny inputs) is left out of the mean.
    """
    cores = sample.sparkSession.sparkContext.defaultParallelism
    with persist_reuse(M.category_sums(sample, ["fold"]).coalesce(cores)) as sums:  # small, and read by every fit
        return _cross_validate(sample, M.weighted_rows(sums, ["fold"]), grid, folds, max_iter, parallelism)


def _cross_validate(sample: DataFrame, weighted: DataFrame, grid, folds: int, max_iter: int, parallelism: int) -> list[float]:
    totals = [0.0] * len(grid)
    scored_folds = 0
    fold_features = M.fold_feature_models(sample, folds)
    for fold in range(folds):
        fit_part = weighted.filter(F.col("fold") != fold)
        held = sample.filter(F.col("fold") == fold)
        features = fold_features[fold]
        fit_x = features.transform(fit_part).select(M.FEATURES, LABEL, M.WEIGHT).persist()
        try:
            def fit(point):
                alpha, reg = point
                return M.regression(alpha, reg, max_iter).setWeightCol(M.WEIGHT).fit(fit_x)
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                models = list(pool.map(fit, grid))
            scored = features.transform(held).select(M.FEATURES, LABEL)
            for i, model in enumerate(models):
                scored = model.setPredictionCol(f"__p{i}").transform(scored)
            y = F.col(LABEL)
            errors = scored.agg(*[F.sqrt(F.avg((y - F.col(f"__p{i}")) * (y - F.col(f"__p{i}")))).alias(f"e{i}")
                                  for i in range(len(grid))]).first()
            if errors["e0"] is not None:
                scored_folds += 1
                for i in range(len(grid)):
                    totals[i] += float(errors[f"e{i}"])
        finally:
            fit_x.unpersist()
    if not scored_folds:
        raise ValueError("cross-validation needs at least one non-empty fold")
    return [t / scored_folds for t in totals]


def fare_tune(spark: SparkSession, paths: FarePaths, fraction: float = 0.1, folds: int = 5,
              max_iter: int = 30, grid=TUNING_GRID, parallelism: int = 4) -> DataFrame:
    """Cross-validate the penalised model over the grid on a keyed sample of the train split.

    The sample and its fold numbers are drawn from trip ids and written once, so every fold
    fit reads the same stored rows. The best setting (lowest mean RMSE, ties to the earlier
    grid point) is stored at ``paths.params``.
    """
    train = parquet_scan(spark, paths.train)
    reduce_all(train, LABEL, when_empty="the train split has no rows: no usable trips in the period").first()
    sample = sample_bernoulli(train, fraction, TUNE_SAMPLE_SEED, key=["trip_id"])
    sample = sample.withColumn("fold", F.floor(unit_hash(FOLD_SEED, "trip_id") * folds).cast("int"))
    parquet_sink(sample, paths.tuning_sample)
    stored = parquet_scan(spark, paths.tuning_sample)
    metrics = cross_validate(stored, grid, folds, max_iter, parallelism)
    best = min(range(len(metrics)), key=lambda i: (metrics[i], i))
    table = literal_table(
        spark, [(float(a), float(r), float(m), i == best) for i, ((a, r), m) in enumerate(zip(grid, metrics))],
        "alpha double, reg_param double, mean_rmse double, best boolean")
    parquet_sink(table.coalesce(1), paths.tuning)
    parquet_sink(table.filter("best").select("alpha", "reg_param").coalesce(1), paths.params)
    return parquet_scan(spark, paths.tuning)


def stored_params(spark: SparkSession, paths: FarePaths) -> tuple[float, float]:
    row = parquet_scan(spark, paths.params).first()
    return float(row["alpha"]), float(row["reg_param"])


# Stage 3 --------------------------------------------------------------------------------

def fit_on_train(spark: SparkSession, paths: FarePaths, alpha: float, reg: float, max_iter: int, sums_path: str) -> PipelineModel:
    """The penalised model fitted on the train split, whose sums per set of categories are stored at ``sums_path``."""
    train = parquet_scan(spark, paths.train)
    sums = stored_copy(M.category_sums(train), sums_path)
    return M.fit_penalised(train, M.weighted_rows(sums), alpha, reg, max_iter)


def fit_and_store(spark: SparkSession, paths: FarePaths, max_iter: int = 50) -> PipelineModel:
    """Fit features and the penalised model on the train split with the stored setting,
    save the whole pipeline (overwriting), reload it, and write the saved copy's
    predictions for the test split; returns the reloaded model."""
    alpha, reg = stored_params(spark, paths)
    model = fit_on_train(spark, paths, alpha, reg, max_iter, paths.train_sums)
    model.write().overwrite().save(paths.model)
    saved = PipelineModel.load(paths.model)
    predictions = M.score(saved, parquet_scan(spark, paths.test), ["trip_distance", "day_of_week", LABEL])
    parquet_sink(predictions, paths.predictions)
    return saved


def fare_train(spark: SparkSession, paths: FarePaths, max_iter: int = 50) -> DataFrame:
    """Train, save and score (see ``fit_and_store``); returns the stored predictions."""
    fit_and_store(spark, paths, max_iter)
    return parquet_scan(spark, paths.predictions)


def fare_daily(spark: SparkSession, trips_path: str, out_dir: str, bounds: TripBounds = MODEL_BOUNDS) -> DataFrame:
    """Prepare, tune and train in order from raw trips at ``trips_path`` into ``out_dir``,
    then summarise the stored result: split sizes, the setting, and RMSE and R squared of
    the saved model on each split (test metrics from the stored predictions)."""
    paths = FarePaths(out_dir)
    trips = load(spark, trips_path, TRIPS_SCHEMA)
    fare_prepare(trips, paths, bounds=bounds)
    fare_tune(spark, paths)
    saved = fit_and_store(spark, paths)
    return fare_summary(spark, paths, saved)


def fare_summary(spark: SparkSession, paths: FarePaths, saved: PipelineModel | None = None) -> DataFrame:
    """Split sizes, the stored setting, and RMSE and R squared of the saved model per split
    (the train metrics come from the stored sums, the test metrics from the stored predictions)."""
    saved = saved or PipelineModel.load(paths.model)
    train = M.weighted_rows(parquet_scan(spark, paths.train_sums))
    train_m = M.weighted_metrics(M.score(saved, train, [LABEL, M.WEIGHT])).first()
    test_m = M.regression_metrics(parquet_scan(spark, paths.predictions)).first()
    alpha, reg = stored_params(spark, paths)
    row = (int(train_m["rows"]), int(test_m["rows"]), alpha, reg, float(train_m["rmse"]), float(test_m["rmse"]),
           float(train_m["r2"]), float(test_m["r2"]))
    return literal_table(spark, [row], "train_rows bigint, test_rows bigint, alpha double, reg_param double, "
                                        "train_rmse double, test_rmse double, train_r2 double, test_r2 double")


def ensure_trained(spark: SparkSession, trips_path: str, paths: FarePaths) -> None:
    """Run the daily job unless its saved model and predictions are already stored."""
    if not (is_complete(spark, paths.predictions) and is_complete(spark, paths.params)):
        fare_daily(spark, trips_path, paths.root)


def ensure_tuned(spark: SparkSession, trips_path: str, paths: FarePaths) -> None:
    """Prepare and tune unless the splits and the stored setting already exist."""
    if not (is_complete(spark, paths.splits) and is_complete(spark, paths.params)):
        fare_prepare(load(spark, trips_path, TRIPS_SCHEMA), paths)
        fare_tune(spark, paths)


# Studies and scoring -----------------------------------------------------------------------

def fare_model_study(spark: SparkSession, trips: DataFrame, out_dir: str) -> DataFrame:
    """Distance-only against six-feature unpenalised fits, RMSE and R squared per split.

    The six-feature model is saved with its features, reloaded, and the reloaded copy
    scores the test split.
    """
    paths = FarePaths(out_dir)
    fare_prepare(trips, paths)
    test = parquet_scan(spark, paths.test)
    with persist_reuse(parquet_scan(spark, paths.train)) as train:
        results = []
        line = M.fit_distance_line(train)
        for split, rows in (("train", train), ("test", test)):
            results.append(M.regression_metrics(M.score(line, rows, [LABEL]))
                           .select(F.lit("distance").alias("model"), F.lit(split).alias("split"), "*"))
        full = M.fit_least_squares(train)
        full.write().overwrite().save(paths.study)
        reloaded = PipelineModel.load(paths.study)
        results.append(M.regression_metrics(M.score(full, train, [LABEL]))
                       .select(F.lit("full").alias("model"), F.lit("train").alias("split"), "*"))
        results.append(M.regression_metrics(M.score(reloaded, test, [LABEL]))
                       .select(F.lit("full").alias("model"), F.lit("test").alias("split"), "*"))
        out = results[0]
        for r in results[1:]:
            out = out.unionByName(r)
        return literal_table(spark, out.collect(), out.schema)


def fare_model_roundtrip(spark: SparkSession, paths: FarePaths, max_iter: int = 50) -> DataFrame:
    """Fit the penalised pipeline on the train split, save it (overwriting), reload it, and
    score the test rows with both copies side by side."""
    alpha, reg = stored_params(spark, paths)
    model = fit_on_train(spark, paths, alpha, reg, max_iter, f"{paths.root}/roundtrip_sums")
    model.write().overwrite().save(paths.roundtrip_model)
    reloaded = PipelineModel.load(paths.roundtrip_model)
    test = parquet_scan(spark, paths.test).select("trip_id", *FEATURE_COLUMNS, LABEL)
    before = model.transform(test).select("trip_id", *FEATURE_COLUMNS, LABEL,
                                          F.col("prediction").alias("prediction_before"))
    after = reloaded.transform(before)
    return after.select("trip_id", "prediction_before", F.col("prediction").alias("prediction_after"))


def score_requests(spark: SparkSession, requests: DataFrame, paths: FarePaths) -> DataFrame:
    """Quote every request with the saved fare model and store the quotes.

    Unseen or null zones use the shared unseen slot; a null passenger count or distance
    gives a null quote.
    """
    saved = PipelineModel.load(paths.model)
    quotes = M.score(saved, request_rows(requests), ["request_id"])
    parquet_sink(quotes, paths.quotes)
    return parquet_scan(spark, paths.quotes)


def residuals_by_zone(spark: SparkSession, paths: FarePaths) -> DataFrame:
    """Test rows, mean residual (total minus prediction) and RMSE of the saved model per
    pickup zone: where the model over- or under-prices. A null zone is its own row."""
    saved = PipelineModel.load(paths.model)
    scored = M.score(saved, parquet_scan(spark, paths.test), ["pickup_location_id", LABEL])
    residual = F.col(LABEL) - F.col("prediction")
    return scored.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(residual).alias("mean_residual"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"))


def elastic_net_summary(spark: SparkSession, paths: FarePaths, max_iter: int = 50) -> DataFrame:
    """Fit the penalised model with the stored setting and describe the fit on train rows."""
    alpha, reg = stored_params(spark, paths)
    sums_path = f"{paths.root}/elastic_net_sums"
    model = fit_on_train(spark, paths, alpha, reg, max_iter, sums_path)
    lr = model.stages[-1]
    coef = lr.coefficients.toArray()
    train = M.weighted_rows(parquet_scan(spark, sums_path))
    m = M.weighted_metrics(M.score(model, train, [LABEL, M.WEIGHT])).first()
    row = (alpha, reg, int(lr.summary.totalIterations), int(m["rows"]), float(m["rmse"]), float(m["r2"]),
           float(lr.intercept), int(len(coef)), int((coef != 0).sum()))
    return literal_table(spark, [row], "alpha double, reg_param double, iterations int, rows bigint, rmse double, "
                                        "r2 double, intercept double, features int, nonzero_coefficients int")


# Entry points over a folder of tables --------------------------------------------------------

def _paths(spark: SparkSession, base: str) -> FarePaths:
    return FarePaths(work_dir(spark, "fare", table_path(base, "trips"), versioned=True))


def _rows(spark: SparkSession, base: str) -> DataFrame:
    return training_rows(read_table(spark, base, "trips"))


def fare_prepare_job(spark: SparkSession, base: str) -> DataFrame:
    """Stored 80/20 split of the training rows."""
    return fare_prepare(read_table(spark, base, "trips"), _paths(spark, base))


def fare_tune_job(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated grid over the penalised model; prepares the splits first if needed."""
    paths = _paths(spark, base)
    if not is_complete(spark, paths.splits):
        fare_prepare(read_table(spark, base, "trips"), paths)
    return fare_tune(spark, paths)


def fare_train_job(spark: SparkSession, base: str) -> DataFrame:
    """Tuned model fitted on train and scored on test; earlier stages run first if needed."""
    paths = _paths(spark, base)
    ensure_tuned(spark, table_path(base, "trips"), paths)
    return fare_train(spark, paths)


def fare_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole daily run over ``trips`` and its summary row."""
    return fare_daily(spark, table_path(base, "trips"), _paths(spark, base).root)


def fare_model_study_query(spark: SparkSession, base: str) -> DataFrame:
    """Distance-only against six-feature fits on the train and test splits."""
    return fare_model_study(spark, read_table(spark, base, "trips"),
                            work_dir(spark, "fare_study", table_path(base, "trips")))


def fare_model_roundtrip_query(spark: SparkSession, base: str) -> DataFrame:
    """Predictions of a fitted model and of its saved-and-reloaded copy on the test rows."""
    paths = _paths(spark, base)
    ensure_tuned(spark, table_path(base, "trips"), paths)
    return fare_model_roundtrip(spark, paths)


def score_fare_requests(spark: SparkSession, base: str) -> DataFrame:
    """A fare quote for every request, from the saved tuned model."""
    paths = _paths(spark, base)
    ensure_trained(spark, table_path(base, "trips"), paths)
    return score_requests(spark, read_table(spark, base, "fare_requests"), paths)


def fare_residuals_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup zone, how far the saved fare model's test predictions are off."""
    paths = _paths(spark, base)
    ensure_trained(spark, table_path(base, "trips"), paths)
    return residuals_by_zone(spark, paths)


def fare_elastic_net(spark: SparkSession, base: str) -> DataFrame:
    """Summary of the penalised six-feature model with the tuned setting."""
    paths = _paths(spark, base)
    ensure_tuned(spark, table_path(base, "trips"), paths)
    return elastic_net_summary(spark, paths)


def fare_training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw trips reduced to the six model features and the total."""
    return training_rows(read_table(spark, base, "trips"), keep_id=False)


def zone_category_index(spark: SparkSession, base: str) -> DataFrame:
    """Frequency index of each categorical model input value."""
    return M.category_index(_rows(spark, base))


def fare_feature_scales(spark: SparkSession, base: str) -> DataFrame:
    """Mean and sample deviation of each numeric model input."""
    return M.feature_scales(_rows(spark, base))


def fare_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each training row's model input vector (one-hot blocks and scaled numbers), kept sparse."""
    rows = spread(_rows(spark, base))
    return M.fit_features(rows).transform(rows).select("trip_id", M.FEATURES, LABEL)


def fare_distance_regression(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares line of total on distance over all training rows, with its fit."""
    return M.distance_line(_rows(spark, base))


def score_distance_scenarios(spark: SparkSession, base: str,
                             distances=(1.1, 5.5, 10.5, 30.0)) -> DataFrame:
    """Totals the distance-only line predicts for a few given distances."""
    line = M.distance_line(_rows(spark, base))
    scenarios = line.select("slope", "intercept",
                            F.explode(F.array(*[F.lit(float(d)) for d in distances])).alias("trip_distance"))
    return scenarios.select("trip_distance", (F.col("intercept") + F.col("slope") * F.col("trip_distance")).alias("prediction"))


def fare_full_regression(spark: SparkSession, base: str) -> DataFrame:
    """Fitted totals of the unpenalised six-feature model for every training row.

    The fit makes several passes, so the training rows are stored once and read back.
    """
    rows = stored_copy(spread(_rows(spark, base)), f"{_paths(spark, base).root}/training_rows")
    return M.score(M.fit_least_squares(rows), rows, ["trip_id", LABEL])


