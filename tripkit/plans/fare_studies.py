"""Fare-model studies that keep what they learn: a month-by-month backtest and likely fare ranges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.plans import fare_model as M
from tripkit.plans import fare_sums as S
from tripkit.plans.fare_jobs import TUNING_GRID, FarePaths, fare_prepare, fit_on_train
from tripkit.plans.fare_rows import LABEL, request_rows, training_rows
from tripkit.plans.trips import MODEL_BOUNDS, TripBounds
from tripkit.session import is_complete, work_dir
from tripkit.sources.tables import (
    TRIPS_SCHEMA, literal_table, load, parquet_scan, parquet_sink, read_table, stored_copy, table_path,
)

BACKTEST_MONTHS = [dt.date(2021, month, 1) for month in range(2, 8)]
#: Groups of similar predictions that have a spread of their own.
BANDS = 40


def fare_backtest(spark: SparkSession, trips_path: str, out_dir: str, months: Sequence[dt.date] = BACKTEST_MONTHS,
                  bounds: TripBounds = MODEL_BOUNDS, penalty: tuple[float, float] = TUNING_GRID[0]) -> DataFrame:
    """Train on all months before each of ``months``, score that month, and compare with the distance line.

    Training starts at the first date of ``bounds``. ``trips_path`` may name monthly CSV files. Models are fitted from the stored
    sums of their months and saved under ``models``, by the month that they score into ``predictions``. Months without rows
    before or in them are left out.
    """
    rows = stored_copy(training_rows(load(spark, trips_path, TRIPS_SCHEMA), bounds, month=True), f"{out_dir}/rows", ["month"])
    sums = stored_copy(S.monthly_sums(rows), f"{out_dir}/sums").toPandas()
    sizes = sums[sums[S.CATEGORICAL].isna().all(axis=1)].set_index("month")["n"].to_dict()
    weights, lines = [], []
    for month in months:
        before = sums[sums["month"] < month]
        if len(before) and month in sizes:
            weights += [(month, *w) for w in S.fit_sums(before, *penalty)]
            lines.append((month, sum(n for m, n in sizes.items() if m < month), sizes[month], *map(float, S.distance_line(before))))
    models = stored_copy(literal_table(spark, weights, S.MODEL_SCHEMA), f"{out_dir}/models")
    lines = literal_table(spark, lines, "month date, train_rows bigint, test_rows bigint, start double, slope double")
    line = (F.col("start") + F.col("slope") * F.col("trip_distance")).alias("line")
    scored = S.predicted(rows, models).join(lines, "month").select("month", "trip_id", LABEL, line, "prediction")
    off = lambda p: F.sqrt(F.avg(F.pow(F.col(p) - F.col(LABEL), 2)))
    errors = stored_copy(scored, f"{out_dir}/predictions", ["month"]).groupBy("month").agg(off("line").alias("line_rmse"), off("prediction").alias("model_rmse"))
    return lines.join(errors, "month").select("month", "train_rows", "test_rows", "line_rmse", "model_rmse").orderBy("month")


def learn_ranges(spark: SparkSession, paths: FarePaths, share: float = 0.8, penalty: tuple[float, float] = TUNING_GRID[0]) -> None:
    """Learn from the train split between what totals ``share`` of similar trips lie; saved under ``ranges``.

    Trips are similar if the fare model predicts similar totals. Each band of predictions stores how far
    the actual totals lie below and above them.
    """
    train = parquet_scan(spark, paths.train)
    model = fit_on_train(spark, paths, *penalty, 50, f"{paths.root}/ranges/sums")
    model.write().overwrite().save(f"{paths.root}/ranges/model")
    scored = stored_copy(M.score(model, train, [LABEL]), f"{paths.root}/ranges/scored")
    edges = sorted(set(scored.approxQuantile("prediction", [k / BANDS for k in range(1, BANDS)], 0.001)))
    tail, off = (1 - share) / 2, F.col(LABEL) - F.col("prediction")
    bands = scored.groupBy(_band(edges).alias("band")).agg(
        F.min("prediction").alias("from_prediction"), F.percentile_approx(off, [tail, 1 - tail], 10000).alias("off"))
    parquet_sink(bands.select("band", "from_prediction", F.col("off")[0].alias("below"), F.col("off")[1].alias("above")),
                 f"{paths.root}/ranges/bands")


def _band(edges: list[float]) -> Column:
    """How many of ``edges`` lie at or below the prediction."""
    return F.size(F.filter(F.array(*[F.lit(e) for e in edges]).cast("array<double>"), lambda e: e <= F.col("prediction")))


def fare_ranges(spark: SparkSession, paths: FarePaths, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns with the ``low`` and ``high`` end of the likely total; null without a prediction."""
    bands = parquet_scan(spark, f"{paths.root}/ranges/bands").orderBy("band").collect()  # at most BANDS rows
    scored = M.score(PipelineModel.load(f"{paths.root}/ranges/model"), rows, keep)
    place = F.greatest(_band([b["from_prediction"] for b in bands]), F.lit(1))
    def end(name):
        off = F.element_at(F.array(*[F.lit(b[name]) for b in bands]), place)
        return F.when(F.col("prediction").isNotNull(), F.col("prediction") + off)
    return scored.select(*keep, end("below").alias("low"), end("above").alias("high"))


# Entry points over a folder of tables --------------------------------------------------------

def fare_backtest_job(spark: SparkSession, base: str) -> DataFrame:
    """Errors of the fare model and of the distance line on each month, learned from the months before."""
    trips = table_path(base, "trips")
    return fare_backtest(spark, trips, work_dir(spark, "fare_backtest", trips))


def fare_range_job(spark: SparkSession, base: str) -> DataFrame:
    """From what to what each test trip is likely to cost; ranges of all fare requests are stored beside them."""
    paths = FarePaths(work_dir(spark, "fare", table_path(base, "trips"), versioned=True))
    if not is_complete(spark, paths.splits):
        fare_prepare(read_table(spark, base, "trips"), paths)
    learn_ranges(spark, paths)
    requests = request_rows(read_table(spark, base, "fare_requests"))
    parquet_sink(fare_ranges(spark, paths, requests, ["request_id"]), f"{paths.root}/ranges/requests")
    return stored_copy(fare_ranges(spark, paths, parquet_scan(spark, paths.test), ["trip_id", LABEL]), f"{paths.root}/ranges/test")
