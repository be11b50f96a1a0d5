"""What is typical for a trip of some length: a robust model of fares and durations.

The typical value follows the distance from knot to knot, each knot being the median of trips of similar length. Medians per value
of the other features say by what factor trips differ from that. Unlike least squares, neither is moved
by the few trips with absurd values. Learning takes one pass for the quantiles of the distance and one each for knots and factors.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.calendar import day_start
from tripkit.operators.keyed import reduce_all
from tripkit.plans import fare_model as M
from tripkit.plans.fare_rows import FEATURE_COLUMNS, LABEL, request_rows, training_rows
from tripkit.plans.trips import MODEL_BOUNDS, TripBounds
from tripkit.session import work_dir
from tripkit.sources.tables import (
    FARE_REQUESTS_SCHEMA, TRIPS_SCHEMA, load, parquet_scan, parquet_sink, stored_copy, table_path,
)

FIRST_TEST_DATE = dt.date(2021, 7, 1)
#: Shares of trips that end at the bounds between knots, and fewest trips of a knot.
BANDS, MIN_TRIPS = [*(k / 25 for k in range(1, 25)), 0.98, 0.995, 0.999], 20
#: Trips that every factor is given on top of its own, at no difference.
PRIOR = 200
FACTORS = [c for c in FEATURE_COLUMNS if c != "trip_distance"]
#: Part of the linear model in the upgraded fare.
LINEAR_SHARE = 0.3


def learn_typical(rows: DataFrame, target: str, folder: str) -> None:
    """Learn what ``target`` is typical for ``rows`` and save it as ``knots`` and ``factors`` under ``folder``."""
    spark, distance = rows.sparkSession, F.col("trip_distance")
    edges = sorted(set(rows.approxQuantile("trip_distance", BANDS, 0.0005)))
    band = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda e: e < distance))
    middle = lambda c: F.percentile_approx(c, 0.5, 10000)
    knots = rows.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n"), middle(distance).alias("distance"), middle(F.col(target)).alias("typical"))
    enough = stored_copy(knots.filter(F.col("n") >= MIN_TRIPS).select("distance", "typical"), f"{folder}/knots")
    if enough.isEmpty():  # too few trips to tell lengths apart
        parquet_sink(rows.agg(F.coalesce(middle(distance), F.lit(1.0)).alias("distance"), F.coalesce(middle(F.col(target)), F.lit(0.0)).alias("typical")), f"{folder}/knots")
    ratio = F.col(target) / F.greatest(along_knots(spark, folder), F.lit(1e-6))
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit("")).alias("value")) for c in FACTORS],
                     F.struct(F.lit("all").alias("feature"), F.lit("").alias("value")))
    medians = stored_copy(rows.select(ratio.alias("ratio"), F.inline(values)).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), middle(F.col("ratio")).alias("ratio")), f"{folder}/medians")
    usual = medians.filter("feature = 'all'").first()
    factor = (F.col("n") * F.col("ratio") / F.lit(usual["ratio"] if usual else None) + PRIOR) / (F.col("n") + PRIOR)
    parquet_sink(medians.filter("feature != 'all'").select("feature", "value", factor.alias("factor")), f"{folder}/factors")


def _knots(spark: SparkSession, folder: str) -> list[tuple[float, float]]:
    return sorted(map(tuple, parquet_scan(spark, f"{folder}/knots").collect()))  # one per band at most


def along_knots(spark: SparkSession, folder: str) -> Column:
    """The typical value at the ``trip_distance``, on straight lines between knots; beyond the last it grows in proportion."""
    knots, distance = _knots(spark, folder), F.col("trip_distance")
    result = F.when(distance <= knots[0][0], F.lit(knots[0][1]))
    for (x, y), (next_x, next_y) in zip(knots, knots[1:]):
        result = result.when(distance <= next_x, y + (distance - x) * ((next_y - y) / (next_x - x) if next_x > x else 0.0))
    return result.when(distance.isNotNull(), distance * (knots[-1][1] / max(knots[-1][0], 1e-6)))


def with_typical(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """``rows`` with the typical value saved under ``folder``; feature values that were not learned make no difference.

    Null where the distance or the number of passengers is.
    """
    spark = rows.sparkSession
    factors, columns = parquet_scan(spark, f"{folder}/factors"), rows.columns
    for c in FACTORS:
        mine = factors.filter(F.col("feature") == c).select(F.col("value").alias(f"__{c}"), F.col("factor").alias(f"__{c}_factor"))
        rows = rows.join(mine, F.coalesce(F.col(c).cast("string"), F.lit("")) == F.col(f"__{c}"), "left")
    value = reduce(lambda a, b: a * b, [F.coalesce(f"__{c}_factor", F.lit(1.0)) for c in FACTORS], along_knots(spark, folder))
    return rows.select(*columns, F.when(F.col("passenger_count").isNotNull(), value).alias(name))


def split_by_date(trips: DataFrame, first_test: dt.date, bounds: TripBounds, more: dict[str, Column], path: str) -> tuple[DataFrame, DataFrame]:
    """Store the model rows once per trip with the columns ``more``; returns those picked up before ``first_test`` and the others."""
    later = (F.col("tpep_pickup_datetime") >= day_start(first_test)).alias("later")
    rows = stored_copy(training_rows(trips, bounds, more=[later, *[c.alias(name) for name, c in more.items()]]).distinct(), path, ["later"])
    return rows.filter("NOT later").drop("later"), rows.filter("later").drop("later")


def trip_durations(spark: SparkSession, trips_path: str, requests_path: str, out_dir: str, first_test: dt.date = FIRST_TEST_DATE,
                   bounds: TripBounds = MODEL_BOUNDS) -> DataFrame:
    """Learn from the trips before ``first_test`` how many minutes to expect, and return the later ones with both figures.

    What was learned is saved under ``model``, and the minutes to expect for every fare request under ``requests``.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    minutes = (dropoff - pickup).cast("interval second").cast("decimal(18,6)").cast("double") / 60
    trips = load(spark, trips_path, TRIPS_SCHEMA).filter(dropoff > pickup)
    train, test = split_by_date(trips, first_test, bounds, {"minutes": minutes}, f"{out_dir}/rows")
    learn_typical(train, "minutes", f"{out_dir}/model")
    asked = with_typical(request_rows(load(spark, requests_path, FARE_REQUESTS_SCHEMA)), f"{out_dir}/model", "expected_minutes")
    parquet_sink(asked.select("request_id", "expected_minutes"), f"{out_dir}/requests")
    return stored_copy(with_typical(test, f"{out_dir}/model", "expected_minutes").select("trip_id", "minutes", "expected_minutes"), f"{out_dir}/test")


def fare_upgrade(spark: SparkSession, trips_path: str, out_dir: str, first_test: dt.date = FIRST_TEST_DATE, bounds: TripBounds = MODEL_BOUNDS) -> DataFrame:
    """Fit the linear fare model and an upgrade on the trips before ``first_test``, and return the later ones with both predictions.

    The upgrade is the typical fare with a part of the linear one, and the linear one alone beyond the last knot. Both models are saved
    under ``models``; ``chosen`` names the one with the lower RMSE, linear in a tie, with the errors of both.
    """
    train, test = split_by_date(load(spark, trips_path, TRIPS_SCHEMA), first_test, bounds, {}, f"{out_dir}/rows")
    reduce_all(train, LABEL, when_empty="no usable trips before the first test date to learn from").first()
    M.fit_least_squares(train).write().overwrite().save(f"{out_dir}/models/linear")
    learn_typical(train, LABEL, f"{out_dir}/models/typical")
    rows = stored_copy(both_fares(spark, test, f"{out_dir}/models", ["trip_id", LABEL]), f"{out_dir}/test")
    error = {m: F.col(m) - F.col(LABEL) for m in ("linear", "upgrade")}
    errors = rows.agg(*[F.sqrt(F.avg(e * e)).alias(f"{m}_rmse") for m, e in error.items()], *[F.avg(F.abs(e)).alias(f"{m}_mae") for m, e in error.items()])
    better = F.when(F.col("upgrade_rmse") < F.col("linear_rmse"), "upgrade").otherwise("linear")
    parquet_sink(errors.select(better.alias("model"), "*"), f"{out_dir}/chosen")
    return rows


def both_fares(spark: SparkSession, rows: DataFrame, models: str, keep: list[str]) -> DataFrame:
    """``keep`` columns with the fares by the saved ``linear`` and ``upgrade`` models."""
    typical = with_typical(rows, f"{models}/typical", "typical")
    scored = M.score(PipelineModel.load(f"{models}/linear"), typical, [*keep, "trip_distance", "typical"]).withColumnRenamed("prediction", "linear")
    mixed = LINEAR_SHARE * F.col("linear") + (1 - LINEAR_SHARE) * F.col("typical")
    return scored.select(*keep, "linear", F.when(F.col("trip_distance") <= _knots(spark, f"{models}/typical")[-1][0], mixed).otherwise(F.col("linear")).alias("upgrade"))


def quoted_fares(spark: SparkSession, requests: DataFrame, out_dir: str) -> DataFrame:
    """The fare of every request by the model that ``fare_upgrade`` chose."""
    chosen = parquet_scan(spark, f"{out_dir}/chosen").first()["model"]
    return both_fares(spark, request_rows(requests), f"{out_dir}/models", ["request_id"]).select("request_id", F.col(chosen).alias(LABEL))


# Entry points over a folder of tables --------------------------------------------------------

def trip_duration_job(spark: SparkSession, base: str) -> DataFrame:
    """Minutes that later trips took and were expected to take; those to expect for all fare requests are stored beside them."""
    trips, requests = table_path(base, "trips"), table_path(base, "fare_requests")
    return trip_durations(spark, trips, requests, work_dir(spark, "trip_duration", trips, requests))


def fare_model_upgrade_job(spark: SparkSession, base: str) -> DataFrame:
    """Later trips with their fares by the linear and the upgraded model."""
    trips = table_path(base, "trips")
    return fare_upgrade(spark, trips, work_dir(spark, "fare_model_upgrade", trips))
