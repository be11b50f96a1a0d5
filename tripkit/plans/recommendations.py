"""Movie recommendations: a rating model of users and movies, and the best unseen movies of every user.

The model predicts the mean rating plus what is usual for the movie and for the user, both drawn towards zero where ratings
are few, plus how well the movie meets the user's taste. Tastes are short vectors learned from what is left of the ratings by alternating
least squares. They count as far as they help on ratings they were not learned from, and not at all if they don't.

The search for the best movies is exact but scores few of them: movies come in falling order of the most that they could get
from anyone, and a user's search ends when no later movie can enter the list.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.plans.ratings import ratings, stars
from tripkit.session import work_dir
from tripkit.sources.tables import load_lines, stored_copy, table_path

#: Ratings at the mean that every user and movie is given on top of its own.
PRIOR = 20
#: One in so many user-movie pairs is held out of training, and as many again while tastes are learned.
HELD_OUT = 10
#: Length of a taste, rounds of learning, and the penalty on long ones.
TASTES, ROUNDS, PENALTY = 8, 6, 0.1
#: Movies that are sent to the executors at a time, some 5 MB, and those that are scored at a time.
BLOCK, STEP = 50_000, 500


def drawn(seed: int) -> Column:
    """One user-movie pair in ``HELD_OUT``, by a hash."""
    return F.pmod(F.xxhash64(F.lit(seed), "user_id", "movie_id"), F.lit(HELD_OUT)) == 0


def numbered(ids: DataFrame, key: str, buckets: int = 1000) -> DataFrame:
    """Every different ``key`` with a number of its own, of at most 31 bits; no task sees them all."""
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(key))
    return ids.select(key).distinct().withColumn("bucket", bucket).select(key, ((place - 1) * buckets + F.col("bucket")).cast("int").alias(f"{key}_number"))


def fit_ratings(train: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, float]:
    """Learn from ``train`` and save the model: movies and users with their ``effect`` and ``taste``, and the mean rating.

    Without ratings the mean is 0.
    """
    mean = stored_copy(train.agg(F.coalesce(F.avg("rating"), F.lit(0.0)).alias("mean")), f"{out_dir}/mean").first()["mean"]

    def effects(key: str, rest: DataFrame) -> DataFrame:
        return stored_copy(rest.groupBy(key).agg((F.sum("rest") / (F.count(F.lit(1)) + PRIOR)).alias("effect")), f"{out_dir}/effects/{key}")

    movies = effects("movie_id", train.select("movie_id", (F.col("rating") - F.lit(mean)).alias("rest")))
    rest = train.join(movies, "movie_id").select("user_id", "movie_id", (F.col("rating") - F.lit(mean) - F.col("effect")).alias("rest"))
    users = effects("user_id", rest)
    tastes = fit_tastes(rest.join(users, "user_id").select("user_id", "movie_id", (F.col("rest") - F.col("effect")).alias("rest")), out_dir)
    none = F.array_repeat(F.lit(0.0), TASTES)
    movies, users = (stored_copy(side.join(tastes[key], key, "left").select(key, "effect", F.coalesce("taste", none).alias("taste")), f"{out_dir}/{key}")
                     for key, side in (("movie_id", movies), ("user_id", users)))
    return movies, users, mean


def fit_tastes(rest: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """``taste`` per user and movie; the product of both predicts ``rest``. A tenth of the pairs decides how much it counts."""
    numbers = {key: stored_copy(numbered(rest, key), f"{out_dir}/numbers/{key}") for key in ("user_id", "movie_id")}
    known = stored_copy(rest.join(numbers["user_id"], "user_id").join(numbers["movie_id"], "movie_id").withColumn("apart", drawn(29)), f"{out_dir}/rest")
    if known.filter("NOT apart").isEmpty():
        return {key: table.select(key, F.lit(None).cast("array<double>").alias("taste")) for key, table in numbers.items()}
    model = ALS(rank=TASTES, maxIter=ROUNDS, regParam=PENALTY, userCol="user_id_number", itemCol="movie_id_number", ratingCol="rest",
                seed=7, coldStartStrategy="drop").fit(known.filter("NOT apart"))
    fit = model.transform(known.filter("apart")).agg(
        F.sum(F.col("rest") * F.col("prediction")).alias("both"), F.sum(F.col("prediction") * F.col("prediction")).alias("own")).first()
    share = min(1.0, max(0.0, fit["both"] / fit["own"])) if fit["own"] else 0.0
    def tastes(key: str, factors: DataFrame, weight: float) -> DataFrame:
        taste = F.transform("features", lambda x: x.cast("double") * weight)
        return numbers[key].join(factors.withColumnRenamed("id", f"{key}_number"), f"{key}_number").select(key, taste.alias("taste"))

    return {"user_id": tastes("user_id", model.userFactors, share), "movie_id": tastes("movie_id", model.itemFactors, 1.0)}


def ranked_movies(movies: DataFrame) -> DataFrame:
    """``movies`` with their ``place`` from 0, by falling ``bound`` and then by id; no task sorts them all."""
    steps = movies.withColumn("step", F.floor(-F.col("bound") * 1000))
    before = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)  # a few thousand steps
    sizes = steps.groupBy("step").agg(F.count(F.lit(1)).alias("n")).select("step", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("step").orderBy(F.desc("bound"), "movie_id")) - 1
    return steps.withColumn("within", within).join(sizes, "step").select(
        "movie_id", "effect", "taste", "bound", (F.col("before") + F.col("within")).alias("place"))


def best_unseen(users: DataFrame, movies: DataFrame, count: int, out_dir: str, block: int = BLOCK) -> DataFrame:
    """The ``count`` movies with the largest ``worth``, effect plus product of tastes, that each user has not seen.

    ``users`` has ``user_id``, ``taste`` and ``seen``; ``movies`` has ``movie_id``, ``effect`` and ``taste``. Returns ``user_id`` and
    ``best`` (``worth``, ``movie_id``), ties to the smaller id. Movies go out in blocks of limited size; later blocks only
    meet users whose list may still change.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    length = lambda taste: F.sqrt(F.aggregate(taste, F.lit(0.0), lambda total, x: total + x * x))
    most = users.agg(F.coalesce(F.max(length("taste")), F.lit(0.0)).alias("most")).first()["most"]
    places = stored_copy(ranked_movies(movies.withColumn("bound", F.col("effect") + most * length("taste"))), f"{out_dir}/places")
    state = users.select("user_id", "taste", "seen", F.expr("CAST(array() AS array<struct<worth: double, movie_id: int>>)").alias("best"), F.lit(True).alias("open"))
    done = []
    for start in range(0, max(1, places.count()), block):
        part = places.filter(F.col("place").between(start, start + block)).orderBy("place").toPandas()  # with the first of the next block
        state = stored_copy(state.mapInArrow(searched(part, block, count), state.schema), f"{out_dir}/searched/{start}")
        done.append(state.filter("NOT open"))
        state = state.filter("open")
        if state.isEmpty():
            break
    return reduce(DataFrame.unionByName, done, state).select("user_id", "best")


def searched(part: pd.DataFrame, block: int, count: int):
    """A function for Arrow batches of users that adds the movies of ``part`` to their best ones."""
    bounds, part = part["bound"].to_numpy(), part[:block]
    ids, effect = part["movie_id"].to_numpy(np.int64), part["effect"].to_numpy(float)
    taste = np.array(part["taste"].tolist(), float).reshape(len(part), TASTES)
    by_id = np.argsort(ids)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                mine = np.array(batch.column("taste").to_pylist(), float).reshape(len(batch), TASTES)
                seen, row = batch.column("seen"), np.repeat(np.arange(len(batch)), batch.column("seen").value_lengths().to_numpy())
                seen = seen.flatten().to_numpy()
                place = by_id[np.minimum(np.searchsorted(ids, seen, sorter=by_id), len(ids) - 1)] if len(ids) else np.zeros(len(seen), int)
                row, place = (x[ids[place] == seen] for x in (row, place)) if len(ids) else (row[:0], place[:0])
                worth, found = np.full((len(batch), count), -np.inf), np.full((len(batch), count), np.iinfo(np.int64).max)
                for k, best in enumerate(batch.column("best").to_pylist()):
                    for j, b in enumerate(best):
                        worth[k, j], found[k, j] = b["worth"], b["movie_id"]
                for start in range(0, len(ids), STEP):
                    live = np.flatnonzero(worth[:, -1] <= bounds[start] + 1e-6)
                    if not len(live):
                        break
                    score = np.full((len(batch), len(ids[start:start + STEP])), -np.inf)
                    score[live] = np.round(effect[start:start + STEP] + mine[live] @ taste[start:start + STEP].T, 9)
                    now = (place >= start) & (place < start + STEP)
                    score[row[now], place[now] - start] = -np.inf
                    score, movie = np.hstack([worth, score]), np.hstack([found, np.broadcast_to(ids[start:start + STEP], score.shape)])
                    order = np.lexsort((movie, -score), axis=-1)[:, :count]
                    worth, found = np.take_along_axis(score, order, 1), np.take_along_axis(movie, order, 1)
                best = [[{"worth": w, "movie_id": m} for w, m in zip(ws, ms) if w > -np.inf] for ws, ms in zip(worth.tolist(), found.tolist())]
                open_ = worth[:, -1] <= bounds[-1] + 1e-6 if len(bounds) > block else np.zeros(len(batch), bool)
                columns = {"best": pa.array(best, whole.schema.field("best").type), "open": pa.array(open_)}
                yield pa.RecordBatch.from_arrays([columns.get(c, batch.column(c)) for c in batch.schema.names], batch.schema.names)

    return search


def movie_recommend(spark: SparkSession, lines_path: str, out_dir: str, text: bool = False, count: int = 10) -> DataFrame:
    """The ``count`` movies with the highest predicted rating among those that each user never rated.

    The model is learned from nine in ten user-movie pairs and saved under ``model``; its error on the others, and that of
    always predicting the mean, are stored under ``errors``. The recommendations are stored under ``recommendations``.
    """
    rated = stored_copy(stars(ratings(load_lines(spark, lines_path, text))).select("user_id", "movie_id", "rating"), f"{out_dir}/ratings")
    movies, users, mean = fit_ratings(rated.filter(~drawn(19)), f"{out_dir}/model")
    none = F.array_repeat(F.lit(0.0), TASTES)
    def known(side: DataFrame, model: DataFrame, key: str) -> DataFrame:
        """All of ``side``, at no effect and no taste if the model has not met them."""
        return side.join(model, key, "left").withColumns({"effect": F.coalesce("effect", F.lit(0.0)), "taste": F.coalesce("taste", none)})

    tested = known(rated.filter(drawn(19)), movies, "movie_id").withColumnsRenamed({"effect": "of_movie", "taste": "kind"})
    product = F.aggregate(F.zip_with("taste", "kind", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    error = lambda predicted: F.sqrt(F.avg(F.pow(F.col("rating") - predicted, 2)))
    stored_copy(known(tested, users, "user_id").agg(
        F.count(F.lit(1)).alias("ratings"), error(F.lit(mean) + F.col("effect") + F.col("of_movie") + product).alias("rmse"),
        error(F.lit(mean)).alias("mean_rmse")), f"{out_dir}/errors")
    seen = stored_copy(known(rated.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen")), users, "user_id"), f"{out_dir}/users")
    best = best_unseen(seen, known(rated.select("movie_id").distinct(), movies, "movie_id"), count, f"{out_dir}/search")
    found = best.join(seen.select("user_id", "effect"), "user_id").select("user_id", "effect", F.posexplode("best").alias("at", "movie"))
    return stored_copy(found.select("user_id", (F.col("at") + 1).alias("rank"), "movie.movie_id",
                                    (F.lit(mean) + F.col("effect") + F.col("movie.worth")).alias("score")), f"{out_dir}/recommendations")


def movie_recommend_job(spark: SparkSession, base: str) -> DataFrame:
    """Recommend ten unseen movies to every user from the ratings of all users."""
    lines = table_path(base, "rating_lines")
    return movie_recommend(spark, lines, work_dir(spark, "movie_recommend", lines))
