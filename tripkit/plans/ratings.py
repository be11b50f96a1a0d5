"""Parsing of the raw rating export and the rating reports.

A rating line is ``user_id<TAB>movie_id<TAB>rating<TAB>rated_at`` in Unix seconds. Parsing is
a projection over the text table, so it runs in generated code on every executor; the
reports are keyed aggregates whose partial results are combined before the shuffle. Two
reports that need a whole per-user list first collapse repeated values into counts, so a
heavy user costs one list entry per distinct value rather than one per rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.lines import cast_digits, field, split_fields, strip_one_cr
from tripkit.operators.folds import ordered_double_and_add, running_steps
from tripkit.operators.keyed import collect_by_key
from tripkit.operators.overlap import most_shared

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
_TYPES = {"user_id": "bigint", "movie_id": "int", "rating": "int", "rated_at": "bigint"}
STAR_VALUES = [1, 2, 3, 4, 5]
#: The first second of the year 10000, which dates do not reach.
LAST_SECOND = 253402300800


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and a reject reason (null when the line is valid).

    Reasons: 'short' for fewer than 4 tab-separated fields, 'not_number' when one of the
    first four fields is not only ASCII digits or does not fit its column type.
    """
    stripped = lines.select(strip_one_cr(F.col("value")).alias("line"))
    split = stripped.select("line", split_fields(F.col("line"), "\t").alias("__f"))
    typed = split.select(
        "line", F.size("__f").alias("__n"),
        *[cast_digits(field(F.col("__f"), i), _TYPES[c]).alias(c) for i, c in enumerate(RATING_COLUMNS)])
    all_typed = F.lit(True)
    for c in RATING_COLUMNS:
        all_typed = all_typed & F.col(c).isNotNull()
    reason = F.when(F.col("__n") < 4, "short").when(~all_typed, "not_number")
    return typed.select("line", *RATING_COLUMNS, reason.alias("reason"))


def ratings(lines: DataFrame) -> DataFrame:
    """Typed ratings of the valid lines, repeats kept; ratings outside 1-5 stay."""
    return parse_rating_lines(lines).filter(F.col("reason").isNull()).select(*RATING_COLUMNS)


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines (text without the carriage return) with their reason."""
    return parse_rating_lines(lines).filter(F.col("reason").isNotNull()).select("line", "reason")


def stars(r: DataFrame) -> DataFrame:
    """Ratings with a star value of 1 to 5, compared as numbers."""
    return r.filter(F.col("rating").isin(STAR_VALUES))


def rating_histogram(r: DataFrame) -> DataFrame:
    return stars(r).groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"))


def rating_stats(r: DataFrame) -> DataFrame:
    return r.groupBy("rating").agg(F.count(F.lit(1)).alias("ratings"),
                                   F.avg("rating").alias("mean_rating"))


def ratings_by_time(r: DataFrame) -> DataFrame:
    return r.groupBy("rated_at").agg(F.count(F.lit(1)).alias("ratings"),
                                     F.avg("rating").alias("mean_rating"))


def ratings_by_movie_time(r: DataFrame) -> DataFrame:
    return r.groupBy("movie_id", "rated_at").agg(F.count(F.lit(1)).alias("ratings"),
                                                 F.avg("rating").alias("mean_rating"))


def ratings_at_least(r: DataFrame, threshold: int = 3) -> DataFrame:
    return r.filter(F.col("rating") >= threshold)


def ratings_of_movies_above(r: DataFrame, movie_id: int = 1000) -> DataFrame:
    return r.filter(F.col("movie_id") > movie_id)


def movie_rating_summary(r: DataFrame) -> DataFrame:
    """Ratings, distinct raters and mean star value per movie.

    The distinct count is planned as a two-level aggregate over (movie, user) pairs, so
    the few very popular titles are combined on each executor before they meet.
    """
    return stars(r).groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"),
                                            F.countDistinct("user_id").alias("raters"),
                                            F.avg("rating").alias("mean_rating"))


def user_movie_lists(r: DataFrame) -> DataFrame:
    """Every movie id each user rated, repeats kept, ascending, and the list length.

    Ratings are first counted per (user, movie); the per-user list is then built from
    those counts, so its working size is the number of distinct movies of the user.
    """
    lists = collect_by_key(r, ["user_id"], "movie_id")
    return lists.select("user_id", F.col("values").alias("movie_ids"), F.size("values").cast("long").alias("ratings"))


def user_rating_trail(r: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each user's star digits (1-5) concatenated in (rated_at, movie_id, rating) order.

    Built in two levels: one ordered segment per user and hour, then the segments joined in
    hour order. Repeated identical ratings are counted, not listed, so a user
    who rates many titles in one second only adds counts.
    """
    keyed = stars(r).groupBy("user_id", "rated_at", "movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    keyed = keyed.withColumn("__bucket", F.floor(F.col("rated_at") / bucket_seconds))
    segments = keyed.groupBy("user_id", "__bucket").agg(
        F.sort_array(F.collect_list(F.struct("rated_at", "movie_id", "rating", "n"))).alias("__s"))
    segments = segments.select(
        "user_id", "__bucket",
        F.array_join(F.transform("__s", lambda x: F.repeat(x["rating"].cast("string"), x["n"].cast("int"))),
                     "").alias("__seg"))
    trails = segments.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("__bucket", "__seg"))).alias("__all"))
    trail = F.array_join(F.transform("__all", lambda x: x["__seg"]), "")
    return trails.select("user_id", trail.alias("trail")).withColumn("length", F.length("trail").cast("long"))


def user_rating_fold(r: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """The order-dependent fold ``acc = 2 * acc + x`` over each user's ratings: first within
    each time bucket (of ``bucket_seconds``) in (rated_at, movie_id, rating) order, seeded
    with the bucket's first rating, then across the bucket results in time order."""
    keyed = r.withColumn("bucket", F.floor(F.col("rated_at") / bucket_seconds))
    return ordered_double_and_add(keyed, ["user_id"], "bucket", ["rated_at", "movie_id", "rating"], "rating")


def user_rating_activity(r: DataFrame) -> DataFrame:
    """Per user: ratings, distinct movies, distinct active days (UTC) and the first and last
    rating time. Distinct counts are planned as two-level aggregates, so the heavy user is
    combined on each executor before its rows meet."""
    day = F.floor(F.col("rated_at") / 86400)
    return r.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"),
                                    F.countDistinct("movie_id").alias("movies"),
                                    F.countDistinct(day).alias("active_days"),
                                    F.min("rated_at").alias("first_rated_at"),
                                    F.max("rated_at").alias("last_rated_at"))


def rated_on() -> Column:
    """Date of a rating (UTC)."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("rated_at") / 86400).cast("int"))


def daily_levels(r: DataFrame, half_life: int = 30) -> DataFrame:
    """Per movie and date: its ratings, and their weighted count and sum at the end of the date.

    A rating's weight halves with every ``half_life`` days of age. ``fade`` is what remains of earlier weights since the date before.
    """
    day = F.floor(F.col("rated_at") / 86400)
    weight = F.pow(F.lit(0.5), (1 - F.pmod("rated_at", F.lit(86400)) / 86400) / half_life)
    days = stars(r).filter(F.col("rated_at") < LAST_SECOND).groupBy("movie_id", rated_on().alias("rated_on"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("ratings"), F.sum(weight).alias("weight"), F.sum(weight * F.col("rating")).alias("stars"))
    gap = F.col("day") - F.lag("day").over(Window.partitionBy("movie_id").orderBy("day"))
    return days.select("movie_id", "rated_on", "ratings", F.coalesce(F.pow(F.lit(0.5), gap / half_life), F.lit(0.0)).alias("fade"), "weight", "stars")


def rating_trend(days: DataFrame) -> DataFrame:
    """Mean rating of each movie at the end of each date on which it was rated, recent ratings counting more.

    ``days`` comes from ``daily_levels``. Levels are rounded to 12 places, which keeps them between the lowest and highest rating.
    """
    folded = running_steps(days.withColumn("year", F.year("rated_on")), ["movie_id"], "year", "rated_on", "fade", ["weight", "stars"])
    return folded.select("movie_id", "rated_on", "ratings", F.round(F.col("stars") / F.col("weight"), 12).alias("level"))


def similar_movies(r: DataFrame, places: int = 10, liked: int = 3, common: int = 2) -> DataFrame:
    """The movies that share most fans with each movie, as the part of both movies' fans who like both.

    A user likes a movie if any rating of it is ``liked`` or more; pairs need ``common`` such users. All pairs of a user's movies count.
    """
    fans = stars(r).groupBy("user_id", "movie_id").agg(F.max("rating").alias("best")).filter(F.col("best") >= liked).select("user_id", "movie_id")
    return most_shared(fans, "user_id", "movie_id", places, common).select(
        F.col("item").alias("movie_id"), "rank", F.col("other").alias("similar_id"), F.col("common").alias("common_users"), "similarity")


def monthly_chart(r: DataFrame, places: int = 10) -> DataFrame:
    """The most rated movies of each month (UTC), with their place in the month before.

    Ratings are counted per month and movie first; ranks and earlier places are windows over those
    counts. Times after the year 9999 are left out.
    """
    counts = stars(r).filter(F.col("rated_at") < LAST_SECOND).groupBy(F.trunc(rated_on(), "month").alias("month"), "movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(F.desc("ratings"), "movie_id")))
    before = Window.partitionBy("movie_id").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    placed = ranked.withColumn("previous_rank", F.when(follows, F.lag("rank").over(before)))
    return placed.filter(F.col("rank") <= places).select("month", "rank", "movie_id", "ratings", "mean_rating", "previous_rank")
