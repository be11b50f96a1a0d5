"""Recommendations against a plain search over all users and movies."""

import numpy as np
import pytest

from tripkit.plans.ratings import ratings, stars
from tripkit.plans.recommendations import best_unseen, movie_recommend
from tripkit.sources.tables import table_path


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_recommendations_match_a_plain_search(spark, sf001, sf01, odd, tmp_path, folder):
    path = table_path({"sf0.001": sf001, "sf0.01": sf01, "odd": odd}[folder], "rating_lines")
    got = {}
    for r in movie_recommend(spark, path, str(tmp_path)).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["movie_id"], r["score"]))
    seen = {}
    for r in stars(ratings(spark.read.parquet(path))).collect():
        seen.setdefault(r["user_id"], set()).add(r["movie_id"])
    read = lambda name: spark.read.parquet(f"{tmp_path}/model/{name}").collect()
    mean, nothing = read("mean")[0]["mean"], (0.0, np.zeros(8))
    of_movie, of_user = ({r[0]: (r["effect"], np.array(r["taste"])) for r in read(name)} for name in ("movie_id", "user_id"))
    movies = sorted(set().union(*seen.values()))
    for user, known in seen.items():
        effect, taste = of_user.get(user, nothing)
        scores = {m: mean + effect + b + taste @ kind for m in movies if m not in known for b, kind in [of_movie.get(m, nothing)]}
        mine = sorted(got.pop(user, []))
        assert [r[0] for r in mine] == list(range(1, min(10, len(scores)) + 1))
        assert [r[2] for r in mine] == pytest.approx(sorted(scores.values(), reverse=True)[:10])
        assert all(r[2] == pytest.approx(scores[r[1]]) for r in mine) and mine == sorted(mine, key=lambda r: (-r[2], r[1]))
    assert not got and mean > 0 and of_user
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert errors["ratings"] < 1000 or errors["rmse"] <= 1.05 * errors["mean_rmse"]


def test_few_movies_and_no_lines(spark, tmp_path):
    """Users who saw all movies, or all but one; the lines are made up."""
    rated = {1: (1, 2, 3), 2: (3,), 3: (1, 3)}
    lines = [(f"{u}\t{m}\t{m + 1}\t9",) for u, seen in rated.items() for m in seen]
    spark.createDataFrame(lines, "value string").write.parquet(str(tmp_path / "lines"))
    got = sorted((r["user_id"], r["movie_id"]) for r in movie_recommend(spark, str(tmp_path / "lines"), str(tmp_path / "out")).collect())
    assert got == [(2, 1), (2, 2), (3, 2)]
    spark.createDataFrame([], "value string").write.parquet(str(tmp_path / "none"))
    assert movie_recommend(spark, str(tmp_path / "none"), str(tmp_path / "empty")).count() == 0


def test_predictions_beat_the_mean_where_tastes_differ(spark, tmp_path):
    """Made-up ratings that depend on the movie and on the user."""
    lines = [(f"{u}\t{m}\t{2 + m % 3 + u % 2}\t9",) for u in range(100) for m in range(90) if (u * 7 + m * 3) % 5]
    spark.createDataFrame(lines, "value string").write.parquet(str(tmp_path / "lines"))
    best = movie_recommend(spark, str(tmp_path / "lines"), str(tmp_path / "out")).filter("rank = 1").collect()
    assert len(best) == 100 and all(r["movie_id"] % 3 == 2 for r in best)
    errors = spark.read.parquet(str(tmp_path / "out" / "errors")).first()
    assert errors["rmse"] < 0.5 * errors["mean_rmse"]


def test_tastes_give_different_lists(spark, tmp_path):
    """Made-up users who like even movies and others who like odd ones; every movie and user has the same mean."""
    lines = [(f"{u}\t{m}\t{5 if (u + m) % 2 else 1}\t9",) for u in range(120) for m in range(100) if (u * 7 + m * 3) % 10 < 7]
    spark.createDataFrame(lines, "value string").write.parquet(str(tmp_path / "lines"))
    best = movie_recommend(spark, str(tmp_path / "lines"), str(tmp_path / "out")).collect()
    assert len(best) == 1200 and all((r["user_id"] + r["movie_id"]) % 2 for r in best)
    errors = spark.read.parquet(str(tmp_path / "out" / "errors")).first()
    assert errors["rmse"] < 0.3 * errors["mean_rmse"]


def test_search_over_several_blocks_misses_nothing(spark, tmp_path):
    draw = np.random.default_rng(2)
    movies = [(k, float(e), t.tolist()) for k, (e, t) in enumerate(zip(draw.normal(0, 1, 95).round(1), draw.normal(0, 0.3, (95, 8))))]
    users = [(u, t.tolist(), sorted(set(draw.integers(0, 95, n).tolist()))) for u, (t, n) in enumerate(zip(draw.normal(0, 0.5, (40, 8)), [0, 5, 60, 900] * 10))]
    got = best_unseen(spark.createDataFrame(users, "user_id long, taste array<double>, seen array<int>"),
                      spark.createDataFrame(movies, "movie_id int, effect double, taste array<double>"), 10, str(tmp_path), block=20)
    got = {r["user_id"]: [(b["worth"], b["movie_id"]) for b in r["best"]] for r in got.collect()}
    for user, taste, seen in users:
        worth = sorted((-round(e + float(np.dot(taste, t)), 9), m) for m, e, t in movies if m not in seen)[:10]
        assert [m for _, m in got[user]] == [m for _, m in worth]
