import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripkit.plans import ratings as R


def test_parse_edge_lines(spark):
    lines = ["1\t2\t3\t4", "1\t2\t3\t4\r", "1\t2\t3\t4\r\r", "1\t2\t3", "", "1\t2\tNaN\t4",
             "1\t2\t4.0\t4", "1\t2\t 3\t4", "1\t2\t-1\t4", "1\t2\t3\t4\textra text",
             "1,2,3,4", "99999999999999999999\t2\t3\t4", "1\t99999999999\t3\t4", "0001\t2\t10\t4"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    parsed = {r["line"]: r["reason"] for r in R.parse_rating_lines(df).collect()}
    assert parsed["1\t2\t3\t4"] is None
    assert parsed["1\t2\t3\t4\r"] == "not_number"
    assert parsed["1\t2\t3"] == "short"
    assert parsed[""] == "short"
    assert parsed["1\t2\tNaN\t4"] == "not_number"
    assert parsed["1\t2\t4.0\t4"] == "not_number"
    assert parsed["1\t2\t 3\t4"] == "not_number"
    assert parsed["1\t2\t-1\t4"] == "not_number"
    assert parsed["1\t2\t3\t4\textra text"] is None
    assert parsed["1,2,3,4"] == "short"
    assert parsed["99999999999999999999\t2\t3\t4"] == "not_number"
    assert parsed["1\t99999999999\t3\t4"] == "not_number"
    assert parsed["0001\t2\t10\t4"] is None


def _fold(values):
    acc = None
    for v in values:
        acc = v if acc is None else 2 * acc + v
    return acc


def test_user_rating_fold_matches_brute_force(spark):
    rows = [(1, 10, 3, 100), (1, 11, 4, 100), (1, 12, 2, 5), (1, 13, 5, 90000), (1, 13, 5, 90000),
            (2, 10, 1, 0), (3, 7, 0, 50), (3, 8, 0, 60)]
    rows += [(4, m, 1 + m % 5, 86400 * (m % 3) + m) for m in range(80)]
    rows += [(5, m, 1 + (m * 7) % 5, 1000 + m // 9) for m in range(45)]
    rows += [(6, m, 0 if m % 4 else 3, 86400 * (m % 2) + 77) for m in range(30)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id int, rating int, rated_at bigint")
    got = {r["user_id"]: r for r in R.user_rating_fold(df).collect()}
    by_user = {}
    for u, m, rating, t in rows:
        by_user.setdefault(u, []).append((t // 86400, t, m, rating))
    for u, items in by_user.items():
        buckets = {}
        for b, t, m, rating in sorted(items):
            buckets.setdefault(b, []).append(rating)
        expected = _fold([_fold(v) for _, v in sorted(buckets.items())])
        r = got[u]
        assert r["values"] == len(items)
        assert r["buckets"] == len(buckets)
        if expected < 2 ** 63:
            assert r["fold"] == expected
        else:
            assert r["fold"] is None
        if expected > 0:
            assert math.isclose(r["fold_log2"], math.log2(expected), rel_tol=1e-12)
        else:
            assert r["fold_log2"] is None


def test_user_movie_lists_keep_repeats(spark):
    df = spark.createDataFrame([(1, 5, 3, 1), (1, 2, 3, 1), (1, 5, 4, 2), (2, 9, 1, 1)],
                               "user_id bigint, movie_id int, rating int, rated_at bigint")
    got = {r["user_id"]: (list(r["movie_ids"]), r["ratings"]) for r in R.user_movie_lists(df).collect()}
    assert got == {1: ([2, 5, 5], 3), 2: ([9], 1)}


def test_trail_orders_by_time_then_movie(spark):
    df = spark.createDataFrame([(1, 5, 3, 200000), (1, 2, 4, 10), (1, 1, 5, 10), (1, 1, 9, 5)],
                               "user_id bigint, movie_id int, rating int, rated_at bigint")
    got = R.user_rating_trail(df).collect()
    assert [(r["trail"], r["length"]) for r in got] == [("543", 3)]
    assert R.user_rating_trail(df.filter(F.lit(False))).count() == 0
