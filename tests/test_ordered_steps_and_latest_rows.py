"""Folds of differing steps, joins with the latest earlier row and samples per group, against plain Python."""

import datetime as dt
import math
import random

import pytest

from tripkit.functions.batches import register_function, register_text_functions
from tripkit.operators.folds import running_steps
from tripkit.operators.joins import join_latest
from tripkit.operators.sampling import sample_of_each


@pytest.mark.parametrize("partitions", [1, 7])
def test_running_steps_match_a_plain_loop(spark, partitions):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "b", None]), k, draw.choice([0.0, 0.5, -1.0, 1.25]), draw.uniform(-3, 3), float(k)) for k in range(300)]
    expected, now = {}, {}
    for key, k, factor, one, two in rows:
        now[key] = tuple(factor * old + new for old, new in zip(now.get(key, (0.0, 0.0)), (one, two)))
        expected[key, k] = now[key]
    draw.shuffle(rows)
    table = spark.createDataFrame([(*r, r[1] // 40) for r in rows], "name string, place int, factor double, one double, two double, part int")
    got = running_steps(table.repartition(partitions), ["name"], "part", "place", "factor", ["one", "two"]).collect()
    assert len(got) == 300 and got[0].asDict().keys() == {"name", "place", "one", "two", "part"}
    for r in got:
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip((r["one"], r["two"]), expected[r["name"], r["place"]]))


def test_latest_earlier_row_over_dates_ties_and_nulls(spark):
    draw, start = random.Random(9), dt.datetime(2021, 3, 1)
    at = lambda: start + dt.timedelta(hours=draw.choice([1, 5, 24, 30, 31, 500, 2000]))
    events = [(draw.choice([1, 2, None]), draw.choice([at(), at(), None]), k, f"e{k}") for k in range(60)]
    asked = [(draw.choice([1, 2, 3, None]), draw.choice([at(), at(), at() - dt.timedelta(hours=1), None]), k) for k in range(80)]
    asked += asked[:3]
    got = join_latest(spark.createDataFrame(asked, "k int, t timestamp_ntz, id int"), spark.createDataFrame(events, "k int, seen timestamp_ntz, n int, what string"),
                      ["k"], "t", "seen", ["n", "what"]).collect()
    best = lambda k, t: max(((s, n, w) for key, s, n, w in events if None not in (k, t, s) and key == k and s <= t), default=(None,) * 3)
    assert sorted(map(tuple, got), key=str) == sorted(((k, t, i, *best(k, t)) for k, t, i in asked), key=str)


def test_samples_of_each_group(spark):
    rows = [(g, k, "x" * (k % 3)) for g, n in (("busy", 900), (None, 40), ("quiet", 3)) for k in range(n)]
    rows = [(g, i, t) for i, (g, _, t) in enumerate(rows)]
    table = spark.createDataFrame(rows + rows[:500], "g string, id int, t string")
    drawn = {seed: {tuple(r) for r in sample_of_each(table.repartition(5), "g", 25, seed, ["id"]).collect()} for seed in (1, 2)}
    assert drawn[1] == {tuple(r) for r in sample_of_each(table.coalesce(1).distinct(), "g", 25, 1, ["id"]).collect()}
    for sample in drawn.values():
        assert len(sample) == 53 and sample <= set(rows) and sum(r[0] == "quiet" for r in sample) == 3
    assert len({r for r in drawn[1] & drawn[2] if r[0] == "busy"}) < 8


def test_python_functions_from_sql(spark):
    register_function(spark, "longest_common_start", lambda a, b: next((a[:k] for k in range(len(a), 0, -1) if b.startswith(a[:k])), ""), "string")
    rows = spark.sql("SELECT longest_common_start(a, b) AS s FROM VALUES ('menu', 'mend'), ('a', NULL), (NULL, 'a'), ('', 'x') AS t(a, b)").collect()
    assert [r["s"] for r in rows] == ["men", None, None, ""]
    register_text_functions(spark)
    rows = spark.sql("SELECT consonant_key(composed_text(t)) AS k FROM VALUES ('국밥'), ('국 Tea 까힣'), (''), (NULL) AS t(t)").collect()
    assert [r["k"] for r in rows] == ["ㄱㅂ", "ㄱ Tea ㄲㅎ", "", None]
