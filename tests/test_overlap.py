"""Items that share most owners, against all pairs counted one by one."""

import random
from itertools import combinations

import numpy as np

from tripkit.operators import overlap
from tripkit.plans.ratings import similar_movies


def expected(links, places, least):
    owners = {}
    for owner, item in links:
        owners.setdefault(item, set()).add(owner)
    found = {item: [] for item in owners}
    for a, b in combinations(owners, 2):
        if (common := len(owners[a] & owners[b])) >= least:
            share = common / len(owners[a] | owners[b])
            found[a].append((-share, b, common))
            found[b].append((-share, a, common))
    return sorted((item, rank, other, common, -share) for item, best in found.items()
                  for rank, (share, other, common) in enumerate(sorted(best)[:places], 1))


def test_best_places_over_several_blocks(spark):
    draw = random.Random(3)
    links = {(owner, draw.randint(0, 60) ** 2) for owner in range(40) for _ in range(owner)} | {(2 ** 33, item) for item in range(90)}
    table = spark.createDataFrame(sorted(links), "owner long, item int")
    for places, least in ((3, 2), (200, 1)):
        rows = overlap.most_shared(table, "owner", "item", places, least).select("item", "rank", "other", "common", "similarity").collect()
        assert sorted(map(tuple, rows)) == expected(links, places, least)
    assert overlap.most_shared(table.limit(0), "owner", "item").collect() == []


def test_pairs_are_counted_in_steps(monkeypatch):
    monkeypatch.setattr(overlap, "STEP", 4)
    owner, item = np.repeat(np.arange(5), 6), np.tile(np.arange(6), 5)
    assert (overlap.count_common(owner, item, owner[6:], item[6:], (7, 6)) == np.array([[4] * 6] * 6 + [[0] * 6])).all()


def test_pairs_of_movies_are_not_shuffled(spark, capsys):
    ratings = spark.range(40).selectExpr("id % 4 as user_id", "int(id % 10) as movie_id", "5 as rating", "id as rated_at")
    similar_movies(ratings).explain()
    assert "Join" not in capsys.readouterr().out  # a join of each user's movies would make a row of every pair
