"""Vector codes, checked against comparing every part with every entry; all vectors are made up for the tests."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from tripkit.llm.vector_codes import BallTree, code_report

ROWS = "label string, vec_id long, embedding array<float>, part int"


def expected(rows: list[tuple]) -> set[tuple]:
    """The rows of the report, from whole distance tables in plain integers."""
    rows = sorted((r for r in rows if r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])), key=lambda r: r[1])
    width = -(-max(len(r[2]) for r in rows) // 16)
    vectors = np.zeros((len(rows), 16 * width), np.int64)
    for row, (_, _, vector, _) in zip(vectors, rows):
        row[:len(vector)] = np.floor(np.float64(vector) * 256)
    parts = vectors.reshape(len(rows), 16, width)
    books = parts[:64].copy()
    for step in range(3):
        away = ((parts[:, None] - books) ** 2).sum(-1)
        nearest, errors = away.argmin(1), away.min(1).sum(1)
        for (part, entry) in np.ndindex(16, len(books)) if step < 2 else ():
            mine = parts[nearest[:, part] == entry, part]
            if len(mine):
                books[entry, part] = mine.sum(0) // len(mine)
    by_label = Counter()
    for row, error in zip(rows, errors.tolist()):
        by_label[row[0]] += error
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel().tolist())).encode()).hexdigest()
    return {(r[1], bytes(n.astype(np.uint8)).hex(), e, by_label[r[0]], digest) for r, n, e in zip(rows, nearest, errors.tolist())}


def made(seed: int, count: int, width: int = 32) -> list[tuple]:
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 2, (9, width))
    return [(None if k % 7 == 0 else f"l{k % 3}", k, (centres[k % 9] + draw.normal(0, 0.1, width)).astype(np.float32).tolist(), k) for k in range(count)]


@pytest.mark.parametrize("rows", [
    made(1, 700),
    made(2, 20),
    made(3, 90) + [("a", 1000 + k, made(3, 1)[0][2], None) for k in range(500)],  # many copies of one vector
    made(4, 80) + [("b", 500, None, 1), ("b", 501, [None] * 32, 1), ("b", 502, [float("nan")] + [0.0] * 31, 1), ("b", 503, [float("-inf")] * 32, 1),
                   ("b", 504, [3000.0, -90000.5] * 16, 1), ("b", 505, [], 1), ("b", 506, [1.0] * 37, 1), ("b", 7, made(4, 8)[7][2], 7)],
], ids=["clusters", "few", "copies", "odd"])
def test_codes_match_whole_distance_tables(spark, rows):
    got = code_report(spark.createDataFrame(rows, ROWS).repartition(3)).collect()
    assert {tuple(r) for r in got} == expected(rows)
    assert len(got) == sum(r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2]) for r in rows)


def test_balls_of_clustered_points_are_owned_as_a_whole():
    rows = made(5, 2000)
    x = np.floor(np.float64([r[2] for r in rows]) * 256).astype(np.int64).reshape(2000, 16, 2).transpose(1, 0, 2)
    owner, outermost, points = BallTree(x).owners(np.ascontiguousarray(x[:, :9]))
    tree = BallTree(x)
    assert tree.count[outermost].sum() > 0.9 * points.size and outermost.sum() < 0.1 * points.size
    assert (tree.count[tree.levels[0]] == 2000).all() and (tree.total[tree.levels[0]] == x.sum(1)[tree.part[tree.levels[0]]]).all()


def test_empty_tables_give_empty_results(spark):
    assert code_report(spark.createDataFrame([], ROWS)).collect() == []
