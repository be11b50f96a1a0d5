"""The line model on documents that the tests make up, and its sums against a count of all ways to label lines."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripkit.llm.line_quality import document_quality_scores, learn_quality, line_chances, score_quality


def test_line_chances_match_a_count_of_all_labellings():
    draw, stay = np.random.default_rng(3), np.array([0.7, 1.9])
    sizes = [1, 4, 2, 7, 1]
    text, bad = np.repeat(np.arange(5), sizes), draw.normal(0, 2, sum(sizes))
    single, pairs = line_chances(text, bad, stay)
    for k in range(5):
        mine = np.flatnonzero(text == k)
        total, chance, pair = 0.0, np.zeros(len(mine)), np.zeros((2, 2, len(mine)))
        for states in itertools.product((0, 1), repeat=len(mine)):
            links = list(zip(states, states[1:]))
            weight = np.exp(bad[mine] @ states + sum(stay[a] for a, b in links if a == b))
            total, chance = total + weight, chance + weight * np.array(states)
            for at, (a, b) in enumerate(links, 1):
                pair[a, b, at] += weight
        assert np.allclose(single[mine], chance / total) and np.allclose(pairs[:, :, mine], pair / total)


def made(seed: int) -> tuple[str, int, set[int]]:
    """A text of plain lines, some with a stretch of junk; its quality, and the numbers of the junk lines."""
    draw = random.Random(seed)
    plain = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(5, 20))) + "."
    lines, junk = [plain() for _ in range(draw.randint(1, 12))], set()
    if seed % 4 == 0:
        start = draw.randrange(len(lines))
        junk = set(range(start, min(len(lines), start + 1 + len(lines) // 2)))
        for k in junk:
            lines[k] = draw.choice([lines[k].upper(), lines[k].replace(" ", "## "), "more " * 20])
    return "\n".join(lines), int(not junk), junk


@pytest.fixture(scope="module")
def scored(spark):
    docs = spark.createDataFrame([(k, made(k)[0], 1.0) for k in range(900)] + [(900, None, 1.0), (901, " \n", 1.0), (902, "plain words\n" * 50_000, 1.0)],
                                 "doc_id long, text string, Quality double")
    labels = spark.createDataFrame([(k, made(k)[1]) for k in range(900)] + [(5, None), (None, 1), (7, 3)], "doc_id long, quality int")
    return {r["doc_id"]: r for r in score_quality(docs, learn_quality(docs, labels, F.col("doc_id") < 600)).collect()}


def test_held_out_documents_and_their_junk_lines_are_told(scored):
    right = sum((scored[k]["quality_"] >= 0.5) == made(k)[1] for k in range(600, 900))
    assert right >= 290
    found = [({b["line"] for b in scored[k]["bad_lines"]}, made(k)[2]) for k in range(600, 900)]
    assert sum(len(a & b) for a, b in found) > 0.8 * sum(len(b) for _, b in found)
    assert sum(len(a - b) for a, b in found) < 0.1 * sum(len(b) for _, b in found)


def test_texts_without_words_are_bad_and_other_columns_stay(scored):
    assert len(scored) == 903 and scored[3]["Quality"] == 1.0
    assert scored[900]["quality_"] == scored[901]["quality_"] < 0.5 and scored[900]["bad_lines"] == []
    assert 0 <= scored[902]["quality_"] <= 1


@pytest.mark.parametrize("labels, score", [([], 0), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_labels_of_one_kind_give_one_score(spark, labels, score):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"), F.lit(True))
    assert [round(r["quality"]) for r in score_quality(docs, model).collect()] == [score, score]


def test_empty_tables_give_empty_results(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert document_quality_scores(spark, str(tmp_path)).collect() == []
