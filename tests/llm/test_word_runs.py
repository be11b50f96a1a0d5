"""Runs of words, checked against a search of every period; all texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from tripkit.llm.word_runs import collapse_runs, run_report


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by trying every period at every place."""
    shortest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                shortest.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((*run, period) for run, period in shortest.items())


def left_over(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.fixture(scope="module")
def texts():
    draw, made = random.Random(7), [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "x" * 50_000]
    for k in range(400):
        words = [draw.choice("abcd"[:1 + k % 4]) for _ in range(draw.choice([0, 5, 12, 40, 90]))]
        for _ in range(k % 4):
            part = draw.choices("abcd", k=draw.randint(1, 9))
            at = draw.randint(0, len(words))
            words[at:at] = (part * 9)[:draw.randint(1, 9 * len(part))]
        made.append(draw.choice(["", "\n", " "]) + draw.choice([" ", "  ", "\t\r\n"]).join(words))
    return made + made[-3:] + ["one two three " * 30_000, "no break here \u0085 " * 7]


def test_runs_and_collapsed_texts_match_a_search_of_every_period(spark, texts):
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in collapse_runs(rows.repartition(3)).collect()}
    assert len(got) == len(texts)
    found = 0
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = every_run(words) if len(words) < 50_000 else [(0, len(words), 3)]
        assert [tuple(r) for r in got[k]["runs"]] == sorted(expected, key=lambda r: (r[0], r[2])), text
        assert got[k]["collapsed"] == left_over(words, expected)
        found += len(expected)
    assert found > 400


def test_report_names_the_longest_run_and_digests_all(spark):
    text = "go go go go go go stop a b a b a b a b a b . c d c d c d c d c d"
    rows = run_report(spark.createDataFrame([(None, text), (2, None)], "doc_id int, text string")).collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert [tuple(r) for r in rows] == [
        (None, 3, 7, 10, 2, 5000, digest("0,6,1\n7,10,2\n18,10,2\n"), digest("go stop a b . c d")),
        (2, 0, None, None, None, None, digest(""), digest(""))]


def test_empty_tables_give_empty_results(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
