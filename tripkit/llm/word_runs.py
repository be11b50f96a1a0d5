"""Find and collapse runs: stretches of text that say the same few words over and over.

A run is a stretch of words with a period, which no neighbouring word continues. Cut its first period
off, and what is left equals what stands before its last period: two equal strings, one period apart, that neither a
common word to the left nor one to the right extends. So runs are the maximal pairs whose distance is small
enough against their length, and need not be extended once found.

Maximal pairs come from the tree of intervals of common prefixes, from the deepest interval up. Each interval
holds the places of its prefix in text order. Where two intervals join, every place meets its neighbours of the other
interval, and a pair counts if the words to the left are of different classes. Neighbours are enough: a third
place between the two of a run would give it a shorter period.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.common import pieces, shipped

#: Fewest words of a run, and fewest times that it holds its period.
WORDS, TIMES = 6, 4
#: Fewest words that the two strings of a run have in common.
COMMON = min(max(WORDS - q, (TIMES - 1) * q) for q in range(1, WORDS + 1))
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, between ASCII white space, and the number of words of each text (0 if null)."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = parts.flatten()
    real = pc.not_equal(words, "")
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    edges = np.concatenate([[0], np.cumsum(parts.value_lengths().to_numpy())])
    return words.filter(real), np.diff(ends[edges])


def numbered(key: np.ndarray) -> np.ndarray:
    """The place of each value among the different values, in order."""
    return np.unique(key, return_inverse=True)[1]


def beginnings(word: np.ndarray) -> np.ndarray:
    """The next ``COMMON`` words of every place, numbered in order."""
    values = int(word.max()) + 1
    most = max(1, (62 - len(word).bit_length()) // values.bit_length())  # words that fit beside a number
    padded, name = np.append(word, np.zeros(COMMON, np.int64)), word
    for k in range(1, COMMON, most):
        for step in range(k, min(k + most, COMMON)):
            name = name * values + padded[step:step + len(word)]
        name = numbered(name)
    return name


def common_prefixes(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of what follows them, text by text, and how many words each has in common with the one before it.

    Places whose next ``COMMON`` words stand only once in their text are left out, and lower numbers count as 0. Places
    are numbered by their next words, of which every pass doubles the number.
    """
    begin = beginnings(word)
    key = text * len(word) + begin
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    place = np.sort(order[np.append(same, False) | np.append(False, same)])
    size = len(place)
    if not size:
        return place, place
    index = np.full(len(word), -1)
    index[place] = np.arange(size)
    names, length = [numbered(key[place])], COMMON
    while names[-1].max() + 1 < size:
        after = np.minimum(place + length, len(word) - 1)
        rest = numbered(begin[after] * (size + 1) + np.where(index[after] < 0, 0, names[-1][index[after]] + 1))
        names.append(numbered(names[-1] * size + rest))
        length *= 2
    place = place[np.argsort(names[-1])]
    shared = np.zeros(size - 1, np.int64)
    for name in reversed(names):
        one, other = (index[np.minimum(side + shared, len(word) - 1)] for side in (place[:-1], place[1:]))
        shared += np.where((one >= 0) & (other >= 0) & (name[one] == name[other]), length, 0)
        length //= 2
    for _ in range(COMMON - 1):
        one, other = (word[np.minimum(side + shared, len(word) - 1)] for side in (place[:-1], place[1:]))
        shared += (shared >= COMMON) & (one == other)
    return place, np.append(0, np.where(shared < COMMON, 0, shared))


def find_runs(word: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, in order.

    ``word`` numbers the words of several texts, each followed by a number that occurs nowhere else; ``text`` has the
    number of the text for every word.
    """
    place, shared = common_prefixes(word, text)
    classes = word.tolist()
    members = [[p] for p in place.tolist()]  # of the interval that begins there
    first, last = list(range(len(place))), list(range(len(place)))  # of the interval that ends or begins there
    found: dict[tuple[int, int], int] = {}

    deepest = np.argsort(-shared, kind="stable")
    for at, common in zip(deepest.tolist(), shared[deepest].tolist()):
        if not common:
            break
        low, high = first[at - 1], last[at]
        large, small = members[low], members[at]
        if len(large) < len(small):
            large, small = small, large
        for p in small:
            k = bisect(large, p)
            for one, other in zip(large[max(k - 1, 0):k + 1], (p, p) if k else (p,)):
                start, period = min(one, other), abs(one - other)
                if common >= (TIMES - 1) * period and common + period >= WORDS and (
                        not start or classes[start - 1] != classes[start + period - 1]):
                    run = start, common + period
                    found[run] = min(found.get(run, period), period)
        for p in small:
            insort(large, p)
        members[low], members[at] = large, []
        first[high], last[low] = low, high
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without the repeats."""
    words, counts = split_words(texts)
    ends = np.cumsum(counts + 1)  # one place after each text for a word of its own
    begins = ends - counts - 1
    text = np.repeat(np.arange(len(counts)), counts + 1)
    word = np.zeros(len(text), np.int64)
    real = np.ones(len(text), bool)
    real[ends - 1] = False
    codes = words.dictionary_encode()
    word[real] = codes.indices.to_numpy()
    word[~real] = len(codes.dictionary) + np.arange(len(counts))
    runs = [[] for _ in counts]
    extra = np.zeros(len(text) + 1, np.int64)
    for start, length, period in find_runs(word, text):
        k = text[start]
        runs[k].append({"start": start - int(begins[k]), "length": length, "period": period})
        extra[start + period] += 1
        extra[start + length] -= 1
    kept = np.cumsum(extra)[:-1][real] == 0
    edges = np.append(0, np.cumsum(np.bincount(text[real][kept], minlength=len(counts))))
    lists = pa.LargeListArray.from_arrays(pa.array(edges), words.filter(pa.array(kept)))
    return pa.array(runs, pa.list_(RUN)), pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of words in ``docs`` (``doc_id``, ``text``), and keep only the first period of each.

    A run holds at least six words, and its shortest period four times. Words are what stands between
    ASCII white space, numbered from 0; letter case counts. Returns for every row ``doc_id``, ``runs`` (``start``, ``length``,
    ``period``, sorted by start and period) and ``collapsed``, the words left with one space between them. A null text has no
    words. Repeated rows are treated alike, and other columns do not matter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_collapse(part.column("text"))], ["doc_id", "runs", "collapsed"])

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        shipped(run), f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: how many runs it has, its longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("fewest"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = collapse_runs(docs).withColumn("longest", longest)
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.fewest")).alias("period"), F.expr("1000 * longest.length div -longest.fewest").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
