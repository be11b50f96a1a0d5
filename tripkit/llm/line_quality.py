"""Score the quality of documents from that of their lines, by a conditional random field.

Every line is good or bad. What it looks like, what its neighbours look like, and whether the line before was good
all count, so that a plain line amid junk is told from one in a good text. Labels only tell which documents are good.
In those all lines are; in others at least one is bad, and which ones is left to the model. The chances of all lines of a
document follow from sums over all ways to label them, and their mean, weighted by length, gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.llm.common import free_name, read_table, shipped, stored
from tripkit.llm.word_runs import pieces, split_words

#: About as many labelled documents are learned from, chosen by a hash of their id.
LEARN_DOCS = 6_000
GOOD = 0.5
#: Characters whose share in a line is looked at: capitals, digits, symbols, marks, and letters outside ASCII.
KINDS = (r"\p{Lu}", r"\p{N}", r"[\p{S}#%&*/@\\_]", r"[!?.,:;()\"'-]", r"[^\x00-\x7F]")
#: Shares count by themselves and by whether they reach these values.
STEPS = np.array([0.01, 0.03, 0.1, 0.2, 0.4, 0.7])
ROUNDS, RATE, DECAY = 250, 0.1, 1e-3


def describe_lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The lines that are not blank: number of the text, length, features of the line and of those before and after it, and number in the text."""
    parts = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    sizes = parts.value_lengths().to_numpy()
    lines, text = parts.flatten(), np.repeat(np.arange(len(texts)), sizes)
    number = np.arange(len(lines)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    words, counts = split_words(lines)
    filled = counts > 0
    lines, text, number, counts = lines.filter(pa.array(filled)), text[filled], number[filled], counts[filled]
    if not len(lines):
        return text, counts, np.zeros((0, 3 * (len(KINDS) + 5) * (len(STEPS) + 1))), number
    code, line = words.dictionary_encode().indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(lines)), counts)
    size = pc.utf8_length(lines).to_numpy()
    after = np.append(False, (code[1:] == code[:-1]) & (line[1:] == line[:-1]))
    different = np.bincount(np.unique(line * (code.max() + 1) + code) // (code.max() + 1), minlength=len(lines))
    same = lines.dictionary_encode().indices.to_numpy().astype(np.int64) + text * len(lines)
    again = np.ones(len(lines))
    again[np.unique(same, return_index=True)[1]] = 0
    shares = np.stack([*(pc.count_substring_regex(lines, kind).to_numpy() / size for kind in KINDS),
                       np.bincount(line, after) / counts, 1 - different / counts, again, np.minimum(size / counts / 20, 1), 1 / counts], 1)
    own = np.concatenate([shares, (shares[:, :, None] >= STEPS).reshape(len(lines), -1)], 1)
    joined = (text[1:] == text[:-1])[:, None]
    edge = np.zeros((1, own.shape[1]))
    return text, size, np.concatenate([own, np.append(edge, own[:-1] * joined, 0), np.append(own[1:] * joined, edge, 0)], 1), number


def products(steps: np.ndarray, longest: int) -> np.ndarray:
    """Each 2 by 2 matrix of ``steps`` (row, column, place) times at least ``longest - 1`` before it, up to a factor."""
    done, width = steps.copy(), 1
    while width < longest:
        done[:, :, width:] = np.einsum("ijn,jkn->ikn", done[:, :, :-width], done[:, :, width:])
        done /= done.sum((0, 1))
        width *= 2
    return done


def line_chances(text: np.ndarray, bad: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each line to be bad, and those of each line and the one before it to be in states (before, now).

    ``bad`` has the logarithm of each line's own odds, ``stay`` those for two good and for two bad lines in a row. First lines of a text have
    no line before; their pairs are 0.
    """
    first = np.append(True, text[1:] != text[:-1])
    longest = int(np.diff(np.append(np.flatnonzero(first), len(text))).max())
    own = np.exp(np.stack([-np.maximum(bad, 0), np.minimum(bad, 0)]))
    link = np.array([[np.exp(stay[0]), 1], [1, np.exp(stay[1])]])
    step = np.where(first, 1, link[:, :, None]) * own
    before = products(step, longest)[0]
    last = np.append(first[1:], True)
    ahead = np.where(last, 1, np.roll(step, -1, 2))
    after = products(ahead.transpose(1, 0, 2)[:, :, ::-1], longest)[0, :, ::-1]
    single = before * after
    pairs = np.where(first, 0, np.roll(before, 1, 1)[:, None] * step * after)
    return single[1] / single.sum(0), pairs / np.maximum(pairs.sum((0, 1)), 1e-300)


def fit_lines(good: np.ndarray, text: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Weights of the features, a constant, and the odds of staying good and bad, by gradient steps on the labels' likelihood."""
    size = features.shape[1]
    value = np.append(np.zeros(size), [-3.0, 1.0, 1.0])
    mean, square = np.zeros(size + 3), np.zeros(size + 3)
    first = np.append(True, text[1:] != text[:-1])
    inner = np.bincount(text, ~first, len(good))
    for step in range(1, ROUNDS + 1):
        bad, pairs = line_chances(text, np.clip(features @ value[:size] + value[size], -30, 30), value[-2:])
        goes_on = np.where(first, 1 - bad, pairs[0, 0] / np.maximum(1 - np.roll(bad, 1), 1e-12))
        all_good = np.exp(np.bincount(text, np.log(np.clip(goes_on, 1e-12, 1)), len(good)))
        push = np.where(good, 1.0, -all_good / np.maximum(1 - all_good, 1e-6))
        slope = -bad * push[text]
        stay = [(push * (inner - np.bincount(text, pairs[0, 0], len(good)))).sum(), -(push * np.bincount(text, pairs[1, 1], len(good))).sum()]
        gradient = np.concatenate([slope @ features, [slope.sum()], stay]) / len(good) - DECAY * np.append(value[:size], [0, *value[-2:]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        value = value + RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return value


def fit_scale(good: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Constant and slope of the chance of a good text given ``x``, drawn a little towards 0 and 1, by Newton steps."""
    x, value = np.stack([np.ones(len(x)), x], 1), np.array([0.0, 1.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ value, -30, 30)))
        slope = x.T @ (good - chance) - (value - [0, 1])
        value = value + np.linalg.solve((x.T * (chance * (1 - chance))) @ x + np.eye(2), slope)
    return value


class LineModel:
    """Weights of the line features and the scale of the document score; without weights, all texts score the same."""

    def __init__(self, weights: np.ndarray | None, scale: np.ndarray):
        self.weights, self.scale = weights, scale

    def lines(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Number of the text, length, chance to be bad and number in the text of every line that is not blank."""
        text, size, features, number = describe_lines(texts)
        if self.weights is None or not len(text):
            return text, size, np.zeros(len(text)), number
        return text, size, line_chances(text, np.clip(features @ self.weights[:-3] + self.weights[-3], -30, 30), self.weights[-2:])[0], number

    @staticmethod
    def badness(count: int, text: np.ndarray, size: np.ndarray, bad: np.ndarray) -> np.ndarray:
        """Odds of bad characters in each text, as a logarithm from -5 to 5; a text without words is all bad."""
        share = (np.bincount(text, bad * size, count) + 1e-9) / (np.bincount(text, size, count) + 1e-9)
        return np.log((share + 0.0067) / (1 - share + 0.0067))

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """The chance of each text to be good, and its lines that are rather bad than good."""
        text, size, bad, number = self.lines(texts)
        places: list[list[dict]] = [[] for _ in range(len(texts))]
        for k in np.flatnonzero(bad > 0.5).tolist():
            places[text[k]].append({"line": int(number[k]), "bad": float(bad[k])})
        return 1 / (1 + np.exp(-(self.scale[0] - self.scale[1] * self.badness(len(texts), text, size, bad)))), places


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = LEARN_DOCS) -> LineModel:
    """Learn from about ``limit`` of the ``labels`` (``doc_id``, ``quality`` 0 or 1) that are ``usable``.

    With labels of one kind only, there is nothing to tell apart: all texts score 1, or 0.
    """
    known = labels.filter(usable & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality"))
    draw = F.pmod(F.xxhash64(F.lit(13), "doc_id"), F.lit(10 ** 9)) / 1e9
    chosen = stored(known.filter(draw < limit / max(1, known.count())), "quality-labels")
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id").select("text", "quality")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                text, size, features, _ = describe_lines(part.column("text"))
                edges = np.searchsorted(text, np.arange(len(part) + 1))
                flat = pa.array(features.astype(np.float32).ravel())
                yield pa.RecordBatch.from_arrays([
                    part.column("quality"), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(size, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(edges * features.shape[1], pa.int32()), flat)], ["quality", "size", "features"])

    rows = texts.mapInArrow(shipped(described), "quality int, size array<int>, features array<float>").toArrow()
    good = rows["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return LineModel(None, np.array([20.0 if good.any() else -20.0, 0.0]))
    size, text = rows["size"].combine_chunks(), np.repeat(np.arange(len(good)), pc.list_value_length(rows["size"]).to_numpy())
    features = rows["features"].combine_chunks().flatten().to_numpy().reshape(len(text), -1)
    weights = fit_lines(good, text, features)
    bad = line_chances(text, np.clip(features @ weights[:-3] + weights[-3], -30, 30), weights[-2:])[0]
    return LineModel(weights, fit_scale(good, -LineModel.badness(len(good), text, size.flatten().to_numpy(), bad)))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``quality`` from 0 (bad) to 1 and ``bad_lines`` (``line``, numbered from 0, and ``bad``, its chance) to ``docs``.

    Null texts and texts without words count as bad ones. Names that are taken get underscores.
    """
    score, places = free_name(docs.columns, "quality"), free_name(docs.columns, "bad_lines")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("line", pa.int32()), ("bad", pa.float64())]))
        for batch in batches:
            for part in pieces(batch):
                scores, found = model.score(part.column("text"))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64()), pa.array(found, kind)],
                                                 [*part.schema.names, score, places])

    line = T.StructType().add("line", "integer").add("bad", "double")
    return docs.mapInArrow(shipped(run), T.StructType([
        *docs.schema.fields, T.StructField(score, T.DoubleType()), T.StructField(places, T.ArrayType(line))]))


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents; labels of a third of them, by a hash of the id, are not learned from."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_quality(docs, learn_quality(docs, read_table(spark, base, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= GOOD).cast("int").alias("predicted"), "bad_lines")
