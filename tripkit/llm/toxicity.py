"""Score the toxicity of documents from that of their sentences, by multiple-instance learning.

Labels tell which documents are toxic, not which sentences. A sentence's probability is logistic in
its words; a document is toxic unless all its sentences are harmless, so the probabilities combine by
noisy-or. Fitting the combination to the document labels teaches the sentence model, which then
also tells where the offending sentences are.

Words count with their first letters, so that inflected forms share what is learned.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.llm.common import free_name, read_table, shipped, small_side, stored

#: About as many labelled documents are learned from, chosen by a hash of their id.
LEARN_DOCS = 20_000
#: Size of the model: features with the strongest link to the label.
FEATURES = 4000
#: Fewest documents with a feature, and its least chi-square.
MIN_DOCS, MIN_LINK = 5, 25.0
PREFIXES = (4, 5, 6)
TOXIC = 0.7
SENTENCE = re.compile(r"[^.!?\n]*[^\W_][^.!?\n]*")
WORD = re.compile(r"[^\W_]+")
STEPS, RATE, DECAY = 400, 0.1, 3e-5


def features_of(word: str) -> list[str]:
    """The lower-case word, and its beginnings marked by an asterisk."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            found = {f for word in set(WORD.findall(text.as_py().lower())) for f in features_of(word)}
            counts.update((f, toxic) for f in found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([f for f, _ in counts], pa.string()), pa.array([t for _, t in counts], pa.int32()), pa.array(counts.values(), pa.int64())],
            ["feature", "toxic", "n"])


def linked_features(sample: DataFrame) -> list[str]:
    """The features of ``sample`` (``text``, ``toxic``) that point to toxic documents most."""
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return []
    counts = sample.mapInArrow(shipped(_count_features), "feature string, toxic int, n long").groupBy("feature").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"), F.sum("n").alias("n"))
    toxic, total = float(sizes[1]), float(sizes[0] + sizes[1])
    expected = F.col("n") * (toxic / total)
    link = F.pow(F.col("a") - expected, 2) / (expected * (1 - F.col("n") / (total + 1)) * (1 - toxic / total))
    best = counts.filter((F.col("n") >= MIN_DOCS) & (F.col("a") > expected)).select("feature", link.alias("link")).filter(F.col("link") >= MIN_LINK)
    return [r["feature"] for r in best.orderBy(F.desc("link"), "feature").limit(FEATURES).collect()]


def fit_sentences(toxic: np.ndarray, plain: np.ndarray, doc: np.ndarray, sentence: np.ndarray, feature: np.ndarray,
                  size: int) -> tuple[np.ndarray, float]:
    """Weights of the features and the constant of the sentence model, by gradient steps on the noisy-or likelihood.

    ``plain`` counts each document's sentences without features; ``doc`` has the document of every other
    sentence, and ``sentence`` and ``feature`` are pairs of what these contain.
    """
    value, rate = np.zeros(size + 1), np.full(size + 1, RATE)
    value[size] = -6.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    sigmoid = lambda z: 1 / (1 + np.exp(-z))
    for step in range(1, STEPS + 1):
        weights, constant = value[:size], value[size]
        z = np.clip(constant + np.bincount(sentence, weights[feature], len(doc)), -30, 30)
        harmless = np.maximum(np.bincount(doc, np.logaddexp(0, z), len(toxic)) + plain * np.logaddexp(0, constant), 1e-9)
        slope = np.where(toxic == 1, -1 / np.expm1(np.minimum(harmless, 50)), 1.0)
        push = sigmoid(z) * slope[doc]
        gradient = np.append(np.bincount(feature, push[sentence], size), push.sum() + (plain * slope).sum() * sigmoid(constant))
        gradient = gradient / len(toxic) + DECAY * np.append(weights, 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        value = value - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return value[:size], float(value[size])


class SentenceModel:
    """Weights of word features and a constant."""

    def __init__(self, weights: dict[str, float], constant: float):
        self.weights, self.constant = weights, constant

    def score(self, texts: pa.Array) -> tuple[list[float], list[list[tuple[int, int, float]]]]:
        """Each text's probability, and its sentences that are rather toxic than not: start, end, probability."""
        weigh = lru_cache(1 << 18)(lambda word: sum(self.weights.get(f, 0.0) for f in features_of(word)))
        scores, places = [], []
        for text in texts:
            text = text.as_py() or ""
            known = {w for w in set(WORD.findall(text.lower())) if weigh(w)}
            plain, harmless, found = 0, 0.0, []
            for match in SENTENCE.finditer(text):
                words = known and known.intersection(WORD.findall(match[0].lower()))
                if words:
                    z = self.constant + sum(map(weigh, words))
                    harmless += float(np.logaddexp(0, z))
                    if z > 0:
                        found.append((*match.span(), float(1 / (1 + np.exp(-z)))))
                else:
                    plain += 1
            scores.append(float(-np.expm1(-(harmless + plain * np.logaddexp(0, self.constant)))))
            places.append(found)
        return scores, places


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = LEARN_DOCS) -> SentenceModel:
    """Learn from about ``limit`` of the ``labels`` (``doc_id``, ``toxic`` 0 or 1) that are ``usable``.

    With labels of one kind only, there is nothing to tell apart, and every text scores next to nothing.
    """
    known = labels.filter(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    draw = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(10 ** 9)) / 1e9
    chosen = known.filter(draw < limit / max(1, known.count())).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = stored(docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(small_side(chosen), "doc_id")
                    .select("text", "toxic"), "labelled")
    names = linked_features(sample)
    if not names:
        return SentenceModel({}, -20.0)
    number = {name: k for k, name in enumerate(names)}

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, found = [], []
            for text in batch.column("text"):
                sentences = [[number[f] for w in set(WORD.findall(s.lower())) for f in features_of(w) if f in number]
                             for s in SENTENCE.findall(text.as_py())]
                found.append([s for s in sentences if s])
                plain.append(len(sentences) - len(found[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(plain, pa.int64()), pa.array(found, pa.list_(pa.list_(pa.int32())))], ["toxic", "plain", "found"])

    rows = sample.mapInArrow(shipped(bags), "toxic int, plain long, found array<array<int>>").toArrow()
    found = rows["found"].combine_chunks()
    sentences = found.flatten()
    weights, constant = fit_sentences(
        rows["toxic"].to_numpy(), rows["plain"].to_numpy(), np.repeat(np.arange(len(found)), found.value_lengths().to_numpy()),
        np.repeat(np.arange(len(sentences)), sentences.value_lengths().to_numpy()), sentences.flatten().to_numpy(), len(names))
    return SentenceModel({n: w for n, w in zip(names, weights.tolist()) if abs(w) > 0.01}, constant)


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Add ``toxicity`` from 0 to 1 and ``toxic_sentences`` (``start``, ``end``, ``score``; code points) to ``docs``.

    Null and empty texts have no sentence and score 0. Names that are taken get underscores.
    """
    score, places = free_name(docs.columns, "toxicity"), free_name(docs.columns, "toxic_sentences")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            scores, found = model.score(batch.column("text"))
            found = [[dict(zip(("start", "end", "score"), s)) for s in row] for row in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(found, kind)],
                                             [*batch.schema.names, score, places])

    span = T.StructType().add("start", "integer").add("end", "integer").add("score", "double")
    return docs.mapInArrow(shipped(run), T.StructType([
        *docs.schema.fields, T.StructField(score, T.DoubleType()), T.StructField(places, T.ArrayType(span))]))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents; labels of a third of them, by a hash of the id, are not learned from."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_toxicity(docs, learn_toxicity(docs, read_table(spark, base, "labels"), ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), "toxic_sentences")
