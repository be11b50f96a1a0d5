"""Repeatable sampling and splitting.

Spark's own ``sample`` and ``randomSplit`` draw per partition, so their result changes when
the input is partitioned differently. With a key, every draw here is a pure function of
``(seed, key)``: a 53-bit slice of ``xxhash64`` turned into a uniform number in [0, 1).
The same seed and data then give the same sample on any cluster, copies sharing a key
are kept or dropped together, and no shuffle is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT = float(2 ** 53)


def unit_hash(seed: int, *cols) -> Column:
    """A uniform draw in [0, 1) that depends only on the seed and the given columns.

    Each key column is hashed with its null flag: Spark's hash skips null values, which
    would otherwise give keys such as (null, 5) and (5, null) the same draw.
    """
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts += [col, col.isNull()]
    h = F.xxhash64(F.lit(seed).cast("long"), *parts)
    return F.pmod(h, F.lit(2 ** 53).cast("long")).cast("double") / _UNIT


def sample_bernoulli(df: DataFrame, fraction: float, seed: int, key: list[str] | None = None) -> DataFrame:
    """Keep each row (or each key, with all its rows) with probability ``fraction``."""
    if key is None:
        return df.sample(False, fraction, seed)
    return df.filter(unit_hash(seed, *key) < fraction)


def poisson_thresholds(mean: float) -> list[float]:
    """Cumulative Poisson probabilities P(K <= k), k = 0, 1, ..., up to where the remaining
    tail is below 2^-60, i.e. below the resolution of a 53-bit uniform draw."""
    thresholds, p, cdf, k = [], math.exp(-mean), 0.0, 0
    while True:
        cdf += p
        thresholds.append(cdf)
        if 1.0 - cdf < 2.0 ** -60 or k > mean + 50 * math.sqrt(mean + 1) + 50:
            return thresholds
        k += 1
        p *= mean / k


def poisson_count(u: Column, mean: float) -> Column:
    """Inverse-CDF Poisson draw from a uniform ``u``: the number of thresholds <= u."""
    table = F.array(*[F.lit(t) for t in poisson_thresholds(mean)])
    return F.size(F.filter(table, lambda t: t <= u))


def sample_replacement(df: DataFrame, fraction: float, seed: int, key: list[str] | None = None,
                       draw_col: str = "draw") -> DataFrame:
    """Each row appears k ~ Poisson(fraction) times, numbered ``draw`` = 1..k.

    With a key the count is drawn from ``(seed, key)``; the key must identify input rows.
    Without one Spark's per-partition sampler is used and no draw number is added.
    """
    if key is None:
        return df.sample(True, fraction, seed)
    k = poisson_count(unit_hash(seed, *key), fraction)
    counted = df.withColumn("__k", k).filter(F.col("__k") > 0)
    return counted.withColumn(draw_col, F.explode(F.sequence(F.lit(1), F.col("__k")))).drop("__k")


def split_label(weights: dict[str, float], seed: int, key: list[str]) -> Column:
    """The split name of each row: the weights cut [0, 1) into consecutive ranges."""
    total = float(sum(weights.values()))
    u = unit_hash(seed, *key)
    names = list(weights)
    expr, upper = None, 0.0
    for name in names[:-1]:
        upper += weights[name] / total
        expr = F.when(u < upper, name) if expr is None else expr.when(u < upper, name)
    return F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])


def train_test_split(df: DataFrame, weights: dict[str, float], seed: int, key: list[str] | None = None,
                     label: str = "split") -> DataFrame:
    """Tag each row with a split name; with a key all rows of a key share a split.

    Without a key, Spark's ``randomSplit`` decides (repeatable only for the same
    partitioning of the same input) and the parts are tagged and appended.
    """
    if key is not None:
        return df.withColumn(label, split_label(weights, seed, key))
    parts = df.randomSplit(list(weights.values()), seed)
    tagged = [p.withColumn(label, F.lit(name)) for name, p in zip(weights, parts)]
    out = tagged[0]
    for p in tagged[1:]:
        out = out.unionByName(p)
    return out


def sample_of_each(df: DataFrame, group: str, size: int, seed: int, key: list[str]) -> DataFrame:
    """``size`` different keys drawn from every group, or all if it has fewer; copies of a row give one row.

    Null is a group. Those with the smallest draws are taken, so every task hands on no more than ``size`` keys of a group
    and a large group never meets in one place. Keys must not be null.
    """
    order = Window.partitionBy(group).orderBy(F.xxhash64(F.lit(seed).cast("long"), *key), *key)
    return df.withColumn("__place", F.dense_rank().over(order)).filter(F.col("__place") <= size).drop("__place").distinct()
