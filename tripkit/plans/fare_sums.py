"""Fit the fare model from monthly sums, so that every row is read once however many periods are learned from.

Least squares needs the rows only through sums of products of features. These add up: the sums of any months
are the sums of a period. A category counts as one feature per value, and a product of two such features is the
number of rows with both values. So the sums are kept per value and per pair of values, at most some 80,000 rows a month for the
taxi zones. The penalised fit is the one that ``fare_model.fare_pipeline`` makes from rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.plans.fare_model import CATEGORICAL, NUMERIC
from tripkit.plans.fare_rows import LABEL

NUMBERS = [*NUMERIC, LABEL]
PRODUCTS = [(a, b) for i, a in enumerate(NUMBERS) for b in NUMBERS[i:]]
#: Stands for null and for values that a model has not seen.
OTHER = ""
MODEL_SCHEMA = "month date, feature string, value string, weight double"


def category(name: str) -> Column:
    """A category's value as text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(OTHER))


def monthly_sums(rows: DataFrame) -> DataFrame:
    """Rows, sums and sums of products of all numbers per ``month``: in all, per value and per pair of values of the categories."""
    sums = [F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c).cast("double")).alias(c) for c in NUMBERS],
            *[F.sum(F.col(a).cast("double") * F.col(b)).alias(f"{a}*{b}") for a, b in PRODUCTS]]
    cells = rows.groupBy("month", *[category(c).alias(c) for c in CATEGORICAL]).agg(*sums)
    totals = [F.sum(f"`{name}`").alias(name) for name in ["n", *NUMBERS, *[f"{a}*{b}" for a, b in PRODUCTS]]]
    kept = [[], *[[a] for a in CATEGORICAL], *[[a, b] for i, a in enumerate(CATEGORICAL) for b in CATEGORICAL[i + 1:]]]
    return cells.groupingSets([[F.col("month"), *map(F.col, part)] for part in kept], "month", *CATEGORICAL).agg(*totals)


def product_matrix(sums: pd.DataFrame) -> tuple[list[tuple[str, str]], np.ndarray]:
    """The names of all features (constant, values of categories, numbers, label) and the sums of their products, over all months of ``sums``."""
    sums = sums.drop(columns="month").groupby(CATEGORICAL, dropna=False).sum().reset_index()
    names = [("constant", OTHER), *((c, v) for c in CATEGORICAL for v in sorted(sums[c].dropna().unique())), *((c, OTHER) for c in NUMBERS)]
    matrix, numbers = np.zeros((len(names), len(names))), np.arange(len(names) - len(NUMBERS), len(names))
    place = {name: k for k, name in enumerate(names[:numbers[0]])}
    given = np.stack([sums[c].map(lambda v, c=c: place.get((c, v), 0)).fillna(0).astype(int) for c in CATEGORICAL], 1)
    count = (given > 0).sum(1)
    for k in (0, 1):  # a row without a category is the total and belongs to the constant
        part, at = sums[count == k], given[count == k].max(1)
        matrix[at, at] = matrix[at, 0] = part["n"]
        matrix[np.ix_(at, numbers)] = part[NUMBERS]
    total = sums[count == 0].iloc[0]
    for a, b in PRODUCTS:
        matrix[numbers[NUMBERS.index(a)], numbers[NUMBERS.index(b)]] = total[f"{a}*{b}"]
    pairs = np.sort(given[count == 2], 1)
    matrix[pairs[:, 1], pairs[:, 2]] = sums.loc[count == 2, "n"]
    return names, np.where(matrix != 0, matrix, matrix.T)


def fit_sums(sums: pd.DataFrame, alpha: float, reg_param: float, sweeps: int = 2000) -> list[tuple[str, str, float]]:
    """Feature, value and weight of the elastic-net fit, one weight after the other until none moves.

    Weights are penalised as if features and label had a spread of 1, as in the fit from rows.
    """
    names, matrix = product_matrix(sums)
    mean = matrix[0] / matrix[0, 0]
    spread = matrix / matrix[0, 0] - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))
    used = [k for k in range(1, len(names) - 1) if scale[k] > 1e-9]
    weights = np.zeros(len(names))
    if scale[-1] > 0 and used:
        alike = spread[np.ix_(used, used)] / np.outer(scale[used], scale[used])
        penalty, found = reg_param / scale[-1], np.zeros(len(used))
        rest = spread[used, -1] / scale[used] / scale[-1]  # what is left of each feature's link to the label
        for _ in range(sweeps):
            moved = 0.0
            for k in range(len(used)):
                pull = rest[k] + found[k]
                new = np.sign(pull) * max(abs(pull) - alpha * penalty, 0.0) / (1 + (1 - alpha) * penalty)
                if new != found[k]:
                    rest -= alike[k] * (new - found[k])
                    moved, found[k] = max(moved, abs(new - found[k])), new
            if moved < 1e-7:
                break
        weights[used] = found * scale[-1] / scale[used]
    weights[0] = mean[-1] - weights[1:-1] @ mean[1:-1]
    return [(*name, float(w)) for name, w in zip(names[:-1], weights)]


def distance_line(sums: pd.DataFrame) -> tuple[float, float]:
    """Constant and slope of the least-squares line of the label on the distance; flat if distances do not vary."""
    n, x, y, xx, xy = sums.loc[sums[CATEGORICAL].isna().all(axis=1), ["n", "trip_distance", LABEL, "trip_distance*trip_distance", f"trip_distance*{LABEL}"]].sum()
    spread = xx / n - (x / n) ** 2
    slope = (xy / n - x * y / n ** 2) / spread if spread > 1e-12 * xx / n else 0.0
    return y / n - slope * x / n, slope


def predicted(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``rows`` with the ``prediction`` of the model of their ``month``; a value that the model has not seen counts as null does."""
    fixed = models.filter(F.col("value") == OTHER).groupBy("month").agg(
        *[F.max(F.when(F.col("feature") == c, F.col("weight"))).alias(f"__{c}") for c in ["constant", *NUMERIC, *CATEGORICAL]])
    rows = rows.join(fixed, "month")
    for c in CATEGORICAL:
        weights = models.filter(F.col("feature") == c).select("month", F.col("value").alias(f"__{c}_value"), F.col("weight").alias(f"__{c}_weight"))
        rows = rows.withColumn(f"__{c}_value", category(c)).join(weights, ["month", f"__{c}_value"], "left")
    parts = [F.col("__constant"), *[F.col(c) * F.col(f"__{c}") for c in NUMERIC],
             *[F.coalesce(f"__{c}_weight", f"__{c}", F.lit(0.0)) for c in CATEGORICAL]]
    return rows.withColumn("prediction", reduce(lambda a, b: a + b, parts)).drop(*[c for c in rows.columns if c.startswith("__")])
