"""The fare model: features, fits, scoring and metrics with Spark ML.

Features, fitted on training rows only:

* pickup zone, drop-off zone and weekday are indexed by falling frequency (ties by the
  value as text) and one-hot encoded with one slot per seen value plus one shared slot for
  unseen and null values;
* passenger count, distance and pickup hour are divided by their sample standard deviation
  (not centred).

Fits use the normal-equation solver: one distributed pass builds the Gram matrix of the
features (about 540 columns here, far under its 4,096 limit) and the optimisation then runs
on that small matrix, so the number of passes over the data does not grow with iterations.
The penalised fit first sums the rows up per set of categories (``category_sums``) and reads
only the few weighted rows that stand for them (``weighted_rows``), however many trips there are.

An unpenalised fit needs full-rank features: every one-hot block sums to one and so is
collinear with the intercept. ``fit_least_squares`` therefore drops the most frequent level
of each block and any slot no training row uses. The column space, and so the fitted
values, are unchanged, and the solve is exact instead of depending on a singular system.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    ElementwiseProduct, OneHotEncoder, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.plans.fare_rows import LABEL

CATEGORICAL = ["pickup_location_id", "dropoff_location_id", "day_of_week"]
NUMERIC = ["passenger_count", "trip_distance", "pickup_time"]
FEATURES = "features"
REFERENCE_FEATURES = "features_reference"
NUMBERS = [*NUMERIC, LABEL]
#: For how many trips a weighted row stands.
WEIGHT = "weight"
_PAIRS = [(a, b) for i, a in enumerate(NUMBERS) for b in NUMBERS[i:]]


def _index(c: str) -> str:
    return f"{c}_index"


def _onehot(c: str) -> str:
    return f"{c}_onehot"


def feature_stages(center: bool = False) -> list:
    """Unfitted feature stages: indexer, one-hot encoder, numeric scaler (which can also ``center``), assembler."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[_index(c) for c in CATEGORICAL],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[_index(c) for c in CATEGORICAL],
                            outputCols=[_onehot(c) for c in CATEGORICAL], dropLast=False)
    numbers = VectorAssembler(inputCols=NUMERIC, outputCol="numeric_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric_scaled", withMean=center, withStd=True)
    assembler = VectorAssembler(inputCols=[_onehot(c) for c in CATEGORICAL] + ["numeric_scaled"],
                                outputCol=FEATURES)
    return [indexer, encoder, numbers, scaler, assembler]


INTERMEDIATE_COLUMNS = ([_index(c) for c in CATEGORICAL] + [_onehot(c) for c in CATEGORICAL]
                        + ["numeric_raw", "numeric_scaled", FEATURES, REFERENCE_FEATURES])


def regression(alpha: float = 0.0, reg_param: float = 0.0, max_iter: int = 50,
               features_col: str = FEATURES) -> LinearRegression:
    """Linear regression of the total with intercept and an elastic-net penalty."""
    return LinearRegression(featuresCol=features_col, labelCol=LABEL, predictionCol="prediction",
                            elasticNetParam=alpha, regParam=reg_param, maxIter=max_iter,
                            solver="normal", fitIntercept=True)


def fare_pipeline(alpha: float, reg_param: float, max_iter: int = 50, center: bool = False) -> Pipeline:
    """Features and penalised regression as one estimator, fitted and saved together."""
    return Pipeline(stages=feature_stages(center) + [regression(alpha, reg_param, max_iter)])


def fit_features(train: DataFrame) -> PipelineModel:
    return Pipeline(stages=feature_stages()).fit(train)


def category_sums(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per set of categories (and ``by``): the number of rows, the means of the numbers and of the total, and how these
    vary together around the means. ``rows`` are training rows, whose numbers are never null."""
    means = [F.avg(F.col(c).cast("double")).alias(c) for c in NUMBERS]
    products = [F.sum(F.col(a).cast("double") * F.col(b)).alias(f"{a}*{b}") for a, b in _PAIRS]
    sums = rows.groupBy(*by, *CATEGORICAL).agg(F.count(F.lit(1)).cast("double").alias(WEIGHT), *means, *products)
    return sums.select(*by, *CATEGORICAL, WEIGHT, *NUMBERS, *[
        (F.col(f"`{a}*{b}`") - F.col(WEIGHT) * F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in _PAIRS])


def weighted_rows(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Weighted rows on which a linear model has the same fit and the same errors as on the rows behind ``sums``.

    Both depend on rows only through sums of products of features. One row with the mean numbers per set of categories
    keeps all of these but the products of two numbers. What those lack is the spread around the means, which is added in
    the largest set of each ``by``: it becomes pairs of rows at equal distances on both sides of its mean.
    ``sums`` is read twice; store it first.
    """
    keys = [*by, *CATEGORICAL]
    largest = sums.groupBy(*by).agg(F.max_by(F.struct(*keys, WEIGHT), F.struct(WEIGHT, *keys)).alias("largest"),
                                    *[F.sum(f"`{a}*{b}`").alias(f"{a}*{b}") for a, b in _PAIRS])
    moved = []
    for row in largest.filter("largest is not null").collect():  # one row per ``by``
        lacking = np.zeros((len(NUMBERS), len(NUMBERS)))
        for a, b in _PAIRS:
            i, j = NUMBERS.index(a), NUMBERS.index(b)
            lacking[i, j] = lacking[j, i] = row[f"{a}*{b}"]
        sizes, directions = np.linalg.eigh(lacking)
        steps = (directions * np.sqrt(np.maximum(sizes, 0) * len(NUMBERS) / row["largest"][WEIGHT])).T
        moved.append((*[row["largest"][k] for k in keys], [[float(x) for x in s] for s in (*steps, *-steps)]))
    fields = [f"`__{k}` {sums.schema[k].dataType.simpleString()}" for k in keys]
    moved = sums.sparkSession.createDataFrame(moved, ", ".join([*fields, "__steps array<array<double>>"]))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    spread = sums.join(F.broadcast(moved), same, "left").select(
        *keys, (F.col(WEIGHT) / F.when(F.col("__steps").isNull(), 1).otherwise(2 * len(NUMBERS))).alias(WEIGHT),
        *NUMBERS, F.explode_outer("__steps").alias("__step"))
    return spread.select(*keys, WEIGHT, *[(F.col(c) + F.coalesce(F.col("__step")[i], F.lit(0.0))).alias(c)
                                          for i, c in enumerate(NUMBERS)])


def fit_penalised(train: DataFrame, weighted: DataFrame, alpha: float, reg_param: float, max_iter: int = 50) -> PipelineModel:
    """The model that ``fare_pipeline`` fits on ``train``, from the ``weighted`` rows that stand for it."""
    features = fit_features(train)
    lr = regression(alpha, reg_param, max_iter).setWeightCol(WEIGHT).fit(features.transform(weighted))
    return PipelineModel(stages=[*features.stages, lr])


def _reference_slots(features: PipelineModel, train: DataFrame) -> list[int]:
    """Feature positions kept for an unpenalised fit (see the module notes)."""
    indexer = features.stages[0]
    scaler = features.stages[3]
    unseen_used = train.select(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in CATEGORICAL]).first()
    keep, offset = [], 0
    for c, labels in zip(CATEGORICAL, indexer.labelsArray):
        size = len(labels) + 1
        keep += [offset + j for j in range(1, size - 1)]
        if unseen_used[c]:
            keep.append(offset + size - 1)
        offset += size
    keep += [offset + j for j, sd in enumerate(scaler.std.toArray()) if sd > 0]
    return keep


def fit_least_squares(train: DataFrame, max_iter: int = 50) -> PipelineModel:
    """Unpenalised least squares on the six features, with exact fitted values."""
    features = fit_features(train)
    slicer = VectorSlicer(inputCol=FEATURES, outputCol=REFERENCE_FEATURES,
                          indices=_reference_slots(features, train))
    lr = regression(0.0, 0.0, max_iter, REFERENCE_FEATURES).fit(slicer.transform(features.transform(train)))
    return PipelineModel(stages=list(features.stages) + [slicer, lr])


def fit_distance_line(train: DataFrame) -> PipelineModel:
    """Unpenalised least squares of the total on distance alone, as a saved-able model."""
    assembler = VectorAssembler(inputCols=["trip_distance"], outputCol="distance_vector")
    lr = LinearRegression(featuresCol="distance_vector", labelCol=LABEL, maxIter=50, regParam=0.0, solver="normal")
    return Pipeline(stages=[assembler, lr]).fit(train)


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and the model's prediction; NaN (a null number) becomes null."""
    scored = model.transform(rows)
    p = F.col("prediction")
    return scored.select(*keep, F.when(~F.isnan(p), p).alias("prediction"))


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Rows, RMSE and R squared in one pass (R squared = 1 - residual / total sum of squares)."""
    y, p = F.col(label), F.col(prediction)
    stats = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg((y - p) * (y - p)).alias("__mse"),
                       F.var_pop(y).alias("__var"))
    return stats.select("rows", F.sqrt("__mse").alias("rmse"),
                        (F.lit(1.0) - F.col("__mse") / F.col("__var")).alias("r2"))


def weighted_metrics(scored: DataFrame) -> DataFrame:
    """``regression_metrics`` of the rows for which weighted rows stand."""
    w, y = F.col(WEIGHT), F.col(LABEL)
    off = y - F.col("prediction")
    stats = scored.agg(F.sum(w).alias("__n"), F.sum(w * off * off).alias("__off"), F.sum(w * y).alias("__y"), F.sum(w * y * y).alias("__yy"))
    varied = F.col("__yy") - F.col("__y") * F.col("__y") / F.col("__n")
    return stats.select(F.round("__n").cast("long").alias("rows"), F.sqrt(F.col("__off") / F.col("__n")).alias("rmse"),
                        (F.lit(1.0) - F.col("__off") / varied).alias("r2"))


def distance_line(rows: DataFrame) -> DataFrame:
    """Closed-form least-squares line of the total on distance and its fit, in one pass.

    slope = cov / var of distance, intercept through the means; for a line with intercept
    R squared is the squared correlation and the residual mean square is
    var(total) * (1 - R squared).
    """
    x, y = F.col("trip_distance"), F.col(LABEL)
    s = rows.agg(F.count(F.lit(1)).alias("rows"), F.covar_samp(x, y).alias("__cov"),
                 F.var_samp(x).alias("__vx"), F.avg(x).alias("__mx"), F.avg(y).alias("__my"),
                 F.corr(x, y).alias("__r"), F.var_pop(y).alias("__vy"))
    slope = F.col("__cov") / F.col("__vx")
    return s.select("rows", slope.alias("slope"), (F.col("__my") - slope * F.col("__mx")).alias("intercept"),
                    F.sqrt(F.col("__vy") * (F.lit(1.0) - F.col("__r") * F.col("__r"))).alias("rmse"),
                    (F.col("__r") * F.col("__r")).alias("r2"))


def category_index(rows: DataFrame) -> DataFrame:
    """The index each categorical value gets: 0 for the most frequent, ties by text.

    All three features come from one scan (an array of (feature, value) pairs exploded per
    row); the window runs over the distinct values only.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                      for c in CATEGORICAL])
    values = rows.select(F.inline(pairs)).filter(F.col("value").isNotNull())
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("feature").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.select("feature", "value", "rows", (F.row_number().over(order) - 1).cast("int").alias("index"))


def feature_scales(rows: DataFrame) -> DataFrame:
    """Rows, mean and sample standard deviation of each numeric feature, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in NUMERIC:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd")]
    s = rows.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"), F.col("__rows").alias("rows"),
                        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev")) for c in NUMERIC]
    return s.select(F.inline(F.array(*structs)))


def _combine_moments(parts: list[tuple[int, float, float]]) -> tuple[int, float, float]:
    """Merge (count, mean, population variance) summaries (Chan et al.'s pairwise update)."""
    n, mean, m2 = 0, 0.0, 0.0
    for n_b, mean_b, var_b in parts:
        if not n_b:
            continue
        delta = mean_b - mean
        total = n + n_b
        mean += delta * n_b / total
        m2 += var_b * n_b + delta * delta * n * n_b / total
        n = total
    return n, mean, (m2 / n if n else 0.0)


def fold_feature_models(sample: DataFrame, folds: int, fold_col: str = "fold") -> list[PipelineModel]:
    """Feature models fitted on each fold's training part (all other folds), from one pass.

    One aggregation counts every categorical value per fold and takes count, mean and
    variance of every number per fold; the statistics of "all folds but f" follow by
    subtraction and by merging moments. The models equal what fitting the indexer and the
    scaler on each training part would give: values ordered by falling count then text,
    numbers divided by their sample standard deviation (0 for a constant feature).
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                      for c in CATEGORICAL])
    counts = (sample.select(F.col(fold_col), F.inline(pairs)).filter(F.col("value").isNotNull())
              .groupBy("feature", "value", fold_col).agg(F.count(F.lit(1)).alias("n")).collect())
    moments = sample.groupBy(fold_col).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(F.col(c).cast("double")).alias(f"{c}__mean") for c in NUMERIC],
        *[F.var_pop(F.col(c).cast("double")).alias(f"{c}__var") for c in NUMERIC]).collect()
    per_value: dict[tuple[str, str], dict[int, int]] = {}
    for r in counts:
        per_value.setdefault((r["feature"], r["value"]), {})[r[fold_col]] = r["n"]
    models = []
    for fold in range(folds):
        labels = []
        for c in CATEGORICAL:
            seen = [(sum(n for f, n in by_fold.items() if f != fold), value)
                    for (feature, value), by_fold in per_value.items() if feature == c]
            ordered = sorted(((n, v) for n, v in seen if n > 0), key=lambda t: (-t[0], t[1]))
            labels.append([v for _, v in ordered])
        scale = []
        for c in NUMERIC:
            n, _, var = _combine_moments([(m["rows"], m[f"{c}__mean"], m[f"{c}__var"])
                                          for m in moments if m[fold_col] != fold])
            sd = (var * n / (n - 1)) ** 0.5 if n > 1 else 0.0
            scale.append(1.0 / sd if sd > 0 else 0.0)
        indexers = [StringIndexerModel.from_labels(lab, inputCol=c, outputCol=_index(c), handleInvalid="keep")
                    for c, lab in zip(CATEGORICAL, labels)]
        encoder = OneHotEncoder(inputCols=[_index(c) for c in CATEGORICAL],
                                outputCols=[_onehot(c) for c in CATEGORICAL], dropLast=False)
        numbers = VectorAssembler(inputCols=NUMERIC, outputCol="numeric_raw", handleInvalid="keep")
        scaler = ElementwiseProduct(scalingVec=Vectors.dense(scale), inputCol="numeric_raw", outputCol="numeric_scaled")
        assembler = VectorAssembler(inputCols=[_onehot(c) for c in CATEGORICAL] + ["numeric_scaled"],
                                    outputCol=FEATURES)
        indexed_schema = sample.limit(0)
        for indexer in indexers:
            indexed_schema = indexer.transform(indexed_schema)
        models.append(PipelineModel(stages=[*indexers, encoder.fit(indexed_schema), numbers, scaler, assembler]))
    return models
