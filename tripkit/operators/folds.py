"""Order-dependent folds expressed as windows and aggregates.

``acc = 2 * acc + x`` is not associative, so a plain reduce would depend on how rows are
partitioned. Seeded with the first element, a sequence x_1..x_n folds to
``sum_i x_i * 2^(n - i)``: each value is weighted by two to the number of values after it.
Partial folds therefore combine exactly: a group's result is shifted left by the number of
values that follow the group. The operator folds the finest groups (key, bucket and every
ordering column), shifts and adds them level by level into bucket results, then folds the
bucket results the same way in bucket order. A key with a huge history, even one with many
values in a single bucket or second, is spread over many small groups, and each window
sees one row per child group.

The value doubles at every step, so it soon exceeds 64 bits. ``fold`` holds the exact value
while it fits a ``bigint`` and is null beyond. At any length, ``fold_modulo`` is its exact remainder
by 2^31 - 1 and ``fold_log2`` its base-2 logarithm (for non-negative inputs).

``running_steps`` folds any steps ``acc = factor * acc + addend`` in order and keeps the values on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.operators.joins import keyed_join

_MAX_SHIFT = 62
#: Powers of two repeat every 31 steps modulo this prime, so that no term leaves 64 bits.
_MODULUS = 2 ** 31 - 1


def _weighted_exact(value: Column, exponent: Column) -> Column:
    """value * 2^exponent as bigint, null when it does not fit."""
    power = F.when(exponent <= _MAX_SHIFT, F.pow(F.lit(2.0), exponent).cast("long"))
    return F.try_multiply(value.cast("long"), power)


def _exact_sum(term: Column, value: Column) -> Column:
    """Sum of exact terms, null if any non-zero term overflowed or the sum does not fit."""
    lost = F.sum(F.when(term.isNull() & (F.coalesce(value, F.lit(1)) != 0), 1).otherwise(0))
    return F.when(lost == 0, F.try_sum(term))


def ordered_double_and_add(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                           value: str) -> DataFrame:
    """Fold ``acc = 2 * acc + x`` per key, within buckets in ``order`` and then across
    buckets in ascending bucket order. Returns keys, buckets, values, fold,
    fold_log2, fold_modulo.

    The fold is built bottom-up, one ordering column at a time. Rows are first grouped by
    (key, bucket, all order columns but the last); each level then shifts every child
    group by the number of rows in its later siblings and sums the children into their
    parent group, up to one row per (key, bucket). Each window partitions by one more
    column than the level above and sees one row per child group, so a key that dominates
    the data, even within one bucket or one second, never sorts its rows in one task.
    Buckets are then folded per key, each shifted by the number of later buckets.
    """
    x = F.col(value).cast("long")
    rows = df.select(*keys, bucket, *order,
                     F.lit(1).cast("long").alias("__n"), x.alias("__exact"),
                     F.when(x != 0, F.log2(F.abs(x.cast("double")))).alias("__log2"),
                     F.pmod(x, F.lit(_MODULUS)).alias("__mod"))
    level = rows
    for depth in range(len(order), 0, -1):
        parent = [*keys, bucket, *order[:depth - 1]]
        child = order[depth - 1]
        later = F.sum("__n").over(Window.partitionBy(*parent).orderBy(F.col(child).desc())
                                  .rowsBetween(Window.unboundedPreceding, -1))
        level = _fold_level(level.select(*parent, "__n", "__exact", "__log2", "__mod",
                                         F.coalesce(later, F.lit(0)).alias("__shift")), parent)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(bucket).desc())) - 1
    placed = level.select(*keys, "__n", "__exact", "__log2", "__mod", place.alias("__shift"))
    out = _fold_level(placed, keys, count_groups=True)
    return out.select(*keys, F.col("__groups").alias("buckets"), F.col("__n").alias("values"),
                      F.col("__exact").alias("fold"), F.col("__log2").alias("fold_log2"), F.col("__mod").alias("fold_modulo"))


def _fold_level(parts: DataFrame, keys: list[str], count_groups: bool = False) -> DataFrame:
    """Sum ``__exact * 2^__shift`` and the matching log2 values per ``keys``."""
    term_exact = _weighted_exact(F.col("__exact"), F.col("__shift"))
    term_log = F.col("__log2") + F.col("__shift")
    peak = F.max(term_log).over(Window.partitionBy(*keys))
    staged = parts.select("*", term_exact.alias("__te"), term_log.alias("__tl"), peak.alias("__pk"))
    power = F.pow(F.lit(2.0), F.pmod(F.col("__shift"), F.lit(31))).cast("long")
    aggs = [F.pmod(F.sum(F.pmod(F.col("__mod") * power, F.lit(_MODULUS))), F.lit(_MODULUS)).alias("__mod"),
            F.sum("__n").alias("__n"),
            _exact_sum(F.col("__te"), F.col("__exact")).alias("__exact"),
            (F.first("__pk") + F.log2(F.sum(F.pow(F.lit(2.0), F.col("__tl") - F.col("__pk"))))).alias("__log2")]
    if count_groups:
        aggs.append(F.count(F.lit(1)).alias("__groups"))
    return staged.groupBy(*keys).agg(*aggs)


def running_steps(df: DataFrame, keys: list[str], bucket: str, order: str, factor: str, addends: list[str]) -> DataFrame:
    """Fold ``acc = factor * acc + addend`` per key and keep the value after every row, in place of each addend.

    Both may differ from row to row. The fold starts at 0 and goes by ``bucket``, then ``order``, which must grow together and
    name a row of the key. Two steps in a row make one step of the same form, so each pass joins the steps behind every row with as
    many before them. Buckets are folded one by one first, then their totals per key, so that a key with
    many rows is spread over its buckets. ``df`` is read twice; store it first if it is costly.
    """
    def composed(steps: DataFrame, group: list[str], by: str) -> DataFrame:
        longest = steps.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
        place, width = Window.partitionBy(*group).orderBy(by), 1
        others = [c for c in steps.columns if c != factor and c not in addends]
        while width < longest:
            steps = steps.select(
                *others, (F.col(factor) * F.coalesce(F.lag(factor, width).over(place), F.lit(1.0))).alias(factor),
                *[(F.col(factor) * F.coalesce(F.lag(a, width).over(place), F.lit(0.0)) + F.col(a)).alias(a) for a in addends])
            width *= 2
        return steps

    within = composed(df, [*keys, bucket], order)
    totals = within.groupBy(*keys, bucket).agg(F.max_by(F.struct(factor, *addends), order).alias("__step"))
    so_far = composed(totals.select(*keys, bucket, "__step.*"), keys, bucket)
    before = Window.partitionBy(*keys).orderBy(bucket)
    carried = so_far.select(*keys, bucket, *[F.lag(a, 1, 0.0).over(before).alias(f"__{a}") for a in addends])
    joined = keyed_join(within, carried, [*keys, bucket], null_safe=True)
    return joined.select(*[(F.col(factor) * F.col(f"__{c}") + F.col(c)).alias(c) if c in addends else c for c in df.columns if c != factor])
