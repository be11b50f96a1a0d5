"""Equi-joins, where Spark broadcasts a side by its size in bytes, and joins with the latest earlier row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keyed_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
               null_safe: bool = False) -> DataFrame:
    """Join on equal keys; repeated keys on both sides multiply.

    With ``null_safe`` a null key matches a null key, as pairs of Python values do; SQL
    equality never matches nulls. The key columns appear once in the output: for a right
    join they come from the right side, otherwise from the left.
    """
    if not null_safe:
        return left.join(right, on=keys, how=how)
    lk = left.select(*[F.col(c).alias(c if c not in keys else f"__l_{c}") for c in left.columns])
    rk = right.select(*[F.col(c).alias(c if c not in keys else f"__r_{c}") for c in right.columns])
    cond = reduce(lambda a, b: a & b, [lk[f"__l_{k}"].eqNullSafe(rk[f"__r_{k}"]) for k in keys])
    joined = lk.join(rk, cond, how)
    key_cols = [(F.col(f"__r_{k}") if how == "right" else
                 F.coalesce(F.col(f"__l_{k}"), F.col(f"__r_{k}")) if how == "full" else
                 F.col(f"__l_{k}")).alias(k) for k in keys]
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest)


def join_latest(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str, values: list[str]) -> DataFrame:
    """Each row of ``left`` with the ``values`` of the latest row of ``right`` with equal keys at or before its time.

    Among rows of one time the one with the largest values wins, the first value counting first. Without such a row, with a
    null key or time, the values are null. Rows of a busy key are compared date by date; the last row of
    each date carries over to later dates, so only one row a date meets in one place.
    """
    filled = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    row, kind = F.struct(right_time, *values), right.select(F.struct(right_time, *values).alias("r")).schema["r"].dataType
    known = right.filter(filled & F.col(right_time).isNotNull()).select(
        *keys, F.col(right_time).alias("__at"), F.lit(0).alias("__asked"), row.alias("__found"), F.lit(None).cast(left.schema).alias("__row"))
    asked = left.filter(filled).select(
        *keys, F.col(left_time).alias("__at"), F.lit(1).alias("__asked"), F.lit(None).cast(kind).alias("__found"), F.struct(*left.columns).alias("__row"))
    both, group = known.unionByName(asked).withColumn("__date", F.to_date("__at")), [*keys, "__date"]

    days = both.groupBy(*group).agg(F.max("__found").alias("__last"))
    earlier = Window.partitionBy(*keys).orderBy("__date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*group, F.max("__last").over(earlier).alias("__before"))
    so_far = F.max("__found").over(Window.partitionBy(*group).orderBy("__at", "__asked"))
    answered = both.withColumn("__found", so_far).filter("__asked = 1").join(days, group, "left").select(
        "__row.*", F.coalesce("__found", "__before").alias("__found"))
    apart = left.filter(~filled).withColumn("__found", F.lit(None).cast(kind))
    return answered.unionByName(apart).select(*left.columns, *[F.col("__found")[v].alias(v) for v in [right_time, *values]])
