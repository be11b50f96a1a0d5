"""Keyed aggregates and set operations whose semantics take more than one built-in call:
rules for empty input, null-safe matching, and lists that keep nulls and repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by_value(df: DataFrame) -> DataFrame:
    """Frequency of each whole row value (nulls are a value)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("count"))


def collect_by_key(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """All values per key, nulls and repeats kept, sorted (nulls first).

    ``collect_list`` drops nulls, so values are wrapped in a struct first. Equal values are
    first counted, so a key's list is built from one entry per distinct value.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    lists = counted.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(value, "__n"))).alias("__v"))
    values = F.flatten(F.transform("__v", lambda x: F.array_repeat(x[value], x["__n"].cast("int"))))
    return lists.select(*keys, values.alias("values"))


def group_by_expr(df: DataFrame, expr: Column, value: str, name: str = "group") -> DataFrame:
    """Values grouped by a derived key (first character, parity, ...), each list sorted."""
    return collect_by_key(df.withColumn(name, expr), [name], value)


def reduce_all(df: DataFrame, value: str, reduce_with=F.max, when_empty: str = "reduce of an empty input") -> DataFrame:
    """One row with all values reduced by an aggregate function; an empty input raises ``when_empty``.

    The check is an expression, so it runs inside the aggregation and needs no count of its own.
    """
    return df.agg(F.when(F.count(F.lit(1)) == 0, F.raise_error(F.lit(when_empty))).otherwise(reduce_with(value)).alias(value))


def fold_all(column: str, fold_with, zero) -> Column:
    """All values of a column folded by an aggregate function; ``zero`` if there are none."""
    return F.coalesce(fold_with(column), F.lit(zero)).alias(column)


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` whose values in the columns of ``b`` never occur there; other duplicates of ``a`` stay.

    ``[7, 7, 8, 8]`` minus ``[8]`` is ``[7, 7]``: unlike ``subtract`` (which also removes
    duplicates) and ``exceptAll`` (which removes one copy per match). Matching is
    null-safe. ``b`` is reduced to its distinct values before the anti-join.
    """
    right = b.distinct()
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(right[c]) for c in b.columns])
    return a.join(right, cond, "left_anti")
