"""Small worked cases for the generic operators, on rows built here."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tripkit.operators import keyed as K
from tripkit.operators.folds import ordered_double_and_add
from tripkit.operators.joins import keyed_join


def ints(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def test_value_counts_and_groups_keep_nulls_and_repeats(spark):
    df = spark.createDataFrame([("xa",), (None,), ("xb",), ("xa",), ("",), (None,), ("ya",)], "code string")
    counts = {r["code"]: r["count"] for r in K.count_by_value(df).collect()}
    assert counts == {"xa": 2, None: 2, "xb": 1, "": 1, "ya": 1}
    groups = {r["group"]: sorted(r["values"], key=str) for r in K.group_by_expr(df, F.substring("code", 1, 1), "code").collect()}
    assert groups == {"x": ["xa", "xa", "xb"], "y": ["ya"], "": [""], None: [None, None]}


def test_split_and_explode_tokens(spark):
    from tripkit.functions.lines import split_fields
    df = spark.createDataFrame([("a b  c",), ("d",)], "t string")
    tokens = df.select(F.explode(split_fields(F.col("t"), " ")).alias("tok"))
    assert sorted(r[0] for r in tokens.collect()) == ["", "a", "b", "c", "d"]


def test_subtract_keeps_other_duplicates_and_matches_nulls(spark):
    a = ints(spark, [7, 7, 8, 8, None, None])
    got = sorted((r[0] is None, r[0]) for r in K.subtract_rows(a, ints(spark, [8, None])).collect())
    assert got == [(False, 7), (False, 7)]
    kept = sorted((r[0] is None, r[0] or 0) for r in K.subtract_rows(a, ints(spark, [8])).collect())
    assert kept == [(False, 7), (False, 7), (True, 0), (True, 0)]


def test_reduce_skips_nulls_and_refuses_no_rows(spark):
    assert K.reduce_all(ints(spark, [-7, None, 40, -7, 0]), "v", F.sum).first()[0] == 26
    assert K.reduce_all(ints(spark, [-11, 1, -13]), "v", F.product).first()[0] == 143
    empty = ints(spark, []).filter(F.lit(False))
    with pytest.raises(PySparkException):
        K.reduce_all(empty, "v").collect()


def test_double_and_add_goes_by_bucket_and_skips_empty_ones(spark):
    buckets = {0: [9], 2: [-6, 0, 0, 11], 3: [0], 7: [8, -8]}  # 1 and 4 to 6 have no rows

    def fold(values):
        acc, *rest = values
        for v in rest:
            acc = 2 * acc + v
        return acc

    rows = [(b, p, v) for b, values in buckets.items() for p, v in enumerate(values)]
    df = spark.createDataFrame([(k, *r) for k in (None, 5) for r in rows], "k int, bucket int, position int, v int").repartition(3)
    got = ordered_double_and_add(df, ["k"], "bucket", ["position"], "v").collect()
    assert {r["k"]: (r["fold"], r["values"], r["buckets"]) for r in got} == dict.fromkeys((None, 5), (fold(map(fold, buckets.values())), 8, 4))


def test_collect_and_group_by_parity(spark):
    df = ints(spark, [-7, 0, 12, -7, 40])  # a negative remainder must not become a third group
    groups = {r["group"]: sorted(r["values"]) for r in K.group_by_expr(df, F.pmod("v", F.lit(2)), "v").collect()}
    assert groups == {0: [0, 12, 40], 1: [-7, -7]}
    with_null = spark.createDataFrame([("a", None), ("a", 3), ("a", 3)], "k string, v int")
    assert list(K.collect_by_key(with_null, ["k"], "v").first()["values"]) == [None, 3, 3]


def test_joins_with_repeated_and_null_keys(spark):
    left = spark.createDataFrame([(1, "l1"), (1, "l2"), (2, "l3"), (None, "l4")], "k int, l string")
    right = spark.createDataFrame([(1, "r1"), (1, "r2"), (3, "r3"), (None, "r4")], "k int, r string")
    inner = sorted(tuple(r) for r in keyed_join(left, right, ["k"]).collect())
    assert inner == [(1, "l1", "r1"), (1, "l1", "r2"), (1, "l2", "r1"), (1, "l2", "r2")]
    assert len(keyed_join(left, right, ["k"], "left").collect()) == 6
    assert len(keyed_join(left, right, ["k"], "right").collect()) == 6
    assert len(keyed_join(left, right, ["k"], null_safe=True).collect()) == 5


def test_fold_modulus_is_exact_for_long_histories(spark):
    values = [(k * 7) % 5 + 1 for k in range(1500)]
    df = spark.createDataFrame([(0, n // 100, n, v) for n, v in enumerate(values)], "k int, bucket int, position int, v int")
    partial = []
    for at in range(0, 1500, 100):
        acc = values[at]
        for v in values[at + 1:at + 100]:
            acc = 2 * acc + v
        partial.append(acc)
    acc = partial[0]
    for v in partial[1:]:
        acc = 2 * acc + v
    row = ordered_double_and_add(df.repartition(5), ["k"], "bucket", ["position"], "v").first()
    assert row["fold"] is None and row["fold_modulo"] == acc % (2 ** 31 - 1)
