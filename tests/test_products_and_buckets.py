"""Exact products and table fingerprints against Python's integers, and joins of tables stored in buckets."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripkit.operators.products import exact_product, largest_primes, table_fingerprint
from tripkit.plans import jobs, revenue, revenue_sql
from tripkit.sources.tables import read_table


def test_products_of_any_length_are_exact(spark):
    draw = random.Random(1)
    ints = lambda values: spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    long = [draw.choice([-1, 1]) * draw.randint(1, 2 ** 62) for _ in range(250)] + [2 ** 63 - 1, -2 ** 63]
    for values in (long, long[1:], [7], [-1, 3], [2] * 63, [-2] * 64, [5, 0, -9]):
        assert exact_product(ints(values), "v") == math.prod(values)
    assert exact_product(ints([4, None, 3]), "v") == 12 and exact_product(ints([None]), "v") == exact_product(ints([]), "v") == 1
    with pytest.raises(OverflowError):
        exact_product(ints(long), "v", most_bits=1000)


def test_moduli_are_the_largest_primes():
    found = largest_primes(5)
    assert found[0] == 2 ** 31 - 1 and found == sorted(found, reverse=True)
    assert all(all(n % d for d in range(3, int(n ** 0.5) + 1, 2)) for n in found)


def test_fingerprints_tell_tables_apart_but_not_their_order(spark):
    rows = [(k % 50, None if k % 7 else "x", k / 4) for k in range(400)]
    prints = lambda rows, parts: tuple(table_fingerprint(spark.createDataFrame(rows, "a int, b string, c double").repartition(parts)).first())
    first = prints(rows, 3)
    assert first == prints(rows[::-1], 8) and first[0] == 400 and len(first[1]) == 24
    others = [rows[1:], rows + rows[:1], rows[1:] + rows[1:2], [(0, "x", 0.25), *rows[1:]], [(rows[0][0], None, rows[0][2]), *rows[1:]]]
    assert len({first[1], *(prints(r, 3)[1] for r in others)}) == 6
    assert prints([], 1)[0] == 0


def test_exported_trips_have_the_fingerprint_of_the_source(spark, odd):
    source, delivered = sorted(jobs.trip_export_check(spark, odd).collect(), key=lambda r: r["table"], reverse=True)
    assert source["rows"] == delivered["rows"] == read_table(spark, odd, "trips").count() and source["fingerprint"] == delivered["fingerprint"]


def test_bucketed_tables_join_without_a_shuffle(spark, sf01, capsys):
    assert_same_rows(revenue.bucketed_revenue(spark, sf01), sf01, revenue_sql.REVENUE_CLOSE_SQL)
    one_row_each = spark.table("trips_by_trip").groupBy("trip_id").agg(F.max("total_amount")).join(
        spark.table("receipts_by_trip").hint("merge").groupBy("trip_id").agg(F.min("received_at")), "trip_id")
    one_row_each.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_larger_tables_get_more_buckets(spark, tmp_path):
    trips = spark.range(3000).selectExpr("id as trip_id", "timestamp_ntz'2021-03-01' as tpep_pickup_datetime", "1.0d as total_amount")
    receipts = trips.selectExpr("trip_id", "tpep_pickup_datetime as received_at")
    stored = revenue.by_trip(trips, receipts, str(tmp_path), bucket_rows=100)
    for table in ("trips_by_trip", "receipts_by_trip"):
        assert spark.sql(f"DESCRIBE EXTENDED {table}").filter("col_name = 'Num Buckets'").first()["data_type"] == "30"
    assert revenue.booked_revenue(*stored).first()["trips"] == 3000
