"""Jobs that replace a part of what they stored, and lookups made from Python functions."""

import datetime as dt
import unicodedata
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tripkit.functions.calendar import month_start
from tripkit.plans import jobs, ratings, revenue
from tripkit.plans import reviews as V
from tripkit.plans.trip_profiles import profile_periods, store_profiles
from tripkit.plans.trips import clean_raw
from tripkit.sources.tables import read_table

JUNE, JULY = dt.date(2021, 6, 1), dt.date(2021, 7, 1)


def test_closing_a_month_leaves_the_others(spark, tmp_path):
    at = lambda month, day: dt.datetime(2021, month, day, 12)
    trips = spark.createDataFrame([(1, at(6, 1), 10.0), (1, at(6, 1), 10.0), (2, at(6, 2), -4.0), (3, None, 7.0), (4, at(6, 30), None)],
                                  "trip_id long, tpep_pickup_datetime timestamp_ntz, total_amount double")
    receipts = lambda rows: spark.createDataFrame(rows, "trip_id long, received_at timestamp_ntz")
    first = [(1, at(6, 1)), (1, at(7, 9)), (2, None), (2, at(7, 1)), (3, None), (9, at(6, 5))]
    table = f"{tmp_path}/revenue"
    unknown = {(None, None, 1, 7.0, 0.0), (None, JUNE, 1, 0.0, 0.0)}
    june, july = (JUNE, JUNE, 1, 10.0, 0.0), (JULY, JUNE, 1, 0.0, -4.0)
    assert set(map(tuple, revenue.close_all_months(trips, receipts(first), table).collect())) == unknown | {june, july}
    # the fourth trip turns up in June, and one of July's receipts is now known to have come in June
    later = receipts(first + [(4, at(6, 30)), (2, at(6, 3))])
    again = set(map(tuple, revenue.close_month(trips, later, table, JUNE).collect()))
    assert again == unknown | {(JUNE, JUNE, 3, 10.0, -4.0), july}
    assert set(map(tuple, revenue.close_month(trips, later, table, JULY).collect())) == again - {july}
    assert set(map(tuple, revenue.close_month(trips, later, table, None).collect())) == {(None, None, 1, 7.0, 0.0), (JUNE, JUNE, 3, 10.0, -4.0)}


def test_periods_follow_from_daily_profiles(spark, sf01, tmp_path):
    table, trips = f"{tmp_path}/daily", read_table(spark, sf01, "trips")
    store_profiles(trips, table)
    store_profiles(trips.filter("tpep_pickup_datetime >= '2021-03-05' AND tpep_pickup_datetime < '2021-03-09'"), table)  # replaces four dates
    month = month_start(F.col("pickup_date")).alias("month")
    rows = clean_raw(trips).select(month_start(F.col("tpep_pickup_datetime")).alias("month"), "total_amount", "PULocationID", "DOLocationID").collect()
    found = profile_periods(spark, table, month).collect()
    assert len(found) == 7 and sum(r["trips"] for r in found) == len(rows)
    for r in found:
        amounts = np.sort([x["total_amount"] for x in rows if x["month"] == r["month"]])
        routes = len({x[2:] for x in rows if x["month"] == r["month"]})
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            low, high = np.searchsorted(amounts, value, "left"), np.searchsorted(amounts, value, "right")
            assert low < high and low - 1 - 0.01 * len(amounts) <= share * len(amounts) <= high + 1 + 0.01 * len(amounts)
        assert abs(r["routes"] - routes) <= 0.05 * routes
    days = profile_periods(spark, table, month, dt.date(2021, 3, 5), dt.date(2021, 3, 8)).collect()
    assert len(days) == 1 and days[0]["trips"] == clean_raw(trips).filter("to_date(tpep_pickup_datetime) BETWEEN '2021-03-05' AND '2021-03-08'").count()


def test_menu_search_merges_spellings_and_ranks_by_reviews(spark, sf01):
    lines = ["1,국밥,한식,3", "2," + unicodedata.normalize("NFD", "국밥") + ",한식,4", "3, 국밥  ,한식,1", "4,가방,한식,8", "5,  ,한식,2", "6,Big  TEA,카페,-1",
             "7,big tea,카페,5", "8,가봄,한식,8", "9,x,한식"]
    rows = V.menu_search(V.reviews(spark.createDataFrame([(x,) for x in lines], "value string"))).collect()
    assert sorted(map(tuple, rows)) == [("", 1, "", 2), ("big tea", 1, "big tea", 4), ("ㄱㅂ", 1, "가방", 8), ("ㄱㅂ", 2, "가봄", 8), ("ㄱㅂ", 3, "국밥", 8)]
    sums = Counter()
    for name in ("review_lines", "review_extra_lines"):
        for r in V.reviews(read_table(spark, sf01, name)).collect():
            sums[" ".join(filter(None, unicodedata.normalize("NFC", r["item"].lower()).split(" ")))] += r["reviews"]
    stored = jobs.menu_search_job(spark, sf01).collect()
    assert {r["item"]: r["reviews_sum"] for r in stored} == sums and len(stored) == len(sums)


def test_levels_stay_within_ratings_over_gaps_of_many_years(spark):
    rows = [(1, 7, r, t) for r, t in ((5, 0), (5, 86399), (5, 86400 * 40), (1, 86400 * 9000), (1, 86400 * 9001), (4, 253402300799), (2, 253402300800), (9, 5))]
    days = ratings.daily_levels(spark.createDataFrame(rows, "user_id long, movie_id int, rating int, rated_at long"))
    levels = [(str(r["rated_on"]), r["ratings"], r["level"]) for r in ratings.rating_trend(days).orderBy("rated_on").collect()]
    assert levels == [("1970-01-01", 2, 5.0), ("1970-02-10", 1, 5.0), ("1994-08-23", 1, 1.0), ("1994-08-24", 1, 1.0), ("9999-12-31", 1, 4.0)]
