"""Keyed results must not depend on how the input happens to be partitioned."""

import pytest

from tests.compare import _close, _norm, _sort_key
from tripkit.operators.sampling import sample_bernoulli, train_test_split
from tripkit.plans import ratings as R
from tripkit.plans import reviews as V
from tripkit.plans import trips as T
from tripkit.sources.tables import read_table


def _rows(df):
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return sorted(rows, key=_sort_key)


def _same(a, b):
    ra, rb = _rows(a), _rows(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert _close(x, y, 1e-9), (x, y)


TRIP_PLANS = {
    "trips_by_hour": lambda t, z: T.trips_by_hour(T.clean_trip_facts(t)),
    "weekday_median_trips": lambda t, z: T.weekday_median_trips(T.clean_trip_facts(t)),
    "payment_stats": lambda t, z: T.payment_stats(T.clean_trip_facts(t)),
    "borough_flow": lambda t, z: T.borough_flow(T.clean_trip_facts(t), z),
    "trip_null_profile": lambda t, z: T.trip_null_profile(T.enrich_zones(t, z)),
    "repeated_trip_records": lambda t, z: T.repeated_trip_records(t),
    "clean_trip_rejects": lambda t, z: T.clean_trip_rejects(t),
    "sample": lambda t, z: sample_bernoulli(t, 0.1, 3, key=["trip_id"]).select("trip_id"),
    "split": lambda t, z: train_test_split(t, {"train": 0.8, "test": 0.2}, 9, key=["trip_id"]).select("trip_id", "split"),
}


@pytest.mark.parametrize("name", sorted(TRIP_PLANS))
def test_trip_plans_ignore_partitioning(spark, sf001, name):
    trips, zones = read_table(spark, sf001, "trips"), read_table(spark, sf001, "zones")
    plan = TRIP_PLANS[name]
    _same(plan(trips, zones), plan(trips.repartition(7), zones.repartition(3)))


def test_rating_and_review_plans_ignore_partitioning(spark, sf001):
    lines = read_table(spark, sf001, "rating_lines")
    for plan in (R.rating_stats, R.user_movie_lists, R.user_rating_trail, R.movie_rating_summary):
        _same(plan(R.ratings(lines)), plan(R.ratings(lines.repartition(7))))
    fold = R.user_rating_fold(R.ratings(lines))
    _same(fold, R.user_rating_fold(R.ratings(lines.repartition(5))))
    first, extra = read_table(spark, sf001, "review_lines"), read_table(spark, sf001, "review_extra_lines")
    _same(V.item_review_totals(V.reviews(first), V.reviews(extra)),
          V.item_review_totals(V.reviews(first.repartition(4)), V.reviews(extra.repartition(3))))
    _same(V.item_initials(V.reviews(first)), V.item_initials(V.reviews(first.repartition(6))))
