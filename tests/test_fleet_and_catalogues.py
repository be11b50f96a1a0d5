"""Fleet reports, monthly charts and catalogues against SQL and small cases worked out by hand."""

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tripkit.plans import (
    fleet, fleet_sql, jobs, revenue, revenue_sql, review_sql, trip_queries, trip_sql,
)
from tripkit.sources.tables import read_table


@pytest.mark.parametrize("query, sql", [
    (fleet.late_record_share, fleet_sql.LATE_RECORD_SHARE_SQL),
    (fleet.daily_peak_trips, fleet_sql.DAILY_PEAK_TRIPS_SQL),
    (jobs.menu_catalogue_job, review_sql.MENU_CATALOGUE_SQL),
    (trip_queries.last_route_fare, trip_sql.LAST_ROUTE_FARE_SQL),
    (fleet.taxi_placement_job, fleet_sql.TAXI_PLACEMENT_SQL),
    (revenue.revenue_close_job, revenue_sql.REVENUE_CLOSE_SQL),
])
def test_reports_match_sql(spark, sf001, sf01, odd, query, sql):
    for base in (sf001, sf01, odd):
        assert_same_rows(query(spark, base), base, sql)


def test_peaks_of_a_trip_over_several_days(spark):
    at = lambda day, hour: dt.datetime(2021, 7, day, hour)
    rows = [(1, at(10, 8), at(13, 0)), (1, at(10, 8), at(13, 0)), (2, at(10, 9), at(10, 10)), (3, at(10, 10), at(10, 11)), (4, at(9, 5), at(9, 5))]
    trips = spark.createDataFrame([(*r, 9.0, 2.0, 1) for r in rows],
                                  "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                                  "total_amount double, trip_distance double, passenger_count int")
    assert sorted(map(tuple, fleet.daily_peaks(trips).collect())) == [
        (dt.date(2021, 7, 10), 2, at(10, 9)), (dt.date(2021, 7, 11), 1, at(11, 0)), (dt.date(2021, 7, 12), 1, at(12, 0))]


def test_forecasts_beat_repeating_the_week_before(spark, sf01):
    trips, zones = read_table(spark, sf01, "trips"), read_table(spark, sf01, "zones")
    rows = {(r["location_id"], r["hour_start"]): r for r in fleet.zone_demand(trips, zones).collect()}
    last = {(r["location_id"], r["hour_start"] + dt.timedelta(weeks=1)): r["trips"]
            for r in fleet.zone_demand(trips, zones, fleet.FORECAST_WEEK - dt.timedelta(weeks=1)).collect()}
    assert len(rows) == zones.count() * 168 and rows.keys() == last.keys()
    assert sum((r["forecast"] - r["trips"]) ** 2 for r in rows.values()) <= sum((last[k] - r["trips"]) ** 2 for k, r in rows.items())
    earlier = trips.filter("tpep_pickup_datetime < '2021-07-25'")
    assert {k: r["forecast"] for k, r in rows.items()} == {
        (r["location_id"], r["hour_start"]): r["forecast"] for r in fleet.zone_demand(earlier, zones).collect()}
