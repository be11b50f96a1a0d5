import pytest

from tests.compare import assert_same_rows
from tripkit.plans import trip_queries as Q
from tripkit.plans import trip_sql as S

CASES = [
    (Q.enrich_trip_zones, S.ENRICHED_TRIPS_SQL),
    (Q.clean_trips, S.CLEAN_ENRICHED_TRIPS_SQL),
    (Q.out_of_range_pickups, S.OUT_OF_RANGE_PICKUPS_SQL),
    (Q.trips_by_month, S.TRIPS_BY_MONTH_SQL),
    (Q.trips_by_hour, S.TRIPS_BY_HOUR_SQL),
    (Q.passenger_stats, S.PASSENGER_STATS_SQL),
    (Q.trips_by_day, S.TRIPS_BY_DAY_SQL),
    (Q.trips_by_day_weekday, S.TRIPS_BY_DAY_WEEKDAY_SQL),
    (Q.weekday_median_trips, S.WEEKDAY_MEDIAN_TRIPS_SQL),
    (Q.payment_stats, S.PAYMENT_STATS_SQL),
    (Q.hourly_demand_by_weekday, S.HOURLY_DEMAND_BY_WEEKDAY_SQL),
    (Q.borough_flow, S.BOROUGH_FLOW_SQL),
    (Q.pickup_zone_revenue, S.PICKUP_ZONE_REVENUE_SQL),
    (Q.zone_coverage, S.ZONE_COVERAGE_SQL),
    (Q.monthly_payment_mix, S.MONTHLY_PAYMENT_MIX_SQL),
    (Q.clean_trip_rejects, S.CLEAN_TRIP_REJECTS_SQL),
    (Q.trip_null_profile, S.TRIP_NULL_PROFILE_SQL),
    (Q.trip_numeric_profile, S.TRIP_NUMERIC_PROFILE_SQL),
    (Q.dedupe_trips, S.DEDUPE_TRIPS_SQL),
    (Q.repeated_trip_records, S.REPEATED_TRIP_RECORDS_SQL),
    (Q.trip_route_keys, S.TRIP_ROUTE_KEYS_SQL),
    (Q.trip_amount_totals, S.TRIP_AMOUNT_TOTALS_SQL),
    (Q.earliest_pickups, S.EARLIEST_PICKUPS_SQL),
    (Q.airport_pickups, S.AIRPORT_PICKUPS_SQL),
    (Q.payment_label_lookup, S.PAYMENT_LABEL_LOOKUP_SQL),
    (Q.tip_rate_by_zone_hour, S.TIP_RATE_BY_ZONE_HOUR_SQL),
    (Q.airport_trip_profile, S.AIRPORT_TRIP_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_trip_report_matches_sql(spark, sf01, query, sql):
    assert_same_rows(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_trip_report_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_route_duration_stats(spark, sf01):
    from pyspark.sql import functions as F

    from tripkit.plans.trips import clean_raw, trip_route_keys
    from tripkit.sources.tables import read_table
    keyed = trip_route_keys(clean_raw(read_table(spark, sf01, "trips"))).collect()
    durations = {}
    for r in keyed:
        durations.setdefault((r["route"]["pickup_id"], r["route"]["dropoff_id"]), []).append(r["duration_s"])
    got = Q.route_duration_stats(spark, sf01)
    assert got.agg(F.sum("trips")).first()[0] == len(keyed)
    for r in got.collect():
        values = [v for v in durations[(r["pickup_location_id"], r["dropoff_location_id"])] if v is not None]
        assert r["trips"] == len(durations[(r["pickup_location_id"], r["dropoff_location_id"])])
        if not values:
            assert r["median_duration_s"] is None
            continue
        m, n = r["median_duration_s"], len(values)
        below = sum(1 for v in values if v < m)
        at_most = sum(1 for v in values if v <= m)
        assert below <= 0.5 * n + 0.01 * n + 1 and at_most >= 0.5 * n - 0.01 * n - 1


def test_earliest_pickups_put_nulls_last_and_rank_copies(spark):
    import datetime as dt

    from tripkit.plans import trips as T
    from tripkit.sources.tables import TRIPS_SCHEMA
    base = [None] * 19

    def row(trip_id, ts):
        r = list(base)
        r[0], r[2], r[8], r[17] = trip_id, ts, 132, 10.0
        return tuple(r)
    t0 = dt.datetime(2021, 1, 1, 8, 0)
    rows = [row(5, None), row(3, t0), row(3, t0), row(1, t0 + dt.timedelta(seconds=1)), row(9, t0)]
    got = [(r["trip_id"], r["rank"]) for r in T.earliest_pickups(spark.createDataFrame(rows, TRIPS_SCHEMA), 4)
           .orderBy("rank").collect()]
    assert got == [(3, 1), (3, 2), (9, 3), (1, 4)]
    everything = T.earliest_pickups(spark.createDataFrame(rows, TRIPS_SCHEMA), 10).orderBy("rank").collect()
    assert [r["trip_id"] for r in everything][-1] == 5 and len(everything) == 5


def test_daily_routes_keep_null_ids_apart(spark):
    import datetime as dt

    from tripkit.plans import trips as T
    day = dt.date(2021, 3, 1)
    rows = [(day, None, 5), (day, 5, None), (day, None, None), (day, 5, 5), (day, 5, 5)]
    clean = spark.createDataFrame(rows, "pickup_date date, pickup_location_id int, dropoff_location_id int")
    r = T.approx_daily_routes(clean).first()
    assert (r["trips"], r["routes"]) == (5, 4)


def test_distance_quantiles_meet_the_rank_error(spark, sf01):
    from tripkit.plans.trips import clean_trip_facts
    from tripkit.sources.tables import read_table
    days = {}
    for r in clean_trip_facts(read_table(spark, sf01, "trips")).select("pickup_date", "trip_distance").collect():
        days.setdefault(r[0], []).append(r[1])
    for r in Q.approx_distance_quantiles(spark, sf01).collect():
        values = days[r["pickup_date"]]
        n = len(values)
        assert r["trips"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert got in values
            below = sum(1 for v in values if v < got)
            at_most = sum(1 for v in values if v <= got)
            assert below <= q * n + 0.01 * n + 1 and at_most >= q * n - 0.01 * n - 1


def test_daily_routes_within_five_percent(spark, sf01):
    from tripkit.plans.trips import clean_trip_facts
    from tripkit.sources.tables import read_table
    exact = {}
    for r in clean_trip_facts(read_table(spark, sf01, "trips")).select(
            "pickup_date", "pickup_location_id", "dropoff_location_id").collect():
        exact.setdefault(r[0], set()).add((r[1], r[2]))
    for r in Q.approx_daily_routes(spark, sf01).collect():
        want = len(exact[r["pickup_date"]])
        assert abs(r["routes"] - want) <= 0.05 * want


def test_filters_at_their_bounds(spark):
    import datetime as dt

    from tripkit.plans import trips as T
    from tripkit.plans.fare_rows import training_rows
    from tripkit.sources.tables import TRIPS_SCHEMA

    def trip(i, total=10.0, dist=1.0, pax=1, day=dt.date(2021, 3, 1)):
        r = [None] * 19
        r[0], r[4], r[5], r[17] = i, pax, dist, total
        r[2] = None if day is None else dt.datetime(day.year, day.month, day.day, 23, 59, 59)
        return tuple(r)
    cases = {
        1: trip(1, total=0.0), 2: trip(2, total=5000.0), 3: trip(3, total=4999.99),
        4: trip(4, dist=-1.0), 5: trip(5, dist=0.0), 6: trip(6, dist=100.0), 7: trip(7, dist=500.0),
        8: trip(8, dist=99.9), 9: trip(9, pax=None), 10: trip(10, pax=0), 11: trip(11, pax=4), 12: trip(12, pax=5),
        13: trip(13, day=dt.date(2020, 12, 30)), 14: trip(14, day=dt.date(2020, 12, 31)),
        15: trip(15, day=dt.date(2021, 1, 1)), 16: trip(16, day=dt.date(2021, 7, 31)),
        17: trip(17, day=dt.date(2021, 8, 1)), 18: trip(18, day=None), 19: trip(19, dist=499.0),
    }
    trips = spark.createDataFrame(list(cases.values()), TRIPS_SCHEMA)
    clean = {r["trip_id"] for r in T.clean_raw(trips).collect()}
    assert clean == {3, 4, 5, 8, 10, 11, 15, 16}
    model = {r["trip_id"] for r in training_rows(trips).collect()}
    assert model == {3, 6, 8, 10, 11, 15, 16, 19}
    flagged = {r["trip_id"] for r in T.out_of_range_pickups(trips).collect()}
    assert flagged == {13, 17}


def test_weekday_median_and_payment_stats_edge_groups(spark):
    import datetime as dt

    from tripkit.plans import trips as T
    mondays = [dt.date(2021, 3, 1), dt.date(2021, 3, 8), dt.date(2021, 3, 15), dt.date(2021, 3, 22)]
    per_day = [1, 3, 4, 10]
    rows = []
    for day, n in zip(mondays, per_day):
        rows += [(day, 1, 10.0)] * n
    rows += [(dt.date(2021, 3, 2), 0, 7.0), (dt.date(2021, 3, 2), None, 9.0), (dt.date(2021, 3, 2), 7, 11.0)]
    clean = spark.createDataFrame(rows, "pickup_date date, payment_type int, fare_amount double")
    med = {r["day_of_week"]: (r["day_order"], r["days"], r["median_trips"]) for r in T.weekday_median_trips(clean).collect()}
    assert med["Monday"] == (1, 4, 3.5) and med["Tuesday"] == (2, 1, 3.0)
    pay = {r["payment_type"]: r for r in T.payment_stats(clean).collect()}
    assert pay[1]["payment_label"] == "Credit Card" and pay[1]["trips"] == 18
    for code in (0, None, 7):
        assert pay[code]["payment_label"] is None and pay[code]["trips"] == 1
        assert pay[code]["stdev_fare_amount"] is None


def test_reports_do_not_depend_on_the_session_time_zone(spark, sf01):
    from tripkit.plans.fare_jobs import fare_training_rows
    from tripkit.plans.fare_sql import FARE_TRAINING_ROWS_SQL
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for query, sql in [(Q.trips_by_hour, S.TRIPS_BY_HOUR_SQL), (Q.out_of_range_pickups, S.OUT_OF_RANGE_PICKUPS_SQL),
                           (Q.trips_by_month, S.TRIPS_BY_MONTH_SQL), (Q.trip_route_keys, S.TRIP_ROUTE_KEYS_SQL),
                           (Q.clean_trip_rejects, S.CLEAN_TRIP_REJECTS_SQL),
                           (Q.airport_trip_profile, S.AIRPORT_TRIP_PROFILE_SQL),
                           (Q.payment_stats, S.PAYMENT_STATS_SQL), (Q.enrich_trip_zones, S.ENRICHED_TRIPS_SQL),
                           (fare_training_rows, FARE_TRAINING_ROWS_SQL)]:
            assert_same_rows(query(spark, sf01), sf01, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reports_of_a_few_trips_worked_out_by_hand(spark):
    """Seven clean trips and one without an amount: values, labels and row order."""
    import datetime as dt

    from tripkit.plans import trips as T
    from tripkit.sources.tables import TRIPS_SCHEMA

    rows = []
    for i, (pickup, passengers, miles, payment, fare, total) in enumerate([
            ("2021-04-03 12:00", 2, 8.0, 6, 30.0, 40.0), ("2021-03-02 23:59", 1, 6.0, 3, 20.0, 30.0),
            ("2021-03-01 08:10", 1, 2.0, 1, 8.0, 10.0), ("2021-03-01 08:50", 2, 4.0, 2, 10.0, 14.0),
            ("2021-03-07 00:00", 1, 1.0, 4, 5.0, 6.0), ("2021-04-04 00:30", 3, 3.0, 5, 9.0, 12.0),
            ("2021-04-03 12:30", 4, 5.0, 1, 12.0, 20.0), ("2021-04-03 12:30", 4, 5.0, 1, 12.0, 0.0)]):
        rows.append({"trip_id": i, "tpep_pickup_datetime": dt.datetime.fromisoformat(pickup), "passenger_count": passengers,
                     "trip_distance": miles, "payment_type": payment, "fare_amount": fare, "total_amount": total})
    full = [tuple(row.get(name) for name in TRIPS_SCHEMA.names) for row in rows]
    clean = T.clean_trip_facts(spark.createDataFrame(full, TRIPS_SCHEMA).repartition(4))
    in_order = lambda report: [tuple(r) for r in report.collect()]
    assert in_order(T.trips_by_hour(clean)) == [(0, 2), (8, 2), (12, 2), (23, 1)]
    assert in_order(T.passenger_stats(clean)) == [(1, 3.0, pytest.approx(46 / 3)), (2, 6.0, 27.0), (3, 3.0, 12.0), (4, 5.0, 20.0)]
    assert in_order(T.weekday_median_trips(clean)) == [
        ("Sunday", 0, 2, 1.0), ("Monday", 1, 1, 2.0), ("Tuesday", 2, 1, 1.0), ("Saturday", 6, 1, 2.0)]
    assert in_order(T.trips_by_month(clean)) == [(dt.datetime(2021, 4, 1), 3), (dt.datetime(2021, 3, 1), 4)]  # newest first
    assert {r[:4] for r in in_order(T.payment_stats(clean))} == {
        (1, "Credit Card", 2, 10.0), (2, "Cash", 1, 10.0), (3, "No Charge", 1, 20.0), (4, "Dispute", 1, 5.0),
        (5, "Unknown", 1, 9.0), (6, "Voided Trip", 1, 30.0)}
