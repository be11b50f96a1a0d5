from tests.compare import _norm
from tripkit.plans import trip_queries as Q
from tripkit.plans.views import VIEW_NAMES, register_views


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_reports_in_sql_over_views_equal_the_dataframe_reports(spark, sf01):
    assert register_views(spark, sf01) == VIEW_NAMES
    by_hour = spark.sql("SELECT pickup_time, COUNT(*) AS trip_count FROM clean_trip_facts GROUP BY pickup_time")
    assert _rows(by_hour) == _rows(Q.trips_by_hour(spark, sf01))
    payments = spark.sql("""SELECT payment_type, payment_label(payment_type) AS payment_label, COUNT(*) AS trips,
                                   AVG(fare_amount) AS mean_fare_amount, STDDEV_SAMP(fare_amount) AS stdev_fare_amount
                            FROM clean_trips GROUP BY payment_type""")
    got, want = _rows(payments), _rows(Q.payment_stats(spark, sf01))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert spark.sql("SELECT COUNT(*) FROM enriched_trips").first()[0] == spark.sql("SELECT COUNT(*) FROM trips").first()[0]
