"""Receipts matched with trips that stream in before or after them, over several starts."""

import datetime as dt

from tests.compare import assert_same_rows
from tripkit.sources.tables import TRIP_RECEIPTS_SCHEMA, TRIPS_SCHEMA, parquet_scan
from tripkit.streaming.queries import streaming_trip_receipts
from tripkit.streaming.receipt_match import MATCH_SCHEMA, start_receipt_match
from tripkit.streaming.sources import STATE_SETTINGS, state_on_disk
from tripkit.streaming.stream_sql import STREAMING_TRIP_RECEIPTS_SQL


def test_all_matches_of_the_tables(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same_rows(streaming_trip_receipts(spark, base), base, STREAMING_TRIP_RECEIPTS_SQL)
        assert_same_rows(streaming_trip_receipts(spark, base), base, STREAMING_TRIP_RECEIPTS_SQL)  # nothing is written twice


def test_matches_over_restarts(spark, tmp_path):
    at, table = dt.datetime(2088, 1, 1), f"{tmp_path}/table"

    def arrives(trips, receipts):
        """Adds files to both inputs, runs the stream until it has caught up, and returns all matches so far."""
        rows = [tuple({"trip_id": t, "PULocationID": t * 10, "tpep_dropoff_datetime": at}.get(f.name) for f in TRIPS_SCHEMA) for t in trips]
        spark.createDataFrame(rows, TRIPS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/trips")
        spark.createDataFrame(receipts, TRIP_RECEIPTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/receipts")
        start_receipt_match(spark, f"{tmp_path}/trips", f"{tmp_path}/receipts", table, f"{tmp_path}/checkpoint").awaitTermination()
        return sorted((r["trip_id"], r["received_at"], r["PULocationID"]) for r in parquet_scan(spark, table, MATCH_SCHEMA).collect())

    early = dt.datetime(2021, 1, 1)
    assert arrives([1, 1, 2], [(1, early), (3, early), (4, early)]) == [(1, early, 10)]
    assert arrives([3], [(2, at)]) == [(1, early, 10), (2, at, 20), (3, early, 30)]
    last = [(1, early, 10), (1, early, 10), (2, at, 20), (3, early, 30)]
    assert arrives([1, 2], [(1, early)]) == last and arrives([3], [(5, at)]) == last  # re-sent trips match nothing again


def test_new_state_is_written_without_being_looked_up(spark):
    counted = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    before = {setting: spark.conf.get(setting, None) for setting in STATE_SETTINGS}
    with state_on_disk(spark):
        assert spark.conf.get(counted) == "false"
    assert {setting: spark.conf.get(setting, None) for setting in STATE_SETTINGS} == before
