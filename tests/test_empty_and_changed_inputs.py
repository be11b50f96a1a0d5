"""Jobs over tables without rows, exports without bad lines, other periods and URI folders."""

import datetime as dt

import pytest

from tripkit.cli import run
from tripkit.plans import fare_jobs, jobs, layout_queries
from tripkit.sources.export import JsonLinesFolderSink, as_json_lines, row_sink
from tripkit.sources.tables import SCHEMAS, table_path
from tripkit.streaming import queries as streaming
from tripkit.streaming.sources import parquet_stream


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(base, name))
    return base


@pytest.mark.parametrize("query, first_column", [
    (jobs.trip_ingest_job, "trip_id"), (jobs.trip_report_job, "vendor_id"), (jobs.rating_parse_job, "user_id"),
    (jobs.review_category_job, "category"), (layout_queries.trips_partitioned_by_zone, "trip_id"),
    (fare_jobs.fare_prepare_job, "passenger_count"), (streaming.streaming_trip_ingest, "trip_id"),
    (streaming.streaming_hourly_demand, "pickup_date"),
])
def test_empty_tables_give_empty_results(spark, empty, query, first_column):
    result = query(spark, empty)
    assert result.columns[0] == first_column and result.count() == 0


def test_a_text_export_without_bad_lines_has_no_rejects(spark, tmp_path):
    (tmp_path / "export.txt").write_text("7\t40\t5\t90\r\n8\t41\t2\t95\n")
    assert jobs.rating_parse(spark, f"{tmp_path}/export.txt", f"{tmp_path}/out", text=True).count() == 2
    assert jobs.rating_rejects_of(spark, f"{tmp_path}/out").count() == 0


def test_a_stream_over_one_file_reads_no_neighbour(spark, tmp_path):
    for name, n in (("trips", 3), ("trips.parquet.old", 5)):
        spark.range(n).coalesce(1).write.parquet(str(tmp_path / f"{name}-folder"))
        next((tmp_path / f"{name}-folder").glob("part*")).rename(tmp_path / (name if "." in name else f"{name}.parquet"))
    schema = spark.range(1).schema
    query = parquet_stream(spark, str(tmp_path / "trips.parquet"), schema).writeStream.format("parquet").option(
        "checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start(str(tmp_path / "got"))
    query.awaitTermination()
    assert spark.read.schema(schema).parquet(str(tmp_path / "got")).count() == 3


def test_rows_are_delivered_to_a_uri_folder_once(spark, tmp_path):
    lines = as_json_lines(spark.range(9))
    for _ in range(2):
        row_sink(lines, JsonLinesFolderSink(f"file://{tmp_path}/out"), 2)
    assert spark.read.json(f"{tmp_path}/out").count() == 9


def test_the_fare_model_learns_from_another_period(spark, tmp_path):
    start = dt.datetime(2023, 5, 1)
    rows = [(k, start + dt.timedelta(hours=k), 1 + k % 3, 1.0 + k % 17, k % 5, k % 4, 5.0 + 3 * (k % 17)) for k in range(900)]
    trips = spark.createDataFrame(rows, "trip_id long, tpep_pickup_datetime timestamp_ntz, passenger_count int, "
                                        "trip_distance double, PULocationID int, DOLocationID int, total_amount double")
    trips.write.parquet(f"{tmp_path}/trips")
    spark.createDataFrame([(1, start, 2, 3, 1, 10.0)], SCHEMAS["fare_requests"]).write.parquet(f"{tmp_path}/requests")
    period = ["--from", "2023-05-01", "--to", "2023-07-01"]
    out = ["--out", f"{tmp_path}/fare"]
    assert run(["fare-prepare", "--trips", f"{tmp_path}/trips", *out, *period], spark) == 900
    assert run(["fare-tune", *out], spark) == 4
    assert run(["fare-train", *out], spark) > 100
    assert run(["fare-score", "--requests", f"{tmp_path}/requests", *out], spark) == 1
    quote = spark.read.parquet(f"{tmp_path}/fare/quotes").first()["prediction"]
    assert abs(quote - 32) < 2  # each trip costs 2 and 3 a mile
