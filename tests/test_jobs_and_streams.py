import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripkit.plans import jobs as J
from tripkit.plans import ratings as R
from tripkit.plans import review_sql
from tripkit.plans import trip_sql
from tripkit.sources.export import JsonLinesFolderSink, as_json_lines
from tripkit.sources.tables import TRIPS_SCHEMA, read_table, table_path
from tripkit.streaming.running_reports import read_rating_stats, start_hourly_demand, start_rating_stats
from tripkit.streaming.trip_ingest import read_ingested, start_trip_ingest


def _tmp(prefix):
    return tempfile.mkdtemp(prefix=f"tripkit-{prefix}-")


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files, in row order, named so they sort in that order."""
    indexed = df.withColumn("__i", F.monotonically_increasing_id())
    rows = indexed.orderBy("__i").drop("__i").collect()
    size = (len(rows) + parts - 1) // parts
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp-{p:03d}")
        src = [f for f in os.listdir(f"{folder}/tmp-{p:03d}") if f.endswith(".parquet")][0]
        os.replace(f"{folder}/tmp-{p:03d}/{src}", f"{folder}/in/part-{p:03d}.parquet")


def test_trip_ingest_keeps_one_row_per_trip_and_reruns_cleanly(spark, sf001):
    table = _tmp("ingest") + "/trips"
    first = J.trip_ingest(spark, table_path(sf001, "trips"), table).count()
    again = J.trip_ingest(spark, table_path(sf001, "trips"), table)
    ids = read_table(spark, sf001, "trips").select("trip_id").distinct().count()
    assert first == ids and again.count() == ids
    assert again.groupBy("trip_id").count().filter("count > 1").count() == 0
    bad = again.filter(F.col("pickup_month") != F.trunc(F.to_date("tpep_pickup_datetime"), "month")).count()
    assert bad == 0


def test_streaming_ingest_resumes_without_loss_or_duplicates(spark, sf001):
    root = _tmp("stream-ingest")
    os.makedirs(f"{root}/in")
    trips = read_table(spark, sf001, "trips")
    _split_into_files(spark, trips, root, 6)
    staged = sorted(os.listdir(f"{root}/in"))
    hold = f"{root}/held"
    os.makedirs(hold)
    for name in staged[3:]:
        os.replace(f"{root}/in/{name}", f"{hold}/{name}")
    start_trip_ingest(spark, f"{root}/in", f"{root}/table", f"{root}/ck").awaitTermination()
    partial = read_ingested(spark, f"{root}/table").count()
    for name in staged[3:]:
        os.replace(f"{hold}/{name}", f"{root}/in/{name}")
    start_trip_ingest(spark, f"{root}/in", f"{root}/table", f"{root}/ck").awaitTermination()
    start_trip_ingest(spark, f"{root}/in", f"{root}/table", f"{root}/ck").awaitTermination()
    final = read_ingested(spark, f"{root}/table")
    batch = J.trip_ingest(spark, table_path(sf001, "trips"), _tmp("batch") + "/trips")
    assert 0 < partial < final.count()
    assert final.count() == batch.count()
    assert final.select("trip_id").subtract(batch.select("trip_id")).count() == 0
    assert final.groupBy("trip_id").count().filter("count > 1").count() == 0


def test_streaming_ingest_repeats_an_unfinished_batch_without_doubling_it(spark, sf001):
    root, path = _tmp("replay"), table_path(sf001, "trips")
    start_trip_ingest(spark, path, f"{root}/table", f"{root}/ck").awaitTermination()
    before = sorted(r["trip_id"] for r in read_ingested(spark, f"{root}/table").collect())
    last = max((f for f in os.listdir(f"{root}/ck/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):  # as if the stream had stopped before it noted that the batch was done
        os.remove(f"{root}/ck/commits/{name}")
    start_trip_ingest(spark, path, f"{root}/table", f"{root}/ck").awaitTermination()
    assert sorted(r["trip_id"] for r in read_ingested(spark, f"{root}/table").collect()) == before == sorted(
        r["trip_id"] for r in read_table(spark, sf001, "trips").select("trip_id").distinct().collect())


def test_streaming_hourly_demand_matches_batch_after_restart(spark, sf001):
    root = _tmp("stream-hourly")
    os.makedirs(f"{root}/in")
    _split_into_files(spark, read_table(spark, sf001, "trips"), root, 4)
    staged = sorted(os.listdir(f"{root}/in"))
    os.makedirs(f"{root}/held")
    for name in staged[2:]:
        os.replace(f"{root}/in/{name}", f"{root}/held/{name}")
    start_hourly_demand(spark, f"{root}/in", f"{root}/table", f"{root}/ck").awaitTermination()
    for name in staged[2:]:
        os.replace(f"{root}/held/{name}", f"{root}/in/{name}")
    start_hourly_demand(spark, f"{root}/in", f"{root}/table", f"{root}/ck").awaitTermination()
    sql = f"""SELECT pickup_date, pickup_time, COUNT(*) AS trips, SUM(total_amount) AS total_amount
              FROM ({trip_sql.CLEAN_FACTS_SQL}) c GROUP BY 1, 2"""
    assert_same_rows(spark.read.parquet(f"{root}/table"), sf001, sql)


def test_streaming_rating_stats_match_batch(spark, sf01):
    root = _tmp("stream-ratings")
    start_rating_stats(spark, table_path(sf01, "rating_lines"), f"{root}/table", f"{root}/ck").awaitTermination()
    start_rating_stats(spark, table_path(sf01, "rating_lines"), f"{root}/table", f"{root}/ck").awaitTermination()
    got = {r["rating"]: (r["ratings"], r["mean_rating"]) for r in read_rating_stats(spark, f"{root}/table").collect()}
    want = {r["rating"]: (r["ratings"], r["mean_rating"])
            for r in R.rating_stats(R.ratings(read_table(spark, sf01, "rating_lines"))).collect()}
    assert got == want


def test_trip_report_job_writes_every_output(spark, sf001):
    out = _tmp("report")
    clean = J.trip_report(spark, table_path(sf001, "trips"), table_path(sf001, "zones"), out)
    assert_same_rows(clean, sf001, trip_sql.CLEAN_ENRICHED_TRIPS_SQL)
    for name in ["enriched", "clean", "profiles/null", "profiles/numeric", "reports/trips_by_month",
                 *[f"reports/{n}" for n in J.TRIP_REPORTS]]:
        assert os.path.exists(os.path.join(out, name, "_SUCCESS")), name
    assert_same_rows(spark.read.parquet(f"{out}/reports/weekday_median_trips"), sf001, trip_sql.WEEKDAY_MEDIAN_TRIPS_SQL)


def test_rating_parse_job_splits_valid_and_rejected(spark, sf01):
    out = _tmp("rating-parse")
    ratings = J.rating_parse(spark, table_path(sf01, "rating_lines"), out)
    rejects = J.rating_rejects_of(spark, out)
    assert ratings.count() + rejects.count() == read_table(spark, sf01, "rating_lines").count()
    expected = R.rating_line_rejects(read_table(spark, sf01, "rating_lines"))
    assert sorted(map(tuple, rejects.collect())) == sorted(map(tuple, expected.collect()))


def test_review_jobs_match_sql(spark, sf01, odd):
    for base in (sf01, odd):
        out = _tmp("review-category")
        assert_same_rows(J.review_category(spark, table_path(base, "review_lines"), out), base,
                         review_sql.CATEGORY_REVIEW_MEAN_SQL)
        rejected = spark.read.parquet(f"{out}/parsed/kind=rejected").select("line", "reason")
        first_rejects = [r for r in spark.read.parquet(f"{out}/parsed/kind=rejected").collect()]
        assert all(r["reason"] in ("short", "bad_count") for r in first_rejects)
        assert rejected.count() == len(first_rejects)
        assert_same_rows(J.review_item_job(spark, base), base, review_sql.ITEM_REVIEW_TOTALS_SQL)


def test_row_export_delivers_each_row_once_even_when_retried(spark, sf001):
    folder = _tmp("export") + "/out"
    trips = read_table(spark, sf001, "trips").repartition(3, "trip_id")
    receipts = J.export_rows(trips, folder, min_partitions=3)
    J.export_rows(trips, folder, min_partitions=3)
    assert sum(n for _, n in receipts) == trips.count()
    assert not [f for f in os.listdir(folder) if f.endswith(".tmp")]
    assert sorted(f for f in os.listdir(folder)) == [f"part-{p:05d}.jsonl" for p in range(3)]
    delivered = spark.read.schema(TRIPS_SCHEMA).json(folder)
    assert sorted(map(tuple, delivered.collect())) == sorted(map(tuple, trips.collect()))


def test_json_sink_partition_retry_replaces_its_file(spark, sf001):
    folder = _tmp("export-retry") + "/out"
    batch = as_json_lines(read_table(spark, sf001, "trips").limit(5)).toArrow().to_batches()[0]
    sink = JsonLinesFolderSink(folder)
    for _ in range(2):
        writer = sink(0)
        writer.send(batch)
        writer.commit()
    assert spark.read.schema(TRIPS_SCHEMA).json(folder).count() == 5


def test_report_job_profiles_match_sql(spark, sf001):
    out = _tmp("report-profiles")
    J.trip_report(spark, table_path(sf001, "trips"), table_path(sf001, "zones"), out)
    assert_same_rows(spark.read.parquet(f"{out}/profiles/null"), sf001, trip_sql.TRIP_NULL_PROFILE_SQL)
    assert_same_rows(spark.read.parquet(f"{out}/profiles/numeric"), sf001, trip_sql.TRIP_NUMERIC_PROFILE_SQL)


def test_streaming_hourly_demand_ignores_the_session_time_zone(spark, sf001):
    root = _tmp("stream-hourly-tz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        start_hourly_demand(spark, table_path(sf001, "trips"), f"{root}/table", f"{root}/ck").awaitTermination()
        sql = f"""SELECT pickup_date, pickup_time, COUNT(*) AS trips, SUM(total_amount) AS total_amount
                  FROM ({trip_sql.CLEAN_FACTS_SQL}) c GROUP BY 1, 2"""
        assert_same_rows(spark.read.parquet(f"{root}/table"), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
