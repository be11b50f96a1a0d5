import os
import tempfile

from tripkit.cli import run
from tripkit.sources.tables import table_path


def test_cli_runs_batch_jobs_and_streams(spark, sf001):
    out = tempfile.mkdtemp(prefix="tripkit-cli-")
    trips, zones = table_path(sf001, "trips"), table_path(sf001, "zones")
    assert run(["trip-report", "--trips", trips, "--zones", zones, "--out", f"{out}/report"], spark) > 0
    assert run(["trip-ingest", "--trips", trips, "--table", f"{out}/ingest"], spark) > 0
    assert run(["rating-parse", "--lines", table_path(sf001, "rating_lines"), "--out", f"{out}/ratings"], spark) > 0
    assert run(["review-category", "--lines", table_path(sf001, "review_lines"), "--out", f"{out}/reviews"], spark) > 0
    run(["stream-rating-stats", "--source", table_path(sf001, "rating_lines"), "--table", f"{out}/stats",
         "--checkpoint", f"{out}/stats-ck"], spark)
    assert os.path.exists(f"{out}/stats/_SUCCESS")
    assert os.path.exists(f"{out}/report/reports/trips_by_hour/_SUCCESS")
    assert run(["revenue-close", "--trips", trips, "--receipts", table_path(sf001, "trip_receipts"), "--table", f"{out}/revenue"], spark) == run(
        ["revenue-close", "--trips", trips, "--receipts", table_path(sf001, "trip_receipts"), "--table", f"{out}/revenue", "--month", "2021-03-01"], spark)
    sql = "SELECT payment_label(payment_type) AS label, COUNT(*) AS trips FROM clean_trips GROUP BY 1"
    assert run(["sql", "--base", sf001, "--query", sql, "--out", f"{out}/labels"], spark) == spark.read.parquet(f"{out}/labels").count() > 1
