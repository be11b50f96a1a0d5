"""Command-line entry points for the batch jobs and streams.

Run with ``spark-submit tripkit/cli.py <job> ...`` or ``python -m tripkit <job> ...``. Every job
takes its input paths and output folder explicitly and replaces its outputs on rerun.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from tripkit.plans import fare_jobs, jobs, revenue
from tripkit.plans.trips import MODEL_BOUNDS, REPORT_BOUNDS, TripBounds
from tripkit.plans.views import query
from tripkit.session import build_session
from tripkit.sources.tables import FARE_REQUESTS_SCHEMA, TRIP_RECEIPTS_SCHEMA, TRIPS_SCHEMA, load, stored_copy
from tripkit.streaming.receipt_match import start_receipt_match
from tripkit.streaming.running_reports import start_hourly_demand, start_rating_stats
from tripkit.streaming.sources import BATCH_BYTES
from tripkit.streaming.trip_ingest import start_trip_ingest


def _add_period(parser: argparse.ArgumentParser, default: TripBounds) -> None:
    parser.add_argument("--from", dest="date_from", type=date.fromisoformat, default=default.date_from,
                        help="first pickup date")
    parser.add_argument("--to", dest="date_to", type=date.fromisoformat, default=default.date_to,
                        help="day after the last pickup date")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripkit", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("trip-report", help="enrich, profile, clean and report on trips")
    s.add_argument("--trips", required=True)
    s.add_argument("--zones", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("trip-ingest", help="store trips once per trip id, by pickup month")
    s.add_argument("--trips", required=True)
    s.add_argument("--table", required=True)

    for name, help_text in (("fare-daily", "prepare, tune, train and score the fare model"),
                            ("fare-prepare", "store the training rows of a period as train and test splits")):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--trips", required=True)
        s.add_argument("--out", required=True)
        _add_period(s, MODEL_BOUNDS)

    for name, help_text in (("fare-tune", "choose the penalty of the fare model from the stored splits"),
                            ("fare-train", "fit, save and score the fare model with the stored penalty")):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--out", required=True, help="folder of the earlier fare jobs")

    s = sub.add_parser("fare-score", help="quote fare requests with the saved model")
    s.add_argument("--requests", required=True)
    s.add_argument("--out", required=True, help="folder of the earlier fare jobs")

    for name, help_text in (("rating-parse", "parse the rating export, rejects kept apart"),
                            ("review-category", "mean review count per category")):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--lines", required=True)
        s.add_argument("--out", required=True)
        s.add_argument("--text", action="store_true", help="the lines are raw text files, not a table")

    for name, help_text in (("stream-trip-ingest", "ingest trip files as a stream"),
                            ("stream-hourly-demand", "keep clean trips per date and hour up to date"),
                            ("stream-rating-stats", "keep count and mean per rating value up to date")):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--source", required=True, help="folder (or file) of Parquet input")
        s.add_argument("--table", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
        s.add_argument("--batch-bytes", type=int, default=BATCH_BYTES, help="input per micro-batch, oldest files first")
        if name == "stream-hourly-demand":
            _add_period(s, REPORT_BOUNDS)

    s = sub.add_parser("revenue-close", help="store the revenue booked in one month, or in all")
    for option in ("--trips", "--receipts", "--table"):
        s.add_argument(option, required=True)
    s.add_argument("--month", type=date.fromisoformat, help="first day of the month to close; all months if left out")

    s = sub.add_parser("sql", help="store the result of SQL over the tables of a folder and those derived from them")
    s.add_argument("--base", required=True, help="folder with trips.parquet, zones.parquet and so on")
    s.add_argument("--query", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("stream-trip-receipts", help="match the receiver's log with the trips as both stream in")
    for option in ("--trips", "--receipts", "--table", "--checkpoint"):
        s.add_argument(option, required=True)
    s.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    return p


def run(argv: list[str], spark: SparkSession | None = None) -> int:
    """Parse ``argv`` and run one job; returns the number of rows of its main result."""
    args = _parser().parse_args(argv)
    if spark is None:
        spark = build_session(args.master)
    if args.job == "trip-report":
        return jobs.trip_report(spark, args.trips, args.zones, args.out).count()
    if args.job == "trip-ingest":
        return jobs.trip_ingest(spark, args.trips, args.table).count()
    if args.job == "fare-daily":
        bounds = replace(MODEL_BOUNDS, date_from=args.date_from, date_to=args.date_to)
        return fare_jobs.fare_daily(spark, args.trips, args.out, bounds).count()
    if args.job == "fare-prepare":
        bounds = replace(MODEL_BOUNDS, date_from=args.date_from, date_to=args.date_to)
        trips = load(spark, args.trips, TRIPS_SCHEMA)
        return fare_jobs.fare_prepare(trips, fare_jobs.FarePaths(args.out), bounds=bounds).count()
    if args.job == "fare-tune":
        return fare_jobs.fare_tune(spark, fare_jobs.FarePaths(args.out)).count()
    if args.job == "fare-train":
        return fare_jobs.fare_train(spark, fare_jobs.FarePaths(args.out)).count()
    if args.job == "fare-score":
        requests = load(spark, args.requests, FARE_REQUESTS_SCHEMA)
        return fare_jobs.score_requests(spark, requests, fare_jobs.FarePaths(args.out)).count()
    if args.job == "rating-parse":
        return jobs.rating_parse(spark, args.lines, args.out, args.text).count()
    if args.job == "review-category":
        return jobs.review_category(spark, args.lines, args.out, args.text).count()
    if args.job == "revenue-close":
        tables = load(spark, args.trips, TRIPS_SCHEMA), load(spark, args.receipts, TRIP_RECEIPTS_SCHEMA)
        if args.month:
            return revenue.close_month(*tables, args.table, args.month).count()
        return revenue.close_all_months(*tables, args.table).count()
    if args.job == "sql":
        return stored_copy(query(spark, args.base, args.query), args.out).count()
    if args.job == "stream-trip-receipts":
        start_receipt_match(spark, args.trips, args.receipts, args.table, args.checkpoint,
                            available_now=not args.continuous).awaitTermination()
        return 0
    starters = {"stream-trip-ingest": start_trip_ingest, "stream-hourly-demand": start_hourly_demand,
                "stream-rating-stats": start_rating_stats}
    period = {}
    if args.job == "stream-hourly-demand":
        period["bounds"] = replace(REPORT_BOUNDS, date_from=args.date_from, date_to=args.date_to)
    stream = starters[args.job](spark, args.source, args.table, args.checkpoint,
                               batch_bytes=args.batch_bytes, available_now=not args.continuous, **period)
    stream.awaitTermination()
    return 0


def main() -> None:
    rows = run(sys.argv[1:])
    print(f"done: {rows} rows")


if __name__ == "__main__":
    main()
