"""Batch jobs that read raw tables, write their results and return the main one.

Each job writes with ``overwrite``, so rerunning it (also after a stop part-way) replaces
its outputs and never doubles them. Intermediate tables are written and read back rather
than cached: the stored copy cuts the lineage, survives lost executors, and later steps
read only the columns they need from it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.calendar import month_start
from tripkit.operators.layout import persist_reuse
from tripkit.operators.products import table_fingerprint
from tripkit.plans import ratings as R
from tripkit.plans import reviews as V
from tripkit.plans import trips as T
from tripkit.session import work_dir
from tripkit.sources.export import JsonLinesFolderSink, as_json_lines, row_sink
from tripkit.sources.tables import (
    TRIPS_SCHEMA, ZONES_SCHEMA, load, load_lines, parquet_scan, parquet_sink, read_table, stored_copy, table_path,
)

TRIP_REPORTS = {
    "trips_by_hour": T.trips_by_hour,
    "passenger_stats": T.passenger_stats,
    "trips_by_day": T.trips_by_day,
    "trips_by_day_weekday": T.trips_by_day_weekday,
    "weekday_median_trips": T.weekday_median_trips,
    "payment_stats": T.payment_stats,
}


def trip_report(spark: SparkSession, trips_path: str, zones_path: str, out_dir: str,
                bounds: T.TripBounds = T.REPORT_BOUNDS) -> DataFrame:
    """Enrich, profile, clean and report on trips; returns the stored clean trips.

    Writes ``enriched`` and ``clean`` partitioned by pickup month, ``profiles/null`` and
    ``profiles/numeric`` (both profiles and both stages from one pass) and one folder per
    report under ``reports``. The cleaning filter also names the month range of its period,
    so reading the clean rows only opens the partitions of that period.
    """
    trips = load(spark, trips_path, TRIPS_SCHEMA)
    zones = load(spark, zones_path, ZONES_SCHEMA)
    month = month_start(F.col("pickup_date")).alias("pickup_month")
    enriched_rows = T.enrich_zones(trips, zones).select("*", month)
    enriched = stored_copy(enriched_rows.hint("rebalance", "pickup_month"), f"{out_dir}/enriched", ["pickup_month"])
    with persist_reuse(T.profile_totals(enriched, bounds)) as totals:
        null_profile, numeric_profile = T.trip_profiles(totals)
        parquet_sink(null_profile, f"{out_dir}/profiles/null")
        parquet_sink(numeric_profile, f"{out_dir}/profiles/numeric")
    in_months = ((F.col("pickup_month") >= F.lit(month_floor(bounds.date_from)))
                 & (F.col("pickup_month") < F.lit(bounds.date_to)))
    clean_rows = T.clean_trips(enriched.filter(in_months), bounds).hint("rebalance", "pickup_month")
    clean = stored_copy(clean_rows, f"{out_dir}/clean", ["pickup_month"]).select(*T.ENRICHED_COLUMNS)
    reports = {"trips_by_month": T.trips_by_month(enriched)}
    reports.update({name: report(clean) for name, report in TRIP_REPORTS.items()})
    write_concurrently({f"{out_dir}/reports/{name}": df for name, df in reports.items()})
    return clean


def month_floor(day):
    """First day of the month of ``day``."""
    return day.replace(day=1)


def write_concurrently(outputs: dict[str, DataFrame], max_workers: int = 4) -> None:
    """Write several independent small tables at once.

    Each write is its own Spark job; submitting them from a few threads lets the
    scheduler run their tasks side by side instead of leaving executors idle while one
    small aggregation finishes. Any failed write is raised after the others complete.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(parquet_sink, df, path) for path, df in outputs.items()]
    for f in futures:
        f.result()


def trip_ingest(spark: SparkSession, trips_path: str, table: str) -> DataFrame:
    """Store raw trips once per trip id, partitioned by pickup month; returns the table.

    Re-sent copies are identical, so whole rows are compared, which aggregates by hash. The write rebalances on the
    month so a busy month is spread over several files and tasks, and ``overwrite``
    replaces the whole table on every run.
    """
    trips = load(spark, trips_path, TRIPS_SCHEMA)
    rows = trips.distinct().withColumn("pickup_month", month_start(F.col("tpep_pickup_datetime")))
    return stored_copy(rows.hint("rebalance", "pickup_month"), table, ["pickup_month"])


PARSED_RATINGS = "line string, user_id bigint, movie_id int, rating int, rated_at bigint, reason string, kind string"


def rating_parse(spark: SparkSession, lines_path: str, out_dir: str, text: bool = False) -> DataFrame:
    """Parse the rating export once into ``parsed/kind=valid`` (typed ratings) and
    ``parsed/kind=rejected`` (line text and reason); returns the ratings. With ``text`` the
    export is read from raw text files."""
    parsed = R.parse_rating_lines(load_lines(spark, lines_path, text))
    valid = F.col("reason").isNull()
    out = parsed.select(F.when(~valid, F.col("line")).alias("line"), *R.RATING_COLUMNS, "reason",
                        F.when(valid, "valid").otherwise("rejected").alias("kind"))
    parquet_sink(out, f"{out_dir}/parsed", partition_by=["kind"])
    return _parsed_ratings(spark, out_dir, "valid").select(*R.RATING_COLUMNS)


def _parsed_ratings(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    return parquet_scan(spark, f"{out_dir}/parsed", PARSED_RATINGS).filter(F.col("kind") == kind)


def rating_rejects_of(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that ``rating_parse`` set apart, with the reason."""
    return _parsed_ratings(spark, out_dir, "rejected").select("line", "reason")


def review_parse(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Store parsed review lines in ``parsed/kind=valid`` and, with text and reason,
    ``parsed/kind=rejected``; returns the reviews."""
    parsed, valid = parsed.filter(F.col("status") != "header"), F.col("status") == "valid"
    out = parsed.select(F.when(~valid, F.col("line")).alias("line"), *V.REVIEW_COLUMNS,
                        F.when(~valid, F.col("status")).alias("reason"),
                        F.when(valid, "valid").otherwise("rejected").alias("kind"))
    return stored_copy(out, f"{out_dir}/parsed", ["kind"]).filter("kind = 'valid'").select(*V.REVIEW_COLUMNS)


def review_category(spark: SparkSession, lines_path: str, out_dir: str, text: bool = False) -> DataFrame:
    """Parse the review export once, keep rejected lines apart, and store the mean review
    count per category; returns the category report. ``text``: read raw text files."""
    reviews = review_parse(V.parse_review_lines(load_lines(spark, lines_path, text), "first"), out_dir)
    return stored_copy(V.category_review_mean(reviews), f"{out_dir}/category_means")


RATING_REPORTS = {
    "rating_histogram": R.rating_histogram,
    "rating_stats": R.rating_stats,
    "ratings_at_least_three": R.ratings_at_least,
    "ratings_high_movie_ids": R.ratings_of_movies_above,
    "ratings_by_time": R.ratings_by_time,
    "ratings_by_movie_time": R.ratings_by_movie_time,
}


def rating_report(spark: SparkSession, lines_path: str, out_dir: str, text: bool = False) -> DataFrame:
    """Parse the rating export once and write all rating reports and the rejected lines under
    ``reports``; returns the rows of each stored table and the input lines it covers."""
    ratings = rating_parse(spark, lines_path, out_dir, text)
    tables = {name: report(ratings) for name, report in RATING_REPORTS.items()}
    tables["rating_line_rejects"] = rating_rejects_of(spark, out_dir)
    write_concurrently({f"{out_dir}/reports/{name}": df for name, df in tables.items()})
    sums = []
    for name, df in tables.items():
        lines = F.coalesce(F.sum("ratings"), F.lit(0)) if "ratings" in df.columns else F.count(F.lit(1))
        sums.append(parquet_scan(spark, f"{out_dir}/reports/{name}", df.schema).agg(
            F.count(F.lit(1)).alias("rows"), lines.alias("lines")).select(F.lit(name).alias("report"), "rows", "lines"))
    return reduce(DataFrame.unionByName, sums)


def menu_catalogue(spark: SparkSession, first_path: str, extra_path: str, out_dir: str, text: bool = False) -> DataFrame:
    """Store one catalogue entry per menu item of both review exports, and the rejected lines apart."""
    parsed = V.parse_review_lines(load_lines(spark, first_path, text), "first").unionByName(
        V.parse_review_lines(load_lines(spark, extra_path, text), "extra"))
    return stored_copy(V.menu_catalogue(review_parse(parsed, out_dir)), f"{out_dir}/catalogue")


def menu_search(spark: SparkSession, first_path: str, extra_path: str, out_dir: str, text: bool = False) -> DataFrame:
    """Store the lookup for menu search by leading consonants, and the rejected lines of both exports apart."""
    parsed = V.parse_review_lines(load_lines(spark, first_path, text), "first").unionByName(
        V.parse_review_lines(load_lines(spark, extra_path, text), "extra"))
    return stored_copy(V.menu_search(review_parse(parsed, out_dir)), f"{out_dir}/search")


def export_rows(df: DataFrame, folder: str, min_partitions: int | None = None) -> list[tuple[int, int]]:
    """Deliver every row once to JSON-lines files in ``folder``, from the executors; the
    JSON text is produced in the JVM and Python only writes it out."""
    return row_sink(as_json_lines(df), JsonLinesFolderSink(folder), min_partitions)


# Entry points over a folder of tables --------------------------------------------------------

def trip_report_job(spark: SparkSession, base: str) -> DataFrame:
    """The trip analysis job; returns the clean enriched trips."""
    out = work_dir(spark, "trip_report", table_path(base, "trips"), table_path(base, "zones"))
    return trip_report(spark, table_path(base, "trips"), table_path(base, "zones"), out)


def trip_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated trips stored by pickup month."""
    table = work_dir(spark, "trip_ingest", table_path(base, "trips")) + "/trips"
    return trip_ingest(spark, table_path(base, "trips"), table)


def rating_parse_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed ratings of the rating export, rejected lines stored apart."""
    out = work_dir(spark, "rating_parse", table_path(base, "rating_lines"))
    return rating_parse(spark, table_path(base, "rating_lines"), out)


def review_category_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean review count per category of the review export."""
    out = work_dir(spark, "review_category", table_path(base, "review_lines"))
    return review_category(spark, table_path(base, "review_lines"), out)


def rating_report_job(spark: SparkSession, base: str) -> DataFrame:
    """All rating reports as stored tables, summed up in one row each."""
    lines = table_path(base, "rating_lines")
    return rating_report(spark, lines, work_dir(spark, "rating_report", lines))


def menu_catalogue_job(spark: SparkSession, base: str) -> DataFrame:
    """One catalogue entry per menu item of both review exports."""
    first, extra = table_path(base, "review_lines"), table_path(base, "review_extra_lines")
    return menu_catalogue(spark, first, extra, work_dir(spark, "menu_catalogue", first, extra))


def menu_search_job(spark: SparkSession, base: str) -> DataFrame:
    """Menu items of both review exports by their leading consonants, most reviewed first."""
    first, extra = table_path(base, "review_lines"), table_path(base, "review_extra_lines")
    return menu_search(spark, first, extra, work_dir(spark, "menu_search", first, extra))


def review_item_job(spark: SparkSession, base: str) -> DataFrame:
    """Lines, sum and mean of reviews per item over both review batches."""
    first = V.reviews(read_table(spark, base, "review_lines"), "first")
    extra = V.reviews(read_table(spark, base, "review_extra_lines"), "extra")
    return V.item_review_totals(first, extra)


def trip_row_export(spark: SparkSession, base: str) -> DataFrame:
    """Send every trip row once to a JSON-lines folder from the executors; returns the
    delivered rows as read back from that folder."""
    folder = work_dir(spark, "trip_row_export", table_path(base, "trips")) + f"/delivered-{uuid.uuid4().hex}"
    export_rows(read_table(spark, base, "trips"), folder)
    return spark.read.schema(TRIPS_SCHEMA).json(folder)


def trip_export_check(spark: SparkSession, base: str) -> DataFrame:
    """Rows and fingerprint of the trips and of what an export delivered; both are equal if nothing was lost, doubled or changed."""
    tables = {"source": read_table(spark, base, "trips"), "delivered": trip_row_export(spark, base)}
    return reduce(DataFrame.unionByName, [table_fingerprint(df).select(F.lit(name).alias("table"), "*") for name, df in tables.items()])
