"""Named views for SQL users.

``register_views`` names the raw tables and the derived tables the jobs build (enriched
and clean trips, model rows, parsed ratings and reviews) as temporary views, and
registers the payment-label SQL function, so reports can be written in Spark SQL against
the same definitions the DataFrame jobs use. Views are lazy: nothing is read until a
query runs, and Catalyst still prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.functions.batches import register_text_functions
from tripkit.functions.labels import register_payment_label
from tripkit.plans import ratings as R
from tripkit.plans import reviews as V
from tripkit.plans import trips as T
from tripkit.plans.fare_rows import training_rows
from tripkit.sources.tables import read_table, sql_over_views

VIEW_NAMES = ["trips", "zones", "fare_requests", "enriched_trips", "clean_trips", "clean_trip_facts",
              "training_rows", "ratings", "rating_rejects", "reviews", "review_extras"]


def named_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The tables under ``base`` and those derived from them, by the name of their view."""
    trips, zones = read_table(spark, base, "trips"), read_table(spark, base, "zones")
    return {
        "trips": trips,
        "zones": zones,
        "fare_requests": read_table(spark, base, "fare_requests"),
        "enriched_trips": T.enrich_zones(trips, zones),
        "clean_trips": T.enrich_zones(T.clean_raw(trips), zones),
        "clean_trip_facts": T.clean_trip_facts(trips),
        "training_rows": training_rows(trips),
        "ratings": R.ratings(read_table(spark, base, "rating_lines")),
        "rating_rejects": R.rating_line_rejects(read_table(spark, base, "rating_lines")),
        "reviews": V.reviews(read_table(spark, base, "review_lines"), "first"),
        "review_extras": V.reviews(read_table(spark, base, "review_extra_lines"), "extra"),
    }


def register_views(spark: SparkSession, base: str) -> list[str]:
    """Register the views over the tables under ``base`` and the SQL functions; returns the names of the views."""
    views = named_tables(spark, base)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    register_payment_label(spark)
    register_text_functions(spark)
    return list(views)


def query(spark: SparkSession, base: str, sql: str) -> DataFrame:
    """The result of SQL over the named tables under ``base``."""
    register_payment_label(spark)
    register_text_functions(spark)
    return sql_over_views(spark, sql, **named_tables(spark, base))
