"""Trip reports as entry points: each takes ``(spark, base_dir)``, reads the ``trips`` (and
where needed ``zones``) tables under ``base_dir`` and returns the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.labels import register_payment_label
from tripkit.plans import trips as T
from tripkit.sources.tables import read_table


def _trips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trips")


def _zones(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "zones")


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return T.clean_trip_facts(_trips(spark, base))


def enrich_trip_zones(spark: SparkSession, base: str) -> DataFrame:
    """Every trip with pickup and drop-off zone names, in the 14 report columns."""
    return T.enrich_zones(_trips(spark, base), _zones(spark, base))


def clean_trips(spark: SparkSession, base: str) -> DataFrame:
    """Enriched trips that pass the report filter; the filter runs on the raw scan."""
    return T.enrich_zones(T.clean_raw(_trips(spark, base)), _zones(spark, base))


def out_of_range_pickups(spark: SparkSession, base: str) -> DataFrame:
    """Trips picked up before 2020-12-31 or after 2021-07-31, by date and hour."""
    return T.out_of_range_pickups(_trips(spark, base))


def trip_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Nulls per enriched column before and after cleaning."""
    return T.trip_null_profile(enrich_trip_zones(spark, base))


def trip_numeric_profile(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, deviation, min and max of the numeric columns before and after cleaning."""
    return T.trip_numeric_profile(T.trip_facts(_trips(spark, base)))


def dedupe_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trips with exact repeated rows removed."""
    return T.dedupe_trips(_trips(spark, base))


def repeated_trip_records(spark: SparkSession, base: str) -> DataFrame:
    """Trip records received more than once, with their number of copies."""
    return T.repeated_trip_records(_trips(spark, base))


def trip_route_keys(spark: SparkSession, base: str) -> DataFrame:
    """Route key, duration and fare per mile of every trip row."""
    return T.trip_route_keys(_trips(spark, base))


def trips_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Trips per pickup month over all received rows, newest first."""
    return T.trips_by_month(T.trip_facts(_trips(spark, base)))


def trips_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Clean trips per pickup hour."""
    return T.trips_by_hour(_clean(spark, base))


def passenger_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean distance and total per passenger count over clean trips."""
    return T.passenger_stats(_clean(spark, base))


def trips_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Clean trips per pickup date."""
    return T.trips_by_day(_clean(spark, base))


def trips_by_day_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Clean trips per pickup date with the weekday name."""
    return T.trips_by_day_weekday(_clean(spark, base))


def weekday_median_trips(spark: SparkSession, base: str) -> DataFrame:
    """Median daily clean trips per weekday, Sunday first."""
    return T.weekday_median_trips(_clean(spark, base))


def payment_stats(spark: SparkSession, base: str) -> DataFrame:
    """Trips, mean and deviation of fare per payment code, with its label."""
    return T.payment_stats(_clean(spark, base))


def hourly_demand_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Clean trips and mean total per weekday and pickup hour."""
    return T.hourly_demand_by_weekday(_clean(spark, base))


def borough_flow(spark: SparkSession, base: str) -> DataFrame:
    """Clean trips and amount between pickup and drop-off boroughs."""
    return T.borough_flow(_clean(spark, base), _zones(spark, base))


def pickup_zone_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Clean trips and revenue per pickup zone id."""
    return T.pickup_zone_revenue(_clean(spark, base))


def zone_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Every zone with its clean pickups, zero included."""
    return T.zone_coverage(_clean(spark, base), _zones(spark, base))


def monthly_payment_mix(spark: SparkSession, base: str) -> DataFrame:
    """Share of clean trips per payment label and month."""
    return T.monthly_payment_mix(_clean(spark, base))


def clean_trip_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rows rejected by each cleaning rule."""
    return T.clean_trip_rejects(_trips(spark, base))


def approx_distance_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate daily median and 90th percentile of clean-trip distance."""
    return T.approx_distance_quantiles(_clean(spark, base))


def approx_daily_routes(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct routes per day over clean trips."""
    return T.approx_daily_routes(_clean(spark, base))


def trip_amount_totals(spark: SparkSession, base: str) -> DataFrame:
    """Grand totals of rows and amounts over all trips."""
    return T.trip_amount_totals(_trips(spark, base))


def earliest_pickups(spark: SparkSession, base: str) -> DataFrame:
    """The ten earliest trips by pickup time."""
    return T.earliest_pickups(_trips(spark, base), 10)


def airport_pickups(spark: SparkSession, base: str) -> DataFrame:
    """Trips picked up in the airport zones 1, 132 and 138."""
    return T.airport_pickups(_trips(spark, base), (1, 132, 138))


def payment_label_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every trip with its payment label, through the SQL function ``payment_label``."""
    name = register_payment_label(spark)
    return _trips(spark, base).select("trip_id", "payment_type",
                                      F.expr(f"{name}(payment_type)").alias("payment_label"))


def route_duration_stats(spark: SparkSession, base: str) -> DataFrame:
    """Trips, median duration and fare per mile per route over clean trips."""
    return T.route_duration_stats(_trips(spark, base))


def tip_rate_by_zone_hour(spark: SparkSession, base: str) -> DataFrame:
    """Tip share of fare per pickup zone and hour over card-paid clean trips."""
    return T.tip_rate_by_zone_hour(_trips(spark, base))


def airport_trip_profile(spark: SparkSession, base: str) -> DataFrame:
    """Monthly profile of clean airport trips against all other clean trips."""
    return T.airport_trip_profile(_trips(spark, base))


def last_route_fare(spark: SparkSession, base: str) -> DataFrame:
    """What the latest earlier trip on the route of each fare request cost."""
    return T.last_route_fare(read_table(spark, base, "trips"), read_table(spark, base, "fare_requests"))
