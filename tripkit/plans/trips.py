"""Trip enrichment, cleaning and reports.

Every function maps DataFrames to a DataFrame and leaves execution to Spark. Filters test
the stored columns (raw timestamps against typed bounds) so they reach the Parquet scan,
aggregations are plain ``groupBy().agg()`` so Spark combines partial results on each
executor before the shuffle, and Spark broadcasts the zone table by its size in bytes.
A hot pickup zone therefore never lands in a single task: every report here is an
aggregate whose map-side partial results absorb the skew.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.calendar import (
    WEEKDAYS_SUNDAY_FIRST, date_of, hour_of, in_date_range, month_start,
    month_start_timestamp, seconds_between, weekday_name, weekday_order,
)
from tripkit.functions.labels import payment_label
from tripkit.operators.joins import join_latest
from tripkit.operators.keyed import count_by_value, fold_all

TRIP_COLUMNS = [
    "trip_id", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

# The 14 columns of an enriched trip, in report order.
ENRICHED_COLUMNS = [
    "vendor_id", "pickup_date", "dropoff_date", "pickup_time", "dropoff_time",
    "passenger_count", "trip_distance", "fare_amount", "tip_amount", "tolls_amount",
    "total_amount", "payment_type", "pickup_zone", "dropoff_zone",
]

PROFILED_NUMERIC = ["passenger_count", "trip_distance", "fare_amount", "tip_amount",
                    "tolls_amount", "total_amount"]


@dataclass(frozen=True)
class TripBounds:
    """Plausibility bounds of a trip; every bound is exclusive except ``date_from``.

    ``distance_min`` is None for the report filter, which keeps zero and negative distances,
    and 0 for the model filter, which drops them.
    """

    total_min: float = 0.0
    total_max: float = 5000.0
    distance_min: float | None = None
    distance_max: float = 100.0
    passengers_max: int = 5
    date_from: dt.date = dt.date(2021, 1, 1)
    date_to: dt.date = dt.date(2021, 8, 1)


REPORT_BOUNDS = TripBounds()
MODEL_BOUNDS = TripBounds(distance_min=0.0, distance_max=500.0)


def _and(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, parts)


def bound_checks(bounds: TripBounds, total: Column, distance: Column, passengers: Column,
                 in_period: Column, null_is_false: bool = False) -> dict[str, Column]:
    """One predicate per cleaning rule.

    A null tested value makes a rule null, which a filter drops. Plain comparisons are kept
    for filtering because Spark pushes them into the Parquet scan; ``null_is_false`` turns
    them into strict booleans for counting failures.
    """
    distance_ok = distance < bounds.distance_max
    if bounds.distance_min is not None:
        distance_ok = (distance > bounds.distance_min) & distance_ok
    checks = {
        "total_amount": (total > bounds.total_min) & (total < bounds.total_max),
        "trip_distance": distance_ok,
        "passenger_count": passengers < bounds.passengers_max,
        "pickup_date": in_period,
    }
    if null_is_false:
        return {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()}
    return checks


def raw_checks(bounds: TripBounds = REPORT_BOUNDS, null_is_false: bool = False) -> dict[str, Column]:
    """Cleaning rules on raw trip columns; the period test compares the raw timestamp."""
    return bound_checks(bounds, F.col("total_amount"), F.col("trip_distance"),
                        F.col("passenger_count"),
                        in_date_range(F.col("tpep_pickup_datetime"), bounds.date_from, bounds.date_to),
                        null_is_false)


def enriched_checks(bounds: TripBounds = REPORT_BOUNDS, null_is_false: bool = False) -> dict[str, Column]:
    """The same rules on enriched trip columns (``pickup_date`` instead of the timestamp)."""
    d = F.col("pickup_date")
    return bound_checks(bounds, F.col("total_amount"), F.col("trip_distance"),
                        F.col("passenger_count"),
                        (d >= F.lit(bounds.date_from)) & (d < F.lit(bounds.date_to)), null_is_false)


def clean_raw(trips: DataFrame, bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """Raw trips that pass every rule; copies count as rows."""
    return trips.filter(_and(list(raw_checks(bounds).values())))


def clean_trips(enriched: DataFrame, bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """Enriched trips that pass every rule (the report filter)."""
    return enriched.filter(_and(list(enriched_checks(bounds).values())))


def trip_facts(trips: DataFrame) -> DataFrame:
    """Report-shaped trip rows: the enriched columns without zone names, plus the zone ids."""
    pu, do = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return trips.select(
        F.col("trip_id"),
        F.col("VendorID").alias("vendor_id"),
        date_of(pu).alias("pickup_date"),
        date_of(do).alias("dropoff_date"),
        hour_of(pu).alias("pickup_time"),
        hour_of(do).alias("dropoff_time"),
        "passenger_count", "trip_distance", "fare_amount", "tip_amount", "tolls_amount",
        "total_amount", "payment_type",
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
    )


def _zone_lookup(zones: DataFrame, value: str) -> DataFrame:
    return zones.select(F.col("LocationID").alias("__zone_id"), F.col(value).alias("__zone_value"))


def _attach(facts: DataFrame, lookup: DataFrame, id_col: str, out_col: str) -> DataFrame:
    joined = facts.join(lookup, facts[id_col] == lookup["__zone_id"], "left")
    return joined.withColumnRenamed("__zone_value", out_col).drop("__zone_id")


def with_zone_attribute(facts: DataFrame, zones: DataFrame, value: str,
                        pickup_out: str, dropoff_out: str) -> DataFrame:
    """Attach a zones column for the pickup and the drop-off id (null without a match).

    The zone table has one row per id, so each trip keeps exactly one row.
    """
    lookup = _zone_lookup(zones, value)
    out = _attach(facts, lookup, "pickup_location_id", pickup_out)
    return _attach(out, lookup, "dropoff_location_id", dropoff_out)


def enrich_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with its pickup and drop-off zone names, in the 14 enriched columns."""
    facts = with_zone_attribute(trip_facts(trips), zones, "Zone", "pickup_zone", "dropoff_zone")
    return facts.select(*ENRICHED_COLUMNS)


def clean_trip_facts(trips: DataFrame, bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """Report-shaped rows of the clean trips, filtered on the raw columns first."""
    return trip_facts(clean_raw(trips, bounds))


# Reports over all trips -------------------------------------------------------------------

def trips_by_month(facts: DataFrame) -> DataFrame:
    """Trips per pickup month (midnight of the 1st), newest first; null pickups form one row."""
    month = month_start_timestamp(F.col("pickup_date")).alias("month")
    return (facts.groupBy(month).agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.col("month").desc_nulls_last()))


def out_of_range_pickups(trips: DataFrame, lo: dt.date = dt.date(2020, 12, 31),
                         hi: dt.date = dt.date(2021, 7, 31)) -> DataFrame:
    """Trips whose pickup date is before ``lo`` or after ``hi``, with the date and hour."""
    ts = F.col("tpep_pickup_datetime")
    outside = ~in_date_range(ts, lo, hi + dt.timedelta(days=1))
    return trips.filter(outside).select("trip_id", date_of(ts).alias("pickup_date"),
                                        hour_of(ts).alias("pickup_time"))


def clean_trip_rejects(trips: DataFrame, bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """Rows failing each cleaning rule, rows failing it alone, and rows failing any rule.

    One global aggregate: each task sums its own flags and only those partial sums move.
    """
    checks = raw_checks(bounds, null_is_false=True)
    fails = {k: ~v for k, v in checks.items()}
    any_fail = reduce(lambda a, b: a | b, fails.values())
    aggs = []
    for name, fail in fails.items():
        others = [f for k, f in fails.items() if k != name]
        alone = fail & ~reduce(lambda a, b: a | b, others)
        aggs += [F.sum(fail.cast("long")).alias(f"{name}__failed"),
                 F.sum(alone.cast("long")).alias(f"{name}__only")]
    aggs.append(F.sum(any_fail.cast("long")).alias("any__failed"))
    totals = trips.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("rule"),
                     F.coalesce(F.col(f"{name}__failed"), F.lit(0)).cast("long").alias("failed"),
                     F.coalesce(F.col(f"{name}__only"), F.lit(0)).cast("long").alias("only_failure"))
            for name in fails]
    rows.append(F.struct(F.lit("any").alias("rule"),
                         F.coalesce(F.col("any__failed"), F.lit(0)).cast("long").alias("failed"),
                         F.lit(None).cast("long").alias("only_failure")))
    return totals.select(F.inline(F.array(*rows)))


def _null_profile_parts(is_clean: Column) -> tuple[list[Column], list[Column]]:
    aggs = [F.count(F.lit(1)).alias("__rows"), F.sum(is_clean.cast("long")).alias("__clean_rows")]
    for c in ENRICHED_COLUMNS:
        null = F.col(c).isNull()
        aggs += [F.sum(null.cast("long")).alias(f"e__{c}"), F.sum((null & is_clean).cast("long")).alias(f"c__{c}")]
    rows = []
    for stage, prefix, count in (("enriched", "e", "__rows"), ("clean", "c", "__clean_rows")):
        for c in ENRICHED_COLUMNS:
            rows.append(F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"),
                                 F.coalesce(F.col(count), F.lit(0)).cast("long").alias("rows"),
                                 F.coalesce(F.col(f"{prefix}__{c}"), F.lit(0)).cast("long").alias("nulls")))
    return aggs, rows


def _numeric_profile_parts(is_clean: Column) -> tuple[list[Column], list[Column]]:
    aggs = []
    for c in PROFILED_NUMERIC:
        for prefix, value in (("e", F.col(c).cast("double")), ("c", F.when(is_clean, F.col(c).cast("double")))):
            aggs += [F.count(value).alias(f"{prefix}__{c}__n"), F.avg(value).alias(f"{prefix}__{c}__mean"),
                     F.stddev_samp(value).alias(f"{prefix}__{c}__sd"),
                     F.min(value).alias(f"{prefix}__{c}__min"), F.max(value).alias(f"{prefix}__{c}__max")]
    rows = []
    for stage, prefix in (("enriched", "e"), ("clean", "c")):
        for c in PROFILED_NUMERIC:
            p = f"{prefix}__{c}__"
            rows.append(F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"),
                                 F.col(p + "n").cast("long").alias("n"), F.col(p + "mean").alias("mean"),
                                 F.col(p + "sd").alias("stddev"), F.col(p + "min").alias("min"),
                                 F.col(p + "max").alias("max")))
    return aggs, rows


def trip_null_profile(enriched: DataFrame, bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """Rows and nulls per enriched column, before ('enriched') and after ('clean') cleaning.

    Both stages come from a single pass: the clean stage counts only rows flagged clean.
    """
    aggs, rows = _null_profile_parts(_and(list(enriched_checks(bounds, null_is_false=True).values())))
    return enriched.agg(*aggs).select(F.inline(F.array(*rows)))


def trip_numeric_profile(enriched: DataFrame, bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """Count, mean, sample deviation, min and max of the numeric columns, before and after
    cleaning, from a single pass over the enriched trips."""
    aggs, rows = _numeric_profile_parts(_and(list(enriched_checks(bounds, null_is_false=True).values())))
    return enriched.agg(*aggs).select(F.inline(F.array(*rows)))


def profile_totals(enriched: DataFrame, bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """The figures of both profiles as one row, from one pass."""
    is_clean = _and(list(enriched_checks(bounds, null_is_false=True).values()))
    return enriched.agg(*_null_profile_parts(is_clean)[0], *_numeric_profile_parts(is_clean)[0])


def trip_profiles(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The null profile and the numeric profile, unpivoted from ``profile_totals``."""
    null_rows, num_rows = _null_profile_parts(F.lit(True))[1], _numeric_profile_parts(F.lit(True))[1]
    return totals.select(F.inline(F.array(*null_rows))), totals.select(F.inline(F.array(*num_rows)))


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per distinct whole row (nulls equal to nulls)."""
    return trips.select(*TRIP_COLUMNS).distinct()


def repeated_trip_records(trips: DataFrame) -> DataFrame:
    """Whole rows received more than once, with their number of copies."""
    counted = count_by_value(trips.select(*TRIP_COLUMNS))
    return counted.filter(F.col("count") >= 2).select("trip_id", F.col("count").alias("copies"))


def trip_route_keys(trips: DataFrame) -> DataFrame:
    """Route struct, duration in whole seconds and fare per mile for every trip row."""
    pu, do = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    duration = seconds_between(pu, do)
    distance = F.col("trip_distance")
    return trips.select(
        "trip_id",
        F.struct(F.col("PULocationID").alias("pickup_id"), F.col("DOLocationID").alias("dropoff_id")).alias("route"),
        duration.cast("long").alias("duration_s"),
        F.when(distance != 0, F.col("fare_amount") / distance).alias("fare_per_mile"),
    )


def trip_amount_totals(trips: DataFrame) -> DataFrame:
    """Row count and amount sums over all trips; sums are 0 rather than null when empty."""
    def total(c):
        return fold_all(c, F.sum, 0.0).alias(f"{c}_sum")
    return trips.agg(F.count(F.lit(1)).alias("rows"), F.count("total_amount").alias("priced_rows"),
                     total("total_amount"), total("tolls_amount"), total("tip_amount"))


def earliest_pickups(trips: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` trips by pickup time (nulls last, then trip id), ranked 1..n.

    Sort plus limit runs as a top-k: each task keeps its own best ``n`` rows and only those
    reach the final ordering. The ``n`` survivors are then numbered by their position in
    one sorted array, so nothing beyond those ``n`` rows is ever gathered in one place.
    """
    ts = F.col("tpep_pickup_datetime")
    top = trips.select("trip_id", "tpep_pickup_datetime", "PULocationID", "total_amount").orderBy(
        ts.asc_nulls_last(), F.col("trip_id").asc()).limit(n)
    ordered = top.agg(F.sort_array(F.collect_list(F.struct(
        ts.isNull().alias("no_time"), ts.alias("t"), F.col("trip_id").alias("id"),
        F.col("PULocationID").alias("zone"), F.col("total_amount").alias("total")))).alias("__top"))
    ranked = ordered.select(F.posexplode("__top").alias("__pos", "__r"))
    return ranked.select(F.col("__r.id").alias("trip_id"), F.col("__r.t").alias("tpep_pickup_datetime"),
                         F.col("__r.zone").alias("PULocationID"), F.col("__r.total").alias("total_amount"),
                         (F.col("__pos") + 1).cast("int").alias("rank"))


def airport_pickups(trips: DataFrame, ids=(1, 132, 138)) -> DataFrame:
    """Trips whose pickup zone id is listed; a null id never matches."""
    return trips.filter(F.col("PULocationID").isin(list(ids)))


# Reports over clean trips (report-shaped rows from ``trip_facts``) ---------------------------

def trips_by_hour(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(F.col("pickup_time")).agg(F.count(F.lit(1)).alias("trip_count"))
            .orderBy("pickup_time"))


def passenger_stats(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("passenger_count")
            .agg(F.avg("trip_distance").alias("avg_trip_distance"),
                 F.avg("total_amount").alias("avg_total_amount"))
            .orderBy("passenger_count"))


def trips_by_day(clean: DataFrame) -> DataFrame:
    return clean.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))


def trips_by_day_weekday(clean: DataFrame) -> DataFrame:
    daily = trips_by_day(clean)
    return daily.select("pickup_date", weekday_name(F.col("pickup_date")).alias("day_of_week"), "trips")


def _weekday_from_order(order: Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS_SUNDAY_FIRST]), order + 1)


def weekday_median_trips(clean: DataFrame) -> DataFrame:
    """Median daily clean-trip count per weekday, Sunday first.

    The exact median runs over the daily totals (at most one value per calendar day), not
    over trips, so its per-group buffer stays small whatever the trip volume.
    """
    daily = trips_by_day(clean).withColumn("day_order", weekday_order(F.col("pickup_date")).cast("int"))
    per_day = daily.groupBy("day_order").agg(F.count(F.lit(1)).alias("days"),
                                             F.median(F.col("trips").cast("double")).alias("median_trips"))
    return (per_day.select(_weekday_from_order(F.col("day_order")).alias("day_of_week"), "day_order",
                           "days", F.col("median_trips").cast("double").alias("median_trips"))
            .orderBy("day_order"))


def payment_stats(clean: DataFrame) -> DataFrame:
    stats = clean.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("mean_fare_amount"),
        F.stddev_samp("fare_amount").alias("stdev_fare_amount"))
    return stats.select("payment_type", payment_label(F.col("payment_type")).alias("payment_label"),
                        "trips", "mean_fare_amount", "stdev_fare_amount")


def hourly_demand_by_weekday(clean: DataFrame) -> DataFrame:
    order = weekday_order(F.col("pickup_date")).alias("__order")
    stats = clean.groupBy(order, F.col("pickup_time")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total_amount"))
    return stats.select(_weekday_from_order(F.col("__order")).alias("day_of_week"), "pickup_time",
                        "trips", "avg_total_amount")


def pickup_zone_revenue(clean: DataFrame) -> DataFrame:
    return clean.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trips"),
                                                   F.sum("total_amount").alias("revenue"))


def borough_flow(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips and amount per pickup and drop-off borough pair (null is a value).

    Trips are first reduced to one row per zone-id pair, which is bounded by the number of
    zones squared; only those rows meet the borough lookup.
    """
    pairs = clean.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))
    named = with_zone_attribute(pairs, zones, "Borough", "pickup_borough", "dropoff_borough")
    return named.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("total_amount").alias("total_amount"))


def zone_coverage(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone with its clean pickups, 0 for zones without any."""
    pickups = clean.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("pickups"))
    z = zones.select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone"))
    joined = z.join(pickups, z["location_id"] == pickups["pickup_location_id"], "left")
    return joined.select("location_id", "zone", F.coalesce(F.col("pickups"), F.lit(0)).cast("long").alias("pickups"))


def monthly_payment_mix(clean: DataFrame) -> DataFrame:
    """Share of each payment label among the clean trips of each month.

    The window runs over the aggregated (month, label) rows, a handful per month.
    """
    counts = clean.groupBy(month_start(F.col("pickup_date")).alias("month"),
                           payment_label(F.col("payment_type")).alias("payment_label")
                           ).agg(F.count(F.lit(1)).alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    return counts.select("month", "payment_label", "trips", (F.col("trips") / month_total).alias("share"))


def approx_distance_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of distance per pickup date.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1/accuracy),
    merged across tasks, so a busy day never needs its distances in one place.
    """
    q = F.percentile_approx("trip_distance", [0.5, 0.9], accuracy)
    stats = clean.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"), q.alias("__q"))
    return stats.select("pickup_date", "trips", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def approx_daily_routes(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (pickup id, drop-off id) routes per day; a null id is a value.

    A HyperLogLog sketch per day replaces an exact distinct count, so memory per group is
    fixed; ``rsd`` is the relative standard deviation of the estimate. Each id enters the
    sketch with an explicit null flag: Spark's hash skips null fields, so a plain
    (pickup, drop-off) struct would give (null, 5) and (5, null) the same hash.
    """
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    route = F.struct(F.coalesce(pu, F.lit(0)), pu.isNull(), F.coalesce(do, F.lit(0)), do.isNull())
    return clean.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"),
                                            F.approx_count_distinct(route, rsd).alias("routes"))


def route_duration_stats(trips: DataFrame, bounds: TripBounds = REPORT_BOUNDS, accuracy: int = 10000) -> DataFrame:
    """Per pickup-to-drop-off route over clean trips: trips, approximate median duration
    and mean fare per mile.

    The route keys and durations come from ``trip_route_keys``; the median is a bounded
    quantile sketch per route, so the busy airport routes never gather their durations in
    one task, and everything else is a partial aggregate.
    """
    keyed = trip_route_keys(clean_raw(trips, bounds))
    stats = keyed.groupBy(F.col("route.pickup_id").alias("pickup_location_id"),
                          F.col("route.dropoff_id").alias("dropoff_location_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("duration_s", 0.5, accuracy).alias("median_duration_s"),
        F.avg("fare_per_mile").alias("mean_fare_per_mile"))
    return stats


def tip_rate_by_zone_hour(trips: DataFrame, bounds: TripBounds = REPORT_BOUNDS, card_code: int = 1) -> DataFrame:
    """Per pickup zone and hour, over card-paid clean trips (tips are recorded for card
    payments): trips, total tips, total fares and tip_rate = tips / fares (null when the
    fares sum to zero). One partial aggregate; a busy zone is combined per task first."""
    facts = trip_facts(clean_raw(trips, bounds).filter(F.col("payment_type") == card_code))
    sums = facts.groupBy("pickup_location_id", "pickup_time").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tip_amount").alias("tips"), F.sum("fare_amount").alias("fares"))
    return sums.withColumn("tip_rate", F.when(F.col("fares") != 0, F.col("tips") / F.col("fares")))


def airport_trip_profile(trips: DataFrame, airport_ids=(1, 132, 138), bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """Per pickup month, clean trips touching an airport zone (pickup or drop-off) against
    all other clean trips: trips, mean distance, mean duration in seconds, mean tolls and
    mean total. The airport set is a literal list, so the test stays inside the scan."""
    ts = F.col("tpep_pickup_datetime")
    ids = list(airport_ids)
    touches = F.coalesce(F.col("PULocationID").isin(ids), F.lit(False)) | F.coalesce(F.col("DOLocationID").isin(ids), F.lit(False))
    rows = clean_raw(trips, bounds).select(
        month_start(ts).alias("month"), F.when(touches, "airport").otherwise("other").alias("trip_group"),
        "trip_distance", "tolls_amount", "total_amount",
        seconds_between(ts, F.col("tpep_dropoff_datetime")).alias("duration_s"))
    return rows.groupBy("month", "trip_group").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("mean_distance"),
        F.avg("duration_s").alias("mean_duration_s"), F.avg("tolls_amount").alias("mean_tolls"),
        F.avg("total_amount").alias("mean_total"))


def last_route_fare(trips: DataFrame, requests: DataFrame, bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """Each fare request with the clean trip that last ended on its route before it; of several at one time the largest id."""
    asked = requests.select("request_id", "requested_at", "PULocationID", "DOLocationID")
    found = join_latest(asked, clean_raw(trips, bounds), ["PULocationID", "DOLocationID"], "requested_at", "tpep_dropoff_datetime",
                        ["trip_id", "trip_distance", "total_amount"])
    return found.select("request_id", "trip_id", F.col("tpep_dropoff_datetime").alias("dropped_off_at"), "trip_distance", "total_amount")
