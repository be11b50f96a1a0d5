"""Fleet planning: trips under way at a time, demand to expect per zone, and late trip records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.functions.calendar import day_start, in_date_range, month_start, seconds_between
from tripkit.plans.trips import REPORT_BOUNDS, TripBounds, clean_raw
from tripkit.session import work_dir
from tripkit.sources.tables import read_table, stored_copy, table_path

FORECAST_WEEK = dt.date(2021, 7, 25)
WEEK_HOURS = 168


def late_records(trips: DataFrame, receipts: DataFrame, hours: int = 24) -> DataFrame:
    """Per drop-off month, the records received ``hours`` or more after their drop-off, and their share.

    A re-sent record counts once, at its first receipt. Records without a drop-off, without a
    receipt or with a receipt of unknown time are left out.
    """
    records = trips.groupBy("trip_id").agg(F.min("tpep_dropoff_datetime").alias("dropoff")).filter("dropoff is not null")
    received = receipts.groupBy("trip_id").agg(
        F.min("received_at").alias("received"), F.count_if(F.col("received_at").isNull()).alias("unknown")).filter("unknown = 0")
    late = F.col("received") >= F.col("dropoff") + F.make_dt_interval(hours=F.lit(hours))
    months = records.join(received, "trip_id").groupBy(month_start(F.col("dropoff")).alias("month")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"))
    return months.withColumn("late_share", F.col("late_records") / F.col("records"))


def daily_peaks(trips: DataFrame, bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """The most clean trips under way at one moment of each date, and the first such moment.

    Pickups and drop-offs are summed to one change per moment. A running sum within each date starts
    from the trips carried over midnight, which come from the changes per date: one row a day, the
    only rows that are ordered in one place. Dates between two dates with changes keep what was carried.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    taken = clean_raw(trips, bounds).filter(dropoff > pickup).select("trip_id", pickup, dropoff).distinct()
    changes = taken.select(F.inline(F.array(
        F.struct(pickup.alias("moment"), F.lit(1).alias("change")), F.struct(dropoff.alias("moment"), F.lit(-1).alias("change")))))
    moments = changes.groupBy("moment").agg(F.sum("change").alias("change")).withColumn("trip_date", F.to_date("moment"))

    in_order = Window.orderBy("trip_date")
    days = moments.groupBy("trip_date").agg(F.sum("change").alias("net"))
    days = days.select(
        "trip_date", (F.sum("net").over(in_order) - F.col("net")).alias("carried"), F.sum("net").over(in_order).alias("left"),
        F.lead("trip_date").over(in_order).alias("next_date"))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    openings = days.select("trip_date", midnight.alias("moment"), F.col("carried").alias("change"))
    running = F.sum("change").over(Window.partitionBy("trip_date").orderBy("moment"))  # equal moments are summed together
    under_way = moments.select("trip_date", "moment", "change").unionByName(openings).select(
        "trip_date", "moment", running.alias("trips"))

    quiet = days.filter((F.col("left") > 0) & (F.datediff("next_date", "trip_date") > 1)).select(
        F.explode(F.sequence(F.date_add("trip_date", 1), F.date_sub("next_date", 1))).alias("trip_date"), F.col("left").alias("trips"))
    peaks = under_way.unionByName(quiet.select("trip_date", midnight.alias("moment"), "trips")).groupBy("trip_date").agg(
        F.min(F.struct((-F.col("trips")).alias("trips"), "moment")).alias("peak"))
    return peaks.select("trip_date", (-F.col("peak.trips")).alias("peak_trips"), F.col("peak.moment").alias("peak_at")).filter(
        "peak_trips > 0")


def zone_demand(trips: DataFrame, zones: DataFrame, week: dt.date = FORECAST_WEEK, weeks: int = 8,
                bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """Pickups to expect per zone and hour of the week from ``week`` on, beside those that were made.

    The forecast is the mean of the same hour in up to ``weeks`` weeks before. Every zone has all hours.
    """
    weeks = max(1, min(weeks, (week - bounds.date_from).days // 7))
    pickup, start = F.col("tpep_pickup_datetime"), day_start(week)
    near = clean_raw(trips, bounds).filter(
        in_date_range(pickup, week - dt.timedelta(weeks=weeks), week + dt.timedelta(weeks=1)))
    counts = near.groupBy(
        F.col("PULocationID").alias("location_id"),
        F.pmod(F.floor(seconds_between(start, pickup) / 3600), F.lit(WEEK_HOURS)).cast("int").alias("hour")).agg(
        F.count_if(pickup >= start).alias("trips"), F.count_if(pickup < start).alias("before"))
    hours = zones.select(F.col("LocationID").alias("location_id"), F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("hour"))
    return hours.join(counts, ["location_id", "hour"], "left").select(
        "location_id", (start + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"),
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), (F.coalesce("before", F.lit(0)) / weeks).alias("forecast"))


def taxi_placement(trips: DataFrame, bounds: TripBounds = REPORT_BOUNDS) -> DataFrame:
    """How many taxis must wait in each zone at midnight so that every pickup of the date finds one, and how many to bring in for that.

    A pickup takes a taxi away and a drop-off leaves one, free from that moment on. Both are summed per zone and second before they
    are put in order. ``bring_in`` compares with what the zone's latest earlier date left; it is negative where taxis may leave.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    taken = clean_raw(trips, bounds).filter(dropoff > pickup).select("trip_id", "PULocationID", "DOLocationID", pickup, dropoff).distinct()
    changes = taken.select(F.inline(F.array(
        F.struct(F.col("PULocationID").alias("location_id"), pickup.alias("moment"), F.lit(1).alias("pickups"), F.lit(0).alias("dropoffs")),
        F.struct(F.col("DOLocationID").alias("location_id"), dropoff.alias("moment"), F.lit(0).alias("pickups"), F.lit(1).alias("dropoffs")))))
    moments = changes.filter("location_id is not null").groupBy("location_id", "moment").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")).withColumn("trip_date", F.to_date("moment"))
    short = F.sum(F.col("pickups") - F.col("dropoffs")).over(Window.partitionBy("location_id", "trip_date").orderBy("moment"))
    days = moments.withColumn("short", short).groupBy("location_id", "trip_date").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.greatest(F.max("short"), F.lit(0)).alias("taxis_needed"))
    days = days.withColumn("taxis_left", F.col("taxis_needed") + F.col("dropoffs") - F.col("pickups"))
    before = F.lag("taxis_left", 1, 0).over(Window.partitionBy("location_id").orderBy("trip_date"))
    return days.withColumn("bring_in", F.col("taxis_needed") - before)


# Entry points over a folder of tables --------------------------------------------------------

def late_record_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of trip records received a day or more after their drop-off, per month."""
    return late_records(read_table(spark, base, "trips"), read_table(spark, base, "trip_receipts"))


def daily_peak_trips(spark: SparkSession, base: str) -> DataFrame:
    """The most trips under way at the same moment on each day, and when."""
    return daily_peaks(read_table(spark, base, "trips"))


def zone_demand_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Stored forecast of the pickups per zone and hour of one week."""
    out = work_dir(spark, "zone_demand_forecast", table_path(base, "trips"), table_path(base, "zones"))
    return stored_copy(zone_demand(read_table(spark, base, "trips"), read_table(spark, base, "zones")), f"{out}/forecast")


def taxi_placement_job(spark: SparkSession, base: str) -> DataFrame:
    """Stored plan of the taxis that must wait in each zone at the start of each date."""
    out = work_dir(spark, "taxi_placement", table_path(base, "trips"))
    return stored_copy(taxi_placement(read_table(spark, base, "trips")), f"{out}/plan")
