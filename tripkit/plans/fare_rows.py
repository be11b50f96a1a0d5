"""Model rows for the fare model: the model filter and the six features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.calendar import hour_of, month_start, weekday_name
from tripkit.plans.trips import MODEL_BOUNDS, TripBounds, clean_raw

FEATURE_COLUMNS = ["passenger_count", "pickup_location_id", "dropoff_location_id", "trip_distance",
                   "pickup_time", "day_of_week"]
LABEL = "total_amount"


def training_rows(trips: DataFrame, bounds: TripBounds = MODEL_BOUNDS, keep_id: bool = True,
                  month: bool = False, more: Sequence[Column] = ()) -> DataFrame:
    """Raw trips passing the model filter, reduced to the six features and the total.

    Zero and negative distances are dropped, distances from 100 up to 500 miles kept; a
    null in a tested column drops the row; copies count. ``trip_id`` is kept for keyed
    splitting unless ``keep_id`` is false; ``month`` adds the first day of the pickup month,
    ``more`` any other columns.
    """
    ts = F.col("tpep_pickup_datetime")
    cols = [F.col("passenger_count"), F.col("PULocationID").alias("pickup_location_id"),
            F.col("DOLocationID").alias("dropoff_location_id"), F.col("trip_distance"),
            hour_of(ts).alias("pickup_time"), weekday_name(ts).alias("day_of_week"), F.col(LABEL)]
    if keep_id:
        cols = [F.col("trip_id")] + cols
    if month:
        cols.append(month_start(ts).alias("month"))
    return clean_raw(trips, bounds).select(*cols, *more)


def request_rows(requests: DataFrame) -> DataFrame:
    """Fare requests in the model's feature columns (time parts from ``requested_at``)."""
    ts = F.col("requested_at")
    return requests.select(
        "request_id", "passenger_count", F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"), "trip_distance",
        hour_of(ts).alias("pickup_time"), weekday_name(ts).alias("day_of_week"))
