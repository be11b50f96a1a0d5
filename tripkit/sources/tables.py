"""Fixed schemas and the readers and writers every job uses.

Reading with a declared schema avoids an inference pass over the data and makes a drifted
file fail loudly instead of silently changing a column's type. Parquet scans keep Spark's
column pruning and predicate pushdown, so a report that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIPS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType(), False),
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
])

ZONES_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType(), False),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

FARE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
])

TRIP_RECEIPTS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampNTZType()),
])

LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "trip_receipts": TRIP_RECEIPTS_SCHEMA,
    "fare_requests": FARE_REQUESTS_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "review_lines": LINES_SCHEMA,
    "review_extra_lines": LINES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables under ``base_dir`` with its fixed schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def load(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with a fixed schema: CSV with a header when the path names ``.csv``
    files (one file, a folder of them or a glob), Parquet otherwise."""
    if path.rstrip("/").lower().endswith(".csv") or ".csv" in path.rsplit("/", 1)[-1].lower():
        return csv_scan(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table (a split, a report, an ingested table)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, sep: str = ",") -> DataFrame:
    """Read CSV files (one path or a glob) with a header.

    With a schema nothing is inferred; without one Spark infers the types, which costs a
    pass over the data and is meant for exploration only.
    """
    reader = spark.read.option("header", header).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def text_scan(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """One row per line of text, in a single ``value`` column.

    A line ends at any usual line end, or only at ``line_end``.
    """
    return spark.read.text(path, lineSep=line_end)


def load_lines(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """The lines of an export: raw text files with ``text``, else a table with a ``value`` column."""
    return text_scan(spark, path, "\n") if text else parquet_scan(spark, path, LINES_SCHEMA)


def literal_table(spark: SparkSession, rows, schema) -> DataFrame:
    """A small table from Python values; ``rows`` may be empty when a schema is given."""
    return spark.createDataFrame(list(rows), schema)


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite",
                 partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet.

    ``overwrite`` replaces the whole table, so rerunning a job never doubles its rows; with
    ``partition_by`` each partition value becomes a folder that later filters can prune.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored_copy(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and read it back with the same columns, also when it has no rows.

    Partition columns come last.
    """
    parquet_sink(df, path, partition_by=partition_by)
    return parquet_scan(df.sparkSession, path, df.schema)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and run SQL over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
