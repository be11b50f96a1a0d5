"""Physical layout: hash and id partitioning, their profile, and reuse of a computed table."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_bucket(n: int, *keys: str) -> Column:
    """The partition a hash repartition on ``keys`` into ``n`` parts gives a row
    (Murmur3 of the keys, non-negative modulo n); equal keys, nulls included, agree."""
    return F.pmod(F.hash(*[F.col(k) for k in keys]), F.lit(n))


def modulo_bucket(key: Column, n: int) -> Column:
    """Non-negative ``key mod n``; a null key goes to bucket 0."""
    return F.coalesce(F.pmod(key, F.lit(n)), F.lit(0)).cast("int")


def partition_by_expr(df: DataFrame, n: int, bucket: Column, bucket_col: str = "bucket") -> DataFrame:
    """Place each row in the partition whose number is ``bucket`` (0 to n-1).

    ``repartitionById`` uses the value itself as the partition id, unlike ``repartition``
    which would hash it again and could put two bucket values in one partition.
    """
    return df.withColumn(bucket_col, bucket).repartitionById(n, F.col(bucket_col))


def partition_profile(df: DataFrame, bucket: Column, key: str) -> DataFrame:
    """Rows, smallest and largest key and distinct keys per non-empty bucket."""
    return df.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_key"), F.max(key).alias("max_key"),
        F.countDistinct(key).alias("keys"))


@contextmanager
def persist_reuse(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Compute ``df`` once for several consumers inside the block, then release it.

    A lost executor only loses cached blocks; Spark recomputes them from the lineage.
    """
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()


def bucketed_copy(df: DataFrame, name: str, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Store ``df`` at ``path`` in sorted buckets of its keys, as the table ``name`` of the session's catalog; returns the table.

    Tables with as many buckets of the same keys are grouped and joined by them without a shuffle.
    """
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
