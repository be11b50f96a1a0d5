"""Streaming file sources over Parquet tables, and where streams keep their state."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Input read by one micro-batch, in bytes.
BATCH_BYTES = 64 << 30


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts: a folder as is, a single file as a pattern
    that only its own name matches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if system.exists(place) and system.getFileStatus(place).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def parquet_stream(spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, oldest files first."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(stream_path(spark, path))


#: State lives in RocksDB, which looks up no key only to count its rows, and checkpoints store what changed rather than all files.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started inside the block keep their state on the executors' disks, so that it may outgrow their memory."""
    before = {setting: spark.conf.get(setting, None) for setting in STATE_SETTINGS}
    for setting, value in STATE_SETTINGS.items():
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        for setting, value in before.items():
            if value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, value)
