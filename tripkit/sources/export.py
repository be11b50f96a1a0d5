"""Sending rows to an outside system from the executors.

``row_sink`` hands each partition's rows to a writer running on the executor that holds
the partition, in Arrow batches; nothing passes through the driver. Rows can first be
rendered as JSON text inside the JVM (``to_json``), so Python only moves finished lines.

Spark retries failed tasks, so a writer must be idempotent per partition:
``JsonLinesFolderSink`` writes one file per partition under a fixed name through a
temporary file and an atomic rename, so a retried partition replaces its own earlier file
and every row ends up delivered once.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The writers below run inside executor Python workers. Shipping this module's code with
# each task (instead of a reference the worker would have to import) means executors need
# only pyspark and pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PartitionWriter:
    """What a writer does for one partition: send Arrow batches, then commit or abort."""

    def send(self, batch: pa.RecordBatch) -> None:
        raise NotImplementedError

    def commit(self) -> None:
        raise NotImplementedError

    def abort(self) -> None:
        raise NotImplementedError


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` partitions (default: the cluster's
    parallelism) when the input has fewer, e.g. one large unsplittable file. Inputs that
    already have enough partitions are left as they are, so no shuffle is added."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def row_sink(df: DataFrame, open_partition: Callable[[int], PartitionWriter],
             min_partitions: int | None = None) -> list[tuple[int, int]]:
    """Deliver every row of ``df`` through a writer opened once per partition on the
    executors; returns (partition, rows) receipts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        partition = ctx.partitionId() if ctx else 0
        writer = open_partition(partition)
        rows = 0
        try:
            for batch in batches:
                writer.send(batch)
                rows += batch.num_rows
            writer.commit()
        except BaseException:
            writer.abort()
            raise
        yield pa.RecordBatch.from_pydict({"partition": [partition], "rows": [rows]},
                                         schema=pa.schema([("partition", pa.int32()), ("rows", pa.int64())]))
    receipts = spread(df, min_partitions).mapInArrow(run, "partition int, rows long").collect()
    return [(r["partition"], r["rows"]) for r in receipts]


class JsonLinesFolderSink:
    """A shared folder, mounted or named by a URI, with one JSON-lines file per partition.

    Takes DataFrames with a single ``line`` column of JSON text (see ``as_json_lines``).
    """

    def __init__(self, folder: str):
        if folder.startswith("file:"):
            folder = "/" + folder[len("file:"):].lstrip("/")
        self.folder = folder.replace("s3a://", "s3://", 1)

    def __call__(self, partition_id: int) -> PartitionWriter:
        return _JsonLinesPartition(self.folder, partition_id)


def as_json_lines(df: DataFrame) -> DataFrame:
    """Each row rendered as one JSON object in a ``line`` column, inside the JVM."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("line"))


class _JsonLinesPartition(PartitionWriter):
    def __init__(self, folder: str, partition_id: int):
        self.system, folder = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
        self.system.create_dir(folder, recursive=True)
        self.final = f"{folder}/part-{partition_id:05d}.jsonl"
        ctx = TaskContext.get()
        attempt = ctx.attemptNumber() if ctx else 0
        self.temp = f"{folder}/.part-{partition_id:05d}.attempt-{attempt}.tmp"
        self.handle = self.system.open_output_stream(self.temp)

    def send(self, batch: pa.RecordBatch) -> None:
        lines = batch.column(0)
        if len(lines) == 0:
            return
        whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), "\n")
        self.handle.write(whole[0].as_buffer())
        self.handle.write(b"\n")

    def commit(self) -> None:
        self.handle.close()
        self.system.move(self.temp, self.final)

    def abort(self) -> None:
        self.handle.close()
        self.system.delete_file(self.temp)
