"""Helpers shared by the corpus operators: stored intermediate tables, free column names, text folding."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rows of at most 64 bytes that may be sent to every executor: 32 MB.
BROADCAST_ROWS = 500_000
#: Bytes of text that a task looks at together; longer texts are taken in several pieces.
PIECE = 1 << 20


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one intermediate result, in the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage, and a lost executor takes nothing with it.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a table of fixed-width rows (64 bytes at most) for broadcast if it has few enough of them.

    A larger one is returned as it is, and the join shuffles both sides.
    """
    count = df.count() if rows is None else rows
    return F.broadcast(df) if count <= BROADCAST_ROWS else df


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores added until no column is called so (letter case ignored)."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shipped(function):
    """``function``, made to travel to the executors with its code, so they need not have this package."""
    for name, module in list(sys.modules.items()):
        if name.startswith("tripkit.llm."):
            cloudpickle.register_pickle_by_value(module)
    return function


def folded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased texts between spaces as one run of bytes, and where each begins (and the last ends).

    A null text counts as an empty one.
    """
    edge, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    texts = pc.binary_join_element_wise(edge, pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), edge, space)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``PIECE`` bytes of text, or one text that is longer."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + PIECE, "right")))
        yield batch.slice(start, end - start)
        start = end


class Rolling:
    """Hashes of any stretches of a run of bytes, each in a few operations."""

    BASE = 0xD1342543DE82EF95
    VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, self.BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.VALUES[data] * powers[:-1], out=self.sums[1:])
        self.back = np.full(len(data) + 1, pow(self.BASE, -1, 1 << 64), np.uint64)
        self.back[0] = 1
        np.multiply.accumulate(self.back, out=self.back)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each ``start`` up to its ``end``."""
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def mixed(code: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all bits."""
    code = (code ^ (code >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return code ^ (code >> np.uint64(29))


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The runs of equal ``key`` in rows that are sorted by it."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if rest and keys[0] != last:
            yield pa.concat_batches(rest)
            rest = []
        start = 0
        for end in np.flatnonzero(keys[1:] != keys[:-1]) + 1:
            part = batch.slice(start, end - start)
            yield pa.concat_batches([*rest, part]) if rest else part
            rest, start = [], end
        rest.append(batch.slice(start))
        last = keys[-1]
    if rest:
        yield pa.concat_batches(rest)


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for all ids in ``links`` (``a``, ``b``) but the smallest ones.

    Links are turned towards the smallest neighbour from both sides in turn until they form stars.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = stored(small.select("l.a", "l.b").filter("a != b").distinct(), name)
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
