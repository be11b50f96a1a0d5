"""Remove long passages that occur more than once in a corpus, down to the byte.

The passages are the repeated intervals at depth 400 of the corpus's suffixes. As in merging the
Burrows-Wheeler transforms of shards, suffixes of all shards are interleaved in rounds, each of which tells them
apart by a longer common prefix, and intervals that hold one suffix only leave early; texts are never
sorted as a whole. Three things make this cheap:

* Only sampled suffixes take part. Every stretch of 400 bytes has one anchor, the place in it where the hash of the
  next 200 bytes is smallest. Equal stretches have it at the same place, so comparing around anchors misses nothing.
* Intervals are named by hashes of the common prefix, so that merging shards is grouping by name.
* The first round compares the 200 bytes after each anchor, and all that any stretch around it can reach. Most
  intervals are settled by that. The second compares the single stretches of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.common import PIECE, Rolling, mixed, read_table, shipped, small_side, sorted_groups, stored

#: Bytes of a passage, and of the part that anchors are chosen by.
LENGTH, CORE = 400, 200
REACH = LENGTH - CORE
#: Different suffixes of an interval that one task compares in all stretches; more are divided by stretch.
INTERVAL = 10_000
PLACE = np.uint64((1 << 24) - 1)


def anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchors of all stretches of ``data``, in order.

    Returns their places, the first and last start of the stretches that have them, the hash of the core there and
    that of everything these stretches can reach.
    """
    parts = []
    for at in range(0, len(data) - LENGTH + 1, PIECE):
        low = max(0, at - REACH)
        piece = data[low:at + PIECE + 2 * LENGTH]
        starts = min(PIECE, len(data) - LENGTH + 1 - at)
        hashes = Rolling(piece)
        place = np.arange(at - low, at - low + starts + REACH)
        least = (hashes.of(place, place + CORE) & ~PLACE) | place.astype(np.uint64)
        width = 1
        while 2 * width <= REACH + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = REACH + 1 - width
        anchor = (np.minimum(least[:-rest], least[rest:]) & PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        last = np.append(first[1:], len(anchor)) - 1
        anchor = anchor[first]
        left, right = np.maximum(anchor - REACH, 0), np.minimum(anchor + LENGTH, len(piece))
        around = mixed(hashes.of(left, right) + ((anchor - left) * LENGTH * 2 + right - anchor).astype(np.uint64))
        parts.append([anchor + low, first + at, last + at, hashes.of(anchor, anchor + CORE).view(np.int64), around.view(np.int64)])
    if not parts:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    place, first, last, core, around = (np.concatenate(x) for x in zip(*parts))
    new = np.append(True, place[1:] != place[:-1])  # an anchor may serve stretches of two pieces
    return place[new], first[new], np.append(last[np.flatnonzero(new)[1:] - 1], last[-1]), core[new], around[new]


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            found = [anchors(_bytes(text)) for text in part.column("text")]
            keys = np.repeat(part.column("key").to_numpy(), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(keys), *[pa.array(np.concatenate(c)) for c in zip(*found)]],
                                             ["key", "place", "first", "last", "core", "around"])


def _hash_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of all stretches of unsettled anchors, in one binary value for each anchor and part of its interval."""
    names = ["interval", "key", "first", "copies", "hashes"]
    for batch in batches:
        out: list[list] = [[], [], [], [], []]
        for text, key, unsettled in zip(batch.column("text"), batch.column("key").to_pylist(), batch.column("unsettled").to_pylist()):
            data = _bytes(text)
            for u in unsettled:
                low = u["first"]
                starts = np.arange(u["last"] - low + 1)
                hashes = Rolling(data[low:u["last"] + LENGTH]).of(starts, starts + LENGTH)
                parts = min(REACH + 1, -(-u["size"] // INTERVAL))
                part = (u["place"] - low - starts) * parts // (REACH + 1)
                for k in np.unique(part):
                    mine = np.flatnonzero(part == k)
                    name = mixed(np.array([u["core"]]).view(np.uint64) + np.uint64(k)).view(np.int64)[0]
                    for column, value in zip(out, (name, key, low + int(mine[0]), u["copies"], hashes[mine].tobytes())):
                        column.append(value)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(out, kinds)], names)


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of stretches that occur elsewhere too, as the bytes they cover."""
    found: list[tuple[int, int, int]] = []
    columns = lambda: [pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))]
    for interval in sorted_groups(batches, "interval"):
        if interval.num_rows < 2:
            continue
        data = interval.column("hashes").to_pylist()
        sizes = np.array([len(d) // 8 for d in data])
        copies = interval.column("copies").to_numpy()
        _, name = np.unique(np.frombuffer(b"".join(data), np.int64), return_inverse=True)
        often = np.bincount(name, np.repeat(copies, sizes))[name] > 1
        ends = np.cumsum(sizes)
        for row in np.flatnonzero(copies == 1):
            mine = np.flatnonzero(often[ends[row] - sizes[row]:ends[row]])
            if len(mine):
                key, first = interval.column("key")[row].as_py(), interval.column("first")[row].as_py()
                for run in np.split(mine, np.flatnonzero(np.diff(mine) > 1) + 1):
                    found.append((key, first + int(run[0]), first + int(run[-1]) + LENGTH))
        if len(found) > 50_000:
            yield pa.RecordBatch.from_arrays(columns(), ["key", "start", "end"])
            found = []
    yield pa.RecordBatch.from_arrays(columns(), ["key", "start", "end"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``key`` and ``spans`` (``start``, ``end``) of the bytes in repeated passages, for ``texts`` (``key``, ``text``) that have any.

    Spans may overlap; a key stands for all rows that have it.
    """
    found = stored(texts.filter(F.octet_length("text") >= LENGTH).mapInArrow(
        shipped(_find_anchors), "key long, place long, first long, last long, core long, around long"), "anchors")
    kinds = found.groupBy("core", "around").agg(F.count(F.lit(1)).alias("copies"))
    sizes = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("size"), F.sum("copies").alias("all")).filter(F.col("all") > 1)
    intervals = stored(found.join(stored(kinds.join(sizes, "core").drop("all"), "interval-sizes"), ["core", "around"]), "intervals")
    settled = intervals.filter("copies > 1").select("key", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
    several, anchor = intervals.filter("size > 1"), F.struct("key", "place", "first", "last")
    one_each = several.filter("copies = 1").select("core", "copies", "size", anchor.alias("anchor")).unionByName(
        several.filter("copies > 1").groupBy("core", "around", "copies", "size").agg(F.min(anchor).alias("anchor")).drop("around"))
    unsettled = stored(one_each.groupBy("anchor.key").agg(F.collect_list(F.struct(
        "anchor.place", "anchor.first", "anchor.last", "core", "copies", "size")).alias("unsettled")), "unsettled")
    wanted = texts.join(small_side(unsettled.select("key")), "key", "left_semi").dropDuplicates(["key"])
    stretches = wanted.join(unsettled, "key").mapInArrow(
        shipped(_hash_stretches), "interval long, key long, first long, copies long, hashes binary")
    refined = stretches.repartition("interval").sortWithinPartitions("interval").mapInArrow(
        shipped(_compare_stretches), "key long, start long, end long")
    return stored(settled.unionByName(refined).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, runs, kept = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            data, merged = bytes(_bytes(text)), []
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *(x for run in merged for x in run), len(data)]
            sizes.append(len(data))
            runs.append(merged)
            removed.append(sum(b - a for a, b in merged))
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array([[{"start": a, "end": b} for a, b in r] for r in runs], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte of ``docs`` (``doc_id``, ``text``) that lies in a 400-byte string which also starts anywhere else.

    Texts count as UTF-8 bytes; a null text is empty. Strings within one document and overlapping ones count, and
    all are judged by the input. Returns for every row ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (the longest runs
    removed: ``start``, ``end``) and ``kept``, the bytes left, which need not be valid UTF-8. Repeated rows repeat each other.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", F.isnull("doc_id"), "text").alias("key"), "text")
    spans = repeated_spans(texts.select("key", "text"))
    keys = small_side(spans.select("key"))
    touched = texts.join(keys, "key", "left_semi").join(spans, "key").select("doc_id", "text", "spans")
    whole = texts.join(keys, "key", "left_anti").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return touched.unionByName(whole).mapInArrow(
        shipped(_cut), f"doc_id {kind}, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Remove repeated passages from all documents and report what is left of each."""
    cut = remove_repeats(read_table(spark, base, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
