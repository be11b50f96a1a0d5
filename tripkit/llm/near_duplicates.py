"""Near-duplicate documents by MinHash bands, odd sketches and a check of the full sets.

A document is the set of its runs of five words. Bands of a MinHash signature find pairs that may be alike;
an odd sketch, in which every MinHash sample flips one bit, estimates how alike they are from the number of
bits that differ, most precisely for high similarities. Pairs that may reach the limit join documents into
loose groups. Within each, the full sets are compared, and links that hold give the final groups.

Documents with equal sets are compared once. Large bands and groups are cut into blocks, and every pair of blocks
is a piece of work of its own; of the links found there, only as many go on as it takes to connect the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.common import (
    PIECE, connected_components, free_name, mixed, read_table, shipped, small_side, sorted_groups, stored,
)

WORDS = 5
#: Links need a hundred times the common shingles to reach this many times all shingles, unless told otherwise.
SIMILARITY = 85
#: 32 bands of 4 samples miss a pair at a limit of 85 once in 10**10 times, and at 80 once in 10**7 times.
BANDS, ROWS = 32, 4
SKETCH_BITS = 512
#: Chance that the sketches of a pair at the limit differ too much.
MISSED = 5e-6
#: Documents of a block.
BLOCK = 500
FACTORS = np.random.default_rng(3).integers(0, 1 << 63, BANDS * ROWS, np.uint64) | np.uint64(1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, the sum of unrelated numbers for its bytes and their places in it."""
    lengths = ends - starts
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = data[np.repeat(starts, lengths) + within].astype(np.uint64)
    codes = mixed(mixed((within.astype(np.uint64) << np.uint64(8)) + letters + np.uint64(1)) + np.uint64(0xA0761D6478BD642F))
    return mixed(np.add.reduceat(codes, first))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text: lower-cased (A to Z) words between ASCII white space.

    Fewer than five words are one shingle; a text without words has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE, "right")) - 1)
        piece = data[offsets[first]:offsets[last]]
        piece = piece + np.uint8(32) * ((piece >= 65) & (piece <= 90))
        bounds = offsets[first:last + 1] - offsets[first]
        inside = np.zeros(len(piece) + 1, bool)
        inside[:-1] = (piece != 32) & ((piece < 9) | (piece > 13))
        before = np.append(False, inside[:-1])
        before[bounds[:-1]] = False  # a word ends with its text
        starts = np.flatnonzero(inside & ~before)
        after = np.append(inside[1:], False)
        after[bounds[1:][bounds[1:] > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        words = word_hashes(piece, starts, ends)
        of_text = np.searchsorted(starts, bounds)
        runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            runs = mixed(runs + words[k:k + len(runs)])
        for a, b in zip(of_text, of_text[1:]):
            if b - a >= WORDS:
                yield np.unique(runs[a:b - WORDS + 1])
            else:
                code = np.array([b - a], np.uint64)
                for k in range(a, b):
                    code = mixed(code + words[k:k + 1])
                yield code[:min(1, b - a)]
        first = last


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' hashes under each hash function."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[at:at + 2048, None] * FACTORS).min(0))
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    """A bitmap that holds, for each bit, whether an odd number of samples falls on it."""
    places = mixed(samples + np.arange(len(samples), dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) % 2 == 1).tobytes()


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands, sketches = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            samples = signature(shingles)
            code = np.zeros(BANDS, np.uint64)
            for k in range(ROWS):
                code = mixed(code + samples[k::ROWS])
            sizes.append(len(shingles))
            keys.append(int(mixed(shingles).sum().astype(np.int64)))
            bands.append(code.view(np.int64))
            sketches.append(odd_sketch(samples))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
             pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("bucket"), batch.column("id"), batch.column("n"), sets], ["bucket", "id", "n", "data"])


def most_differing(similarity: int) -> int:
    """Bits in which the sketches of two sets with this similarity (in percent) differ at most, but for a chance of ``MISSED``."""
    share, samples, bits = similarity / 100, len(FACTORS), np.arange(SKETCH_BITS + 1)
    differ, chance = (bits == 0).astype(float), np.zeros(SKETCH_BITS + 1)
    for k in range(samples + 1):  # samples that differ, each of which flips a bit in either sketch
        chance += comb(samples, k) * (1 - share) ** k * share ** (samples - k) * differ
        for _ in range(2):
            more, fewer = differ * (1 - bits / SKETCH_BITS), differ * bits / SKETCH_BITS
            differ = np.append(0, more[:-1]) + np.append(fewer[1:], 0)
    return int(np.argmax(1 - chance.cumsum() <= MISSED))


def alike_sketches(sketches: list[bytes], most: int) -> np.ndarray:
    """Which pairs of sketches differ in at most so many bits, so that their sets may be similar enough."""
    rows = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    differ = np.zeros((len(rows), len(rows)), np.int32)
    for column in rows.T:
        differ += np.bitwise_count(column[:, None] ^ column)
    return differ <= most


def alike_sets(sets: list[bytes], similarity: int) -> np.ndarray:
    """Which pairs of sets have this similarity (in percent) or more, by their full contents."""
    rows = [np.frombuffer(s, np.uint64) for s in sets]
    sizes = np.array([len(r) for r in rows])
    _, column, uses = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(rows)), sizes)
    shared = uses[column] > 1
    row, column = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    common = np.zeros((len(rows), len(rows)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (at, at + 4096))
        part = np.zeros((len(rows), 4096), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        common += part @ part.T
    return 100 * common >= similarity * (sizes[:, None] + sizes - common)


def _linked(alike: Callable[[list[bytes]], np.ndarray]) -> Callable:
    """A function over sorted blocks that links every document to the first it is connected with there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for block in sorted_groups(batches, "block"):
            if block.num_rows > 1:
                ids, links = block.column("id").to_numpy(), alike(block.column("data").to_pylist())
                label, size = np.arange(len(ids)), len(ids)
                while True:
                    lower = np.minimum(label, np.where(links, label, size).min(1))
                    lower = lower[lower]
                    if (lower == label).all():
                        break
                    label = lower
                moved = np.flatnonzero(label != np.arange(size))
                a.append(ids[moved])
                b.append(ids[label[moved]])
            if len(a) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
                a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def link_within(rows: DataFrame, alike: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Links ``a``, ``b`` that connect what is ``alike`` among ``rows`` (``bucket``, ``id``, ``n`` rows in the bucket, ``data``)."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own, other = F.pmod(F.xxhash64("id"), blocks).cast("int"), F.col("other")
    paired = rows.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        F.xxhash64("bucket", F.least("own", other), F.greatest("own", other)).alias("block"), "id", "data")
    return paired.repartition("block").sortWithinPartitions("block").mapInArrow(shipped(_linked(alike)), "a long, b long")


def group_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` a whole number, ``text``): ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of ``similarity`` percent or more.
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the document with that id. Null and empty
    texts have no shingles and no links. Rows that share an id count as one document, and a row without an
    id is kept and has no component.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prepared = stored(rows.mapInArrow(
        shipped(_prepare), "doc_id long, n_shingles long, set_key long, bands array<long>, sketch binary"), "signatures")
    filled = prepared.filter("n_shingles > 0 and doc_id is not null")
    sets = stored(filled.groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("data")), "sets")
    bands = sets.select("id", F.posexplode("bands").alias("band", "code")).select("id", F.xxhash64("band", "code").alias("bucket"))
    crowded = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    candidates = bands.join(crowded, "bucket").join(sets.select("id", "data"), "id")
    loose = connected_components(link_within(candidates, partial(alike_sketches, most=most_differing(similarity))), "loose-groups")
    members = loose.unionByName(loose.select(F.col("component").alias("id"), "component").distinct())
    members = stored(members.join(members.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component").select(
        F.col("component").alias("bucket"), "id", "n"), "members")
    texts = rows.join(small_side(members), rows["doc_id"] == members["id"]).select("bucket", "id", "n", "text")
    full = texts.mapInArrow(shipped(_shingles), "bucket long, id long, n long, data binary")
    groups = connected_components(link_within(full, partial(alike_sets, similarity=similarity)), "groups")
    components = sets.select("set_key", "n_shingles", "id").join(groups, "id", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "id").alias("component"))
    same = prepared.select("doc_id", "n_shingles", "set_key").join(components, ["set_key", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return same.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; all columns are kept.

    Of rows that are equal in id and text, one stays. Rows without an id all stay.
    """
    name = free_name(docs.columns, "judged_id")
    judged = stored(group_near_duplicates(docs, similarity).select(F.col("doc_id").alias(name), "kept"), "judged")
    same = F.col("doc_id") == F.col(name)
    kept = docs.join(small_side(judged.filter("not kept").select(name).distinct()), same, "left_anti")
    repeated = judged.filter("kept").groupBy(name).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).dropna().select(name)
    if repeated.isEmpty():
        return kept
    repeated = small_side(stored(repeated, "repeated-ids"))
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group the near duplicates among all documents."""
    return group_near_duplicates(read_table(spark, base, "documents"))
