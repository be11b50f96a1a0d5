"""Items that share most of their owners, found without storing or shuffling the pairs of items.

Items are dealt into blocks. One task counts all pairs between two blocks in one array and passes on only the
best places of each item, so that what is shuffled grows with the links of items and owners, not with the pairs.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items of a block: a task counts the pairs of two blocks in an array of this size squared.
BLOCK_ITEMS = 4096
#: Links of a block: a task holds those of two blocks.
BLOCK_LINKS = 16_000_000
#: Blocks at least, so that small tables are spread over many tasks too.
LEAST_BLOCKS = 6
#: Pairs that are listed at a time while they are counted.
STEP = 1 << 22


def count_common(owner_a: np.ndarray, a: np.ndarray, owner_b: np.ndarray, b: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """How many owners items ``a`` and ``b`` share, by their numbers; both lists of links are without repeats."""
    order = np.argsort(owner_b, kind="stable")
    owner_b, b = owner_b[order], b[order]
    first = np.searchsorted(owner_b, owner_a)
    matches = np.searchsorted(owner_b, owner_a, "right") - first
    ends, common, start = np.cumsum(matches), np.zeros(shape[0] * shape[1], np.int32), 0
    while start < len(a):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - matches[start] + STEP)))
        n = matches[start:stop]
        before = np.cumsum(n) - n
        np.add.at(common, np.repeat(a[start:stop] * shape[1], n) + b[np.arange(n.sum()) + np.repeat(first[start:stop] - before, n)], 1)
        start = stop
    return common.reshape(shape)


def best_places(common: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, places: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and similarity of the ``places`` most similar columns of each row, ties to the earlier column."""
    found = []
    for start in range(0, len(common), 256):
        part = common[start:start + 256]
        similarity = np.where(part >= least, part / (sizes[start:start + 256, None] + other_sizes - part), 0.0)
        last = max(similarity.shape[1] - places, 0)
        row, column = np.nonzero((similarity > 0) & (similarity >= np.partition(similarity, last, axis=1)[:, last, None]))
        value = similarity[row, column]
        order = np.lexsort((column, -value, row))
        row, column, value = row[order], column[order], value[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < places
        found.append((row[kept] + start, column[kept], value[kept]))
    return tuple(np.concatenate(x) for x in zip(*found))


def compare_blocks(links: pa.Table, places: int, least: int, schema: pa.Schema) -> pa.Table:
    """The best places of each item among the items of the other block, in both directions."""
    owner, item, second = (links[c].to_numpy() for c in ("owner", "item", "second"))
    one_block = links["low"][0] == links["high"][0]
    sides = [np.ones(len(item), bool)] * 2 if one_block else [~second, second]
    if not (sides[0].any() and sides[1].any()):
        return schema.empty_table()
    (ids_a, a), (ids_b, b) = (np.unique(item[side], return_inverse=True) for side in sides)
    common = count_common(owner[sides[0]], a, owner[sides[1]], b, (len(ids_a), len(ids_b)))
    sizes_a, sizes_b = np.bincount(a), np.bincount(b)
    if one_block:
        np.fill_diagonal(common, 0)
    tables = []
    for counts, ids, others, sizes, other_sizes in [(common, ids_a, ids_b, sizes_a, sizes_b), (common.T, ids_b, ids_a, sizes_b, sizes_a)][:1 if one_block else 2]:
        row, column, similarity = best_places(counts, sizes, other_sizes, places, least)
        tables.append(pa.table([ids[row], others[column], counts[row, column].astype(np.int64), similarity], schema=schema))
    return pa.concat_tables(tables)


def most_shared(links: DataFrame, owner: str, item: str, places: int = 10, least: int = 2) -> DataFrame:
    """For each item the ``places`` others with the highest part of both items' owners who have both.

    ``links`` has one row per owner and item, without nulls or repeats; owners are bigint and items int. Pairs need
    ``least`` common owners, one or more. Returns item, other, common, similarity and rank; ties go to the smaller item.
    """
    size = links.agg(F.approx_count_distinct(item).alias("items"), F.count(F.lit(1)).alias("links")).first()
    blocks = max(LEAST_BLOCKS, math.ceil(size["items"] / BLOCK_ITEMS), math.ceil(size["links"] / BLOCK_LINKS))
    block, other = F.pmod(F.xxhash64(item), F.lit(blocks)).cast("int"), F.col("other")
    dealt = links.select(F.col(owner).alias("owner"), F.col(item).alias("item"), block.alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    dealt = dealt.select(F.least("block", other).alias("low"), F.greatest("block", other).alias("high"), "owner", "item", (F.col("block") > other).alias("second"))
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = pa.schema([("item", pa.int32()), ("other", pa.int32()), ("common", pa.int64()), ("similarity", pa.float64())])
    best = dealt.groupBy("low", "high").applyInArrow(lambda table: compare_blocks(table, places, least, schema),
                                                     "item int, other int, common long, similarity double")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("similarity"), "other"))
    return best.withColumn("rank", place).filter(F.col("rank") <= places)
