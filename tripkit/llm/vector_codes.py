"""Compress vectors to short codes: one byte for each part, naming the nearest entry of that part's codebook.

Codebooks are learned by rounds that give every part of every vector to its nearest entry and move entries to the
mean of what they got. Trees of balls spare most comparisons. They are built once, for blocks of vectors, and stored with them.
A tree grows from the middle: anchors take the points around them, each new anchor being the point
farthest from its own. Balls around anchors are split the same way, and joined in pairs up to a single ball. All know the count and
sum of their points. In a round, a ball gets the list of entries that may be nearest to some point in it, and hands it on to
the balls inside, where it shrinks. A ball with one entry left goes to it as a whole.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.llm.common import read_table, shipped, stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components count in steps of 1/256, up to this many of them.
SCALE, PEAK = 256, 1 << 26
#: Vectors of one tree.
BLOCK = 4096


def lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", x, x))


def split_balls(x: np.ndarray, ball: np.ndarray) -> np.ndarray:
    """Split every ball of points ``x`` around about as many anchors as it has points to each; the number of the new ball of each point.

    ``ball`` numbers the balls from 0 in ascending order. Copies of one point stay together.
    """
    starts = np.flatnonzero(np.append(True, ball[1:] != ball[:-1]))
    sizes = np.diff(np.append(starts, len(ball)))
    owner = starts[ball]
    far = lengths(x - x[owner])
    anchors = starts
    for step in range(1, int(np.sqrt(sizes.max())) + 1):
        most = np.maximum.reduceat(far, starts)
        open_ = (most > 0) & (sizes > step * step)
        tops = np.flatnonzero((far == most[ball]) & open_[ball])
        if not len(tops):
            break
        split, first = np.unique(ball[tops], return_index=True)
        new = np.full(len(starts), -1)
        new[split] = tops[first]
        held = anchors[new[ball[anchors]] >= 0]
        gap = np.full(len(x), np.inf)
        gap[held] = lengths(x[held] - x[new[ball[held]]])
        torn = np.flatnonzero(2 * far > gap[owner])  # others are nearer to their anchor than to the new one
        away = lengths(x[torn] - x[new[ball[torn]]])
        won = away < far[torn]
        owner[torn[won]], far[torn[won]] = new[ball[torn[won]]], away[won]
        anchors = np.append(anchors, tops[first])
    return np.unique(owner, return_inverse=True)[1]


def measured(x: np.ndarray, ball: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count, sum, centre and radius of every ball."""
    count = np.bincount(ball)
    total = np.stack([np.bincount(ball, column) for column in x.T], 1)
    centre, radius = total / count[:, None], np.zeros(len(count))
    np.maximum.at(radius, ball, lengths(x - centre[ball]))
    return count, total, centre, radius


class BallTree:
    """The balls around the parts of a block of vectors, ``x`` (part, vector, component); each part has a tree of its own."""

    def __init__(self, x: np.ndarray):
        parts, size, width = x.shape
        flat, part = x.reshape(-1, width).astype(float), np.repeat(np.arange(parts), size)
        large = split_balls(flat, part)
        order, small = np.argsort(large, kind="stable"), np.empty_like(large)
        small[order] = split_balls(flat[order], large[order])
        self.x, self.leaf = x.astype(np.int32), small.astype(np.int32)
        inner, outer = small.max() + 1, large.max() + 1
        spare = outer - parts  # balls that joining makes
        self.count, self.total, self.centre, self.radius = (
            np.concatenate([a, b, np.zeros((spare, *a.shape[1:]), a.dtype)]) for a, b in zip(measured(flat, small), measured(flat, large)))
        self.parent, self.part = np.arange(inner + outer + spare), np.zeros(inner + outer + spare, int)
        self.parent[small], self.part[small], self.part[inner + large] = inner + large, part, part
        free = inner + outer
        for p in range(parts):
            balls = inner + np.flatnonzero(self.part[inner:inner + outer] == p)
            self.part[free:free + len(balls) - 1] = p
            self.join(balls, free)
            free += len(balls) - 1
        self.total = self.total.astype(np.int64)
        depth = np.zeros(len(self.parent), int)
        for ball in range(len(depth) - 1, -1, -1):
            if self.parent[ball] != ball:
                depth[ball] = depth[self.parent[ball]] + 1
        self.levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])

    def join(self, balls: np.ndarray, free: int) -> None:
        """Join balls two by two until one holds all, always those that need the smallest common ball. New ones get numbers from ``free`` on."""
        balls, alive = balls.copy(), np.ones(len(balls), bool)
        reach = lengths(self.centre[balls][:, None] - self.centre[balls]) + self.radius[balls][:, None] + self.radius[balls]
        np.fill_diagonal(reach, np.inf)
        for new in range(free, free + len(balls) - 1):
            a, b = divmod(int(reach.argmin()), len(balls))
            pair = balls[[a, b]]
            self.parent[pair] = new
            self.count[new], self.total[new] = self.count[pair].sum(), self.total[pair].sum(0)
            self.centre[new] = self.total[new] / self.count[new]
            self.radius[new] = (lengths(self.centre[pair] - self.centre[new]) + self.radius[pair]).max()
            balls[a], alive[b] = new, False
            away = np.where(alive, lengths(self.centre[balls] - self.centre[new]) + self.radius[balls] + self.radius[new], np.inf)
            away[a] = np.inf
            reach[a], reach[:, a], reach[b], reach[:, b] = away, away, np.inf, np.inf

    def owners(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of ``books`` (part, entry, component) for the parts of all vectors, the lowest of equally near ones.

        Returns the entry that owns each ball as a whole (or -1), whether no larger ball is owned, and the entry of each part of a vector.
        """
        lists = np.zeros((len(self.parent), books.shape[1]), bool)
        for p, book in enumerate(books):  # an entry that repeats a lower one never wins
            lists[self.part == p] = np.isin(np.arange(len(book)), np.unique(book, axis=0, return_index=True)[1])
        owner, outermost = np.full(len(lists), -1), np.zeros(len(lists), bool)
        for level in self.levels:
            owner[level] = owner[self.parent[level]]
            open_ = level[owner[level] < 0]
            lists[open_] &= lists[self.parent[open_]]
            away = np.where(lists[open_], lengths(self.centre[open_, None] - books[self.part[open_]]), np.inf)
            limit = away.min(1) + 2 * self.radius[open_]
            lists[open_] = away <= (limit * (1 + 1e-9) + 1e-6)[:, None]
            single = open_[lists[open_].sum(1) == 1]
            owner[single], outermost[single] = lists[single].argmax(1), True
        points = owner[self.leaf].reshape(self.x.shape[:2])
        for x, leaf, mine, book in zip(self.x, self.leaf.reshape(points.shape), points, books):
            left = np.flatnonzero(mine < 0)
            exact = float if max(np.abs(x).max(), np.abs(book).max()) < 1 << 22 else np.int64
            away = (book ** 2).sum(1) - 2 * (x[left].astype(exact) @ book.T.astype(exact))
            mine[left] = np.where(lists[leaf[left]], away, np.iinfo(np.int64).max).argmin(1)
        return owner, outermost, points

    def shares(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many parts each entry owns, and their sum."""
        owner, outermost, points = self.owners(books)
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        whole = self.part[outermost], owner[outermost]
        np.add.at(count, whole, self.count[outermost])
        np.add.at(total, whole, self.total[outermost])
        part, vector = np.nonzero(owner[self.leaf].reshape(points.shape) < 0)
        single = part, points[part, vector]
        np.add.at(count, single, 1)
        np.add.at(total, single, self.x[part, vector])
        return count, total


def _plant(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors with their trees."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(at, BLOCK)
            vectors = rows.column("vector")
            x = np.zeros((len(rows), PARTS * width))
            row = np.repeat(np.arange(len(rows)), vectors.value_lengths().to_numpy())
            place = np.arange(len(row)) - (vectors.offsets.to_numpy()[:-1] - vectors.offsets[0].as_py())[row]
            x[row, place] = vectors.flatten().to_numpy()
            tree = BallTree(np.clip(np.floor(x * SCALE), -PEAK, PEAK).astype(np.int64).reshape(len(rows), PARTS, width).transpose(1, 0, 2))
            edges = pa.array([0, len(rows)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(edges, rows.column("vec_id")), pa.ListArray.from_arrays(edges, rows.column("label")),
                 pa.array([pickle.dumps(tree.__dict__, 5)], pa.binary())], ["vec_id", "label", "tree"])


def _grown(tree: pa.Scalar) -> BallTree:
    made = BallTree.__new__(BallTree)
    made.__dict__.update(pickle.loads(tree.as_py()))
    return made


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from ``vectors`` (``vec_id``, ``label``, ``embedding``) and code all of them.

    Returns the codebooks (part, entry, component; in steps of 1/256, rounded down) and for every vector ``vec_id``, ``label``,
    ``code`` (one byte for each of 16 parts) and ``error``, the squared distance to what the code stands for. Codebooks start as
    the vectors with the 64 smallest ids (null ids last, ties by the vector), or all if there are fewer.

    Vectors that are null or hold a null, infinite or NaN component are left out. Shorter vectors than the longest are filled up with
    zeros, and so is the longest up to a multiple of 16. Components beyond 262,144 count as that much. Repeated rows are coded alike.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(usable).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    start = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(ENTRIES).collect()
    width = -(-(kept.agg(F.max(F.size("vector"))).first()[0] or 1) // PARTS) or 1
    first = np.zeros((len(start), PARTS * width))
    for row, (vector,) in zip(first, start):
        row[:len(vector)] = vector
    books = np.clip(np.floor(first * SCALE), -PEAK, PEAK).astype(np.int64).reshape(-1, PARTS, width).transpose(1, 0, 2)
    kinds = [kept.schema["vec_id"].dataType, kept.schema["label"].dataType]
    trees = stored(kept.mapInArrow(shipped(lambda batches: _plant(batches, width)), T.StructType(
        [T.StructField("vec_id", T.ArrayType(kinds[0])), T.StructField("label", T.ArrayType(kinds[1])), T.StructField("tree", T.BinaryType())])), "vector-trees")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for tree in batch.column("tree"):
                more = _grown(tree).shares(books)
                count, total = count + more[0], total + more[1]
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), *map(pa.array, total[part, entry].T)],
                                         ["part", "entry", "n", *(f"x{k}" for k in range(width))])

    columns = [f"x{k}" for k in range(width)]
    for _ in range(ROUNDS if start else 0):
        rows = trees.select("tree").mapInArrow(shipped(shares), ", ".join(f"{c} long" for c in ["part", "entry", "n", *columns]))
        moved = books.copy()
        for part, entry, n, *total in rows.groupBy("part", "entry").agg(F.sum("n"), *map(F.sum, columns)).collect():
            moved[part, entry] = [t // n for t in total]
        books = moved

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, tree in enumerate(batch.column("tree")):
                tree = _grown(tree)
                points = tree.owners(books)[2]
                error = sum(((x - book[mine]) ** 2).sum(1) for x, book, mine in zip(tree.x, books, points))
                ids, labels = (batch.column(c).slice(k, 1).flatten() for c in ("vec_id", "label"))
                code = pa.array([row.tobytes() for row in points.T.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, labels, code, pa.array(error, pa.int64())], ["vec_id", "label", "code", "error"])

    return trees.mapInArrow(shipped(codes), T.StructType([
        T.StructField("vec_id", kinds[0]), T.StructField("label", kinds[1]), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])), books


def code_report(vectors: DataFrame) -> DataFrame:
    """The code and error of every vector, beside the error of all vectors with its label and a digest of the codebooks."""
    coded, books = compress_vectors(vectors)
    coded = stored(coded, "vector-codes")
    labels = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same"), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Code all embeddings."""
    return code_report(read_table(spark, base, "embeddings"))
