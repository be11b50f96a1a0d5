"""Mix the sources of a corpus to target weights by Poisson replication.

Each source has a target weight; its mean repetition rate is the number of rows it should have
divided by the number it has. Every document then draws how often it appears from a Poisson
distribution with that mean. The draw inverts the distribution at a uniform number hashed from
the seed and the document, so it does not depend on partitions, retries or cluster size. The
copies are then dealt out and sorted by another hash, which shuffles the corpus as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.common import free_name, read_table, small_side


def uniform(seed: int, *cols: Column) -> Column:
    """A number in (0, 1) that depends on the seed and the columns alone, nulls included."""
    parts = [p for c in cols for p in (c, c.isNull())]
    return (F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(2 ** 52)).cast("double") + 0.5) / float(2 ** 52)


def poisson(u: Column, mean: Column) -> Column:
    """The smallest k whose cumulative Poisson probability reaches ``u``.

    The probabilities are summed from their logarithms, which holds for means of any size; the
    last k tried lies so far out that less than 2**-52 of the probability is beyond it.
    """
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log_p"), F.exp(-mean).alias("sum"), F.lit(0).alias("k"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(mean) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"), (acc["sum"] + F.exp(log_p)).alias("sum"),
                        (acc["k"] + (acc["sum"] < u).cast("int")).alias("k"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["k"])).otherwise(0)


def source_rates(docs: DataFrame, weights: dict[str, float] | None, alpha: float) -> DataFrame:
    """``source_key`` and mean repetition ``rate`` of every source; null is a source of its own.

    Without ``weights`` a source weighs its number of rows to the power ``alpha``, so values below 1
    raise small sources. With ``weights``, sources that are not named weigh nothing. The rates keep
    the expected size of the corpus.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), F.lit(float(alpha)))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(value)).otherwise(weight)
    counts = counts.select(F.xxhash64("source", F.isnull("source")).alias("source_key"), "n", weight.alias("w"))
    rows, total, sources = counts.agg(F.sum("n"), F.sum("w"), F.count(F.lit(1))).first()
    if not total:
        total = 1.0
    rate = F.col("w") / F.lit(float(total)) * F.lit(float(rows or 0)) / F.col("n")
    return small_side(counts.select("source_key", rate.alias("rate")), sources)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, alpha: float = 0.5,
                seed: int = 17) -> DataFrame:
    """Repeat and shuffle ``docs`` (``doc_id``, ``source`` and any other columns) to target weights.

    Returns the columns of ``docs`` and ``copy``, the number of the copy from 1 (with underscores
    added if the table has such a column). Rows without an id or text draw like any other; rows
    that are equal in id and text draw the same count. An empty table gives an empty one.
    """
    copy, rate, key = (free_name(docs.columns, c) for c in ("copy", "rate", "source_key"))
    rates = source_rates(docs, weights, alpha).withColumnsRenamed({"source_key": key, "rate": rate})
    own = [F.col("doc_id")] + ([F.col("text")] if "text" in docs.columns else [])
    drawn = docs.withColumn(key, F.xxhash64("source", F.isnull("source"))).join(rates, key)
    times = poisson(uniform(seed, *own), F.col(rate))
    copies = drawn.withColumn(copy, F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))).select(*docs.columns, copy)
    place = F.xxhash64(F.lit(seed + 1), *own, F.col(copy))
    return copies.repartition(place).sortWithinPartitions(place)


def mixed_corpus(spark: SparkSession, base: str) -> DataFrame:
    """The documents, each source weighing the square root of its size, repeated and shuffled."""
    return mix_sources(read_table(spark, base, "documents"))
