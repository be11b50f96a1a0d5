"""Quality rules for documents, with outliers found by robust multivariate statistics.

Two fixed rules reject very short texts and texts that repeat themselves. Beyond them, every document
is described by a vector of transformed text statistics. For each language and source, the minimum
covariance determinant gives a centre and a covariance that rejected documents hardly influence:
starting from all documents, those nearest to the centre are kept and the estimate is made anew from
them, which never raises the determinant. Documents with a large Mahalanobis distance are outliers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.common import read_table, small_side, stored

SPACE = "\\x20\\x09-\\x0D"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WORDS = 8
#: Share of a group's documents that the covariance is estimated from.
CORE_SHARE = 0.75
#: Times that the nearest documents are chosen anew.
STEPS = 4
#: The core's covariance times this estimates that of the whole group, if it is normal.
CORE_FACTOR = 1.49
#: Groups with fewer documents are too small for an estimate of their own.
MIN_GROUP = 50
#: The group that all documents together make.
EVERYTHING = 0
#: Squared distances beyond this reject a document. A normal vector of four exceeds it once in 10**12 times.
MAX_DISTANCE = 60.0
#: Variance of a coordinate that is added to every estimate: differences well below its root don't count.
FLOOR = 0.0009
#: Statistics of a text with this many words count half, since short texts vary more.
HALF_WORDS = 50
STATISTICS = ("log_word_chars", "symbol_share", "capital_share", "distinct_growth")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def _repeat_starts(windows: Column) -> Column:
    """Sorted positions of the hashes in ``windows`` that occur more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    following = F.slice(placed, F.lit(2), F.size(windows))
    pairs = F.zip_with(placed, following, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))


def _window_hashes(words: Column) -> Column:
    """Hashes of all runs of eight words, built from those of one, two and four."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for width in (1, 2, 4):
        hashes = F.zip_with(hashes, F.slice(hashes, width + 1, F.size(words)), lambda a, b: F.xxhash64(a, b))
    return F.slice(hashes, F.lit(1), F.size(words) - REPEAT_WORDS + 1)


def text_statistics(docs: DataFrame) -> DataFrame:
    """The counts that the rules and the vectors need; a null text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))
    only = lambda kept: F.char_length(F.regexp_replace(text, f"[^{kept}]+", ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    n = F.size("words")
    counted = docs.select(
        "doc_id", "lang", "source", words_of(text).alias("words"), only(SYMBOLS).alias("n_symbols"),
        only("A-Z").alias("capitals"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))
    hashed = counted.select(
        "*", F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.size(F.array_distinct("words")).alias("distinct_words"),
        F.when(n >= REPEAT_WORDS, _window_hashes(F.col("words"))).alias("windows"))
    repeats = hashed.withColumn("starts", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), _repeat_starts(F.col("windows"))))
    covered = F.aggregate(
        F.zip_with("starts", F.slice("starts", 2, F.size("starts")), lambda a, b: F.least(b - a, F.lit(REPEAT_WORDS))),
        F.lit(0), lambda acc, x: acc + F.coalesce(x, F.lit(REPEAT_WORDS)))
    return repeats.select(
        "doc_id", "lang", "source", n.cast("long").alias("n_words"),
        *[F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")],
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "capitals", "distinct_words")


def _vectors(stats: DataFrame) -> DataFrame:
    """Add the coordinates ``x0`` to ``x3`` of ``STATISTICS`` and the keys ``group`` of language and source and ``lang_group`` of language."""
    chars, n = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    vector = (F.log(chars / n), F.sqrt(F.col("n_symbols") / chars), F.sqrt(F.col("capitals") / chars),
              F.log(F.greatest("distinct_words", F.lit(1)) + 1.0) / F.log(n + 1.0))
    key = F.xxhash64("lang", F.isnull("lang"), "source", F.isnull("source"))
    return stats.select("*", key.alias("group"), F.xxhash64("lang", F.isnull("lang")).alias("lang_group"),
                        *[x.cast("double").alias(f"x{i}") for i, x in enumerate(vector)])


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``d2``, the squared Mahalanobis distance to the centre of their group.

    The covariance is factored into a triangular matrix and its transpose by column expressions; the
    distance is the squared length of the solution of the triangular system.
    """
    size = len(STATISTICS)
    low: dict[tuple[int, int], str] = {}
    for j in range(size):
        for i in range(j, size):
            rest = reduce(lambda acc, k: acc - F.col(low[i, k]) * F.col(low[j, k]), range(j), F.col(f"c{j}{i}"))
            low[i, j] = f"l{i}{j}"
            estimates = estimates.withColumn(low[i, j], F.sqrt(F.greatest(rest, F.lit(FLOOR / 100))) if i == j
                                             else rest / F.col(low[j, j]))
    rows = rows.join(small_side(estimates.select("group", *[f"m{i}" for i in range(size)], *low.values())), "group", "left")
    for i in range(size):
        rest = reduce(lambda acc, k: acc - F.col(f"l{i}{k}") * F.col(f"z{k}"), range(i), F.col(f"x{i}") - F.col(f"m{i}"))
        rows = rows.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    d2 = reduce(lambda a, b: a + b, [F.col(f"z{i}") * F.col(f"z{i}") for i in range(size)])
    return rows.withColumn("d2", d2).drop(*[f"m{i}" for i in range(size)], *low.values(), *[f"z{i}" for i in range(size)])


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre ``m*`` and covariance ``c**`` of every group by the minimum covariance determinant.

    The first core is chosen by distances from medians and quartiles, which outliers can't move far.
    """
    size = len(STATISTICS)
    quartiles = rows.groupBy("group").agg(*[
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(size)])
    estimates = quartiles.select("group", *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(size)], *[
        (F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + FLOOR if i == j else F.lit(0.0)).alias(f"c{i}{j}")
        for i in range(size) for j in range(i, size)])
    for _ in range(STEPS):
        far = _distance(rows, stored(estimates, "estimates"))
        limits = far.groupBy("group").agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("limit"))
        core = far.join(small_side(limits), "group").filter("d2 <= limit")
        estimates = core.groupBy("group").agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(size)], *[
            (F.covar_pop(f"x{i}", f"x{j}") * CORE_FACTOR + (FLOOR if i == j else 0)).alias(f"c{i}{j}")
            for i in range(size) for j in range(i, size)])
    return stored(estimates, "estimates")


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document (``doc_id``, ``text``, ``lang``, ``source``) with its counts and the verdict ``kept``.

    Words are separated by ASCII white space. ``n_repeat_words`` counts the words in runs of eight that
    the text holds twice or more. ``base_failed`` marks texts of fewer than 20 words and those with
    over 30 % of such words; ``distance`` is the squared robust distance of the others, which are kept up
    to ``MAX_DISTANCE``. A null or empty text has no words and fails. Null languages and sources form groups
    of their own. Sources with fewer than ``MIN_GROUP`` documents in a language are judged together, and languages
    with fewer by the whole table. Repeated rows are judged one by one and other columns are ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = stored(_vectors(text_statistics(docs)).withColumn("base_failed", failed), "text-statistics")

    def merged(rows: DataFrame, wider: Column) -> DataFrame:
        """``rows`` with the groups of too few documents put into the ``wider`` one."""
        sizes = rows.groupBy("group").agg(F.count_if(~F.col("base_failed")).alias("n")).filter(F.col("n") < MIN_GROUP)
        small = stored(sizes.select("group", F.lit(True).alias("small")), "small-groups")
        return rows.join(small, "group", "left").withColumn("group", F.when(F.col("small"), wider).otherwise(F.col("group"))).drop("small")

    rows = merged(merged(stats, F.col("lang_group")), F.lit(EVERYTHING))
    fair = rows.filter(~F.col("base_failed"))
    estimates = robust_estimates(fair.filter(F.col("group") != EVERYTHING))
    if not fair.filter(F.col("group") == EVERYTHING).isEmpty():
        estimates = estimates.unionByName(robust_estimates(fair.withColumn("group", F.lit(EVERYTHING))))
    distance = F.col("d2") * F.col("n_words") / (F.col("n_words") + HALF_WORDS)
    judged = _distance(rows, estimates).withColumn("distance", F.when(~F.col("base_failed"), distance))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"), "distance")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Judge the quality of all documents."""
    return judge_quality(read_table(spark, base, "documents"))
