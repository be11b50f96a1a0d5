"""Find benchmark text in a corpus by a prefix-filtered set join.

Every run of ten consecutive words of a benchmark item is a window (a shorter item is one window). A
document contains a window only if it has all the window's shingles, so it must have the rarest one.
The join therefore looks for one shingle of each window, that with the fewest occurrences in the
corpus. The place of that shingle in the window gives the only possible start in the document; starts
that leave too little room are dropped, and the words there are compared with the window's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.common import ascii_lower, free_name, read_table, small_side, stored

NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
WINDOW = 10
SHINGLE = 3


def words_of(text: Column) -> Column:
    """Lower-cased runs of digits, letters and characters beyond ASCII; none for a null text."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _shingles(words: Column, size: int) -> Column:
    """Structs of ``size`` consecutive words; the last ``size - 1`` of them are padded with nulls."""
    parts = [words if k == 0 else F.slice(words, k + 1, F.size(words)) for k in range(size)]
    return F.arrays_zip(*[p.alias(f"w{k}") for k, p in enumerate(parts)])


def _placed_shingles(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """Explode ``words`` into ``shingle`` hashes with their ``place`` from 0, for each size."""
    others = [c for c in rows.columns if c != "words"]
    out = None
    for size in sizes:
        part = rows.select(*others, F.posexplode(_shingles(F.col("words"), size)).alias("place", "s"))
        part = part.filter(F.col(f"s.w{size - 1}").isNotNull()).select(
            *others, "place", F.xxhash64(F.lit(size), *[F.col(f"s.w{k}") for k in range(size)]).alias("shingle"))
        out = part if out is None else out.unionAll(part)
    return out


def benchmark_windows(items: DataFrame) -> DataFrame:
    """``item_id`` and ``window`` (an array of words) of every window of every item, without repeats."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    windows = F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW)))
    return words.select("item_id", windows.alias("window")).distinct()


def necessary_shingles(windows: DataFrame, docs: DataFrame) -> tuple[DataFrame, list[int]]:
    """The rarest shingle of each window and its ``offset``, with the sizes of shingle that occur.

    ``windows`` has ``window_id`` and ``window``; ``docs`` has ``words``, from which the occurrences are counted.
    Windows with a shingle that no document has are left out: they occur nowhere.
    """
    length = F.least(F.size("window"), F.lit(SHINGLE))
    sizes = sorted(r[0] for r in windows.select(length).distinct().collect())
    by_size = [_placed_shingles(windows.filter(length == size).select("window_id", F.col("window").alias("words")), [size])
               for size in sizes]
    tokens = by_size[0]
    for part in by_size[1:]:
        tokens = tokens.unionAll(part)
    wanted = small_side(tokens.select("shingle").distinct())
    seen = _placed_shingles(docs.select("words"), sizes).select("shingle").join(wanted, "shingle", "left_semi")
    counts = stored(seen.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")), "shingle-counts")
    ranked = tokens.join(small_side(counts), "shingle", "left")
    rarest = ranked.groupBy("window_id").agg(F.min(F.struct(
        F.coalesce("n", F.lit(0)).alias("n"), "shingle", F.col("place").alias("offset"))).alias("r"))
    return rarest.filter("r.n > 0").select("window_id", "r.shingle", "r.offset"), sizes


def find_windows(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All occurrences of benchmark windows in ``docs``, and the windows of the items.

    The first table has ``doc_id``, ``version`` (a hash of the text), ``n_words`` and ``hits``, an array of ``start``
    (from 1), ``size`` and ``window_id``; documents without an occurrence have no row. The second has ``window_id`` and
    ``item_id``.
    """
    item_windows = stored(benchmark_windows(items).withColumn("window_id", F.xxhash64("window")), "windows")
    windows = item_windows.select("window_id", "window").distinct()
    names = item_windows.select("window_id", "item_id")
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").filter(F.length("text") > 0)
    parsed = texts.select("doc_id", "version", words_of(F.col("text")).alias("words"))
    if windows.isEmpty():
        hits = F.array().cast("array<struct<start:int,size:int,window_id:bigint>>")
        return parsed.select("doc_id", "version", F.size("words").alias("n_words"), hits.alias("hits")).limit(0), names
    keys, sizes = necessary_shingles(windows, parsed)
    keys = keys.join(windows.select("window_id", F.size("window").alias("size")), "window_id")
    found = _placed_shingles(parsed.select("doc_id", "version", F.size("words").alias("n_words"), "words"), sizes).join(
        small_side(stored(keys, "prefixes")), "shingle")
    start = F.col("place") - F.col("offset") + 1
    fits = found.select("doc_id", "version", start.alias("start"), "size", "window_id", "n_words").filter(
        (F.col("start") >= 1) & (F.col("start") + F.col("size") - 1 <= F.col("n_words")))
    claims = fits.distinct().join(windows, "window_id").groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "size", "window_id", "window")).alias("claims"))
    claims = stored(claims.withColumnsRenamed({"doc_id": "claim_id", "version": "claim_version"}), "claims")  # few, so texts need not move
    same = F.col("doc_id").eqNullSafe(F.col("claim_id")) & (F.col("version") == F.col("claim_version"))
    checked = texts.join(claims, same).select("doc_id", "version", words_of(F.col("text")).alias("words"), "claims").withColumn(
        "hits", F.filter("claims", lambda c: F.slice("words", c["start"], c["size"]) == c["window"]))
    hits = F.transform("hits", lambda c: F.struct(c["start"].alias("start"), c["size"].alias("size"), c["window_id"].alias("window_id")))
    return stored(checked.filter(F.size("hits") > 0).select(
        "doc_id", "version", F.size("words").alias("n_words"), hits.alias("hits")), "hits").dropDuplicates(["doc_id", "version"]), names


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the benchmark ``items`` (``item_id``, ``text``) found in it.

    ``n_words`` counts the words, ``n_hit`` those within an occurrence of any window, and ``items`` lists the ids (as
    strings, sorted) of the items with a window there; null ids count as empty strings. Texts that are null or have no
    words have no hits, items without words are never found, and an empty benchmark leaves every document clean.
    """
    hits, names = find_windows(docs, items)
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1))))
    found = hits.select("doc_id", "version", F.explode(F.array_distinct(F.transform("hits", lambda h: h["window_id"]))).alias("window_id"))
    item = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    per_doc = found.join(names, "window_id").groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(item)).alias("items"))
    marked = hits.select(F.col("doc_id").alias("hit_id"), F.col("version").alias("hit_version"), F.size(covered).alias("n_hit"))
    per_doc = per_doc.join(marked, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version"))).select(
        "hit_id", "hit_version", "n_hit", "items")
    counted = docs.select("doc_id", F.xxhash64("text").alias("version"), F.size(words_of(F.col("text"))).alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version"))
    return counted.join(per_doc, same, "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item; all columns are kept."""
    hits, _ = find_windows(docs, items)
    version, hit_id, hit_version = (free_name(docs.columns, c) for c in ("version", "hit_id", "hit_version"))
    dirty = hits.select(F.col("doc_id").alias(hit_id), F.col("version").alias(hit_version))
    same = F.col("doc_id").eqNullSafe(F.col(hit_id)) & (F.col(version) == F.col(hit_version))
    return docs.withColumn(version, F.xxhash64("text")).join(dirty, same, "left_anti").select(*docs.columns)


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Check all documents against all benchmark items."""
    rows = contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return rows.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
