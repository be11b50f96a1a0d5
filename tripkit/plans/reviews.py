"""Parsing of the raw menu-review export and the review reports.

A review line is ``id,item,category,reviews`` with no quoting; data lines usually end in
a stray comma and a carriage return, and the header line may recur. Parsing is a
projection; reports are keyed aggregates, set operations and joins on the item text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.batches import register_text_functions
from tripkit.functions.lines import cast_digits, field, is_signed_digits, split_fields, strip_one_cr, trim_spaces
from tripkit.operators.joins import keyed_join
from tripkit.operators.keyed import group_by_expr, subtract_rows

# The header line of the export, spelt as the source writes it.
REVIEW_HEADER = "id,item,cateogry,reviews"
REVIEW_COLUMNS = ["id", "item", "category", "reviews"]


def parse_review_lines(lines: DataFrame, batch: str) -> DataFrame:
    """Every line with batch name, parsed fields and a status.

    Status is 'header' for a header line (neither valid nor rejected), 'valid', 'short'
    (fewer than 4 comma fields) or 'bad_count' (field 4, trimmed of spaces, is not an
    optional minus sign and digits that fit a 32-bit integer).
    """
    stripped = lines.select(strip_one_cr(F.col("value")).alias("line"))
    split = stripped.select("line", split_fields(F.col("line"), ",").alias("__f"))
    count_text = trim_spaces(field(F.col("__f"), 3))
    reviews = F.when(is_signed_digits(count_text), count_text.try_cast("int"))
    parsed = split.select(
        F.lit(batch).alias("batch"), "line", F.size("__f").alias("__n"),
        cast_digits(field(F.col("__f"), 0), "int").alias("id"),
        field(F.col("__f"), 1).alias("item"),
        field(F.col("__f"), 2).alias("category"),
        reviews.alias("reviews"))
    status = (F.when(F.col("line") == REVIEW_HEADER, "header")
              .when(F.col("__n") < 4, "short")
              .when(F.col("reviews").isNull(), "bad_count")
              .otherwise("valid"))
    return parsed.select("batch", "line", *REVIEW_COLUMNS, status.alias("status"))


def reviews(lines: DataFrame, batch: str = "first") -> DataFrame:
    """Typed reviews of the valid lines, repeats kept."""
    return parse_review_lines(lines, batch).filter(F.col("status") == "valid").select(*REVIEW_COLUMNS)


def review_line_rejects(first_lines: DataFrame, extra_lines: DataFrame) -> DataFrame:
    """Rejected lines of both batches with their reason; header lines are not rejects."""
    both = parse_review_lines(first_lines, "first").unionByName(parse_review_lines(extra_lines, "extra"))
    return (both.filter(F.col("status").isin("short", "bad_count"))
            .select("batch", "line", F.col("status").alias("reason")))


def category_review_mean(r: DataFrame) -> DataFrame:
    """Valid lines and mean review count per category text, exactly as written."""
    return r.groupBy("category").agg(F.count(F.lit(1)).alias("lines"),
                                     F.avg("reviews").alias("reviews_mean"))


def item_review_totals(first: DataFrame, extra: DataFrame) -> DataFrame:
    """The later batch appended to the first, then lines, sum and mean of reviews per item."""
    both = first.select("item", "reviews").unionByName(extra.select("item", "reviews"))
    totals = both.groupBy("item").agg(F.count(F.lit(1)).alias("lines"),
                                      F.sum(F.col("reviews").cast("long")).alias("reviews_sum"))
    return totals.select("item", "lines", "reviews_sum",
                         (F.col("reviews_sum") / F.col("lines")).alias("reviews_mean"))


def item_initials(r: DataFrame) -> DataFrame:
    """Items grouped by their first character, each group's items sorted with repeats.

    Lines are first counted per (initial, item); a group's list is built from those
    counts, so its working size is the number of distinct items with that initial.
    """
    groups = group_by_expr(r, F.substring("item", 1, 1), "item", "initial")
    return groups.select("initial", F.col("values").alias("items"), F.size("values").cast("long").alias("lines"))


def item_word_counts(r: DataFrame) -> DataFrame:
    """Occurrences of each space-separated token of the item names; empty tokens count."""
    tokens = r.select(F.explode(split_fields(F.col("item"), " ")).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def batches_union(first: DataFrame, extra: DataFrame) -> DataFrame:
    """Both batches as one typed table with a batch column, repeats kept."""
    return (first.select(*REVIEW_COLUMNS, F.lit("first").alias("batch"))
            .unionByName(extra.select(*REVIEW_COLUMNS, F.lit("extra").alias("batch"))))


def items_in_both(first: DataFrame, extra: DataFrame) -> DataFrame:
    """Item texts present in both batches, once each."""
    return first.select("item").intersect(extra.select("item"))


def items_only_first(first: DataFrame, extra: DataFrame) -> DataFrame:
    """First-batch lines whose item never occurs in the later batch; other repeats stay.

    The later batch is reduced to its distinct items first.
    """
    return subtract_rows(first.select("item", "reviews"), extra.select("item"))


def batches_join(first: DataFrame, extra: DataFrame, how: str) -> DataFrame:
    """Pairs of first- and later-batch lines with equal item text (inner, left or right)."""
    return keyed_join(first.select("item", F.col("reviews").alias("first_reviews")),
                      extra.select("item", F.col("reviews").alias("extra_reviews")), ["item"], how)


def menu_catalogue(r: DataFrame) -> DataFrame:
    """One entry per item: its usual category, number of categories, lines and sum of reviews.

    Items and categories that differ only in case or spaces are one. Ties between categories go to the
    smallest text.
    """
    def tidy(name: str):
        return F.trim(F.regexp_replace(F.lower(name), " +", " ")).alias(name)

    pairs = r.select(tidy("item"), tidy("category"), "reviews").groupBy("item", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("reviews").cast("long")).alias("reviews_sum"))
    usual = F.min(F.struct((-F.col("lines")).alias("order"), "category"))["category"]
    return pairs.groupBy("item").agg(usual.alias("category"), F.count(F.lit(1)).alias("categories"),
                                     F.sum("lines").alias("lines"), F.sum("reviews_sum").alias("reviews_sum"))


def menu_search(r: DataFrame) -> DataFrame:
    """The lookup for search by leading consonants: the items of each ``search_key``, ranked by their reviews.

    Items that differ only in case, spaces around or between words, or in how Hangul is composed are one.
    """
    register_text_functions(r.sparkSession)
    total = F.sum("reviews_sum").alias("reviews_sum")
    written = r.groupBy(F.lower("item").alias("item")).agg(F.sum(F.col("reviews").cast("long")).alias("reviews_sum"))
    composed = written.select(F.expr("composed_text(item)").alias("item"), "reviews_sum")
    items = composed.groupBy(F.trim(F.regexp_replace("item", " +", " ")).alias("item")).agg(total)
    rank = F.row_number().over(Window.partitionBy("search_key").orderBy(F.desc("reviews_sum"), "item"))
    return items.select(F.expr("consonant_key(item)").alias("search_key"), "item", "reviews_sum").select("search_key", rank.alias("rank"), "item", "reviews_sum")
