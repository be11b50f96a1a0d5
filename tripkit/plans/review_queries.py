"""Review reports as entry points over ``review_lines`` and ``review_extra_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.plans import reviews as V
from tripkit.sources.tables import read_table


def _first(spark: SparkSession, base: str) -> DataFrame:
    return V.reviews(read_table(spark, base, "review_lines"), "first")


def _extra(spark: SparkSession, base: str) -> DataFrame:
    return V.reviews(read_table(spark, base, "review_extra_lines"), "extra")


def review_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Review lines of both batches that fail parsing, with the reason."""
    return V.review_line_rejects(read_table(spark, base, "review_lines"),
                                 read_table(spark, base, "review_extra_lines"))


def review_item_initials(spark: SparkSession, base: str) -> DataFrame:
    """First-batch items grouped by first character."""
    return V.item_initials(_first(spark, base))


def review_item_words(spark: SparkSession, base: str) -> DataFrame:
    """Token counts over first-batch item names."""
    return V.item_word_counts(_first(spark, base))


def review_batches_union(spark: SparkSession, base: str) -> DataFrame:
    """Both review batches as one typed table."""
    return V.batches_union(_first(spark, base), _extra(spark, base))


def review_items_in_both(spark: SparkSession, base: str) -> DataFrame:
    """Items present in both batches."""
    return V.items_in_both(_first(spark, base), _extra(spark, base))


def review_items_only_first(spark: SparkSession, base: str) -> DataFrame:
    """First-batch lines whose item the later batch never mentions."""
    return V.items_only_first(_first(spark, base), _extra(spark, base))


def review_batches_inner_join(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of lines with the same item in both batches."""
    return V.batches_join(_first(spark, base), _extra(spark, base), "inner")


def review_batches_left_join(spark: SparkSession, base: str) -> DataFrame:
    """Inner pairs plus unmatched first-batch lines."""
    return V.batches_join(_first(spark, base), _extra(spark, base), "left")


def review_batches_right_join(spark: SparkSession, base: str) -> DataFrame:
    """Inner pairs plus unmatched later-batch lines."""
    return V.batches_join(_first(spark, base), _extra(spark, base), "right")
