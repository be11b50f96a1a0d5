"""Prepare a training corpus from raw documents, one stored stage after the other.

Every stage takes the documents that the one before it kept, and the folder of the tables. Run it with
``run(spark, folder)``; the last stage adds the number of each copy to the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.llm.common import read_table, stored
from tripkit.llm.decontamination import drop_contaminated
from tripkit.llm.language import drop_unidentified
from tripkit.llm.mixing import mix_sources
from tripkit.llm.near_duplicates import drop_near_duplicates
from tripkit.llm.secrets import mask_secrets
from tripkit.session import is_complete


def identify(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return drop_unidentified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates, which share four fifths of their shingles or more."""
    return drop_near_duplicates(docs, similarity=80)


def decontaminate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    return drop_contaminated(docs, read_table(spark, base, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace secrets by a marker."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat and shuffle documents so that sources have their target weights."""
    return mix_sources(docs)


STAGES = [
    ("language", identify),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask),
    ("mixing", mix),
]


def run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply all stages to the documents of the folder ``base``.

    With ``out``, each stage's documents stay in a folder of its name there. A run that was stopped then goes on after the last
    stage that was finished; name another folder for other documents.
    """
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        if out is None:
            docs = stored(stage(spark, docs, base), name)
            continue
        if not is_complete(spark, f"{out}/{name}"):
            stage(spark, docs, base).write.mode("overwrite").parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
