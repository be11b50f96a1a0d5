"""Identify the language of texts with a bit-sliced Bloom filter over n-grams of bytes.

Each language has a Bloom filter of its frequent n-grams. The filters have the same size and hash
functions, and are stored sliced: one entry per position holds a bit for every language. Looking up an
n-gram combines a few entries with AND and gives the languages that contain it, all at once. A text's
hits per language, less the share that would hit by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.llm.common import PIECE, folded_bytes, free_name, pieces, read_table, shipped

#: About as many documents of each language are learned from, chosen by a hash of their id.
LEARN_DOCS = 3000
#: An n-gram belongs to a language if it makes up at least this share of its n-grams: 50,000 at most do.
LEARN_SHARE = 2e-5
GRAM = 5
#: Entries of the filter, a power of two.
ENTRIES = 1 << 20
#: Texts with a smaller share of hits in their best language are in no learned language.
MIN_SCORE = 0.1
UNKNOWN = "und"


def _grams(data: np.ndarray, starts: np.ndarray, size: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the n-grams that lie within one text, with the number of the text, for ``size`` bytes at a time."""
    ends = starts[1:]
    for at in range(0, max(0, len(data) - GRAM + 1), size):
        piece = data[at:at + size + GRAM - 1]
        code = np.zeros(len(piece) - GRAM + 1, np.uint64)
        for k in range(GRAM):
            code <<= np.uint64(8)
            code |= piece[k:k + len(code)]
        text = np.searchsorted(ends, np.arange(at, at + len(code)), "right")
        inside = np.arange(at + GRAM, at + GRAM + len(code)) <= ends[text]
        code, text = code[inside], text[inside]
        code *= np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
        yield code, text


def _entries(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two entries of an n-gram."""
    return code & np.uint64(ENTRIES - 1), (code >> np.uint64(40)) & np.uint64(ENTRIES - 1)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in pieces(whole)):
        languages = batch.column("lang").dictionary_encode()
        of_text = languages.indices.to_numpy(zero_copy_only=False)
        for code, text in _grams(*folded_bytes(batch.column("text"))):
            for k, name in enumerate(languages.dictionary.to_pylist()):
                grams, counts = np.unique(code[of_text[text] == k], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts.astype(np.int64))],
                    ["lang", "gram", "n"])


class LanguageFilter:
    """The sliced filter: ``masks`` has a row per 64 languages and a column per entry."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        self.masks = np.zeros((-(-len(grams) // 64), ENTRIES), np.uint64)
        filled = []
        for k, name in enumerate(self.languages):
            entries = np.unique(np.concatenate(_entries(grams[name])))
            self.masks[k // 64, entries] |= np.uint64(1 << k % 64)
            filled.append((len(entries) / ENTRIES) ** 2)
        self.chance = np.array(filled)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the share of n-grams in the language, corrected for chance hits."""
        data, starts = folded_bytes(texts)
        hits, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for code, text in _grams(data, starts, PIECE // 4):
            one, two = _entries(code)
            total += np.bincount(text, minlength=len(texts))
            for row, mask in enumerate(self.masks):
                found = mask[one] & mask[two]
                for k in range(row * 64, min(row * 64 + 64, len(self.languages))):
                    hits[:, k] += np.bincount(text[(found >> np.uint64(k % 64)) & np.uint64(1) > 0], minlength=len(texts))
        return np.clip((hits / np.maximum(total, 1)[:, None] - self.chance) / (1 - self.chance), 0, 1)

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score; ``und`` and 0 for texts without a letter."""
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        shares = self.shares(texts)
        best = shares.argmax(1)
        return ([self.languages[k] if known else UNKNOWN for k, known in zip(best, letters)],
                np.where(letters, shares[np.arange(len(texts)), best], 0.0))


def learn_languages(docs: DataFrame, usable: Column, limit: int = LEARN_DOCS) -> LanguageFilter:
    """Learn a filter from the ``usable`` rows of ``docs`` with a ``lang``, about ``limit`` of each language."""
    rows = docs.filter(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilter({})
    draw = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(10 ** 9)) / 1e9
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, limit / n))])
    sample = rows.filter(draw < F.try_element_at(share, F.col("lang"))).select("lang", "text")
    grams = sample.mapInArrow(shipped(_count_grams), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = grams.join(F.broadcast(totals), "lang").filter(F.col("n") >= LEARN_SHARE * F.col("total"))
    found = frequent.select("lang", "gram").toArrow().to_pandas()
    return LanguageFilter({name: part["gram"].to_numpy().view(np.uint64) for name, part in found.groupby("lang")})


def identify_languages(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (underscores are added to names that are taken) to ``docs``.

    ``score`` is the share of the text's n-grams that the language has. Null texts and texts without a letter
    are ``und`` with score 0; a text too short for an n-gram gets the first language and score 0.
    """
    pred, score = free_name(docs.columns, "lang_pred"), free_name(docs.columns, "score")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces(whole)):
            names, scores = languages.identify(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             [*batch.schema.names, pred, score])

    schema = T.StructType([*docs.schema.fields, T.StructField(pred, T.StringType()), T.StructField(score, T.DoubleType())])
    return docs.mapInArrow(shipped(identify), schema)


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are in none of the languages that ``lang`` names.

    If no row names a language there is nothing to judge by, and every text with a letter stays.
    """
    names = docs.columns
    languages = learn_languages(docs, F.lit(True))
    judged = identify_languages(docs, languages)
    pred, score = judged.columns[-2:]
    if not languages.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return judged.filter((F.col(pred) != UNKNOWN) & (F.col(score) >= MIN_SCORE)).select(*names)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict the language of every document; a quarter of them, by a hash of the id, is not learned from."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages = learn_languages(docs, ~held_out)
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), languages).drop("text")
