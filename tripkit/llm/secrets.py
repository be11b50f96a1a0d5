"""Find secrets in texts with regular expressions behind a trigram index.

From each rule's expression follow trigrams that every match must contain: a Boolean query, a
conjunction of alternatives. Each batch of texts gets an inverted index of those trigrams. The
posting lists are united and intersected as the query says, and only the texts left are searched with
the expression. A rule without a necessary trigram searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.llm.common import PIECE, folded_bytes, free_name, read_table, shipped

#: kind: expression, whether letter case is ignored, group that is measured, its least length.
RULES = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", False, 0, 20),
    "hex": (r"[0-9a-f]+", False, 0, 24),
    "github": (r"gh[opsur]_[A-Za-z0-9]+", False, 0, 40),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]+", False, 0, 20),
    "google": (r"AIza[A-Za-z0-9_-]+", False, 0, 39),
    "jwt": (r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", False, 0, 40),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", False, 0, 64),
}
#: The rules that the counts are about.
BASE = ("assign", "access", "hex")
#: Strings that one part of an expression may spell before they are no longer kept apart.
SPELLINGS = 32
MASK = "[secret]"


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """The lower-cased trigrams that a match contains: all of the clauses, of each one of its sets in full."""
    clauses: list[list[set[str]]] = []

    def close(strings: set[str]) -> set[str]:
        if all(len(s) >= 3 for s in strings):
            clauses.append([{s[i:i + 3] for i in range(len(s) - 2)} for s in sorted(strings)])
        return {""}

    def spell(parts) -> set[str] | None:
        """The strings that ``parts`` match, if they are few."""
        strings = {""}
        for kind, value in parts:
            if kind is op.LITERAL:
                more = {chr(value).lower()}
            elif kind is op.SUBPATTERN:
                more = spell(value[3])
            elif kind is op.BRANCH:
                options = [spell(x) for x in value[1]]
                more = None if None in options else set().union(*options)
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                more = spell(value[2])
                more = more and more | {""}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                more = {chr(c).lower() for _, c in value}
            else:
                more = None
            if more is None or len(strings) * len(more) > SPELLINGS:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    run = {""}
    for part in _parser.parse(pattern):
        more = spell([part])
        if more is None or len(run) * len(more) > SPELLINGS:
            run = close(run)
            more = more or {""}
        run = {a + b for a in run for b in more}
    close(run)
    return clauses


class SecretRules:
    """Compiled rules with their trigram queries."""

    def __init__(self, rules: dict[str, tuple[str, bool, int, int]]):
        self.rules = {kind: (re.compile(pattern, re.ASCII | (re.IGNORECASE if fold else 0)), group, least)
                      for kind, (pattern, fold, group, least) in rules.items()}
        self.queries = {kind: trigram_query(pattern) for kind, (pattern, *_) in rules.items()}
        self.trigrams = sorted({t for query in self.queries.values() for clause in query for s in clause for t in s})

    def index(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """For each trigram of the queries, which texts contain it in any letter case."""
        number = np.zeros(1 << 24, np.uint8)
        for k, (a, b, c) in enumerate(t.encode() for t in self.trigrams):
            number[a << 16 | b << 8 | c] = k + 1
        data, starts = folded_bytes(texts)
        postings = np.zeros((len(self.trigrams) + 1, len(texts)), bool)
        for at in range(0, len(data), PIECE):
            piece = data[at:at + PIECE + 2].astype(np.int32)
            found = number[piece[:-2] << 16 | piece[1:-1] << 8 | piece[2:]]
            places = np.flatnonzero(found)
            postings[found[places], np.searchsorted(starts, places + at, "right") - 1] = True
        return dict(zip(self.trigrams, postings[1:]))

    def find(self, texts: pa.Array) -> list[list[tuple[int, int, str]]]:
        """The matches of every text as start, end and kind, in order of start and of the rules."""
        postings, found = self.index(texts), [[] for _ in range(len(texts))]
        for kind, (expression, group, least) in self.rules.items():
            candidates = pc.is_valid(texts).to_numpy(zero_copy_only=False)
            for clause in self.queries[kind]:
                candidates = candidates & np.logical_or.reduce(
                    [np.logical_and.reduce([postings[t] for t in spelling]) for spelling in clause])
            for i in np.flatnonzero(candidates):
                found[i] += [(*m.span(), kind) for m in expression.finditer(texts[i].as_py()) if m.end(group) - m.start(group) >= least]
        return [sorted(spans, key=lambda s: s[0]) for spans in found]


def find_secrets(docs: DataFrame, rules: dict[str, tuple[str, bool, int, int]] = RULES) -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of ``start``, ``end`` (exclusive, in code points) and ``kind``.

    Matches of one rule don't overlap; those of different rules may. Null and empty texts have none. The
    column gets underscores if its name is taken.
    """
    name = free_name(docs.columns, "secrets")
    span = T.StructType().add("start", "integer").add("end", "integer").add("kind", "string")
    searcher = SecretRules(rules)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in row] for row in searcher.find(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, name])

    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.ArrayType(span))])
    return docs.mapInArrow(shipped(search), schema)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a marker; all rows and columns stay.

    Overlapping matches become one marker. ``n_chars``, if there is such a column, follows the new length.
    """
    searcher, counts = SecretRules(RULES), "n_chars" in docs.columns

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            changed = np.zeros(len(texts), bool)
            for k, spans in enumerate(searcher.find(batch.column("text"))):
                if spans:
                    texts[k], changed[k] = masked(texts[k], spans), True
            columns = {"text": pa.array(texts, batch.schema.field("text").type)}
            if counts:
                lengths = pa.array([len(t) if c else None for t, c in zip(texts, changed)], batch.schema.field("n_chars").type)
                columns["n_chars"] = pc.if_else(pa.array(changed), lengths, batch.column("n_chars"))
            yield pa.RecordBatch.from_arrays([columns.get(c, batch.column(c)) for c in batch.schema.names], batch.schema.names)

    return docs.mapInArrow(shipped(mask), docs.schema)


def masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with a marker for each of its ``spans``, which are sorted by start; those that overlap share one."""
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Find the secrets in all documents."""
    found = find_secrets(read_table(spark, base, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kinds = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(joined(of_kinds(*BASE)).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
