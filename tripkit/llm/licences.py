"""Find licence notices in texts with a trained paragraph classifier.

A paragraph is a run of lines that all have a word in them, so notices may be wrapped and stand in comments.
A notice is a stretch of a paragraph that holds most of a template, or names a licence as the one that holds. Logistic regression over the word n-grams of the
stretch gives a probability for each licence family and for having no licence at all, and has to agree with the
template. It is trained on altered copies of the templates below and on lines of the corpus itself, which are nearly
all unlicensed text. Lines set aside from training calibrate the probabilities.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripkit.llm.common import free_name, read_table, shipped

#: Passages of notices and licence texts: the terms of the short licences, of the long ones how they begin and the notices they ask for.
#: Disclaimers of warranty are left out where several licences share them.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "cc": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative Commons",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative "
        "Commons Attribution 4.0 International Public License"],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works."],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
        "The contents of this file are subject to the Mozilla Public License Version 1.1; you may not use this file except in compliance"],
    "public_domain": [
        "This work is in the public domain.", "Released into the public domain under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
        "compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "The author has dedicated the work to the public domain by waiving all rights to the work worldwide under copyright law",
        "The author disclaims copyright to this source code."],
    "reserved": [
        "All rights reserved.", "All rights are reserved.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means without the prior "
        "written permission of the publisher"],
}
#: How words name a licence, and names to learn from.
NAMES = {
    "apache": (r"apache(?: software)?(?: licen[sc]e| v?2\S*| version 2\S*)|asl 2\.0",
               ["Apache License", "Apache License 2.0", "Apache License, Version 2.0", "Apache-2.0", "Apache 2.0 license", "Apache Software License"]),
    "bsd": (r"0?bsd", ["BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-3-Clause", "3-clause BSD license", "New BSD License", "0BSD"]),
    "cc": (r"creative commons(?! zero)|cc by", [
        "CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC-BY-NC-ND-4.0", "CC BY 3.0", "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution-ShareAlike 3.0", "Creative Commons license"]),
    "gpl": (r"(?:gnu )?(?:(?:lesser|library|affero) )?general public licen[sc]e|gnu [al]?gpl\S*|[al]?gpl(?:v?\d\S*)?", [
        "GNU General Public License", "GNU General Public License v3.0", "GNU General Public License, version 2", "GPL", "GPLv2", "GPLv3",
        "GPL-2.0-only", "GPL-3.0-or-later", "GNU GPL v3", "GNU Lesser General Public License", "LGPL", "LGPL-2.1", "LGPLv3", "AGPL-3.0", "AGPLv3",
        "GNU Affero General Public License"]),
    "mit": (r"mit|expat", ["MIT License", "MIT", "MIT licence", "Expat License", "MIT open source license"]),
    "mpl": (r"mozilla public licen[sc]e|mpl(?:v?\d\S*)?", ["Mozilla Public License", "Mozilla Public License 2.0", "MPL-2.0", "MPL 2.0", "MPL"]),
    "public_domain": (r"unlicense|cc0|creative commons zero|public domain", ["Unlicense", "CC0", "CC0 1.0", "CC0-1.0", "CC0 1.0 Universal", "Creative Commons Zero"]),
}
#: How a name becomes a notice, to learn from.
FORMS = ["Licensed under the {}", "Released under the {}", "Distributed under the terms of the {}", "is available under {}", "License: {}",
         "SPDX-License-Identifier: {}", "The {}", "{} licensed"]
FAMILIES = sorted(TEMPLATES)
#: About as many paragraphs of the corpus are learned from, one of each document chosen by a hash of its id.
LEARN_PARAGRAPHS = 4000
#: Altered copies of each template.
COPIES = 30
#: Least probability of a family, and least share of a template's word pairs that a notice has.
MIN_SCORE, MIN_TEMPLATE = 0.5, 0.6
#: A notice has up to this many times the words of its template.
SPREAD = 2
WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")
LINE = re.compile(r"[^\n]+")


def ngrams(words: list[str]) -> set[tuple[str, ...]]:
    """The word pairs and triples; of a single word, the word."""
    return set(zip(words, words[1:])) | set(zip(words, words[1:], words[2:])) if len(words) > 1 else {tuple(words)}


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


_BETWEEN = (r"(?:(?:the|an?|terms|conditions|and|or|of|both|either|any|dual|new|modified|simplified|revised|permissive|open|source|free|software|"
            r"licen[sc]es?|version|clause|gnu|apache|mit|bsd|v?\d\S*) ){0,9}?")
#: Names after "under", "subject to", "licence" and the like, before "licensed", or as a heading, in words with single spaces.
GRANTS = {family: re.compile(
    rf"(?<!\S)(?:(?:(?:licen[sc]ed|released|distributed|available|published|provided) )?(?:under|subject to|licen[sc]ed as) {_BETWEEN}"
    rf"|(?:spdx )?licen[sc]e (?:identifier |type |is )?{_BETWEEN})(?:{name})(?!\S)(?: (?:licen[sc]e|v?\d\S*|version|clause)(?!\S))*"
    rf"|(?<!\S)(?:{name}) licen[sc]ed(?!\S)"
    rf"|^(?:the )?(?:{name})(?:(?<=licen[sc]e)|(?<=unlicense)| (?:\d clause )?licen[sc]e)(?: \S+){{0,6}}$") for family, (name, _) in NAMES.items()}
#: Every name holds one of these.
MARKS = ("apache", "asl 2", "bsd", "creative commons", "cc by", "general public", "gpl", "mit", "expat", "mozilla", "mpl", "unlicense", "cc0", "public domain")


def grants(words: list[str]) -> Iterator[tuple[int, int, str]]:
    """First word, end and family of every place where a licence is named as the one that holds."""
    text = " ".join(words)
    if any(mark in text for mark in MARKS) and ("licen" in text or "under" in text or "subject to" in text):
        for family, pattern in GRANTS.items():
            for match in pattern.finditer(text):
                first = text.count(" ", 0, match.start())
                yield first, first + match[0].count(" ") + 1, family


#: The word pairs of every template, by family.
PAIRS = {family: [set(zip(w, w[1:])) for w in map(words_of, texts)] for family, texts in TEMPLATES.items()}


def paragraphs(text: str) -> Iterator[tuple[list[str], list[tuple[int, int, int]]]]:
    """The words of every paragraph, and its lines: start, end and the number of words up to the line's end."""
    words: list[str] = []
    lines: list[tuple[int, int, int]] = []
    for line in LINE.finditer(text):
        found = words_of(line[0])
        if lines and (not found or line.start() > lines[-1][1] + 1):
            yield words, lines
            words, lines = [], []
        if found:
            words += found
            lines.append((*line.span(), len(words)))
    if lines:
        yield words, lines


def stretches(words: list[str], template: set[tuple[str, str]]) -> Iterator[tuple[int, int, float]]:
    """First word, end and share of the template's pairs of every stretch of ``words`` that holds enough of them."""
    places = [(i, pair) for i, pair in enumerate(zip(words, words[1:])) if pair in template]
    reach = SPREAD * len(template)

    def near(at: int) -> dict[tuple[str, str], int]:
        first: dict[tuple[str, str], int] = {}
        for i, pair in places[at:at + reach]:
            if i < places[at][0] + reach:
                first.setdefault(pair, i)
        return first

    at = 0
    while at < len(places):
        pairs = near(at)
        if len(pairs) < MIN_TEMPLATE * len(template):
            at += 1
            continue
        while at + 1 < len(places) and len(following := near(at + 1)) > len(pairs):
            at, pairs = at + 1, following
        last = max(pairs.values())
        start = at
        while at < len(places) and places[at][0] <= last:
            at += 1
        yield min({pair: i for i, pair in places[start:at]}.values()), last + 2, len(pairs) / len(template)


class LicenceModel:
    """Weights of n-grams for each family and for none, which is last."""

    def __init__(self, weights: dict[tuple[str, ...], np.ndarray], constant: np.ndarray, scale: float):
        self.weights, self.constant, self.scale = weights, constant, scale

    def probabilities(self, words: list[str]) -> np.ndarray | None:
        """Of all families and of none; null if no n-gram is known, which only unlicensed text is like."""
        weights = self.weights
        if len(words) > 1 and not any(pair in weights for pair in zip(words, words[1:])):
            return None  # nor is a triple known, as its pairs would be
        known = [weights[g] for g in ngrams(words) if g in weights]
        if not known:
            return None
        z = (self.constant + np.sum(known, 0)) * self.scale
        p = np.exp(z - z.max())
        return p / p.sum()

    def notices(self, text: str) -> list[tuple[int, int, str, float]]:
        """Start, end, family and probability of every notice, which is made up of whole lines."""
        found = []
        for words, lines in paragraphs(text):
            pairs = set(zip(words, words[1:]))
            likely = []
            for k, family in enumerate(FAMILIES):
                for template in PAIRS[family]:
                    if len(template & pairs) < MIN_TEMPLATE * len(template):
                        continue
                    for first, end, share in stretches(words, template):
                        p = self.probabilities(words[first:end])
                        if p is not None and p[k] >= MIN_SCORE and p[:-1].argmax() == k:
                            likely.append((share, float(p[k]), first, end, family))
            for first, end, family in grants(words):
                p, k = self.probabilities(words[first:end]), FAMILIES.index(family)
                if p is not None and p[k] >= MIN_SCORE:
                    likely.append((1.0, float(p[k]), first, end, family))
            taken: list[tuple[int, int, str, float]] = []
            for _, score, first, end, family in sorted(likely, reverse=True):  # the fullest counts where families overlap
                if all(end <= a or b <= first or family == other for a, b, other, _ in taken):
                    taken.append((first, end, family, score))
            ends = [line[2] for line in lines]
            spans: list[tuple[int, int, str, float]] = []
            for first, end, family, score in sorted(taken):
                start, stop = lines[bisect_right(ends, first)][0], lines[bisect_left(ends, end)][1]
                if spans and spans[-1][2] == family and start < spans[-1][1]:  # they share a line
                    start, stop, score = spans[-1][0], max(stop, spans[-1][1]), max(score, spans.pop()[3])
                spans.append((start, stop, family, score))
            found += spans
        return found


def _fit(rows: list[tuple[list[str], int]], grams: dict[tuple[str, ...], int], steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights by n-gram and class, and constants, by gradient steps on the likelihood of ``rows`` (words, class)."""
    size, classes = len(grams), len(FAMILIES) + 1
    known = [(i, grams[g]) for i, (words, _) in enumerate(rows) for g in ngrams(words) if g in grams]
    # one more n-gram that every row has and one more row that has every n-gram, neither of which counts
    row, gram = np.array(known + [(i, size) for i in range(len(rows))] + [(len(rows), g) for g in range(size)], int).reshape(-1, 2).T
    by_row, by_gram = np.lexsort((gram, row)), np.lexsort((row, gram))
    row_starts, gram_starts = np.searchsorted(row[by_row], range(len(rows))), np.searchsorted(gram[by_gram], range(size))
    grams_of, rows_of = gram[by_row][:len(row) - size], row[by_gram][:len(row) - len(rows)]
    truth = np.eye(classes)[[k for _, k in rows]]
    share = 1 / truth.sum(0).clip(1)[truth.argmax(1)][:, None]
    weights, constant = np.zeros((size + 1, classes)), np.zeros(classes)
    error = np.zeros((len(rows) + 1, classes))
    for _ in range(steps):
        z = np.add.reduceat(weights[grams_of], row_starts) + constant
        p = np.exp(z - z.max(1, keepdims=True))
        error[:-1] = (p / p.sum(1, keepdims=True) - truth) * share
        weights[:-1] -= 2.0 * (np.add.reduceat(error[rows_of], gram_starts) + 1e-4 * weights[:-1])
        constant -= 2.0 * error.sum(0)
    return weights[:-1], constant


def learn_licences(docs: DataFrame, limit: int = LEARN_PARAGRAPHS) -> LicenceModel:
    """Train on altered templates and on about ``limit`` paragraphs of ``docs``, one each of as many documents."""
    texts = docs.filter(F.length("text") > 0)
    draw = F.pmod(F.xxhash64(F.lit(13), "doc_id", F.substring("text", 1, 100)), F.lit(10 ** 9)) / 1e9
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[\p{L}\p{N}]"))
    sample = texts.filter(draw < limit / max(1, texts.count())).select(
        F.try_element_at(lines, (F.pmod(F.xxhash64("text"), F.greatest(F.size(lines), F.lit(1))) + 1).cast("int")).alias("line"))
    plain = sorted((words_of(r["line"]) for r in sample.filter("line is not null").collect()))
    plain = [w for w in plain if w and not any(grants(w)) and not any(len(t & set(zip(w, w[1:]))) >= 0.5 * len(t) for ts in PAIRS.values() for t in ts)]
    random = np.random.default_rng(5)
    around = np.array(sorted({w for words in plain for w in words}) or ["text"], object)
    rows = [(words, len(FAMILIES)) for words in plain]
    for k, family in enumerate(FAMILIES):
        for words in map(words_of, TEMPLATES[family]):
            for copy in range(COPIES):
                kept = [w for w in words if copy == 0 or len(words) < 5 or random.random() > 0.08]
                pad = [str(w) for w in random.choice(around, int(random.integers(0, 6)))] if copy else []
                cut = int(random.integers(0, len(pad) + 1))
                rows.append((pad[:cut] + kept + pad[cut:], k))
            loose = [w for w in words if random.random() < 0.5]  # single words of a template are no notice
            rows += [([str(w) for w in random.choice(around, 8)] + loose[:1], len(FAMILIES))]
        for name in NAMES.get(family, ("", []))[1]:
            for form in FORMS:
                for copy in range(COPIES // 10):
                    pad = [str(w) for w in random.choice(around, 2 * copy)]
                    rows.append((pad[:copy] + words_of(form.format(name)) + pad[copy:], k))
    counts = Counter(g for words, k in rows if k < len(FAMILIES) for g in ngrams(words))
    grams = {g: i for i, g in enumerate(sorted(g for g, n in counts.items() if n >= COPIES // 10))}
    order = random.permutation(len(rows))
    held, used = [rows[i] for i in order[::5]], [rows[i] for n, i in enumerate(order) if n % 5]
    weights, constant = _fit(used, grams)
    table = {g: weights[i] for g, i in grams.items()}

    def loss(scale: float) -> float:
        model = LicenceModel(table, constant, scale)
        p = [(model.probabilities(words), k) for words, k in held]
        return -sum(float(np.log(q[k] + 1e-12)) for q, k in p if q is not None)

    return LicenceModel(table, constant, min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss))


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Add ``licences`` to ``docs``: ``start``, ``end`` (code points), ``family`` and ``score`` of every notice.

    Null and empty texts have none. The column gets underscores if its name is taken.
    """
    name = free_name(docs.columns, "licences")
    fields = ("start", "end", "family", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct(list(zip(fields, (pa.int32(), pa.int32(), pa.string(), pa.float64())))))
        for batch in batches:
            found = [[dict(zip(fields, n)) for n in model.notices(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, name])

    notice = T.StructType().add("start", "integer").add("end", "integer").add("family", "string").add("score", "double")
    return docs.mapInArrow(shipped(run), T.StructType([*docs.schema.fields, T.StructField(name, T.ArrayType(notice))]))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """The licence notices of all documents, and the families they name."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    families = F.array_join(F.sort_array(F.array_distinct(F.transform("licences", lambda n: n["family"]))), ",")
    return find_licences(docs, learn_licences(docs)).select("doc_id", families.alias("families"), "licences")
