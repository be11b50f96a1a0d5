"""Small cases for the corpus operators, checked against brute force; all rows are made up for the tests."""

import hashlib
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripkit.llm import (
    decontamination, language, licences, mixing, near_duplicates, quality, repeated_passages, secrets, toxicity, warc,
)

DOCS = "doc_id long, text string, lang string, source string, score string, n_chars int"


def words(seed: int, n: int, alphabet: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(alphabet, k=draw.randint(3, 7))) for _ in range(n))


def table(spark, texts):
    """Documents with nulls, a repeated row and a column whose name operators would like to use."""
    rows = [(k, t, "en" if k % 3 else None, "web" if k % 2 else None, "x", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    long = words(1, 30_000)
    return table(spark, [None, "", " \n\t", "a", words(2, 90), words(2, 90) + " tail", long, long[50_000:60_000], words(3, 60)])


def test_repeated_passages_match_brute_force(spark, odd_docs):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in odd_docs.collect()]
    seen: dict[bytes, int] = {}
    for _, t in texts:
        for i in range(len(t) - 399):
            seen[h] = seen.get(h := hashlib.md5(t[i:i + 400]).digest(), 0) + 1
    expected = []
    for k, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if seen[hashlib.md5(t[i:i + 400]).digest()] > 1:
                gone[i:i + 400] = b"\1" * 400
        expected.append((k, len(t), sum(gone), bytes(b for b, g in zip(t, gone) if not g)))
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in repeated_passages.remove_repeats(odd_docs).collect()]
    assert sorted(got) == sorted(expected) and any(e[2] for e in expected)


@pytest.mark.parametrize("similarity", [85, 80])
def test_near_duplicates_match_brute_force(spark, similarity):
    base = words(5, 200).split(" ")
    texts = [None, "", "one two", "ONE two", " ".join(base)]
    for k in range(12):
        changed = list(base)
        for place in random.Random(k).sample(range(200), k % 5):
            changed[place] = f"new{k}"
        texts.append(" ".join(changed))
    sets = [set() if not (t or "").split() else {tuple(w[i:i + 5]) for w in [t.lower().split()] for i in range(max(1, len(w) - 4))} for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= similarity * len(a | b):
                    group[i] = min(group[i], group[j])
    rows = near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), similarity).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)}


def test_corpus_keeps_one_of_copies_that_share_four_fifths(spark):
    base = words(5, 200).split(" ")
    changed = ["new" if k in (30, 70, 110, 150) else w for k, w in enumerate(base)]  # 176 of 216 shingles are common
    more = ["new" if k in (30, 60, 90, 120, 150) else w for k, w in enumerate(base[::-1])]  # 171 of 221
    docs = table(spark, map(" ".join, [base, changed, base[::-1], more]))
    assert sorted(r["doc_id"] for r in corpus_pipeline.deduplicate(spark, docs, "").collect()) == [0, 2, 3]


def test_benchmark_windows_are_found_word_by_word(spark):
    item = words(7, 14)
    docs = table(spark, [None, "", item.upper(), words(8, 30) + "; " + " ".join(item.split()[2:12]) + "!", " ".join(item.split()[:9]), "so it is"])
    items = spark.createDataFrame([(1, item), (2, item), (3, "It is"), (4, None), (5, "?")], "item_id int, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(docs, items).collect()}
    assert got == {0: (0, 0, []), 1: (0, 0, []), 2: (14, 14, ["1", "2"]), 3: (40, 10, ["1", "2"]), 4: (9, 0, []), 5: (3, 2, ["3"])}
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()) == [0, 1, 4]
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_secrets_and_masks(spark):
    key = "AKIA" + "Q7" * 8  # made up
    docs = table(spark, [None, "", f'Zé token = "abc123XY" {key}', "secret: short", "passwd=" + "0f" * 12 + " end"])
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.find_secrets(docs).collect()}
    assert found == {0: [], 1: [], 2: [(3, 20, "assign"), (22, 42, "access")], 3: [], 4: [(0, 31, "assign"), (7, 31, "hex")]}
    masked = {r["doc_id"]: (r["text"], r["n_chars"]) for r in secrets.mask_secrets(docs).collect()}
    assert masked[4] == ("[secret] end", 12) and masked[0][0] is None and masked[3][0] == "secret: short"


def test_languages_are_told_apart(spark):
    texts = [words(k, 60, "abcdef" if k % 2 else "uvwxyz") for k in range(60)]
    docs = spark.createDataFrame([(k, t, "left" if k % 2 else "right") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs, F.col("doc_id") < 40)
    asked = docs.unionByName(spark.createDataFrame([(90, None, None), (91, "12 !", None)], docs.schema))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(asked, model).collect()}
    assert got == {k: "left" if k % 2 else "right" for k in range(60)} | {90: "und", 91: "und"}


def test_languages_of_many_long_texts_are_found_a_few_at_a_time(spark):
    class Watched(language.LanguageFilter):
        def identify(self, texts):
            assert len(texts) <= 10, "copies of all texts would be in memory at once"
            return super().identify(texts)

    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('some words ', 10000)").alias("text"))
    assert language.identify_languages(docs, Watched({})).count() == 40


def test_toxic_sentences_are_located(spark):
    plain = [". ".join(words(100 * k + s, 8) for s in range(4)) for k in range(200)]
    texts = [t.replace(". ", ". vilest ", 1) if k % 4 == 0 else t for k, t in enumerate(plain)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels, F.col("doc_id") < 120)).collect()}
    assert all((rows[k]["toxicity"] >= 0.7) == (k % 4 == 0) for k in range(120, 200)) and rows[900]["toxicity"] == rows[901]["toxicity"] == 0
    span = rows[160]["toxic_sentences"][0]
    assert "vilest" in texts[160][span["start"]:span["end"]] and len(rows[160]["toxic_sentences"]) == 1


def test_licence_notices(spark):
    docs = table(spark, [None, "", words(4, 40) + "\nReleased under the MIT License.", "The public work of all.", "All rights reserved.", words(9, 30), "- " * 300_000])
    got = {r["doc_id"]: [n["family"] for n in r["licences"]] for r in licences.find_licences(docs, licences.learn_licences(docs)).collect()}
    assert got == {0: [], 1: [], 2: ["mit"], 3: [], 4: ["reserved"], 5: [], 6: []}


def test_licence_notices_run_across_lines(spark):
    model = licences.learn_licences(table(spark, [words(k, 40) for k in range(30)]))
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
              "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    for kind in ("", "Lesser "):
        for width in (30, 50, 70, 400):
            for mark in ("", "# ", " * "):
                notice = textwrap.fill(header.format(kind), width, initial_indent=mark, subsequent_indent=mark)
                text = f"{words(1, 20)}\n\n{notice}\n\n{words(2, 20)}"
                (start, end, family, _), = model.notices(text)
                assert family == "gpl" and start == text.index(notice) and "License" in text[start:end] and end <= start + len(notice)
    lines = ["Released under the MIT License.", "All rights reserved.", "Released under the MIT License."]
    assert [("\n".join(lines)[a:b], family) for a, b, family, _ in model.notices("\n".join(lines))] == [*zip(lines, ("mit", "reserved", "mit"))]
    assert not model.notices("Released under\n\nthe MIT\n\nLicense.")


#: Made-up sentences that name a licence in other words than the templates, and some that grant nothing.
NOTICES = {
    "apache": ["Distributed under the Apache License 2.0", "SPDX-License-Identifier: Apache-2.0", "It may be used under the terms of the Apache 2.0 licence."],
    "bsd": ["Published under the 2-clause BSD license", "# SPDX-License-Identifier: BSD-3-Clause"],
    "cc": ["Shared under CC-BY-ND 2.0", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "gpl": ["Licensed under the GNU General Public License v3.0", "SPDX-License-Identifier: LGPL-2.1-or-later", "This plugin is GPL licensed."],
    "mit": ["The MIT License (MIT)", "License: MIT", "The source is made available under the MIT\nlicence"],
    "mpl": ["This file is subject to the Mozilla Public License 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "public_domain": ["This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: CC0-1.0"],
    None: ["She studied under a professor at MIT.", "The Apache helicopter flew under the bridge.", "He got a driving license at MIT.",
           "A license is needed to fish here.", "The public domain of the function is the set of reals."],
}


def test_licences_are_found_in_other_wordings(spark):
    model = licences.learn_licences(table(spark, [words(k, 40) for k in range(30)]))
    for family, texts in NOTICES.items():
        for text in texts:
            assert (text, {n[2] for n in model.notices(text)}) == (text, {family} - {None})


def test_quality_counts_match_brute_force(spark, odd_docs):
    again = words(6, 12)
    docs = odd_docs.unionByName(table(spark, [f"{again}\n{again}\n \n#x {again} <b>"]))
    for row in quality.judge_quality(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").distinct().collect():
        text = row["text"] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        if row["n_words"] != len(w):
            continue  # the id stands for two texts
        runs = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        twice = {r for r in set(runs) if len(w) < 1000 and runs.count(r) > 1}
        assert row["n_repeat_words"] == len({i + k for i, r in enumerate(runs) if r in twice for k in range(8)})
        assert row["word_chars"] == sum(map(len, w)) and row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))


def test_captures_survive_the_round_trip(spark, tmp_path):
    same = "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 4
    rows = [(5, "http://a/1", same), (3, None, same), (9, "http://a/1", same), (4, "u", None), (6, "u", ""), (7, "v", "short"), (8, "w", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive = warc.write_archives(pages, str(tmp_path / "archive"))
    got = {r["page_id"]: r for r in warc.assemble_captures(warc.read_records(spark, str(tmp_path / "archive"), archive)).collect()}
    assert {k: r["response"]["type"] for k, r in got.items()} == {k: "revisit" if k in (5, 9) else "response" for k, *_ in rows}
    for k, url, html in rows:
        answer = got[k]["response"]
        assert answer["payload_digest"] == hashlib.sha256((html or "").encode()).hexdigest() and got[k]["url"] == url
        assert answer["payload_bytes"] == len((html or "").encode()) and got[k]["request"] and got[k]["metadata"]
    assert bytes(got[3]["response"]["payload"]).decode() == same


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.expr("if(id < 5000, 'big', null)").alias("source"), F.lit(1).alias("copy"))
    mixed = mixing.mix_sources(docs, {"big": 1.0, None: 3.0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 1500) < 150 and abs(counts[None] - 4500) < 300 and mixed.columns[-1] == "copy_"


def test_stages_accept_empty_tables(spark, tmp_path):
    table(spark, ["x"]).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


#: All operators on a table of documents, with whether they return one row for each of its rows.
OPERATORS = {
    "repeated_passages": (repeated_passages.remove_repeats, True),
    "toxicity": (lambda docs: toxicity.score_toxicity(docs, toxicity.learn_toxicity(
        docs, docs.select("doc_id", F.pmod("doc_id", F.lit(2)).alias("toxic")), F.lit(True))), True),
    "near_duplicates": (near_duplicates.group_near_duplicates, True),
    "decontamination": (lambda docs: decontamination.contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text")), True),
    "secrets": (secrets.find_secrets, True),
    "masked_secrets": (secrets.mask_secrets, True),
    "language": (lambda docs: language.identify_languages(docs, language.learn_languages(docs, F.lit(True))), True),
    "mixing": (mixing.mix_sources, False),
    "quality": (quality.judge_quality, True),
    "licences": (lambda docs: licences.find_licences(docs, licences.learn_licences(docs)), True),
}
#: Names that operators use for columns of their own.
TAKEN = ["ID", "key", "version", "words", "bucket", "group", "score", "lang_pred", "toxicity", "toxic_sentences", "secrets", "licences",
         "rate", "copy", "source_key", "kept", "judged_id", "n", "hits", "start", "spans"]


@pytest.mark.parametrize("operator", OPERATORS)
def test_operators_accept_odd_tables(spark, operator):
    apply, one_each = OPERATORS[operator]
    texts = [None, "", " \n", "\u00a0", "\U0001f600 \x00 word", "word " * 3000, words(11, 40), words(11, 40), "x" * 5000]
    rows = [(None if k == 6 else k // 2, t, "en" if k % 2 else None, None if k % 3 else "web") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, *rows, (None, None, None, None)], "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *[F.lit(None if k % 2 else 7).cast("int").alias(name) for k, name in enumerate(TAKEN)])
    result = apply(docs).collect()
    assert len(result) == docs.count() if one_each else result
    assert apply(docs.limit(0)).count() == 0


def test_captures_accept_odd_tables(spark, tmp_path):
    rows = [(None, None, None, 1), (1, "", "", 2), (1, "", "", 2), (2, "u\r\nWARC-Type: x", "h" * 200, None), (3, None, "h" * 200, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    for name, table, count in (("all", pages, 5), ("none", pages.limit(0), 0)):
        archive = warc.write_archives(table, str(tmp_path / name))
        captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path / name), archive)).collect()
        assert len(captures) == count
        assert {r["page_id"] for r in captures if r["response"]["type"] == "revisit"} == ({3} if count else set())


def test_one_row_stays_of_near_and_repeated_rows(spark):
    text = words(12, 100)
    rows = [(5, text, 1), (5, text, 2), (3, text + " end", 1), (3, text + " end", 1), (8, None, 1), (8, None, 1), (None, text, 1), (None, text, 1), (9, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, judged_id int")
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in left.collect()) == [0, 0, 3, 8, 9]


def test_passages_that_repeat_themselves(spark):
    """Periodic texts have many equal anchors."""
    rows = [(1, "ab" * 500), (2, "z" * 399), (3, "z" * 400), (4, "q" * 401), (5, words(13, 50) + "ab" * 200)]
    got = {r["doc_id"]: r["n_removed"] for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1000, 2: 0, 3: 0, 4: 401, 5: 400}
