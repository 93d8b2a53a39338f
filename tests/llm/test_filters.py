"""Quality rules, url verdicts, benchmark passages and licences."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from cropwater.llm import decontaminate, licenses, quality, url_filter


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_plain_counting(spark, docs, prose):
    odd = [prose(1) + "\n" + prose(1), "a b c d e a b c d e a b", "x " * 40, "é|ü\x0b<b>\r\n\x85 ", "a b c d e\na b c d e\n\n\n"]
    table = docs.unionByName(spark.createDataFrame([(100 + n, t) for n, t in enumerate(odd)], "doc_id long, text string"), True)
    for r in quality.assess(table).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == measures(r.doc.text), r.doc.text[:80]
        assert r.base_failed == (got[0] < 10 or 100 * got[4] > 20 * got[0])


def test_failing_lines_go_and_lost_documents_with_them(spark, prose):
    menu, notice = "Home | News | Sport | About", "We use cookies on this site."
    table = spark.createDataFrame([(1, f"{menu}\n{prose(1)}\n{notice}", 0), (2, "\n".join([menu] * 3 + [notice, prose(2, 1)]), 0),
                                   (3, prose(3), 0), (4, None, 0)], "doc_id long, text string, kept int")
    kept = {r.doc_id: r.text for r in quality.clean(table).collect()}
    assert kept == {1: prose(1), 3: prose(3)}
    assert quality.clean(table.limit(0)).count() == 0


def test_prose_may_name_a_phrase_of_notices(spark, prose):
    line = prose(4).replace("\n", " ") + " You can read more about it there."
    assert len(line.split()) > quality.WORDS_A_PHRASE
    rows = quality.clean(spark.createDataFrame([(1, line), (2, "Read more about our privacy policy, it is only ten words.")], "doc_id long, text string"))
    assert [r.doc_id for r in rows.collect()] == [1]


def test_quality_agrees_with_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    judged = quality.assess(spark.read.parquet(f"{folder}/documents.parquet")).select("doc.doc_id", "kept")
    rows = judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("quality is not null").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) > 0.95 * len(good) and sum(bad) < 0.1 * len(bad)


def test_url_parts_rules_and_reputation(spark):
    urls = ["HTTP://WWW.Example.ORG/es/a?b#c", "http://example.org/en/12", "http://a.example.org/x", "https://b.com/de/1", "http://b.com#x/y",
            None, "no scheme", "x://h?u=http://z/", "http://notexample.org.evil/es/"]
    urls += ["http://bad.shop.net/"] * 40 + ["http://good.shop.net/"] * 40 + ["http://new.shop.net/", "http://one.other.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = [(n, int("bad" in u)) for n, u in enumerate(urls) if u and re.search("(bad|good)[.]shop", u)] + [(9, 1), (len(urls) - 1, 1), (None, 1), (3, None)]
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, spark.createDataFrame(labels, "page_id long, bad int")).collect()}
    assert len(rows) == len(urls)
    assert [(rows[n].host, rows[n].path) for n in range(8)] == [
        ("www.example.org", "/es/a"), ("example.org", "/en/12"), ("a.example.org", "/x"), ("b.com", "/de/1"), ("b.com", ""), ("", ""), ("", ""), ("h", "")]
    assert [rows[n].rule for n in range(5)] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", None] and rows[8].rule is None
    assert rows[10].verdict == "block" and rows[60].verdict == "allow"
    assert rows[len(urls) - 2].verdict == rows[len(urls) - 1].verdict == "allow", "one bad page or a mixed domain is no proof"
    none = url_filter.judge_urls(pages, spark.createDataFrame([], "page_id long, bad int"))
    assert {r.verdict for r in none.where("rule is null").collect()} == {"allow"}


def test_passages_with_edits_are_found(spark, docs, prose):
    rng = random.Random(3)
    passages = {n: prose(500 + n, 2) for n in range(12)}
    rows = []
    for n, passage in passages.items():
        chars = list(passage)
        for _ in range(len(chars) // 12):
            chars[rng.randrange(len(chars))] = rng.choice("xyz")
        rows.append((1000 + n, prose(n) + "\n" + "".join(chars).upper() + ("\n" + prose(n + 50)) * (n % 2)))
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    benchmark = spark.createDataFrame([*passages.items(), (50, None), (51, ""), (52, "short"), (None, "x" * 50)], "item_id long, text string")
    found = decontaminate.find_passages(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1000 + n, n) for n in passages}
    assert {r.doc_id for r in decontaminate.drop_contaminated(table, benchmark).collect()} == {r.doc_id for r in docs.collect()}
    assert decontaminate.find_passages(table, benchmark.limit(0)).count() == decontaminate.find_passages(table.limit(0), benchmark).count() == 0


def fewest_edits(passage, text):
    """Edit distance of ``passage`` to the closest stretch of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage):
        above, row = row, [i + 1]
        for j, b in enumerate(text):
            row.append(min(above[j] + (a != b), above[j + 1] + 1, row[j] + 1))
    return min(row)


def test_alignments_match_edit_distances(prose):
    rng = random.Random(8)
    pairs = []
    for n in range(30):
        passage = prose(n, 1)[:60]
        edited = list(passage)
        for _ in range(rng.randrange(9)):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randrange(2)] = rng.choice(["", "x", "yz"])
        pairs.append((passage, prose(n + 90, 1)[: rng.randrange(6, 9)] + "".join(edited) + prose(n + 50, 1)[: rng.randrange(9)]))
    codes = [[decontaminate.code_points(side) for side in sides] for sides in zip(*pairs)]
    edits, ends = decontaminate.align(*codes, np.full(len(pairs), 6))
    for (passage, text), found, end in zip(pairs, edits, ends):
        exact = fewest_edits(passage, text)
        assert found == exact if exact <= 6 else found > 6
        assert exact > 6 or fewest_edits(passage, text[:end]) == exact


def test_passages_with_one_opening_stay_apart(prose):
    opening = "Read the following passage carefully and then answer the question: "
    index = decontaminate.PassageIndex([(n, opening + prose(n, 1)) for n in range(100)], decontaminate.Q, decontaminate.EDIT_RATE)
    text = decontaminate.plain((opening + "why? ") * 30 + opening + prose(7, 1) + " " + opening * 3)
    assert {item for item, *_ in index.matches(text)} == {7}
    assert {item for item, *_ in index.matches(decontaminate.plain(opening + prose(9, 1))[3:])} == {9}


def test_passages_across_piece_bounds(prose):
    index_text = prose(1, 2)
    index = decontaminate.PassageIndex([(7, index_text)], decontaminate.Q, decontaminate.EDIT_RATE)
    text = decontaminate.plain(prose(2) + "\n" + index_text + "\n" + prose(3))
    assert {m[0] for m in index.matches(text)} == {7} and not index.matches(decontaminate.plain(prose(4)))


def test_licences_that_follow_each_other_and_wrapped_lines(spark):
    # Made up from the wording of public licences.
    bsd = ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
           "Redistributions of source code must retain the above copyright notice.",
           "Redistributions in binary form must reproduce the above copyright notice.",
           "Neither the name of the holder may be used to endorse or promote products.",
           "This software is provided by the copyright holders and contributors as is."]
    two, three = "\n".join(bsd[:3] + bsd[4:]), "\n".join(bsd)
    texts = {1: f"{two}\n\n{three}", 2: f"{three}\n\n{two}", 3: "# Released into the public\n# domain by its author.",
             4: "This is free and unencumbered software released into the\npublic domain.", 5: "SPDX-License-Identifier: MIT\n\n" * 300}
    found = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    names = {n: [r.license for r in found if r.doc_id == n] for n in texts}
    assert names == {1: ["BSD-2-Clause", "BSD-3-Clause"], 2: ["BSD-3-Clause", "BSD-2-Clause"], 3: ["Public-Domain"], 4: ["Unlicense"], 5: ["MIT"] * 300}


def test_licences_from_sentences_in_order(spark, docs):
    # Made up from the wording of public licences.
    mit = ('Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software.\nThe above copyright notice and this '
           'permission notice shall be included in all copies.\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.')
    texts = {1: mit, 2: "# SPDX-License-Identifier: Apache-2.0\nx = 1", 3: "It is licensed under the GNU Lesser General Public License, version 3.",
             4: "A driving licence and permission to land.", 5: "Licensed under CC BY-NC 4.0. Released under the MIT License.", 6: "\n".join(reversed(mit.split(".\n")))}
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(1000 + k, v) for k, v in texts.items()], "doc_id long, text string"))
    found = sorted((r.doc_id - 1000, r.license) for r in licenses.scan_licenses(table).collect())
    assert found == [(1, "MIT"), (2, "APACHE-2.0"), (3, "LGPL-3"), (5, "CC-BY-NC-4.0"), (5, "MIT"), (6, "MIT")]
    whole = licenses.apply_rules(licenses.recognise(mit))
    assert whole[0]["sentences"] == ["mit-grant", "mit-notice", "mit-warranty"]
