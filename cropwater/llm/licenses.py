"""Licences named in documents: sentences are recognised first, then sequences of them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Licence sentences by identifier, as patterns over normalised text: lower case, no quotes or markup, single
# spaces, no full stop at the end.  The first pattern that matches a sentence names it; groups become part of the name.
SENTENCES = (
    ("spdx", r"spdx-license-identifier: ?(?P<name>[a-z0-9.+-]+)"),
    ("apache-ref", r"licensed under (?:the )?apache (?:software )?license,? ?(?:version )?(?P<version>[12]\.[01])"),
    ("apache-compliance", r"you may not use this (?:file|work) except in compliance with the license"),
    ("apache-copy", r"you may obtain a copy of the license at"),
    ("apache-as-is", r"software distributed under the license is distributed on an as is basis"),
    ("mit-ref", r"(?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?mit licen[cs]e"),
    ("mit-grant", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("mit-warranty", r"the software is provided as is, without warranty of any kind"),
    ("bsd-grant", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-endorse", r"neither the name of .{1,120} may be used to endorse or promote products"),
    ("bsd-warranty", r"this software is provided by the copyright holders and contributors as is"),
    ("isc-grant", r"permission to use, copy, modify, and/?(?:or)? distribute this software for any purpose with or without fee"),
    ("gpl-ref", r"licensed under (?:the )?gnu (?P<kind>lesser |affero )?general public license,? ?(?:version |v)?(?P<version>[123](?:\.[01])?)?"),
    ("gpl-grant", r"you can redistribute it and/or modify it under the terms of the gnu (?P<kind>lesser |affero )?general public license"),
    ("gpl-later", r"either version (?P<version>[123](?:\.[01])?) of the license, or \(?at your option\)? any later version"),
    ("gpl-warranty", r"distributed in the hope that it will be useful, but without any warranty"),
    ("mpl-ref", r"subject to the terms of the mozilla public license,? ?v?\.? ?(?:version )?(?P<version>[12]\.[01])"),
    ("cc-ref", r"licensed under (?:a |the )?(?:cc|creative commons)[ -](?P<kind>by(?:-nc)?(?:-sa|-nd)?|zero|0)(?: |-)?(?P<version>[1-4]\.[05])?"),
    ("unlicense", r"free and unencumbered software released into the public domain"),
    ("zlib-warranty", r"this software is provided as[ -]is, without any express or implied warranty"),
    ("zlib-altered", r"altered source versions must be plainly marked as such"),
    ("boost-ref", r"(?:distributed|licensed) under the boost software license,? version (?P<version>1\.0)"),
    ("boost-grant", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"),
    ("epl-ref", r"under the terms of the eclipse public license,? ?(?:-? ?v ?|version )?(?P<version>[12]\.0)"),
    ("public-domain", r"(?:released|dedicated|placed) (?:in|to|into) the public domain"),
)

# Licences by the sentences that make them up, in this order.  Longer rules come first.
# {braces} take what the last of the sentences matched.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-warranty")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty")),
    ("Apache-{version}", ("apache-ref", "apache-compliance", "apache-copy", "apache-as-is")),
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("{kind}GPL-{version}-or-later", ("gpl-grant", "gpl-later", "gpl-warranty")),
    ("{kind}GPL-{version}-or-later", ("gpl-grant", "gpl-later")),
    ("ISC", ("isc-grant", "mit-warranty")),
    ("Zlib", ("zlib-warranty", "zlib-altered")),
    ("{name}", ("spdx",)),
    ("Apache-{version}", ("apache-ref",)),
    ("MIT", ("mit-ref",)),
    ("MIT", ("mit-grant",)),
    ("BSD", ("bsd-grant",)),
    ("ISC", ("isc-grant",)),
    ("{kind}GPL-{version}", ("gpl-ref",)),
    ("{kind}GPL", ("gpl-grant",)),
    ("MPL-{version}", ("mpl-ref",)),
    ("CC-{kind}-{version}", ("cc-ref",)),
    ("BSL-{version}", ("boost-ref",)),
    ("BSL-1.0", ("boost-grant",)),
    ("EPL-{version}", ("epl-ref",)),
    ("Unlicense", ("unlicense",)),
    ("Public-Domain", ("public-domain",)),
)
KINDS = {"lesser ": "L", "affero ": "A"}
# Every licence sentence holds one of these, so that other texts need no further look.
# Words may be apart by line ends and comment marks.
TELLING = r"(?i)licen[cs]e|permission|redistribution|copyright|warranty|public[^a-z]+domain"
# Sentences that open a licence text.
OPENING = {sentences[0] for _, sentences in RULES}

RECOGNISE = re.compile("|".join(f"(?P<s{i}>{re.sub(r'[(][?]P<[a-z]+>', '(', p)})" for i, (_, p) in enumerate(SENTENCES)))
PATTERNS = [re.compile(pattern) for _, pattern in SENTENCES]
SENTENCE_END = re.compile(r"(?<=[.;!?])\s+(?=[A-Z(*#/-])|\n\s*[-*#/]*\s*\n")
NOISE = re.compile(r"[\"'`“”‘’]|^\s*(?://+|#+|\*+|/\*+|--)|\*/", re.M)
FOUND = "array<struct<license: string, sentences: array<string>, start: int, end: int>>"


def recognise(text: str) -> list[tuple[str, dict, int, int]]:
    """The licence sentences of a text in order: identifier, what it names, start and end."""
    found, start = [], 0
    ends = [(m.start(), m.end()) for m in SENTENCE_END.finditer(text)] + [(len(text), len(text))]
    for end, following in ends:
        sentence = " ".join(NOISE.sub(" ", text[start:end]).lower().split()).replace(" ,", ",")
        for match in RECOGNISE.finditer(sentence):
            number = int(match.lastgroup[1:]) if match.lastgroup else 0
            named = PATTERNS[number].match(sentence, match.start())
            found.append((SENTENCES[number][0], {k: v for k, v in named.groupdict().items() if v}, start, end))
        start = following
    return found


def matching(sentences: list[tuple[str, dict, int, int]], order: tuple[str, ...]) -> list[tuple[str, dict, int, int]]:
    """The first sentences of the kinds in ``order``, one after the other; empty if any is missing."""
    left = iter(sentences)
    found = [next((sentence for sentence in left if sentence[0] == wanted), None) for wanted in order]
    return [] if None in found else found


def apply_rules(sentences: list[tuple[str, dict, int, int]]) -> list[dict]:
    """Match the sentences of each licence text against the rules.

    A text runs from a sentence that can open a licence to the next one, so
    licences that follow each other don't share sentences.  The first rule that
    fits names the licence.
    """
    openings = [n for n, sentence in enumerate(sentences) if sentence[0] in OPENING]
    licenses = []
    for start, end in zip(openings, [*openings[1:], len(sentences)]):
        for name, order in RULES:
            parts = matching(sentences[start:end], order) if order[0] == sentences[start][0] else []
            if parts:
                values = {k: v for _, named, _, _ in parts for k, v in named.items()}
                kind = KINDS.get(values.get("kind", ""), values.get("kind", "").upper())
                full = name.format(name=values.get("name", "").upper(), kind=kind, version=values.get("version", ""))
                licenses.append({"license": full.rstrip("-"), "sentences": list(order), "start": parts[0][2], "end": parts[-1][3]})
                break
    return licenses


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Every licence that a document names or holds.

    Returns ``doc_id``, ``license``, ``sentences`` (the identifiers that led to
    it) and ``start`` and ``end`` of the sentences in the text (characters).
    Documents without a licence, null and empty texts have no row; a text that
    names a licence twice has two rows, and repeated rows are reported as often
    as they come.
    """

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([apply_rules(recognise(text)) for text in texts])

    return (docs.select("doc_id", "text").where(F.col("text").rlike(TELLING))
            .select("doc_id", F.explode(scan("text")).alias("found")).select("doc_id", "found.*"))
