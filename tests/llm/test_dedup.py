"""Near duplicates by fingerprint and by line, against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from cropwater.llm import components, line_dedup, simhash
from cropwater.llm.components import connected_components
from cropwater.llm.tables import bucket_cells, stored


def components_of(nodes, linked):
    """Smallest member of each component, by comparing all pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-1000, 1000), 300)
    edges = list(zip(ids[:100], ids[1:100])) + [(ids[150], other) for other in ids[151:220]] + [(ids[250], ids[250])]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    links = set(edges)
    want = components_of(ids[:100] + ids[150:220], lambda a, b: (a, b) in links or (b, a) in links)
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_chains_and_stars_take_few_rounds(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(components, "stored", lambda df, name: (tables.append(name), stored(df, name))[1])
    for edges, rounds in (("id a, id + 1 b", 10), ("200L a, id b", 2)):
        tables.clear()
        assert {r.component for r in connected_components(spark.range(400).selectExpr(*edges.split(", "))).collect()} == {0}
        assert tables.count("moves") <= rounds


def test_large_buckets_are_split_and_every_pair_meets(spark):
    members = spark.createDataFrame([(1, n) for n in range(57)] + [(2, 5)], "key int, member long")
    cells = {}
    for row in bucket_cells(members, ["key"], members.member, size=10).collect():
        cells.setdefault((row.key, row.cell_a, row.cell_b), set()).add(row.member)
    assert max(map(len, cells.values())) < 57
    assert {(a, b) for c in cells.values() for a in c for b in c} >= {(a, b) for a in range(57) for b in range(57)}
    assert all(key == 1 for key, _, _ in cells)


def test_fingerprint_counts_shingle_bits():
    text = "A\tb c\x0bD a b c"
    shingles = [b"a b c", b"b c d", b"c d a", b"d a b", b"a b c"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % 2**64 == want
    assert simhash.fingerprint("x Y") % 2**64 == xxhash.xxh64_intdigest(b"x y", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("blocks", [4, 6])
def test_fingerprint_links_miss_no_close_pair(spark, blocks):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = {b ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(12)}
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3, blocks)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = components_of(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    assert got == {n: c for n, c in want.items() if sum(c == other for other in want.values()) > 1}


def test_near_duplicate_groups_and_their_survivors(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    group = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert group[20] == 1 and group[22] == group[23] == group[24] == 22 and group[0] == 0
    kept = simhash.drop_near_duplicates(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert ids.count(26) == 1 and ids.count(None) == 2 and 20 not in ids and 23 not in ids and {1, 22, 0} <= set(ids)
    assert simhash.near_duplicates(docs.limit(0)).count() == simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_duplicate_lines_match_all_pairs(spark, prose):
    rng = random.Random(4)
    texts = {}
    for n in range(40):
        lines = prose(n).split("\n")
        if n % 3 == 0:
            at = rng.randrange(len(lines[0]) - 3)
            lines[0] = texts[n - 1][0][:at] + "xy" + texts[n - 1][0][at + 1 :] if n else lines[0]
        lines[-1] = rng.choice(["Same line.", "  same LINE. ", "", "Ab."])
        texts[n] = lines
    firsts, shingles = {}, {}
    for n, lines in texts.items():
        for i, line in enumerate(map(line_dedup.normal, lines)):
            if line:
                firsts.setdefault(line, (n, i))
                shingles[n, i] = {line[k : k + 8] for k in range(len(line) - 7)}
    similar = lambda a, b: len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]) and bool(shingles[a])
    keeper = components_of(list(firsts.values()), similar)
    want = {}
    for n, lines in texts.items():
        for i, line in enumerate(map(line_dedup.normal, lines)):
            if line and keeper[firsts[line]] != (n, i):
                want.setdefault(n, []).append(i)
    table = spark.createDataFrame([(n, "\n".join(lines)) for n, lines in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.dropped for r in line_dedup.duplicate_lines(table).collect()} == want


def test_lines_of_odd_documents(docs, prose):
    rows = {(r.doc.doc_id, r.clean_text): r for r in line_dedup.without_duplicate_lines(docs).collect()}
    texts = {i: t for i, t in rows}
    assert texts[1] == prose(1) and texts[20].strip() == "" and texts[22] is None and texts[24] == " \n\t\n" and texts[27] == ""
    kept = line_dedup.drop_duplicate_lines(docs)
    assert kept.columns == docs.columns and {20, 27}.isdisjoint(r.doc_id for r in kept.collect())
    assert line_dedup.without_duplicate_lines(docs.limit(0)).count() == 0


def test_long_lines_have_the_bands_of_their_whole(prose):
    line = prose(1, 4000).replace("\n", " ")
    numbers, keys = line_dedup.band_keys([line, "short", line + " and a little more"])
    assert numbers.tolist() == [0, 2] and (keys[0] == keys[1]).mean() > 0.5
