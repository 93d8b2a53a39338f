"""Operators on embeddings against brute force, with odd rows among the vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropwater.llm import embedding_dedup, hard_negatives, whitening

SCHEMA = "vec_id long, label int, embedding array<float>, node string, high int, rank int"


def table(spark, rows):
    return spark.createDataFrame([(i, label, None if v is None else [None if c is None else float(c) for c in v], "x", 1, 2)
                                  for i, label, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Groups of vectors around the wanted cosine, single ones, copies and scaled copies."""
    rng = np.random.default_rng(3)
    rows = []
    for n in range(700):
        if n % 3:
            v = rows[rng.integers(max(0, n - 40), n)][2] + rng.normal(size=24) * rng.choice([0.01, 0.15, 0.2, 0.3])
        else:
            v = rng.normal(size=24)
        rows.append((n * 3, int(n % 50 > 20), np.float32(v)))
    return rows + [(5001, 0, rows[0][2]), (5002, 1, rows[0][2]), (5003, 0, rows[0][2] * 4), (5004, 0, rows[0][2])]


ODD = [(9000, 0, None), (9001, 0, []), (9002, None, [1] * 24), (9003, 0, [float("nan")] + [1] * 23), (9004, 1, [0] * 24),
       (9005, 1, [None] + [1] * 23), (9006, 0, [float("inf")] * 24), (9007, 0, [1, 2]), (9008, 0, [1, 2]), (None, 0, [1, 2])]


def links(rows, cosine):
    units = np.array([v / np.linalg.norm(np.float64(v)) for _, _, v in rows], np.float64)
    labels = np.array([label for _, label, _ in rows])
    linked = (units @ units.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    return linked


@pytest.mark.parametrize("bucket,block", [(2048, 1000), (2048, 60), (8, 1000), (8, 20)])
def test_links_match_all_pairs_however_buckets_are_cut(spark, vectors, monkeypatch, bucket, block):
    monkeypatch.setattr(embedding_dedup, "BUCKET", bucket)
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    linked = links(vectors, 0.98)
    group = np.array([i for i, _, _ in vectors])
    while (lower := np.minimum(group, np.where(linked, group, group.max()).min(axis=1))).tolist() != group.tolist():
        group = lower
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(table(spark, vectors)).collect()}
    assert len(got) == len(vectors)
    found, wanted = sum(r.n_links for r in got.values()), linked.sum()
    assert wanted > 500 and 0.99 * wanted <= found <= wanted
    if bucket > len(vectors):
        assert [got[i].n_links for i, _, _ in vectors] == linked.sum(axis=1).tolist()
        assert [got[i].component_id for i, _, _ in vectors] == group.tolist()
        assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_estimates_are_unbiased_and_keep_their_bounds():
    rng = np.random.default_rng(4)
    plan = embedding_dedup.Plan(0.9, 1, 0)
    errors, outside = [], 0
    for _ in range(30):
        base = rng.normal(size=64)
        close = np.vstack([base, 0.9 * base + np.sqrt(1 - 0.81) * np.linalg.norm(base) * embedding_dedup.unit(
            (r := rng.normal(size=(40, 64))) - np.outer(r @ base / (base @ base), base))])
        _, codes = embedding_dedup.encode(close, plan)
        products, error = embedding_dedup.estimates(codes, 64, plan.turns(64), 0.9)
        errors += list((products[0, 1:] - 0.9) / error[0, 1:])
        outside += (abs(errors[-1]) > embedding_dedup.CONFIDENCE)
    assert abs(np.mean(errors)) < 0.3 and 0.5 < np.std(errors) < 1.5 and outside == 0


def test_longer_keys_come_with_more_bands():
    few, many = embedding_dedup.plan_for(10**5), embedding_dedup.plan_for(10**9)
    assert many.width > few.width and many.bands > few.bands and embedding_dedup.plan_for(0).width == 0


def test_odd_vectors_link_with_nothing(spark, vectors):
    rows = embedding_dedup.near_duplicates(table(spark, vectors[:1] * 2 + ODD)).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows}
    assert len(rows) == 2 + len(ODD)
    assert all(got[i] == (0, i, True) for i in (*range(9000, 9007), None))
    assert got[9007] == (1, 9007, True) and got[9008] == (1, 9007, False) and got[0] == (1, 0, True)
    assert embedding_dedup.near_duplicates(table(spark, [])).count() == 0
    assert embedding_dedup.near_duplicates(table(spark, ODD[:1])).count() == 1


@pytest.mark.parametrize("spread", [1, 300, 10**9])
def test_bit_planes_give_exact_products(spread):
    rng = np.random.default_rng(5)
    x = rng.integers(-spread, spread, size=(333, 7)) + rng.integers(-(10**6), 10**6, size=7)
    sums, products = whitening.cross_products(x)
    exact = x.astype(object)
    assert (products == exact.T @ exact).all() and (sums == exact.sum(axis=0)).all()


def test_whitened_components_match_a_plain_fit(spark, vectors):
    left_out = [row for row in ODD if row[0] not in (9002, 9004)]  # a label isn't needed, and zero is a vector
    got = whitening.whiten(table(spark, vectors + left_out)).toPandas()
    x = np.floor(1024 * np.array([v for _, _, v in vectors], np.float64)).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    values, found = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 8 * n and (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    by_id = np.argsort([i for i, _, _ in vectors])
    for k in range(1, 9):
        one = got[got["component"] == k].sort_values("vec_id")
        want = ((x - sums / n) @ found[:, -k] / np.sqrt(values[-k]))[by_id]
        assert min(abs(one["whitened"] - want).max(), abs(one["whitened"] + want).max()) < 1e-9
        assert one["deviation"].astype(object).map(int).tolist() == ((n * x - sums) ** 2).sum(axis=1)[by_id].tolist()
        assert one["explained"].iloc[0] == pytest.approx(values[-k] / values.sum())


def test_whitening_without_spread_has_no_components(spark, vectors):
    for rows in ([], ODD[:1], vectors[:1], vectors[:1] * 3):
        assert whitening.whiten(table(spark, rows)).count() == 0
    line = whitening.whiten(table(spark, [(n, 0, [n, 2 * n, 5]) for n in range(9)])).collect()
    assert {r.component for r in line} == {1} and len(line) == 9


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 47), (130, 64, 201), (0, 64, 70)])
def test_strassen_products_are_exact(shape):
    rng = np.random.default_rng(6)
    for size in (300, 2**29):
        a, b = rng.integers(-size, size, size=shape[:2]), rng.integers(-size, size, size=shape[1:])
        assert (hard_negatives.strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("values", [1 << 21, 24 * 7])
def test_hard_negatives_match_a_full_sort(spark, vectors, monkeypatch, values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", values)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_TILE", 100)
    rows = [(i, label, np.round(v, 1)) for i, label, v in vectors]  # rounding makes ties
    rows += [(i + 1, 1 - label, v) for i, label, v in rows[:200]]
    x = np.floor(256 * np.array([v for _, _, v in rows], np.float64)).astype(np.int64)
    ids, labels = np.array([i for i, _, _ in rows]), np.array([label for _, label, _ in rows])
    want = set()
    for a in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [p for p in order if labels[p] == labels[a] and p != a][:5]:
            fits = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            want |= {(ids[a], ids[p], rank + 1, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:3])}
    got = hard_negatives.mine(table(spark, rows + rows[:5] + ODD), F.col("vec_id") % 50 == 0).collect()
    assert len(want) > 50 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_negatives_of_few_rows(spark):
    assert hard_negatives.mine(table(spark, ODD), F.lit(True)).count() == 0
    assert hard_negatives.mine(table(spark, []), F.lit(True)).count() == 0
