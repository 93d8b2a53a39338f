"""AOI ingest on features made up for the test, and the tile layout round trip."""

from __future__ import annotations

import pytest
from cropwater.sources.ingest import clean_aoi_shapes
from cropwater.sources.schemas import AOI_SHAPES


def _ring(points):
    return [{"lon": float(a), "lat": float(b)} for a, b in points]


OPEN = _ring([(0, 0), (1, 0), (1, 1)])
CLOSED = _ring([(0, 0), (1, 0), (1, 1), (0, 0)])
FEATURES = [
    (1, 1, "  Ölfeld Nord \t", "G", None, [OPEN]),
    (2, 1, "closed", "G", None, [CLOSED, _ring([(0.2, 0.1), (0.5, 0.1), (0.5, 0.4)])]),
    (3, 2, "two points", "G", None, [_ring([(0, 0), (1, 1), (0, 0)])]),
    (4, 2, "bad latitude", "G", None, [_ring([(0, 0), (1, 0), (1, 95)])]),
    (5, 3, "nan", "G", None, [_ring([(0, 0), (float("nan"), 0), (1, 1)])]),
]


def test_aoi_ingest_closes_rings_and_quarantines(spark):
    clean, quarantine = clean_aoi_shapes(spark.createDataFrame(FEATURES, AOI_SHAPES))
    rows = {r["feature_id"]: r for r in clean.collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["aoi_name"] == "Ölfeld Nord"
    assert [(p["lon"], p["lat"]) for p in rows[1]["rings"][0]] == [(0, 0), (1, 0), (1, 1), (0, 0)]
    assert rows[1]["n_points"] == 4
    assert rows[2]["rings"][0] == rows[2]["rings"][0][:4] and len(rows[2]["rings"][0]) == 4
    assert rows[2]["n_points"] == 8
    reasons = {r["feature_id"]: r["reason"] for r in quarantine.collect()}
    assert set(reasons) == {3, 4, 5} and all(reasons.values())


def test_resampled_cells_take_the_native_cell_under_their_centre(spark, small):
    from cropwater import jobs
    from cropwater.sources.tables import read_table

    out = jobs.resample_trend_map(spark, small)
    grids = {r["grid_id"]: r for r in read_table(spark, small, "grids").collect()}
    tmap = {(r["aoi_id"], r["grid_id"], r["variable"], r["x"], r["y"]): r for r in
            jobs.trend_map(spark, small).collect()}
    rows = out.collect()
    assert rows
    for r in rows:
        g = grids[r["grid_id"]]
        assert g["lon0"] + r["x"] * g["dx"] <= r["lon"] < g["lon0"] + (r["x"] + 1) * g["dx"]
        assert g["lat0"] + (r["y"] + 1) * g["dy"] < r["lat"] <= g["lat0"] + r["y"] * g["dy"]
        native = tmap[(r["aoi_id"], r["grid_id"], r["variable"], r["x"], r["y"])]
        assert r["insignificant"] == native["insignificant"]
        # Two runs may add up in different orders.
        for column in ("trend_pct", "p_value"):
            assert r[column] == (native[column] if native[column] is None else pytest.approx(native[column]))
    assert len({(r["aoi_id"], r["grid_id"], r["variable"], r["tx"], r["ty"]) for r in rows}) == len(rows)
    assert {(r["aoi_id"], r["grid_id"], r["variable"], r["x"], r["y"]) for r in rows} == set(tmap)
