"""Polygons made up for the tests: rasterization and union areas against brute force."""

from __future__ import annotations

import math

import pytest

from cropwater.functions.geo import EARTH_RADIUS_M
from cropwater.operators.area import column_sides, zone_area
from cropwater.operators.zones import rasterize_features, rasterize_zones, ring_crossings
from cropwater.sources.schemas import AOI_SHAPES, GRIDS

GRID = ("G", "L2", 10.0, 5.0, 0.1, -0.1, 40, 30, 100.0, "EPSG:4326")


def _ring(points):
    return [{"lon": a, "lat": b} for a, b in points]


def _rect(lon1, lat1, lon2, lat2):
    return _ring([(lon1, lat1), (lon2, lat1), (lon2, lat2), (lon1, lat2)])


def _star(cx, cy, r1, r2, k=5):
    pts = []
    for i in range(2 * k):
        r = r1 if i % 2 == 0 else r2
        a = math.pi * i / k
        pts.append((cx + r * math.cos(a), cy + r * math.sin(a)))
    return _ring(pts)


FEATURES = [
    (1, 10, "square with hole", "G", None, [_rect(10.2, 4.8, 11.4, 3.6), _rect(10.55, 4.45, 10.95, 4.05)]),
    (2, 10, "overlapping square", "G", None, [_rect(11.0, 4.2, 11.8, 3.3)]),
    (3, 20, "star", "G", {"crop": " Maize "}, [_star(12.5, 3.0, 1.0, 0.4)]),
    (4, 30, "past the edge", "G", None, [_rect(13.5, 2.5, 15.0, 1.0)]),
    (5, 40, "holes that overlap and reach outside", "G", None,
     [_star(11.5, 3.5, 1.4, 0.9, 7), _rect(11.0, 3.9, 11.6, 3.4), _rect(11.3, 3.6, 11.9, 3.1), _rect(12.4, 3.8, 13.2, 3.2)]),
    (6, 50, "corners on cell centres", "G", None, [_rect(10.25, 4.75, 10.95, 4.05)]),
    (7, 60, "crosses itself", "G", None, [_ring([(10.3, 2.9), (12.1, 1.1), (12.1, 2.9), (10.3, 1.1)])]),
]


def _inside(ring, x, y):
    hit = False
    n = len(ring)
    for i in range(n):
        a, b = ring[i], ring[(i + 1) % n]
        if (a["lat"] > y) != (b["lat"] > y):
            cross = a["lon"] + (y - a["lat"]) * (b["lon"] - a["lon"]) / (b["lat"] - a["lat"])
            if x < cross:
                hit = not hit
    return hit


def _brute_force():
    _, _, lon0, lat0, dx, dy, ncols, nrows, *_ = GRID
    cells = set()
    for fid, aoi, _, _, _, rings in FEATURES:
        for x in range(ncols):
            for y in range(nrows):
                px, py = lon0 + (x + 0.5) * dx, lat0 + (y + 0.5) * dy
                if _inside(rings[0], px, py) and not any(_inside(h, px, py) for h in rings[1:]):
                    cells.add((aoi, x, y))
    return cells


@pytest.fixture(scope="module")
def shapes(spark):
    grids = spark.createDataFrame([GRID], GRIDS)
    feats = spark.createDataFrame(FEATURES, AOI_SHAPES)
    return feats, grids


def test_rasterize_matches_brute_force(shapes):
    feats, grids = shapes
    got = {(r["aoi_id"], r["x"], r["y"]) for r in rasterize_zones(feats, grids).collect()}
    assert got == _brute_force()


def test_overlapping_features_count_once(shapes):
    feats, grids = shapes
    zones = rasterize_zones(feats, grids)
    assert zones.count() == zones.distinct().count()
    per_feature = rasterize_features(feats, grids).where("aoi_id = 10").count()
    assert zones.where("aoi_id = 10").count() < per_feature


def test_edges_go_only_to_the_rows_that_they_cross(spark):
    """A long coastline made up of short edges crosses each row a few times."""
    points = [(20 + 3 * math.sin(n / 900), 50 - n * 0.001) for n in range(20000)] + [(40.0, 30.0), (40.0, 50.0)]
    grids = spark.createDataFrame([("G", "L2", 10.0, 50.0, 0.1, -0.01, 400, 2000, 100.0, "EPSG:4326")], GRIDS)
    shape = spark.createDataFrame([(1, 1, "coast", "G", None, [_ring(points)])], AOI_SHAPES)
    assert ring_crossings(shape, grids).count() == 2 * 2000
    assert {r["n"] for r in rasterize_features(shape, grids).groupBy("y").count().selectExpr("count > 150 AS n").collect()} == {True}


def _rect_area(lon1, lat1, lon2, lat2):
    return EARTH_RADIUS_M ** 2 * math.radians(abs(lon2 - lon1)) * abs(
        math.sin(math.radians(lat2)) - math.sin(math.radians(lat1)))


def test_union_area_of_rectangles(shapes):
    feats, _ = shapes
    areas = {r["aoi_id"]: r["area_m2"] for r in zone_area(feats).collect()}
    outer = _rect_area(10.2, 4.8, 11.4, 3.6)
    hole = _rect_area(10.55, 4.45, 10.95, 4.05)
    second = _rect_area(11.0, 4.2, 11.8, 3.3)
    overlap = _rect_area(11.0, 4.2, 11.4, 3.6)
    assert areas[10] == pytest.approx(outer - hole + second - overlap, rel=1e-9)
    assert areas[30] == pytest.approx(_rect_area(13.5, 2.5, 15.0, 1.0), rel=1e-9)


def test_identical_copies_do_not_double_area(spark):
    ring = [_rect(0.0, 1.0, 1.0, 0.0)]
    feats = spark.createDataFrame([(1, 7, "a", "G", None, ring), (2, 7, "b", "G", None, ring)], AOI_SHAPES)
    area = zone_area(feats).collect()[0]["area_m2"]
    assert area == pytest.approx(_rect_area(0.0, 1.0, 1.0, 0.0), rel=1e-9)


def test_area_of_circles_with_unrounded_coordinates(spark):
    """Latitudes of a computed circle can differ in the last bit only."""
    rows, radius = [], 0.01
    for n in range(5):
        x, y = 30.1 + n + 0.0123456789 * n, 10.2 + 0.0987654321 * n
        ring = [(x + radius * math.cos(2 * math.pi * i / 36), y + radius * math.sin(2 * math.pi * i / 36)) for i in range(36)]
        rows += [(2 * n, n, [[*ring, ring[0]]]), (2 * n + 1, n, [[*ring, ring[0]]])]
    shapes = spark.createDataFrame(rows, "feature_id long, aoi_id long, rings array<array<struct<lon: double, lat: double>>>")
    polygon = 18 * math.sin(2 * math.pi / 36) * math.radians(radius) ** 2 * EARTH_RADIUS_M**2
    for row in zone_area(shapes).collect():
        assert row.area_m2 == pytest.approx(polygon * math.cos(math.radians(10.2 + 0.0987654321 * row.aoi_id)), rel=1e-4)


def _scan_line_area(features, lines=4000):
    """Area by many scan lines, with each line's covered stretches merged."""
    lats = [p["lat"] for f in features for p in f[5][0]]
    low, step, total = min(lats), (max(lats) - min(lats)) / lines, 0.0
    for n in range(lines):
        lat, covered = low + (n + 0.5) * step, []
        for *_, rings in features:
            cuts = sorted(a["lon"] + (lat - a["lat"]) * (b["lon"] - a["lon"]) / (b["lat"] - a["lat"])
                          for ring in rings for a, b in zip(ring, ring[1:] + ring[:1]) if (a["lat"] > lat) != (b["lat"] > lat))
            covered += [(a, b) for a, b in zip(cuts, cuts[1:])
                        if _inside(rings[0], (a + b) / 2, lat) and not any(_inside(h, (a + b) / 2, lat) for h in rings[1:])]
        end = -math.inf
        for a, b in sorted(covered):
            total += max(0.0, b - max(a, end)) * step * math.cos(math.radians(lat))
            end = max(end, b)
    return total * math.radians(1) ** 2 * EARTH_RADIUS_M ** 2


def test_union_area_matches_scan_lines(shapes):
    """Stars, overlapping holes and outlines that cross themselves, spread over many columns."""
    feats, _ = shapes
    areas = {r["aoi_id"]: r["area_m2"] for r in zone_area(feats).collect()}
    for aoi in {f[1] for f in FEATURES}:
        assert areas[aoi] == pytest.approx(_scan_line_area([f for f in FEATURES if f[1] == aoi]), rel=2e-3)


def test_sides_grow_with_the_outline(spark):
    """Each edge goes to the columns that it crosses, and a border is closed once per crossing stretch."""
    count = lambda n: column_sides(spark.createDataFrame(
        [(1, 1, "disc", "G", None, [[{"lon": 10 + math.cos(2 * math.pi * i / n), "lat": 5 + math.sin(2 * math.pi * i / n)}
                                     for i in range(n)]])], AOI_SHAPES), "aoi_id").count()
    assert count(8000) < 2.1 * count(4000)


def test_small_fields_keep_their_digits(spark):
    """Nearly level edges of small circles make thin slabs; a flat polygon this small gives the area in closed form."""
    radius, lat = 1e-4, 0.0
    ring = [{"lon": 30.01 + radius * math.cos(2 * math.pi * i / 36 + 1e-9), "lat": lat + radius * math.sin(2 * math.pi * i / 36 + 1e-9)}
            for i in range(36)]
    area = zone_area(spark.createDataFrame([(1, 1, "field", "G", None, [ring])], AOI_SHAPES)).collect()[0]["area_m2"]
    assert area == pytest.approx(18 * math.sin(2 * math.pi / 36) * math.radians(radius) ** 2 * EARTH_RADIUS_M ** 2, rel=1e-9)
