"""Hand-checkable cases for units, bounds and formulas, on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cropwater.functions.calendar import dekad_to_date
from cropwater.functions.geo import adaptive_factor
from cropwater.functions.stats import t_test_p_value
from cropwater.operators.cube import yearly_cube
from cropwater.operators.grid import grid_pairs
from cropwater.operators.landcover import landcover_mask
from cropwater.operators.seasons import season_totals
from cropwater.operators.trend import pixel_trend, series_regression, trend_histogram
from cropwater.operators.zonal import zonal_series

CELL = "grid_id string, x int, y int, year int"


def _yearly(spark, values, start=2009, variable="agbp"):
    rows = [("G", 0, 0, start + i, float(v) if v is not None else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"{CELL}, v double")
    cols = {c: (F.col("v") if c == variable else F.lit(None).cast("double")) for c in ["agbp", "et", "wp"]}
    return df.select("grid_id", "x", "y", "year", *[cols[c].alias(c) for c in ["agbp", "et", "wp"]])


def _period(spark, first=2009):
    return spark.createDataFrame([("G", 1, first, first + 8)], "grid_id string, n_rows int, first_year int, last_year int")


def test_pixel_trend_worked_example(spark):
    out = pixel_trend(_yearly(spark, [100, 110, 105, 125, 130]), _period(spark)) \
        .where("variable = 'AGBP'").collect()[0]
    assert out["n"] == 5
    assert out["slope"] == pytest.approx(7.5)
    assert out["trend_pct"] == pytest.approx(7.5)
    assert out["r"] == pytest.approx(0.916271, abs=1e-6)
    assert out["p_value"] == pytest.approx(0.028716, abs=1e-6)


def test_baseline_is_first_collection_year_even_if_missing(spark):
    out = pixel_trend(_yearly(spark, [None, 110, 105, 125, 130]), _period(spark)) \
        .where("variable = 'AGBP'").collect()[0]
    assert out["baseline"] is None and out["trend_pct"] is None and out["n"] == 4


def test_short_and_constant_series_have_no_p(spark):
    two = pixel_trend(_yearly(spark, [1, 2]), _period(spark)).where("variable = 'AGBP'").collect()[0]
    assert two["slope"] == pytest.approx(1.0) and two["r"] is None and two["p_value"] is None
    flat = pixel_trend(_yearly(spark, [5, 5, 5, 5]), _period(spark)).where("variable = 'AGBP'").collect()[0]
    assert flat["r"] is None and flat["p_value"] is None


def _t_p_numeric(r: float, n: int) -> float:
    """Two-sided p of r by integrating Student's t density numerically."""
    df = n - 2
    t = abs(r) * math.sqrt(df / (1 - r * r))
    c = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2))
    # substitution u = atan(x) keeps the tail integral finite
    u = np.linspace(math.atan(t), math.pi / 2, 200001)
    x = np.tan(u)
    f = c * (1 + x * x / df) ** (-(df + 1) / 2) / np.cos(u) ** 2
    f[-1] = 0.0 if df > 1 else c
    return float(2 * np.trapezoid(f, u))


@pytest.mark.parametrize("n", [3, 4, 5, 6, 7, 9, 12, 25])
@pytest.mark.parametrize("r", [0.05, 0.3, 0.7, 0.95])
def test_p_value_series_matches_integrated_density(spark, n, r):
    got = spark.range(1).select(t_test_p_value(F.lit(r), F.lit(n)).alias("p")).collect()[0]["p"]
    assert got == pytest.approx(_t_p_numeric(r, n), abs=1e-6)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(1, 1e4), min_size=3, max_size=9), st.floats(0.01, 1000))
def test_scaling_leaves_relative_trend_r_and_p_unchanged(spark, values, factor):
    a = pixel_trend(_yearly(spark, values), _period(spark)).where("variable = 'AGBP'").collect()[0]
    b = pixel_trend(_yearly(spark, [v * factor for v in values]), _period(spark)) \
        .where("variable = 'AGBP'").collect()[0]
    for col in ["trend_pct", "r", "p_value"]:
        if a[col] is None:
            assert b[col] is None or abs(b[col]) < 1e-6
        else:
            assert b[col] == pytest.approx(a[col], rel=1e-6, abs=1e-6)


def test_histogram_worked_example(spark):
    tmap = spark.createDataFrame([(1, "AGBP", v) for v in [-3.2, 0.5, 4.1, 10.0]],
                                 "aoi_id bigint, variable string, trend_pct double")
    area = spark.createDataFrame([(1, 2.0)], "aoi_id bigint, mean_cell_ha double")
    rows = sorted(trend_histogram(tmap, area).collect(), key=lambda r: r["bin"])
    assert len(rows) == 20
    hits = {r["centre"]: r["pixels"] for r in rows if r["pixels"]}
    assert sorted(hits) == pytest.approx([-3.5, 0.5, 4.5, 9.5])
    assert set(hits.values()) == {1}
    assert sum(r["pixels"] for r in rows) == 4
    assert all(r["area_ha"] == pytest.approx(2.0 * r["pixels"]) for r in rows)
    assert {r["direction"] for r in rows if r["centre"] < 0} == {"falling"}


def test_histogram_empty_when_range_collapses(spark):
    tmap = spark.createDataFrame([(1, "AGBP", 10.0), (1, "AGBP", 10.0)],
                                 "aoi_id bigint, variable string, trend_pct double")
    area = spark.createDataFrame([(1, 2.0)], "aoi_id bigint, mean_cell_ha double")
    assert trend_histogram(tmap, area).count() == 0


def test_yearly_wp_is_ratio_of_sums(spark):
    cube = spark.createDataFrame(
        [("G", 0, 0, 2013, 1, 6000.0, 1.5, 400.0, None, None, 9000.0),
         ("G", 0, 0, 2013, 2, 3000.0, 1.0, 300.0, None, None, 9000.0)],
        "grid_id string, x int, y int, year int, season int, agbp double, wp double, et double, "
        "p double, et0 double, area_m2 double")
    row = yearly_cube(cube, _period(spark, 2009)).collect()[0]
    assert row["wp"] == pytest.approx(1.285714, abs=1e-6)
    assert row["area_m2"] == pytest.approx(9000.0)


def test_p95_interpolates_linearly(spark):
    cube = spark.createDataFrame([("G", i, 0, 2013, 1, float(i + 1)) for i in range(4)],
                                 "grid_id string, x int, y int, year int, season int, agbp double")
    for c in ["wp", "et", "p", "et0", "area_m2"]:
        cube = cube.withColumn(c, F.lit(None).cast("double"))
    cells = spark.createDataFrame([(1, "G", i, 0) for i in range(4)], "aoi_id bigint, grid_id string, x int, y int")
    row = zonal_series(cube, cells).collect()[0]
    assert row["agbp_p95"] == pytest.approx(3.85)
    assert row["wp_p95"] is None and row["area_m2_sum"] is None


def test_dekad_index_steps_exactly_ten_days(spark):
    row = spark.range(1).select(dekad_to_date(F.lit(2014), F.lit(37)).alias("d"),
                                dekad_to_date(F.lit(2014), F.lit(1)).alias("first")).collect()[0]
    assert row["d"] == dt.date(2013, 12, 27)
    assert row["first"] == dt.date(2013, 1, 1)


@pytest.mark.parametrize("area, factor", [(10_000.0, 0.1), (312_525_000.0, 0.55), (1e10, 1.0)])
def test_adaptive_factor(spark, area, factor):
    got = spark.range(1).select(adaptive_factor(F.lit(area)).alias("f")).collect()[0]["f"]
    assert got == pytest.approx(factor)


def test_mask_keeps_the_listed_classes_of_the_earliest_image(spark):
    day = dt.date
    rows = [("G", x, 0, day(2013, 1, 1), value) for x, value in enumerate([20, 41, 42, 43, 0, None])]
    rows += [("G", 0, 0, day(2013, 7, 1), 41), ("G", 3, 0, day(2012, 1, 1), 41), ("G", 5, 0, day(2013, 7, 1), 41)]
    cover = spark.createDataFrame(rows, "grid_id string, x int, y int, day date, value int")
    cells = lambda *classes: {r["x"]: r["class"] for r in landcover_mask(cover, classes).collect()}
    assert cells(42, 41, 42) == {1: 41, 2: 42}
    assert cells(20, 30) == {0: 20} and cells(43, 20, 41) == {0: 20, 1: 41, 3: 43}
    assert cells(0) == {}
    with pytest.raises(ValueError):
        landcover_mask(cover, [])


def test_series_regression_worked_example(spark):
    z = spark.createDataFrame([(1, 2009 + i, float(v), None, None) for i, v in enumerate([100, 110, 105, 125, 130])],
                              "aoi_id bigint, year int, agbp_mean double, et_mean double, wp_mean double")
    r = series_regression(z).collect()[0]
    assert r["slope"] == pytest.approx(7.5)
    assert r["r"] == pytest.approx(0.916271, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.028716, abs=1e-6)
    assert r["stderr"] == pytest.approx(1.892969, abs=1e-6)
    assert r["fit_before"] == pytest.approx(91.5)
    assert r["fit_after"] == pytest.approx(136.5)


def test_exact_quantile_without_buffering_matches_numpy(spark):
    from cropwater.functions.quantile import exact_quantiles
    rng = np.random.default_rng(7)
    groups = {
        1: rng.normal(100, 30, 5000).round(1),          # many ties after rounding
        2: np.full(3000, 4.25),                          # one value only
        3: rng.exponential(2.0, 1200),
        4: np.array([1.0, 2.0, 3.0, 4.0]),               # small group: min/max bounds
    }
    rows = [(g, float(v), float(v) * 2) for g, vals in groups.items() for v in vals]
    rows += [(4, None, None)]
    df = spark.createDataFrame(rows, "g int, a double, b double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], ["a", "b"], 0.95, accuracy=50).collect()}
    for g, vals in groups.items():
        assert got[g]["a_p95"] == pytest.approx(float(np.percentile(vals, 95)), rel=1e-12)
        assert got[g]["b_p95"] == pytest.approx(float(np.percentile(vals * 2, 95)), rel=1e-12)


def test_named_reducers_match_numpy(spark):
    from cropwater.operators.zonal import reduce_by
    rng = np.random.default_rng(3)
    vals = {g: rng.gamma(2.0, 50.0, n) for g, n in [(1, 700), (2, 5), (3, 1)]}
    rows = [(g, float(v)) for g, vs in vals.items() for v in vs] + [(2, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    spec = {"v": ["sum", "mean", "min", "max", "count", "median", "p95", "p10"]}
    got = {r["g"]: r for r in reduce_by(df, ["g"], spec).collect()}
    for g, vs in vals.items():
        r = got[g]
        assert r["v_sum"] == pytest.approx(vs.sum())
        assert r["v_mean"] == pytest.approx(vs.mean())
        assert (r["v_min"], r["v_max"], r["v_count"]) == (pytest.approx(vs.min()), pytest.approx(vs.max()), len(vs))
        for name, q in [("median", 50), ("p95", 95), ("p10", 10)]:
            assert r[f"v_{name}"] == pytest.approx(float(np.percentile(vs, q)), rel=1e-12)


def test_season_totals_take_the_latest_delivery_of_each_day(spark):
    """Days, corrections and windows are made up; one window starts and ends within ten days."""
    grids = spark.createDataFrame([("L2-A", "L2", 5, 1, 0.2), ("L1-A", "L1", 1, 1, 1.0)], "grid_id string, level string, n_cols int, n_rows int, dx double")
    grids = grids.selectExpr("*", "0D AS lon0", "1D AS lat0", "-dx AS dy")
    windows = spark.sql("""SELECT 'L2-A' AS grid_id, x, 0 AS y, 2010 AS year, 1 AS season, DATE(s) AS start_date, DATE(e) AS end_date
        FROM VALUES (0, '2010-01-03', '2010-01-07'), (1, '2010-01-01', '2010-02-20'), (2, '2010-01-05', '2010-01-06'), (9, '2010-01-01', '2010-02-20') t(x, s, e)""")
    daily = spark.sql("""SELECT 'L1-A' AS grid_id, 'P' AS variable, 0 AS x, 0 AS y, DATE_ADD(DATE'2010-01-01', CAST(id AS INT)) AS day,
        CAST(id AS DOUBLE) AS raw, TIMESTAMP'2010-03-01 00:00:00' AS loaded_at FROM RANGE(0, 60)""")
    corrected = daily.where("day = '2010-01-05'").selectExpr("* EXCEPT (raw, loaded_at)", "1000D AS raw", "TIMESTAMP'2010-04-01 00:00:00' AS loaded_at")
    totals = season_totals(windows, daily.unionByName(corrected).unionByName(daily), grid_pairs(grids), variables=["P"])
    found = {r["x"]: (r["total_mm"], r["n_days"]) for r in totals.collect()}
    assert found == {0: (pytest.approx(100.8), 3), 1: (pytest.approx((sum(range(1, 50)) - 4 + 1000) / 10), 49), 2: (None, 0), 9: (None, 0)}


def test_season_totals_before_a_moment_come_from_the_same_pass(spark):
    """Days and deliveries are made up: one day is corrected and one arrives after the moment."""
    grids = spark.createDataFrame([("L2-A", "L2", 1, 1, 1.0), ("L1-A", "L1", 1, 1, 1.0)], "grid_id string, level string, n_cols int, n_rows int, dx double")
    pairs = grid_pairs(grids.selectExpr("*", "0D AS lon0", "1D AS lat0", "-dx AS dy"))
    windows = spark.sql("""SELECT 'L2-A' AS grid_id, 0 AS x, 0 AS y, year, 1 AS season, DATE(s) AS start_date, DATE(e) AS end_date
        FROM VALUES (2010, '2010-01-01', '2010-02-01'), (2011, '2010-02-01', '2010-03-01'), (2012, '2010-03-01', '2010-04-01') t(year, s, e)""")
    daily = spark.sql("""SELECT 'L1-A' AS grid_id, 'P' AS variable, 0 AS x, 0 AS y, DATE(d) AS day, raw, TIMESTAMP(l) AS loaded_at
        FROM VALUES ('2010-01-05', 10D, '2010-01-06'), ('2010-01-06', 20D, '2010-01-07'), ('2010-01-05', 70D, '2010-06-01'),
                    ('2010-02-05', 30D, '2010-06-01'), ('2010-03-05', 40D, '2010-03-06') t(d, raw, l)""")
    cut = F.lit("2010-05-01").cast("timestamp")
    both = {r["year"]: r for r in season_totals(windows, daily, pairs, variables=["P"], cut=cut).collect()}
    alone = {r["year"]: r for r in season_totals(windows, daily.where(F.col("loaded_at") < cut), pairs, variables=["P"]).collect()}
    assert {year: (r["old_total_mm"], r["old_n_days"]) for year, r in both.items()} == {y: (r["total_mm"], r["n_days"]) for y, r in alone.items()}
    assert {year: (r["total_mm"], r["old_total_mm"]) for year, r in both.items()} == {2010: (9.0, 3.0), 2011: (3.0, None), 2012: (4.0, 4.0)}
