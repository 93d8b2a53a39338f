"""Gap filling, rainfall-adjusted trends and trend patches on small tables made up for the tests."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from cropwater.operators.rain_trend import rainfall_adjusted_trend

GRID = ("G", "L1", 10.0, 5.0, 0.1, -0.1, 200, 200, 100.0, "EPSG:4326")
DAILY = "grid_id string, variable string, x int, y int, day date, mm double"


def _adjusted(spark, series):
    rows = [("G", n, 0, 2009 + i, 1, float(b), None if p is None else float(p)) for n, s in enumerate(series) for i, (b, p) in enumerate(s)]
    cube = spark.createDataFrame(rows, "grid_id string, x int, y int, year int, season int, agbp double, p double")
    return {r["x"]: r for r in rainfall_adjusted_trend(cube).collect()}


def test_rain_takes_its_share_of_the_trend(spark):
    biomass, rain = [100, 110, 105, 125, 130], [400, 500, 450, 600, 650]
    got = _adjusted(spark, [list(zip(biomass, rain)), list(zip(biomass, [p + 1000 for p in rain]))])
    # With two degrees of freedom the p-value is 1 - |partial correlation|, here from exact centred sums.
    at_equal_rain = 1 - 15000 / math.sqrt(70000 * 187500)
    for row in got.values():
        assert (row["slope"], row["p_value"]) == pytest.approx((7.5, 0.028716), abs=1e-6)
        assert (row["adj_slope"], row["rain_effect"], row["adj_p_value"]) == pytest.approx((0.214286, 0.121429, at_equal_rain), abs=1e-6)


def test_rain_that_cannot_be_told_from_time_gives_no_joint_fit(spark):
    got = _adjusted(spark, [[(1, 5), (2, 5), (4, 5), (3, 5)], [(1, 0.1), (2, 0.2), (4, 0.3), (3, 0.4)], [(1, 5), (2, 7), (4, 6)],
                            [(2, 5), (2, 7), (2, 6), (2, 9)], [(1, None), (2, 3)]])
    for x in (0, 1, 2, 4):
        assert got[x]["adj_slope"] is got[x]["rain_effect"] is got[x]["adj_p_value"] is None
    assert got[4]["n"] == 1 and got[4]["slope"] is None
    assert got[3]["adj_slope"] == pytest.approx(0) and got[3]["adj_p_value"] is None
