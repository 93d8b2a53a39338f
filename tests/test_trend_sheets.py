"""Trend sheets of requests made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cropwater import jobs
from cropwater.inputs import Inputs
from cropwater.operators import trend, zonal, zones
from cropwater.plans.summary import summarize

T0 = dt.datetime(2018, 3, 1, tzinfo=dt.timezone.utc)
REQUESTS = [
    (1, 1, None, False, None, None, "/out/one", T0),
    (2, 1, None, True, None, None, "/out/one/", T0),             # the same area and folder
    (3, 1, [42, 41, 41], False, None, None, "/out/crop", T0),
    (4, 2, [20, 30, 50], False, "crop", " Maize", "/out/maize", T0),
    (5, 2, None, False, "crop", "maize ", "/out/maize", T0),
    (6, 2, None, False, "crop", "no such crop", "/out/none", T0),
    (7, 2, [], False, None, None, "/out/empty", T0),
]


def expected_lines(inp, request):
    """The summary of one request, worked out for it alone."""
    _, aoi, classes, _, key, value, *_ = request
    features = zones.filter_features(inp.features.where(F.col("aoi_id") == aoi), key, value)
    whole = zones.rasterize_zones(features, inp.tables.grids)
    yearly = inp.yearly(classes, with_daily=False)
    tmap = trend.trend_map(trend.pixel_trend(yearly, inp.year_range), whole)
    means = zonal.reduce_by(zonal.zone_join(yearly, whole, "aoi_id"), ["aoi_id", "year"], {m: ["mean"] for m in ("agbp", "et", "wp")})
    lines = summarize(tmap, trend.trend_histogram(tmap, zones.zone_pixel_area(whole, inp.tables.grids)), trend.series_regression(means))
    return {r["variable"]: r[2:] for r in lines.collect()}


def lines_of(rows, request_id):
    return {r["variable"]: r[2:] for r in rows if r["request_id"] == request_id}


def test_delivered_requests_keep_within_the_summary(spark, small):
    whole = {(r["aoi_id"], r["variable"]): r["cells"] for r in jobs.trend_summary(spark, small).collect()}
    aoi = {r["request_id"]: r["aoi_id"] for r in Inputs(spark, small).tables.run_requests.collect()}
    rows = jobs.request_trend_sheets(spark, small).collect()
    assert rows and all(r["cells"] <= whole[aoi[r["request_id"]], r["variable"]] for r in rows)
    assert len({(r["request_id"], r["variable"]) for r in rows}) == len(rows)
