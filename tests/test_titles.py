"""Report titles and export resolutions of the delivered AOIs."""

from __future__ import annotations

import pytest

from cropwater import jobs
from cropwater.inputs import Inputs


def test_titles_and_resolutions_follow_from_area_and_grid(spark, small):
    tables = Inputs(spark, small).tables
    areas = {r["aoi_id"]: r["area_m2"] for r in jobs.zone_area(spark, small).collect()}
    scales = {r["grid_id"]: r["scale_m"] for r in tables.grids.collect()}
    years = {}
    for image in tables.images.where("variable = 'WP'").collect():
        years.setdefault(image["grid_id"], set()).add(image["time_start"].year)
    first = {}
    for shape in tables.aoi_shapes.select("feature_id", "aoi_id", "aoi_name", "grid_id").orderBy("feature_id").collect():
        first.setdefault(shape["aoi_id"], shape)
    titles = {r["aoi_id"]: r["headline"] for r in jobs.aoi_headline(spark, small).collect()}
    exports = {r["aoi_id"]: r for r in jobs.adaptive_scale(spark, small).collect()}
    assert titles.keys() == exports.keys() == first.keys()
    for aoi, shape in first.items():
        grid = shape["grid_id"]
        assert titles[aoi] == (f"{shape['aoi_name'].strip()} \n{min(years[grid])} till {max(years[grid])}, "
                               f"{int(areas[aoi] / 10_000)} ha @ {int(scales[grid])} meter/pixel")
        factor = min(1.0, max(0.1, 0.1 + 0.9 * (areas[aoi] - 50_000) / (625_000_000 - 50_000)))
        assert exports[aoi]["factor"] == pytest.approx(factor)
        assert exports[aoi]["export_scale_m"] == pytest.approx(scales[grid] * factor)
