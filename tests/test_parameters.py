"""Jobs called with parameters other than their defaults."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cropwater import jobs
from cropwater.inputs import Inputs


def test_masks_classes_and_thresholds(spark, small):
    cover = Inputs(spark, small).tables.land_cover
    shrubs = jobs.landcover_mask(spark, small, [20], 2015)
    assert shrubs.count() == cover.where((F.year("day") == 2015) & (F.col("value") == 20)).count()
    cube = jobs.seasonal_cube(spark, small, [41, 42])
    crops = jobs.landcover_mask(spark, small)
    assert 0 < cube.count() == jobs.seasonal_cube(spark, small).join(crops, ["grid_id", "x", "y"], "left_semi").count()
    strict = jobs.significant_trends(spark, small, alpha=0.01).collect()
    assert all(r.p_value <= 0.01 for r in strict) and len(strict) < jobs.significant_trends(spark, small).count()
    report = jobs.productivity_report(spark, small, years_only=True)
    assert {r.season for r in report.select("season").distinct().collect()} == {0}


def test_zones_of_chosen_features(spark, small):
    chosen = jobs.rasterize_zones(spark, small, "crop", "maize").select("aoi_id").distinct().collect()
    features = jobs.filter_aoi_features(spark, small, "crop", "maize").select("aoi_id").distinct().collect()
    assert {r.aoi_id for r in chosen} <= {r.aoi_id for r in features}


def test_feature_summary_equals_the_summary_of_a_single_feature_zone(spark, small):
    features = {r.feature_id: r for r in jobs.per_feature_trend_summary(spark, small).where("variable = 'WP'").collect()}
    assert features and all(r.rising + r.falling == r.significant <= r.cells for r in features.values())
    single = (Inputs(spark, small).tables.aoi_shapes.groupBy("aoi_id").agg(F.count("*").alias("n"), F.min("feature_id").alias("feature_id"))
              .where("n = 1").collect())
    zones = {r.aoi_id: r for r in jobs.trend_summary(spark, small).where("variable = 'WP'").collect()}
    for row in single:
        if row.feature_id in features:
            assert tuple(features[row.feature_id])[2:] == pytest.approx(tuple(zones[row.aoi_id])[2:], nan_ok=True)
