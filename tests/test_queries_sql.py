"""Each query against its SQL statement, run by DuckDB over the same tables.

The statements live beside the operators (``cropwater/**/<name>.sql``) and
are written independently of the Spark plans: window functions instead of
``max_by``, a plain range join instead of running sums, a brute-force
point-in-polygon test over every grid cell instead of the scanline fill.
"""

from __future__ import annotations

import pytest
from cropwater import jobs

# query -> statement stating its result
STATEMENTS = {
    "ingest_season_rasters": "ingest_season_rasters",
    "ingest_daily_rasters": "ingest_daily_rasters",
    "ingest_phenology": "ingest_phenology",
    "ingest_land_cover": "ingest_land_cover",
    "ingest_image_catalog": "ingest_image_catalog",
    "season_windows": "season_windows",
    "season_totals": "season_totals",
    "seasonal_cube": "seasonal_cube",
    "yearly_cube": "yearly_cube",
    "cell_geometry": "cell_geometry",
    "align_grids": "align_grids",
    "landcover_mask": "landcover_mask",
    "rasterize_zones": "rasterize_zones",
    "filter_aoi_features": "filter_aoi_features",
    "pixel_trend": "pixel_trend",
    "significant_trends": "significant_trends",
    "trend_map": "trend_map",
    "cropland_trend_map": "cropland_trend_map",
    "trend_histogram": "trend_histogram",
    "zone_pixel_area": "zone_pixel_area",
    "series_regression": "series_regression",
    "trend_summary": "trend_summary",
    "zonal_series": "zonal_series",
    "zonal_series_yearly": "zonal_series_yearly",
    "productivity_report": "productivity_report",
    "yearly_report": "yearly_report",
    "cropland_report": "cropland_report",
    "feature_productivity_report": "feature_productivity_report",
    "raster_extent": "raster_extent",
    "zone_mask_grid": "zone_mask_grid",
    "season_calendar": "season_calendar",
    "catalog_time_range": "catalog_time_range",
    "list_units": "list_units",
    "derive_et": "derive_et",
    "raster_coverage_check": "raster_coverage_check",
    "upsert_season_rasters": "ingest_season_rasters",
    "upsert_daily_rasters": "ingest_daily_rasters",
    "stream_season_ingest": "ingest_season_rasters",
    "stream_daily_ingest": "ingest_daily_rasters",
    "stream_season_totals": "season_totals",
    "refresh_seasonal_cube": "seasonal_cube",
    "stream_productivity_report": "productivity_report",
    "yearly_wp_by_base": "yearly_wp_by_base",
    "productivity_by_land_cover": "productivity_by_land_cover",
    "season_anomalies": "season_anomalies",
    "monthly_water_balance": "monthly_water_balance",
    "field_benchmark": "field_benchmark",
    "fill_daily_gaps": "fill_daily_gaps",
    "et_cross_check": "et_cross_check",
    "rainfall_adjusted_trend": "rainfall_adjusted_trend",
    "trend_hotspots": "trend_hotspots",
}

SLOW = {"upsert_season_rasters", "upsert_daily_rasters", "refresh_seasonal_cube", "stream_productivity_report"}


def test_approx_p95_within_one_percent_of_rank(spark, small):
    import math

    from pyspark.sql import functions as F

    from cropwater.inputs import Inputs
    from cropwater.operators.zonal import zone_join

    inp = Inputs(spark, small)
    joined = zone_join(inp.cube(), inp.zone_cells, "aoi_id")
    values = {(r["aoi_id"], r["year"], r["season"]): r for r in joined.groupBy("aoi_id", "year", "season").agg(
        F.sort_array(F.collect_list("agbp")).alias("agbp"), F.sort_array(F.collect_list("wp")).alias("wp")).collect()}
    got = jobs.approx_zonal_p95(spark, small).collect()
    assert len(got) == len(values)
    for row in got:
        key = (row["aoi_id"], row["year"], row["season"])
        for m in ["agbp", "wp"]:
            v = values[key][m]
            if not v:
                assert row[f"{m}_p95"] is None
                continue
            k = len(v)
            a, b = max(1, math.floor(0.94 * k)), min(k, math.ceil(0.96 * k))
            assert v[a - 1] <= row[f"{m}_p95"] <= v[b - 1]
