"""The whole trend analysis per AOI: maps, histograms, regressions, report, summary.

Each product is written once (partitioned by AOI) and later products read
the written tables back, so the expensive shared inputs (yearly cube, trend
map) are computed once and each write cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwater.inputs import Inputs
from cropwater.operators import trend, zonal, zones
from cropwater.operators.cube import yearly_cube
from cropwater.operators.report import productivity_report
from cropwater.sources.store import write_and_read


def summarize(tmap: DataFrame, hist: DataFrame, regression: DataFrame, zone_key: str = "aoi_id") -> DataFrame:
    """One line per zone and variable: significant cells, rising/falling area and series trend."""
    counts = tmap.groupBy(zone_key, "variable").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("trend_pct").alias("significant"),
        F.count(F.when(F.col("trend_pct") > 0, 1)).alias("rising"),
        F.count(F.when(F.col("trend_pct") < 0, 1)).alias("falling"),
        F.count(F.when(F.col("insignificant") == 1, 1)).alias("insignificant"),
        F.avg("trend_pct").alias("mean_trend_pct"))
    areas = hist.groupBy(zone_key, "variable").agg(
        F.sum(F.when(F.col("direction") == "rising", F.col("area_ha"))).alias("rising_ha"),
        F.sum(F.when(F.col("direction") == "falling", F.col("area_ha"))).alias("falling_ha"))
    series = regression.select(zone_key, "variable", F.col("slope").alias("series_slope"),
                               F.col("p_value").alias("series_p_value"))
    return (counts.join(areas, [zone_key, "variable"], "left").join(series, [zone_key, "variable"], "left")
            .select(zone_key, "variable", "cells", "significant", "rising", "falling", "insignificant",
                    "mean_trend_pct", F.coalesce("rising_ha", F.lit(0.0)).alias("rising_ha"),
                    F.coalesce("falling_ha", F.lit(0.0)).alias("falling_ha"), "series_slope", "series_p_value"))


def trend_summary(spark: SparkSession, inp: Inputs, out: str, mask_classes: Sequence[int] | None = None) -> DataFrame:
    """Write trend maps, histograms, regressions and the report per AOI; return the summary.

    ``mask_classes`` restricts every input to cells of these land-cover classes.
    """
    cells = inp.zone_cells
    # One stored cube feeds everything: the trends need only its agbp, et
    # and wp, which equal those of a cube built without the daily inputs.
    cube = inp.stored_cube(mask_classes)
    yearly = yearly_cube(cube, inp.year_range)
    trends = trend.pixel_trend(yearly, inp.year_range)
    # Rebalanced by AOI, a product has few files for each, and a large AOI more than one.
    by_aoi = lambda df: df.hint("rebalance", F.col("aoi_id"))
    tmap = write_and_read(spark, by_aoi(trend.trend_map(trends, cells)), f"{out}/trend_map", ["aoi_id"])

    areas = zones.zone_pixel_area(cells, inp.tables.grids)
    hist = write_and_read(spark, by_aoi(trend.trend_histogram(tmap, areas)), f"{out}/histogram", ["aoi_id"])

    yearly_stats = zonal.zonal_series_yearly(yearly, cells)
    report = productivity_report(zonal.zonal_series(cube, cells), yearly_stats, ordered=False)
    ordered = report.repartition("aoi_id").sortWithinPartitions("aoi_id", "year", "season")
    stats = write_and_read(spark, ordered, f"{out}/report", ["aoi_id"]).select(
        "aoi_id", "year", F.col("agbp_kg_ha").alias("agbp_mean"), F.col("et_mm").alias("et_mean"),
        F.col("wp_kg_m3").alias("wp_mean"), "season").where(F.col("season") == 0)
    regression = write_and_read(spark, by_aoi(trend.series_regression(stats)), f"{out}/regression", ["aoi_id"])
    return summarize(tmap, hist, regression)
