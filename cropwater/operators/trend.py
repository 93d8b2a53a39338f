"""Per-cell trends, significance masks, trend histograms and series regressions.

The three yearly variables are fitted in one aggregation per cell (a wide
aggregate) and unpivoted afterwards, so the yearly cube is shuffled once.
Slope, correlation and p-value come from Spark's ``regr_*`` aggregates and
the finite t-distribution series in :mod:`cropwater.functions.stats`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwater.functions.spread import join_groups, part_of
from cropwater.functions.stats import pearson_r, t_test_p_value
from cropwater.operators.grid import join_grids

TREND_VARIABLES = {"AGBP": "agbp", "ET": "et", "WP": "wp"}
ALPHA = 0.1
CELL = ["grid_id", "x", "y"]


def pixel_trend(yearly: DataFrame, year_range: DataFrame) -> DataFrame:
    """Least-squares slope, relative trend (%/yr), r and two-sided p per cell and variable.

    The relative trend divides the slope by the cell's value in the first
    year of the collection (the grid's first WP year), even when the cell
    has no value then (giving NULL): every cell of a grid is measured
    against the same base year, so trends stay comparable across the map.
    """
    y = F.col("year").cast("double")
    aggs = []
    for var, col in TREND_VARIABLES.items():
        v = F.col(col)
        aggs += [
            F.count(v).alias(f"{col}_n"),
            F.regr_slope(v, y).alias(f"{col}_slope"),
            F.regr_sxx(v, y).alias(f"{col}_sxx"),
            F.regr_syy(v, y).alias(f"{col}_syy"),
            F.regr_sxy(v, y).alias(f"{col}_sxy"),
            F.max(F.when(F.col("year") == F.col("first_year"), v)).alias(f"{col}_base"),
        ]
    fitted = (join_grids(yearly, year_range.select("grid_id", "n_rows", "first_year"), how="inner")
              .groupBy(*CELL).agg(*aggs))
    stacked = fitted.select(*CELL, F.explode(F.array(*[
        F.struct(F.lit(var).alias("variable"), F.col(f"{c}_n").alias("n"), F.col(f"{c}_slope").alias("slope"),
                 F.col(f"{c}_sxx").alias("sxx"), F.col(f"{c}_syy").alias("syy"),
                 F.col(f"{c}_sxy").alias("sxy"), F.col(f"{c}_base").alias("baseline"))
        for var, c in TREND_VARIABLES.items()])).alias("t")).select(*CELL, "t.*")
    r = pearson_r(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("n"))
    return (stacked.where(F.col("n") > 0)
            .withColumn("r", r)
            .select("grid_id", "variable", "x", "y", "n", "slope", "baseline",
                    (F.try_divide(F.col("slope"), F.col("baseline")) * 100.0).alias("trend_pct"),
                    "r", t_test_p_value(F.col("r"), F.col("n")).alias("p_value")))


def significant_trends(trends: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Cells whose trend is significant (p <= alpha) and non-zero, with its direction."""
    keep = (F.col("p_value").isNotNull() & (F.col("p_value") <= alpha) & F.col("trend_pct").isNotNull()
            & (F.col("trend_pct") != 0))
    return trends.where(keep).select(
        "grid_id", "variable", "x", "y", "n", "slope", "trend_pct", "r", "p_value",
        F.when(F.col("trend_pct") > 0, "rising").otherwise("falling").alias("direction"))


def trend_map(trends: DataFrame, zone_cells: DataFrame, alpha: float = ALPHA, drop_zero: bool = True,
              zone_key: str = "aoi_id") -> DataFrame:
    """Per AOI cell: significant non-zero trends and a flag for insignificant ones."""
    significant = F.col("p_value").isNotNull() & (F.col("p_value") <= alpha)
    if drop_zero:
        significant = significant & (F.col("trend_pct") != 0)
    cells = zone_cells.select(zone_key, *CELL)
    return trends.join(cells, CELL).select(
        zone_key, "grid_id", "variable", "x", "y", "n", "slope",
        F.when(significant, F.col("trend_pct")).alias("trend_pct"), "r", "p_value",
        F.when(F.col("p_value") > alpha, F.lit(1)).cast("int").alias("insignificant"))


def trend_histogram(tmap: DataFrame, mean_cell_ha: DataFrame, max_bins: int = 21,
                    zone_key: str = "aoi_id") -> DataFrame:
    """Equal-width histogram of significant trends per zone and variable.

    Range: lo = floor(min / 10) * 10, hi = ceil(max / 10) * 10, with
    min(hi - lo, max_bins) bins; the last bin is closed.  Empty bins are
    reported with 0 pixels; areas are pixels x the zone's mean cell area.
    """
    keys = [zone_key, "variable"]
    vals = tmap.where(F.col("trend_pct").isNotNull()).select(*keys, "trend_pct", part_of(tmap).alias("_part"))
    rng = (vals.groupBy(*keys)
           .agg((F.floor(F.min("trend_pct") / 10) * 10).cast("double").alias("lo"),
                (F.ceil(F.max("trend_pct") / 10) * 10).cast("double").alias("hi"))
           .where(F.col("hi") > F.col("lo"))
           .withColumn("n_bins", F.least(F.col("hi") - F.col("lo"), F.lit(float(max_bins))).cast("int"))
           .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("n_bins")))
    binned = (join_groups(vals, rng, keys)
              .withColumn("bin", F.least(F.floor((F.col("trend_pct") - F.col("lo")) / F.col("w")).cast("int") + 1,
                                         F.col("n_bins")))
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("pixels")))
    bins = rng.select(*keys, "lo", "w", F.explode(F.sequence(F.lit(1), F.col("n_bins"))).alias("bin"))
    hist = (bins.join(binned, [*keys, "bin"], "left")
            .join(mean_cell_ha.select(zone_key, "mean_cell_ha"), zone_key, "left"))
    centre = F.col("lo") + (F.col("bin") - 0.5) * F.col("w")
    pixels = F.coalesce(F.col("pixels"), F.lit(0)).cast("long")
    return hist.select(zone_key, "variable", "bin", centre.alias("centre"), pixels.alias("pixels"),
                       (pixels * F.col("mean_cell_ha")).alias("area_ha"),
                       F.when(centre < 0, "falling").otherwise("rising").alias("direction"))


def series_regression(zonal_yearly: DataFrame, zone_key: str = "aoi_id") -> DataFrame:
    """OLS of each zone's yearly mean AGBP, ET and WP on year, with fits beyond each end."""
    long = zonal_yearly.select(zone_key, "year", F.explode(F.array(*[
        F.struct(F.lit(var).alias("variable"), F.col(f"{c}_mean").alias("v"))
        for var, c in TREND_VARIABLES.items()])).alias("s")).select(zone_key, "year", "s.*") \
        .where(F.col("v").isNotNull())
    yr = F.col("year").cast("double")
    fit = (long.groupBy(zone_key, "variable")
           .agg(F.count(F.lit(1)).alias("n"), F.regr_slope("v", yr).alias("slope"),
                F.regr_intercept("v", yr).alias("intercept"), F.regr_sxx("v", yr).alias("sxx"),
                F.regr_syy("v", yr).alias("syy"), F.regr_sxy("v", yr).alias("sxy"),
                F.min("year").alias("y0"), F.max("year").alias("y1"))
           .where(F.col("n") >= 2))
    r = pearson_r(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("n"))
    stderr = F.sqrt(F.try_divide((1 - F.col("r") * F.col("r")) * F.col("syy"),
                                 F.col("sxx") * (F.col("n") - 2)))
    return (fit.withColumn("r", r).select(
        zone_key, "variable", F.col("n").cast("long").alias("n"), "slope", "intercept", "r",
        t_test_p_value(F.col("r"), F.col("n")).alias("p_value"),
        F.when(F.col("r").isNotNull(), stderr).alias("stderr"),
        (F.col("intercept") + F.col("slope") * (F.col("y0") - 1)).alias("fit_before"),
        (F.col("intercept") + F.col("slope") * (F.col("y1") + 1)).alias("fit_after")))
