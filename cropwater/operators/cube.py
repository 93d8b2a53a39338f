"""Per-cell seasonal and yearly cubes.

The seasonal cube is built with one aggregation over the union of the
seasonal values (AGBP, WP) and the season totals (P, ET0) instead of a full
outer join of two pivots: one exchange, by cell, which the yearly roll-up
and the per-cell trend fit downstream reuse.
Each measure keeps its own NULLs, so a cell missing one input still reports
the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwater.operators.grid import join_grids, with_cell_area
from cropwater.operators.landcover import apply_mask

CELL = ["grid_id", "x", "y"]
SEASON_CELL = ["grid_id", "x", "y", "year", "season"]
YEAR_CELL = ["grid_id", "x", "y", "year"]
CUBE_MEASURES = ["agbp", "wp", "et", "p", "et0", "area_m2"]
YEARLY_MEASURES = ["agbp", "et", "p", "et0", "area_m2", "wp"]


def et_from_agbp_wp(agbp, wp):
    """Actual ET in mm from biomass (kg/ha) and water productivity (kg/m3)."""
    return F.try_divide(agbp, wp) / 10.0


def derive_et(season_clean: DataFrame) -> DataFrame:
    """Seasonal ET per cell present with both AGBP and WP rows."""
    pair = (season_clean.where(F.col("variable").isin("AGBP", "WP"))
            .groupBy(*SEASON_CELL)
            .agg(F.max(F.when(F.col("variable") == "AGBP", F.col("value"))).alias("agbp"),
                 F.max(F.when(F.col("variable") == "WP", F.col("value"))).alias("wp"),
                 F.count(F.when(F.col("variable") == "AGBP", 1)).alias("_na"),
                 F.count(F.when(F.col("variable") == "WP", 1)).alias("_nw")))
    return (pair.where((F.col("_na") > 0) & (F.col("_nw") > 0))
            .select(*SEASON_CELL, "agbp", "wp", et_from_agbp_wp(F.col("agbp"), F.col("wp")).alias("et_mm")))


def seasonal_cube(season_clean: DataFrame, totals: DataFrame | None, grids: DataFrame,
                  mask: DataFrame | None = None) -> DataFrame:
    """Cells x seasons with agbp, wp, et, p, et0 and the valid area (where wp is valid).

    ``season_clean`` is the clean seasonal table, ``totals`` the long-format
    season totals of P and ET0 (None leaves p and et0 NULL, for jobs that only
    need biomass, WP and ET), ``mask`` optional land-cover cells.
    """
    long = season_clean.select(*SEASON_CELL, "variable", "value")
    if totals is not None:
        long = long.unionByName(totals.select(*SEASON_CELL, "variable", F.col("total_mm").alias("value")))
    # Hash-partition by cell once: the pivot below, the yearly roll-up and the
    # per-cell trend fit all group by keys that contain the cell, so they reuse
    # this exchange instead of shuffling again.  Rows per cell are bounded
    # (deduplicated seasons x variables), so no cell can be a hot key.
    long = apply_mask(long, mask).repartition(*CELL)

    def pick(var):
        return F.max(F.when(F.col("variable") == var, F.col("value")))

    wide = (long.groupBy(*SEASON_CELL)
            .agg(pick("AGBP").alias("agbp"), pick("WP").alias("wp"), pick("P").alias("p"),
                 pick("ET0").alias("et0"))
            .where(F.col("agbp").isNotNull() | F.col("wp").isNotNull() | F.col("p").isNotNull()
                   | F.col("et0").isNotNull()))
    with_area = with_cell_area(wide, grids)
    return with_area.select(
        *SEASON_CELL, "agbp", "wp", et_from_agbp_wp(F.col("agbp"), F.col("wp")).alias("et"), "p", "et0",
        F.when(F.col("wp").isNotNull(), F.col("cell_area_m2")).alias("area_m2"))


def yearly_cube(cube: DataFrame, year_range: DataFrame) -> DataFrame:
    """Roll seasons up to years per cell; yearly WP is a ratio of yearly sums.

    ``year_range`` gives each grid's analysis period (first_year, last_year)
    and height (n_rows).
    The yearly area is the median of the valid seasonal areas; with at most
    two seasons a year that is their mean, which keeps the aggregate a
    codegen'd hash aggregate instead of a buffered percentile.
    """
    yearly = (cube.groupBy(*YEAR_CELL)
              .agg(F.sum("agbp").alias("agbp"), F.sum("et").alias("et"), F.sum("p").alias("p"),
                   F.sum("et0").alias("et0"), F.avg("area_m2").alias("area_m2")))
    period = year_range.select("grid_id", "n_rows", "first_year", "last_year")
    return (join_grids(yearly, period, how="inner")
            .where(F.col("year").between(F.col("first_year"), F.col("last_year")))
            .select(*YEAR_CELL, "agbp", "et", "p", "et0", "area_m2",
                    F.try_divide(F.col("agbp"), F.col("et") * 10.0).alias("wp")))
