"""Biomass trends with the part that rainfall explains taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwater.functions.stats import pearson_r, t_test_p_value

# Sums of season rainfall carry rounding errors: below these, rain counts as the same every year (mm2),
# or as a straight line in time (share of its spread that the line leaves).
SAME_RAIN, STRAIGHT_LINE = 1e-9, 1e-11


def rainfall_adjusted_trend(cube: DataFrame) -> DataFrame:
    """Per cell and season: the biomass trend as it is, and at equal rainfall.

    ``adj_slope`` and ``rain_effect`` are the least-squares coefficients of year
    and rainfall in a joint fit.  Both follow from centred sums of one
    aggregation.  The p-value of ``adj_slope`` is that of the partial correlation
    of biomass and year, which has the same Student's t.  The joint fit is NULL
    with under four years or where rainfall can't be told from time.
    """
    year = F.col("year").cast("double")
    sums = (cube.where(F.col("agbp").isNotNull() & F.col("p").isNotNull()).groupBy("grid_id", "x", "y", "season")
            .agg(F.count("*").alias("n"), F.regr_slope("agbp", year).alias("slope"), F.regr_sxx("agbp", year).alias("tt"),
                 F.regr_syy("agbp", year).alias("bb"), F.regr_sxy("agbp", year).alias("bt"), F.regr_syy("p", year).alias("pp"),
                 F.regr_sxy("p", year).alias("pt"), F.regr_sxy("agbp", "p").alias("bp")))
    tt, bb, pp, bt, pt, bp = (F.col(c) for c in ("tt", "bb", "pp", "bt", "pt", "bp"))
    free = tt * pp - pt * pt
    separable = (F.col("n") >= 4) & (pp > SAME_RAIN) & (free > STRAIGHT_LINE * tt * pp)
    time_part, rain_part = bt * pp - bp * pt, bp * tt - bt * pt
    left = bb * pp - bp * bp
    partial = F.when(separable & (bb > 0) & (left > 0), pearson_r(time_part, free, left, F.col("n")))
    return sums.select(
        "grid_id", "x", "y", "season", "n", "slope",
        t_test_p_value(pearson_r(bt, tt, bb, F.col("n")), F.col("n")).alias("p_value"),
        F.when(separable, time_part / free).alias("adj_slope"), F.when(separable, rain_part / free).alias("rain_effect"),
        t_test_p_value(partial, F.col("n") - 1).alias("adj_p_value"))
