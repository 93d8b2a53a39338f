"""Image-catalog summaries and delivery quality counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropwater.functions.calendar import utc_date, utc_year
from cropwater.functions.spread import deal_out
from cropwater.operators.grid import join_grids

# Marks a dekad index without data.
PHENOLOGY_NODATA = 255


def catalog_time_range(images: DataFrame) -> DataFrame:
    """First and last image time (and UTC year) per grid and variable; distinct codes."""
    return (images.groupBy("grid_id", "variable")
            .agg(F.min("time_start").alias("first_time"), F.max("time_start").alias("last_time"),
                 F.count_distinct("code").alias("images"))
            .select("grid_id", "variable", "first_time", "last_time",
                    utc_year(F.col("first_time")).alias("first_year"),
                    utc_year(F.col("last_time")).alias("last_year"), "images"))


def list_units(images: DataFrame) -> DataFrame:
    """Distinct units and stored multipliers per variable, and how many grids use it."""
    return (images.groupBy("variable")
            .agg(F.sort_array(F.collect_set("unit")).alias("units"),
                 F.sort_array(F.collect_set("multiplier")).alias("multipliers"),
                 F.count_distinct("grid_id").alias("grids")))


def _coverage(df: DataFrame, source: str, variable: Column, key: list[str], nodata: Column,
              grids: DataFrame, image_keys: DataFrame, image_on: list[str]) -> DataFrame:
    """Counts per (grid, variable) for one raster table.

    Rows are dealt out once, by rows of cells: exact copies and earlier deliveries
    of a key are then found where they are.  Counts are summed by image before
    they meet the catalog, so no cell takes part in that join.
    """
    cols = df.columns
    copies = (deal_out(df, df.count(), [k for k in key if k != "x"])
              .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")))
    if "loaded_at" in cols:
        later = F.max("loaded_at").over(Window.partitionBy(*key))
        copies = copies.withColumn("superseded", (F.col("loaded_at") < later).cast("int"))
    else:
        copies = copies.withColumn("superseded", F.lit(0))
    g = grids.select("grid_id", "n_rows", "n_cols", F.col("n_rows").alias("height"), F.lit(1).alias("_g"))
    outside = (F.col("_g").isNull() | (F.col("x") < 0) | (F.col("y") < 0) | (F.col("x") >= F.col("n_cols"))
               | (F.col("y") >= F.col("height")))
    n = F.col("copies")
    images = (join_grids(copies.withColumn("variable", variable), g)
              .groupBy(*dict.fromkeys(["grid_id", "variable", *image_on]))
              .agg(F.sum(n).alias("rows"), F.sum(n - 1).alias("repeated"),
                   F.sum("superseded").alias("superseded"),
                   F.sum(F.when(nodata, n).otherwise(0)).alias("nodata"),
                   F.sum(F.when(outside, n).otherwise(0)).alias("outside")))
    flagged = images.join(image_keys.withColumn("_img", F.lit(1)), image_on, "left") \
        .withColumn("no_image", F.when(F.col("_img").isNull(), F.col("rows")).otherwise(0))
    counts = ["rows", "repeated", "superseded", "nodata", "outside", "no_image"]
    return (flagged.groupBy("grid_id", "variable").agg(*[F.sum(c).cast("long").alias(c) for c in counts])
            .select(F.lit(source).alias("source"), "grid_id", "variable", *counts))


def _bad_double(v: Column) -> Column:
    return v.isNull() | F.isnan(v) | (v < 0)


def raster_coverage_check(season_rasters: DataFrame, daily_rasters: DataFrame, phenology: DataFrame,
                          land_cover: DataFrame, images: DataFrame, grids: DataFrame) -> DataFrame:
    """Delivered rows and defect counts per raster table, grid and variable."""
    img = images.select("grid_id", "variable", "code", "year", "season",
                        utc_date(F.col("time_start")).alias("day"))
    season_keys = img.select("grid_id", "variable", "year", "season").distinct()
    daily_keys = img.select("grid_id", "variable", "day").distinct()
    phen_keys = img.where(F.col("variable") == "PHEN").select("grid_id", "code").distinct()
    lcc_keys = (img.where(F.col("variable") == "LCC").select("grid_id", F.col("year").alias("_year"))
                .distinct())
    seasonal = _coverage(season_rasters, "season_rasters", F.col("variable"),
                         ["grid_id", "variable", "x", "y", "year", "season"], _bad_double(F.col("value")),
                         grids, season_keys, ["grid_id", "variable", "year", "season"])
    daily = _coverage(daily_rasters, "daily_rasters", F.col("variable"),
                      ["grid_id", "variable", "x", "y", "day"], _bad_double(F.col("value")),
                      grids, daily_keys, ["grid_id", "variable", "day"])
    phen = _coverage(phenology, "phenology", F.lit("PHEN"), ["grid_id", "x", "y", "code"],
                     F.col("value").isNull() | (F.col("value") < 0) | (F.col("value") == PHENOLOGY_NODATA), grids, phen_keys,
                     ["grid_id", "code"])
    lc = _coverage(land_cover.withColumn("_year", F.year("day")), "land_cover", F.lit("LCC"),
                   ["grid_id", "x", "y", "day"],
                   F.col("value").isNull() | (F.col("value") <= 0), grids, lcc_keys, ["grid_id", "_year"])
    return seasonal.unionByName(daily).unionByName(phen).unionByName(lc)
