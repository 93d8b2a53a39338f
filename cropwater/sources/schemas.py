"""Declared schemas of the delivered tables.

Reading with a declared schema keeps jobs stable when a delivery adds,
reorders or mistypes columns, and lets Spark skip footer-based inference.
"""

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])
RINGS = T.ArrayType(T.ArrayType(POINT))

GRIDS = T.StructType([
    T.StructField("grid_id", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("lon0", T.DoubleType()),
    T.StructField("lat0", T.DoubleType()),
    T.StructField("dx", T.DoubleType()),
    T.StructField("dy", T.DoubleType()),
    T.StructField("n_cols", T.IntegerType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("scale_m", T.DoubleType()),
    T.StructField("crs", T.StringType()),
])

IMAGES = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("grid_id", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("time_start", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("multiplier", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

SEASON_RASTERS = T.StructType([
    T.StructField("grid_id", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DAILY_RASTERS = T.StructType([
    T.StructField("grid_id", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("day", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DAILY_ET = T.StructType([field for field in DAILY_RASTERS if field.name != "variable"])

PHENOLOGY = T.StructType([
    T.StructField("grid_id", T.StringType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("value", T.IntegerType()),
])

LAND_COVER = T.StructType([
    T.StructField("grid_id", T.StringType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("day", T.DateType()),
    T.StructField("value", T.IntegerType()),
])

AOI_SHAPES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("aoi_id", T.LongType()),
    T.StructField("aoi_name", T.StringType()),
    T.StructField("grid_id", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("rings", RINGS),
])

RUN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("aoi_id", T.LongType()),
    T.StructField("mask_classes", T.ArrayType(T.IntegerType())),
    T.StructField("years_only", T.BooleanType()),
    T.StructField("filter_key", T.StringType()),
    T.StructField("filter_value", T.StringType()),
    T.StructField("output_uri", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

SCHEMAS = {
    "grids": GRIDS,
    "images": IMAGES,
    "season_rasters": SEASON_RASTERS,
    "daily_rasters": DAILY_RASTERS,
    "daily_et": DAILY_ET,
    "phenology": PHENOLOGY,
    "land_cover": LAND_COVER,
    "aoi_shapes": AOI_SHAPES,
    "run_requests": RUN_REQUESTS,
}
