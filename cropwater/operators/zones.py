"""Areas of interest: attribute filters, rasterization, masks, extents and areas.

Rasterization is a scanline fill over a table of edges.  Each edge goes to the
grid rows that it crosses, so a long outline isn't copied to every row that it
spans.  Along a row, the crossings of all rings in order of longitude open and
close the stretches inside the feature, and only cells in these are generated:
the work grows with the crossings and the cells inside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropwater.functions.geo import adaptive_factor, cell_centre_lat, cell_centre_lon, crosses, crossing_lon, ring_edges
from cropwater.operators.grid import grid_rows, with_cell_area
from cropwater.sources.ingest import trim_ws


def _norm(c: Column) -> Column:
    return F.lower(trim_ws(c))


def filter_features(features: DataFrame, key: str | None = None, value: str | None = None) -> DataFrame:
    """Features whose ``attrs[key]`` equals ``value`` ignoring case and surrounding white space.

    With no key every feature is kept.
    """
    if key is None:
        return features
    stored = F.try_element_at(F.col("attrs"), F.lit(key))
    return features.where(F.col("attrs").isNotNull() & stored.isNotNull()
                          & (_norm(stored) == _norm(F.lit(value))))


def filter_features_by(features: DataFrame, key: Column, value: Column) -> DataFrame:
    """Row-wise variant: ``key``/``value`` are columns (NULL key keeps the feature)."""
    stored = F.try_element_at(F.col("attrs"), key)
    keep = key.isNull() | (F.col("attrs").isNotNull() & stored.isNotNull() & (_norm(stored) == _norm(value)))
    return features.where(keep)


def ring_crossings(features: DataFrame, grids: DataFrame) -> DataFrame:
    """Where each ring crosses the centre lines of grid rows: feature, ``ring`` (0: outer), ``y``, ``lon``."""
    edges = (features.select("feature_id", "aoi_id", "grid_id", F.posexplode("rings").alias("ring", "points"))
             .select("feature_id", "aoi_id", "grid_id", "ring", F.explode(ring_edges(F.col("points"))).alias("edge"))
             .join(grids.select("grid_id", "lat0", "dy", "n_rows"), "grid_id"))
    row_of = lambda lat: (lat - F.col("lat0")) / F.col("dy") - 0.5
    ends = row_of(F.col("edge.lat1")), row_of(F.col("edge.lat2"))
    # One row more on each side, since the exact test below decides.
    first = F.greatest(F.floor(F.least(*ends)), F.lit(0)).cast("int")
    last = F.least(F.ceil(F.greatest(*ends)), F.col("n_rows") - 1).cast("int")
    lat = cell_centre_lat(F.col("lat0"), F.col("dy"), F.col("y"))
    return (edges.withColumn("first", first).withColumn("last", last).where("first <= last")
            .withColumn("y", F.explode(F.sequence("first", "last"))).where(crosses(F.col("edge"), lat))
            .select("feature_id", "aoi_id", "grid_id", "ring", "y", crossing_lon(F.col("edge"), lat).alias("lon")))


def rasterize_features(features: DataFrame, grids: DataFrame) -> DataFrame:
    """Cells (feature_id, aoi_id, grid_id, x, y) whose centres lie inside each feature.

    Inside means inside the first ring and outside every other ring, each by
    the even-odd rule with edges straight in longitude and latitude.  Grids
    are north-up with ``dx > 0``.
    """
    row = ["feature_id", "aoi_id", "grid_id", "y"]
    rings = ring_crossings(features, grids).groupBy(*row, "ring").agg(F.sort_array(F.collect_list("lon")).alias("lons"))
    # Along a row, a ring is entered and left in turns.
    turns = (rings.select(*row, "ring", F.posexplode("lons").alias("nth", "lon"))
             .withColumn("turn", F.when(F.col("nth") % 2 == 0, 1).otherwise(-1)))
    along = Window.partitionBy(*row).orderBy("lon")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = (turns.select(*row, F.col("lon").alias("from_lon"), F.lead("lon").over(along).alias("to_lon"),
                              F.sum(F.when(F.col("ring") == 0, F.col("turn")).otherwise(0)).over(so_far).alias("outer"),
                              F.sum(F.when(F.col("ring") > 0, F.col("turn")).otherwise(0)).over(so_far).alias("holes"))
                 .where((F.col("outer") == 1) & (F.col("holes") == 0)))
    column = lambda lon: (F.col(lon) - F.col("lon0")) / F.col("dx") - 0.5
    centre = cell_centre_lon(F.col("lon0"), F.col("dx"), F.col("x"))
    return (stretches.join(grids.select("grid_id", "lon0", "dx", "n_cols"), "grid_id")
            # One column more on each side, since the exact test below decides.
            .withColumn("x_from", F.greatest(F.floor(column("from_lon")), F.lit(0)).cast("int"))
            .withColumn("x_to", F.least(F.ceil(column("to_lon")), F.col("n_cols") - 1).cast("int"))
            .where("x_from <= x_to").withColumn("x", F.explode(F.sequence("x_from", "x_to")))
            .where((centre >= F.col("from_lon")) & (centre < F.col("to_lon")))
            .select("feature_id", "aoi_id", "grid_id", "x", "y"))


def rasterize_zones(features: DataFrame, grids: DataFrame) -> DataFrame:
    """Cells (aoi_id, grid_id, x, y) covered by any of the AOI's features, each once."""
    return rasterize_features(features, grids).select("aoi_id", "grid_id", "x", "y").distinct()


def zone_mask_grid(features: DataFrame, grids: DataFrame, zone_cells: DataFrame) -> DataFrame:
    """A complete 0/1 mask over every cell of each grid an AOI's features name."""
    pairs = features.select("aoi_id", "grid_id").distinct()
    g = grids.join(pairs, "grid_id")
    rows = grid_rows(g).where(F.col("n_cols") > 0)
    cells = rows.select("aoi_id", "grid_id", "y", F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("x"))
    inside = zone_cells.select("aoi_id", "grid_id", "x", "y", F.lit(1).alias("_in"))
    return (cells.join(inside, ["aoi_id", "grid_id", "x", "y"], "left")
            .select("aoi_id", "grid_id", "x", "y",
                    F.coalesce(F.col("_in"), F.lit(0)).cast("tinyint").alias("inside")))


def zone_pixel_area(zone_cells: DataFrame, grids: DataFrame, zone_key: str = "aoi_id") -> DataFrame:
    """Cell count and mean/total cell area (ha) per zone."""
    cells = with_cell_area(zone_cells.select(zone_key, "grid_id", "x", "y").distinct(), grids, "a")
    return cells.groupBy(zone_key).agg(F.count(F.lit(1)).alias("cells"),
                                       (F.avg("a") / 1e4).alias("mean_cell_ha"),
                                       (F.sum("a") / 1e4).alias("total_cell_ha"))


def raster_extent(zone_cells: DataFrame, grids: DataFrame) -> DataFrame:
    """Bounding box (outer cell edges, degrees) of each AOI's cells per grid."""
    box = zone_cells.groupBy("aoi_id", "grid_id").agg(F.min("x").alias("xmin"), F.max("x").alias("xmax"),
                                                      F.min("y").alias("ymin"), F.max("y").alias("ymax"))
    g = grids.select("grid_id", "lon0", "lat0", "dx", "dy")
    return box.join(g, "grid_id").select(
        "aoi_id", "grid_id",
        (F.col("lon0") + F.col("xmin") * F.col("dx")).alias("west"),
        (F.col("lon0") + (F.col("xmax") + 1) * F.col("dx")).alias("east"),
        (F.col("lat0") + (F.col("ymax") + 1) * F.col("dy")).alias("south"),
        (F.col("lat0") + F.col("ymin") * F.col("dy")).alias("north"),
        (F.col("xmax") - F.col("xmin") + 1).cast("int").alias("n_cols"),
        (F.col("ymax") - F.col("ymin") + 1).cast("int").alias("n_rows"),
        "xmin", "xmax", "ymin", "ymax")


def first_features(features: DataFrame) -> DataFrame:
    """Each AOI's feature with the smallest feature_id."""
    first = F.min_by(F.struct("feature_id", "aoi_name", "grid_id"), F.col("feature_id"))
    return (features.groupBy("aoi_id").agg(first.alias("f"))
            .select("aoi_id", "f.feature_id", "f.aoi_name", "f.grid_id"))


def adaptive_scale(areas: DataFrame, features: DataFrame, grids: DataFrame) -> DataFrame:
    """Export resolution per AOI from its area: finer for small AOIs."""
    first = first_features(features).join(grids.select("grid_id", "scale_m"), "grid_id", "left")
    factor = adaptive_factor(F.col("area_m2"))
    return (areas.join(first, "aoi_id")
            .select("aoi_id", factor.alias("factor"), (F.col("scale_m") * factor).alias("export_scale_m")))


def aoi_headline(areas: DataFrame, features: DataFrame, grids: DataFrame, wp_years: DataFrame) -> DataFrame:
    """Report title per AOI: name, period, area (ha) and resolution (m/pixel)."""
    first = (first_features(features)
             .join(grids.select("grid_id", "scale_m"), "grid_id", "left")
             .join(wp_years, "grid_id", "left"))
    j = areas.join(first, "aoi_id")
    name = trim_ws(F.col("aoi_name"))
    area_ha = F.floor(F.col("area_m2") / 1e4).cast("long")
    scale = F.floor(F.col("scale_m")).cast("int")
    headline = F.concat(name, F.lit(" \n"), F.col("first_year").cast("string"), F.lit(" till "),
                        F.col("last_year").cast("string"), F.lit(", "), area_ha.cast("string"),
                        F.lit(" ha @ "), scale.cast("string"), F.lit(" meter/pixel"))
    return j.select("aoi_id", name.alias("name"), F.col("first_year").cast("int").alias("first_year"),
                    F.col("last_year").cast("int").alias("last_year"), area_ha.alias("area_ha"),
                    scale.alias("scale_m"), headline.alias("headline"))
