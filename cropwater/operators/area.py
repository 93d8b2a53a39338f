"""Ground area of the union of each zone's polygons, by a sweep in columns of longitude.

Outlines are cut at the borders of narrow columns, so that an edge meets only
edges near it.  Where an outline crosses a column's western border, an upright
side along the border closes it, and each column can be swept for itself.  Within a
column, side ends and side crossings bound slabs of latitude.  In a slab no
sides cross: from west to east they open and close the features, and what counts
is where the first feature opens and the last one closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropwater.functions.geo import EARTH_RADIUS_M, ring_edges

# Columns of longitude, and bands of latitude that bring slabs and sides together, per degree.  A
# power of two, so that borders are exact numbers.
PER_DEGREE = 16
COLUMN = ["zone", "column"]
BLOCK = [*COLUMN, "band"]


def _lon(side: str, lat: Column) -> Column:
    """Longitude of a side, taken as a straight line, at ``lat``."""
    at = lambda name: F.col(f"{side}.{name}")
    return at("lon1") + (lat - at("lat1")) * (at("lon2") - at("lon1")) / (at("lat2") - at("lat1"))


def column_sides(features: DataFrame, zone_key: str) -> DataFrame:
    """Outlines cut into columns: sides with the edge they lie on and their range of latitude, ``low`` to ``high``.

    A point on a border belongs to the column west of it.
    """
    rings = features.select(F.col(zone_key).alias("zone"), "feature_id", F.posexplode("rings").alias("ring", "points"))
    edges = rings.select("zone", "feature_id", "ring", F.explode(ring_edges(F.col("points"))).alias("e"))
    west, east = (F.struct(e["lon1"].alias("lon"), e["lat1"].alias("lat"), e["lon2"].alias("lon2"), e["lat2"].alias("lat2"))
                  for e in (F.col("e"), F.struct(F.col("e.lon2").alias("lon1"), F.col("e.lat2").alias("lat1"),
                                                 F.col("e.lon1").alias("lon2"), F.col("e.lat1").alias("lat2"))))
    eastward = (edges.withColumn("e", F.when(F.col("e.lon1") <= F.col("e.lon2"), west).otherwise(east))
                .select("zone", "feature_id", "ring", F.col("e.lon").alias("lon1"), F.col("e.lat").alias("lat1"),
                        F.col("e.lon2").alias("lon2"), F.col("e.lat2").alias("lat2")))
    column_of = lambda lon: F.ceil(lon * PER_DEGREE).cast("long") - 1
    cut = (eastward.withColumn("first", column_of(F.col("lon1"))).withColumn("last", column_of(F.col("lon2")))
           .withColumn("column", F.explode(F.sequence("first", "last"))))
    lat_at = lambda border: (F.col("lat1") + (border / PER_DEGREE - F.col("lon1"))
                             * F.try_divide(F.col("lat2") - F.col("lat1"), F.col("lon2") - F.col("lon1")))
    cut = (cut.withColumn("enters", F.when(F.col("column") > F.col("first"), lat_at(F.col("column"))))
           .withColumn("leaves", F.when(F.col("column") < F.col("last"), lat_at(F.col("column") + 1))))
    ends = F.coalesce("enters", "lat1"), F.coalesce("leaves", "lat2")
    keys = ["zone", "feature_id", "ring", "column"]
    outline = (cut.select(*keys, "lon1", "lat1", "lon2", "lat2", F.least(*ends).alias("low"), F.greatest(*ends).alias("high"),
                          F.lit(False).alias("border")))
    upwards = Window.partitionBy(*keys).orderBy("enters")
    border = F.col("column") / PER_DEGREE
    closing = (cut.where(F.col("enters").isNotNull())
               .select(*keys, F.col("enters").alias("low"), F.lead("enters").over(upwards).alias("high"),
                       F.row_number().over(upwards).alias("n"))
               .where("n % 2 = 1 AND high IS NOT NULL")
               .select(*keys, border.alias("lon1"), F.col("low").alias("lat1"), border.alias("lon2"), F.col("high").alias("lat2"),
                       "low", "high", F.lit(True).alias("border")))
    return outline.unionByName(closing).where("low < high")


def _crossings(banded: DataFrame) -> DataFrame:
    """Latitudes at which two sides of a zone cross."""
    sides = banded.where(~F.col("border"))
    low, high = F.greatest("a.low", "b.low"), F.least("a.high", "b.high")
    gap = lambda lat: _lon("a", lat) - _lon("b", lat)
    return (sides.alias("a").join(sides.alias("b"), BLOCK).where(low < high)
            .select(*COLUMN, low.alias("low"), high.alias("high"), gap(low).alias("before"), gap(high).alias("after"))
            .where("before < 0 AND after > 0")
            .select(*COLUMN, (F.col("low") + F.col("before") / (F.col("before") - F.col("after"))
                              * (F.col("high") - F.col("low"))).alias("lat")))


def _area_east(low: Column, high: Column, x_low: Column, x_high: Column) -> Column:
    """Area between a meridian and a straight side ``x_low`` to ``x_high`` degrees east of it, on the unit sphere.

    This is the integral of x cos(lat), written around the slab's middle so that thin slabs keep their digits.
    """
    middle, half = F.radians((low + high) / 2), F.radians((high - low) / 2)
    bend = F.when(half < 0.05, half * half / 3 - half ** 4 / 30).otherwise((F.sin(half) - half * F.cos(half)) / half)
    return F.radians(x_low + x_high) * F.cos(middle) * F.sin(half) - F.radians(x_high - x_low) * F.sin(middle) * bend


def zone_area(features: DataFrame, zone_key: str = "aoi_id") -> DataFrame:
    """Spherical area (m2) of the union of each zone's polygons (first ring minus the others), overlaps counted once.

    ``features`` has ``feature_id``, ``rings`` and the zone's key.  Work grows with
    the edges and the columns that they cross, not with edges times latitudes.
    """
    shapes = features.select(zone_key, "feature_id", "rings").dropDuplicates([zone_key, "rings"])
    bands = F.sequence(F.floor(F.col("low") * PER_DEGREE), F.floor(F.col("high") * PER_DEGREE))
    banded = column_sides(shapes, zone_key).withColumn("band", F.explode(bands))
    lats = (banded.select(*COLUMN, F.explode(F.array("low", "high")).alias("lat"))
            .unionByName(_crossings(banded)).distinct())
    slabs = (lats.withColumn("top", F.lead("lat").over(Window.partitionBy(*COLUMN).orderBy("lat"))).where("top IS NOT NULL")
             .select(*COLUMN, F.floor(F.col("lat") * PER_DEGREE).alias("band"), F.col("lat").alias("bottom"), "top"))
    sides = (slabs.join(banded.alias("s"), BLOCK).where("low <= bottom AND high >= top")
             .select(*BLOCK, "bottom", "top", "feature_id", "ring",
                     *((_lon("s", lat) - (F.col("column") + 1) / PER_DEGREE).alias(name) for name, lat in
                       [("x_bottom", F.col("bottom")), ("x_top", F.col("top")), ("x", (F.col("bottom") + F.col("top")) / 2)])))

    slab = [*BLOCK, "bottom"]
    eastwards = lambda *keys: Window.partitionBy(*slab, *keys).orderBy("x")
    so_far = lambda *keys: eastwards(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.when(F.row_number().over(eastwards("feature_id", "ring")) % 2 == 1, 1).otherwise(-1)
    outer, holes = (F.sum(F.when(which, F.col("opens")).otherwise(0)).over(so_far("feature_id"))
                    for which in (F.col("ring") == 0, F.col("ring") > 0))
    swept = (sides.withColumn("opens", opens)
             .withColumn("inside", ((outer == 1) & (holes == 0)).cast("int"))
             .withColumn("change", F.col("inside") - F.lag("inside", 1, 0).over(eastwards("feature_id")))
             .withColumn("cover", F.sum("change").over(so_far()))
             .withColumn("before", F.col("cover") - F.col("change")))
    # Distances count from the column's eastern border, so what is still open there adds nothing more.
    sign = F.when((F.col("before") <= 0) & (F.col("cover") > 0), -1).when((F.col("before") > 0) & (F.col("cover") <= 0), 1)
    areas = (swept.withColumn("sign", sign).where("sign IS NOT NULL").groupBy("zone")
             .agg(F.sum(F.col("sign") * _area_east(F.col("bottom"), F.col("top"), F.col("x_bottom"), F.col("x_top"))).alias("area")))
    zones = features.select(F.col(zone_key).alias("zone")).distinct()
    return (zones.join(areas, "zone", "left")
            .select(F.col("zone").alias(zone_key), (F.coalesce("area", F.lit(0.0)) * EARTH_RADIUS_M ** 2).alias("area_m2")))
