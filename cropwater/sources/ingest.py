"""Cleaning of delivered tables.

Each ``clean_*`` function is a pure DataFrame transformation returning the
clean rows and, where rows can be rejected, a quarantine DataFrame with a
``reason`` column.  Writing is left to :mod:`cropwater.sources.store` and the
job functions, so the same cleaning serves batch ingest, batch upserts and
streaming micro-batches.

Deduplication ("keep the latest delivery") is an aggregate with
``max_by(..., loaded_at)``.  Spark combines copies before the shuffle, unless the
rows were dealt out by some of the aggregate's keys already: then it needs none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropwater.functions.calendar import PHENOLOGY_CODE, utc_year
from cropwater.operators.grid import join_grids

SEASON_VARIABLES = ("AGBP", "WP")
DAILY_VARIABLES = ("P", "ET0")
DAILY_MULTIPLIER = 0.1
# AGBP is delivered in kg/ha already; the catalog's stored multiplier (10.0)
# is wrong and replaced by this value.
AGBP_MULTIPLIER = 1.0

SEASON_KEY = ["grid_id", "variable", "x", "y", "year", "season"]
DAILY_KEY = ["grid_id", "variable", "x", "y", "day"]


def nodata_to_null(value: Column) -> Column:
    """NULL for NULL, NaN or negative values; zero stays valid."""
    return F.when(value.isNull() | F.isnan(value) | (value < 0), None).otherwise(value)


def _with_grid_check(df: DataFrame, grids: DataFrame) -> DataFrame:
    g = grids.select("grid_id", F.col("n_cols").alias("_n_cols"), F.col("n_rows").alias("_n_rows"),
                     F.lit(True).alias("_grid_known"))
    return df.join(g, "grid_id", "left")


def _cell_reason(variables: tuple[str, ...], extra: list[tuple[Column, str]] | None = None) -> Column:
    checks = [(~F.col("variable").isin(*variables) | F.col("variable").isNull(), "unknown variable")]
    checks += extra or []
    checks += [
        (F.col("_grid_known").isNull(), "unknown grid"),
        ((F.col("x") < 0) | (F.col("x") >= F.col("_n_cols")) | (F.col("y") < 0)
         | (F.col("y") >= F.col("_n_rows")) | F.col("x").isNull() | F.col("y").isNull(),
         "cell outside grid"),
    ]
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def _split(raw: DataFrame, grids: DataFrame, variables: tuple[str, ...],
           faults: list[tuple[Column, str]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows that name a known variable and a cell of a known grid, and all others with the reason.

    Only the few rejected rows are joined to whole grids, to tell unknown grids from cells outside.
    """
    g = grids.select("grid_id", "n_rows", F.col("n_rows").alias("_n_rows"), F.col("n_cols").alias("_n_cols"))
    placed = join_grids(raw, g)
    sound = (F.col("variable").isin(*variables) & (F.col("x") >= 0) & (F.col("x") < F.col("_n_cols"))
             & (F.col("y") >= 0) & (F.col("y") < F.col("_n_rows")))
    for fault, _ in faults or []:
        sound = sound & ~fault
    sound = F.coalesce(sound, F.lit(False))
    rejected = (_with_grid_check(placed.where(~sound).select(*raw.columns), grids)
                .withColumn("reason", _cell_reason(variables, faults)))
    return placed.where(sound).select(*raw.columns), rejected.select(*raw.columns, "reason")


def current_catalog(images: DataFrame) -> DataFrame:
    """One current image per (grid_id, variable, code), AGBP multiplier corrected.

    The current image has the latest ``published_at``, ties to the larger
    ``image_id``; ``n_published`` counts the catalog rows of the key.
    """
    latest = F.max_by(F.struct("image_id", "time_start", "year", "season", "multiplier", "unit",
                               "published_at"),
                      F.struct("published_at", "image_id"))
    cur = (images.groupBy("grid_id", "variable", "code")
           .agg(latest.alias("c"), F.count(F.lit(1)).alias("n_published")))
    return cur.select(
        "grid_id", "variable", "code",
        F.col("c.image_id").alias("image_id"),
        F.col("c.time_start").alias("time_start"),
        F.col("c.year").alias("year"),
        F.col("c.season").alias("season"),
        F.when(F.col("variable") == "AGBP", F.lit(AGBP_MULTIPLIER))
        .otherwise(F.col("c.multiplier")).alias("multiplier"),
        F.col("c.unit").alias("unit"),
        F.col("c.published_at").alias("published_at"),
        "n_published")


def latest_season_rows(raw: DataFrame) -> DataFrame:
    """Latest delivery per seasonal key; copies collapse map-side."""
    return (raw.groupBy(*SEASON_KEY)
            .agg(F.max_by("value", "loaded_at").alias("raw"), F.max("loaded_at").alias("loaded_at")))


def validate_season(raw: DataFrame, grids: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _split(raw, grids, SEASON_VARIABLES,
                  [(~F.col("season").isin(1, 2) | F.col("season").isNull(), "bad season")])


def clean_season_rasters(raw: DataFrame, grids: DataFrame, catalog: DataFrame
                         ) -> tuple[DataFrame, DataFrame]:
    """Validate, deduplicate, mask nodata and scale seasonal AGBP and WP."""
    good, quarantine = validate_season(raw, grids)
    return latest_season_values(good, grids, catalog), quarantine


def latest_season_values(valid: DataFrame, grids: DataFrame, catalog: DataFrame) -> DataFrame:
    """The latest of the valid deliveries of each cell and season, in physical units.

    ``catalog`` is :func:`current_catalog` output.  Values become NULL when
    the raw value is NULL, NaN or negative; WP is scaled by its catalog
    multiplier and AGBP by 1.0.
    """
    latest = latest_season_rows(valid)
    mult = (catalog.where(F.col("variable").isin(*SEASON_VARIABLES))
            .groupBy("grid_id", "variable", "year", "season")
            .agg(F.max("multiplier").alias("multiplier"))
            .join(grids.select("grid_id", "n_rows"), "grid_id"))
    return (join_grids(latest, mult, ["grid_id", "variable", "year", "season"])
            .select(*SEASON_KEY,
                    (nodata_to_null(F.col("raw")) *
                     F.when(F.col("variable") == "AGBP", F.lit(AGBP_MULTIPLIER))
                     .otherwise(F.col("multiplier"))).alias("value"),
                    "loaded_at"))


def latest_daily_rows(raw: DataFrame, *derived: str) -> DataFrame:
    """Latest delivery per cell and day; ``derived`` names columns to keep that follow from these."""
    return (raw.groupBy(*derived, *DAILY_KEY)
            .agg(F.max_by("value", "loaded_at").alias("raw"), F.max("loaded_at").alias("loaded_at")))


def daily_mm(raw: Column) -> Column:
    return F.when(raw.isNotNull() & ~F.isnan(raw) & (raw >= 0), raw * DAILY_MULTIPLIER)


def validate_daily(raw: DataFrame, grids: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _split(raw, grids, DAILY_VARIABLES)


def clean_daily_rasters(raw: DataFrame, grids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and deduplicate daily P and ET0; ``mm`` is raw x 0.1 for valid values."""
    good, quarantine = validate_daily(raw, grids)
    return latest_daily_mm(good), quarantine


def latest_daily_mm(valid: DataFrame, *derived: str) -> DataFrame:
    """The latest of the valid deliveries of each cell and day, with its value in mm."""
    return latest_daily_rows(valid, *derived).select(*derived, *DAILY_KEY, "raw", daily_mm(F.col("raw")).alias("mm"), "loaded_at")


def with_daily_mm(valid: DataFrame) -> DataFrame:
    """Valid deliveries, each with its value in mm."""
    return valid.select(*DAILY_KEY, F.col("value").alias("raw"), daily_mm(F.col("value")).alias("mm"), "loaded_at")


def valid_daily_et(raw: DataFrame, grids: DataFrame) -> DataFrame:
    """Observed daily ET as rows of variable ET, validated like the daily rasters."""
    return _split(raw.withColumn("variable", F.lit("ET")), grids, ("ET",))[0]


def clean_daily_et(raw: DataFrame, grids: DataFrame) -> DataFrame:
    """Observed daily ET as rows of variable ET, validated and deduplicated like the daily rasters."""
    return latest_daily_mm(valid_daily_et(raw, grids))


def clean_phenology(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop repeated rows and parse codes into year, season and edge."""
    parsed = raw.withColumn("_ok", F.col("code").rlike(PHENOLOGY_CODE))
    quarantine = (parsed.where(~F.col("_ok") | F.col("_ok").isNull())
                  .select(*raw.columns, F.lit("unparsable code").alias("reason")))
    good = (parsed.where(F.col("_ok"))
            .groupBy("grid_id", "x", "y", "code").agg(F.max("value").alias("value")))
    return parse_phenology(good), quarantine


def parse_phenology(rows: DataFrame) -> DataFrame:
    """Rows whose code parses, with its year, season and edge."""
    # A code that parses, such as L2_PHE_13s1_s, has its parts in fixed places.
    return rows.where(F.col("code").rlike(PHENOLOGY_CODE)).select(
        "grid_id", "x", "y", "code",
        (F.lit(2000) + F.substring("code", 8, 2).try_cast("int")).alias("year"),
        F.substring("code", 11, 1).try_cast("int").alias("season"),
        F.substring("code", 13, 1).alias("edge"),
        "value")


def clean_land_cover(raw: DataFrame) -> DataFrame:
    """One class per cell and year; NULL and 0 (no data) become NULL."""
    return raw.select("grid_id", "x", "y", F.year("day").alias("year"),
                      F.when(F.col("value") == 0, None).otherwise(F.col("value")).alias("class"))


_WS = r"(?U)^\s+|\s+$"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(c, _WS, "")


def close_ring(ring: Column) -> Column:
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    return F.when((F.size(ring) > 0) & ((first["lon"] != last["lon"]) | (first["lat"] != last["lat"])),
                  F.concat(ring, F.array(first))).otherwise(ring)


def clean_aoi_shapes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Close rings, trim names and quarantine unusable geometry.

    A feature is usable when every ring has at least three distinct points
    and all coordinates are finite with -180 <= lon <= 180, -90 <= lat <= 90.
    """
    def bad_point(p):
        return (p["lon"].isNull() | p["lat"].isNull() | F.isnan(p["lon"]) | F.isnan(p["lat"])
                | (p["lon"] < -180) | (p["lon"] > 180) | (p["lat"] < -90) | (p["lat"] > 90))

    rings = F.col("rings")
    no_rings = rings.isNull() | (F.size(rings) == 0)
    bad_coords = F.exists(rings, lambda r: r.isNull() | F.exists(r, lambda p: p.isNull() | bad_point(p)))
    too_few = F.exists(rings, lambda r: F.size(F.array_distinct(r)) < 3)
    reason = (F.when(no_rings, "no rings")
              .when(bad_coords, "invalid coordinates")
              .when(too_few, "ring with fewer than three distinct points"))
    checked = raw.withColumn("reason", reason)
    quarantine = checked.where(F.col("reason").isNotNull())
    closed = F.transform(rings, close_ring)
    clean = (checked.where(F.col("reason").isNull())
             .select("feature_id", "aoi_id", trim_ws(F.col("aoi_name")).alias("aoi_name"), "grid_id",
                     "attrs", closed.alias("rings"))
             .withColumn("n_points", F.aggregate(F.transform("rings", F.size), F.lit(0),
                                                 lambda a, b: a + b)))
    return clean, quarantine


def wp_year_range(catalog: DataFrame) -> DataFrame:
    """First and last year of each grid's WP images (the analysis period)."""
    return (catalog.where(F.col("variable") == "WP")
            .groupBy("grid_id")
            .agg(F.min(utc_year(F.col("time_start"))).alias("first_year"),
                 F.max(utc_year(F.col("time_start"))).alias("last_year")))
