"""Named jobs: one function per query, each taking ``(spark, root)``.

``root`` is a folder holding the delivered tables as ``<name>.parquet``.
Each job composes operators with their default parameters and returns a
DataFrame.  Jobs that must persist results (clean tables, reports, tiles)
write below the shared folder named by ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwater.functions.spread import deal_out
from cropwater.inputs import Inputs
from cropwater.operators import catalog as cat
from cropwater.operators import grid, insight, seasons, trend, zonal, zones
from cropwater.operators.area import zone_area as union_area
from cropwater.operators.cube import derive_et as derive_et_op
from cropwater.operators.cube import seasonal_cube as seasonal_cube_op
from cropwater.operators.cube import yearly_cube as yearly_cube_op
from cropwater.operators.landcover import MASK_YEAR
from cropwater.operators.landcover import landcover_mask as landcover_mask_op
from cropwater.operators.report import productivity_report as report_op
from cropwater.session import work_path
from cropwater.sources.ingest import (clean_daily_et, clean_land_cover, clean_season_rasters, latest_daily_mm,
                                      valid_daily_et, validate_daily, wp_year_range)
from cropwater.sources.store import write_and_read, write_parquet

CROPLAND = (41, 42)


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, partition_by=None,
                    quarantine: DataFrame | None = None, cluster_by=None) -> DataFrame:
    out = work_path(spark, name)
    if quarantine is not None:
        write_parquet(quarantine, f"{out}/quarantine")
    return write_and_read(spark, df, f"{out}/clean", partition_by, cluster_by)


# --- ingest -------------------------------------------------------------------

def ingest_season_rasters(spark: SparkSession, root: str) -> DataFrame:
    """Clean seasonal AGBP/WP: latest delivery, nodata masked, physical units."""
    inp = Inputs(spark, root)
    clean, quarantine = inp.season
    out = _write_and_read(spark, clean, "season_rasters", ["year"], quarantine, ["grid_id", "variable", "y", "x"])
    return out.select("grid_id", "variable", "x", "y", "year", "season", "value", "loaded_at")


def ingest_daily_rasters(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily P/ET0: latest delivery per cell-day, raw kept, mm for valid values."""
    tables = Inputs(spark, root).tables
    valid, quarantine = validate_daily(tables.daily_rasters, tables.grids)
    layout = ["month", "grid_id", "variable", "y", "x"]
    # Dealt out as they are stored, the deliveries are deduplicated where they are.
    dealt = deal_out(valid.withColumn("month", F.date_format("day", "yyyy-MM")), tables.daily_rasters.count(), layout, ordered=True)
    staged = latest_daily_mm(dealt, "month").sortWithinPartitions(*layout)
    out = _write_and_read(spark, staged, "daily_rasters", ["month"], quarantine)
    return out.select("grid_id", "variable", "x", "y", "day", "raw", "mm", "loaded_at")


def ingest_phenology(spark: SparkSession, root: str) -> DataFrame:
    """Distinct phenology rows with each code parsed into year, season and edge (s/e); codes that do
    not parse are quarantined."""
    inp = Inputs(spark, root)
    clean, quarantine = inp.phenology
    out = _write_and_read(spark, clean, "phenology", None, quarantine)
    return out.select("grid_id", "x", "y", "code", "year", "season", "edge", "value")


def ingest_land_cover(spark: SparkSession, root: str) -> DataFrame:
    """One land-cover class per cell and year; the no-data code 0 and NULL become NULL, other codes
    are kept as delivered."""
    inp = Inputs(spark, root)
    out = _write_and_read(spark, clean_land_cover(inp.tables.land_cover), "land_cover")
    return out.select("grid_id", "x", "y", "year", "class")


def ingest_aoi_shapes(spark: SparkSession, root: str) -> DataFrame:
    """AOI features with rings closed and names trimmed; features with too few distinct points or
    coordinates off the globe are quarantined with a reason."""
    from cropwater.sources.ingest import clean_aoi_shapes
    inp = Inputs(spark, root)
    clean, quarantine = clean_aoi_shapes(inp.tables.aoi_shapes)
    out = _write_and_read(spark, clean, "aoi_shapes", None, quarantine)
    return out.select("feature_id", "aoi_id", "aoi_name", "grid_id", "rings", "n_points")


def ingest_image_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The current image per grid, variable and code (latest publication wins) with the AGBP
    multiplier corrected to 1.0."""
    inp = Inputs(spark, root)
    out = _write_and_read(spark, inp.catalog, "image_catalog")
    return out.select("grid_id", "variable", "code", "image_id", "time_start", "year", "season", "multiplier",
                      "unit", "published_at", "n_published")


# --- catalog ------------------------------------------------------------------

def catalog_time_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last image time and year of each collection per grid (republished images counted
    once)."""
    return cat.catalog_time_range(Inputs(spark, root).tables.images)


def list_units(spark: SparkSession, root: str) -> DataFrame:
    """Distinct units and stored multipliers per variable, to spot inconsistent catalog metadata."""
    return cat.list_units(Inputs(spark, root).tables.images)


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The growing seasons each fine grid is analysed for (every year of its WP images, seasons 1
    and 2) with their phenology lookup codes."""
    return seasons.season_calendar(Inputs(spark, root).tables.images)


def raster_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows and defect counts (repeats, superseded deliveries, nodata, cells outside the grid, rows
    without a catalog image) per raster table, grid and variable."""
    t = Inputs(spark, root).tables
    return cat.raster_coverage_check(t.season_rasters, t.daily_rasters, t.phenology, t.land_cover, t.images,
                                     t.grids)


# --- grids, masks and zones ---------------------------------------------------

def cell_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Centre coordinates and spherical ground area of every cell of every grid."""
    return grid.cell_geometry(Inputs(spark, root).tables.grids)


def align_grids(spark: SparkSession, root: str) -> DataFrame:
    """The coarse (daily) cell containing each fine cell's centre, the link between seasonal and
    daily rasters."""
    return grid.align_grids(Inputs(spark, root).tables.grids)


def landcover_mask(spark: SparkSession, root: str, classes: Sequence[int] = CROPLAND, year: int = MASK_YEAR) -> DataFrame:
    """Cells whose land-cover class in ``year`` passes ``classes``: by default 2013 cropland."""
    return landcover_mask_op(Inputs(spark, root).tables.land_cover, classes, year)


def rasterize_zones(spark: SparkSession, root: str, key: str | None = None, value: str | None = None) -> DataFrame:
    """The cells of each AOI: cells whose centre lies inside one of its polygons (holes excluded),
    each once.  With ``key``, only features whose attribute equals ``value`` count."""
    inp = Inputs(spark, root)
    return zones.rasterize_zones(zones.filter_features(inp.features, key, value), inp.tables.grids)


def filter_aoi_features(spark: SparkSession, root: str, key: str = "crop", value: str = "maize") -> DataFrame:
    """Features whose attribute ``key`` equals ``value`` (case and white space ignored)."""
    feats = Inputs(spark, root).tables.aoi_shapes
    return zones.filter_features(feats, key, value).select(
        "feature_id", "aoi_id", F.try_element_at(F.col("attrs"), F.lit(key)).alias("attr_value"))


def zone_mask_grid(spark: SparkSession, root: str) -> DataFrame:
    """A complete 0/1 AOI mask over every cell of the grids the AOI's features name."""
    inp = Inputs(spark, root)
    return zones.zone_mask_grid(inp.features, inp.tables.grids, inp.zone_cells)


def zone_pixel_area(spark: SparkSession, root: str) -> DataFrame:
    """Cell count and mean and total cell area (ha) of each AOI, used to turn cell counts into
    hectares."""
    inp = Inputs(spark, root)
    return zones.zone_pixel_area(inp.zone_cells, inp.tables.grids)


def raster_extent(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box in degrees (outer cell edges) of the cells each AOI covers, per grid."""
    inp = Inputs(spark, root)
    return zones.raster_extent(inp.zone_cells, inp.tables.grids).drop("xmin", "xmax", "ymin", "ymax")


def zone_area(spark: SparkSession, root: str) -> DataFrame:
    """Geometric area of each AOI as the union of its polygons on a sphere, and its feature count."""
    inp = Inputs(spark, root)
    counts = inp.tables.aoi_shapes.groupBy("aoi_id").agg(F.count(F.lit(1)).alias("n_features"))
    return union_area(inp.features).join(counts, "aoi_id", "right") \
        .select("aoi_id", F.coalesce("area_m2", F.lit(0.0)).alias("area_m2"), "n_features")


def adaptive_scale(spark: SparkSession, root: str) -> DataFrame:
    """Export resolution per AOI, finer for small AOIs, from the AOI's area."""
    inp = Inputs(spark, root)
    return zones.adaptive_scale(union_area(inp.features), inp.features, inp.tables.grids)


def aoi_headline(spark: SparkSession, root: str) -> DataFrame:
    """The report title per AOI: name, analysis period, area in hectares and resolution."""
    inp = Inputs(spark, root)
    return zones.aoi_headline(union_area(inp.features), inp.features, inp.tables.grids,
                              wp_year_range(inp.tables.images))


# --- seasons and cubes --------------------------------------------------------

def season_windows(spark: SparkSession, root: str) -> DataFrame:
    """Growing-season date windows per fine cell, year and season from the phenology dekad indices."""
    return Inputs(spark, root).windows


def season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Precipitation and reference ET of the coarse grid summed over each fine cell's own season
    window."""
    return Inputs(spark, root).totals


def derive_et(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal actual ET (mm) per cell from biomass and water productivity."""
    inp = Inputs(spark, root)
    rasters = inp.tables.season_rasters
    # Dealt out by rows of cells, a season's deliveries are deduplicated and paired where they are.
    dealt = deal_out(rasters, rasters.count(), ["grid_id", "y", "year", "season"])
    return derive_et_op(clean_season_rasters(dealt, inp.tables.grids, inp.catalog)[0])


def seasonal_cube(spark: SparkSession, root: str, mask_classes: Sequence[int] | None = None) -> DataFrame:
    """The per-cell seasonal cube: biomass, water productivity, actual ET, precipitation, reference
    ET and valid area."""
    return Inputs(spark, root).cube(mask_classes)


def yearly_cube(spark: SparkSession, root: str, mask_classes: Sequence[int] | None = None) -> DataFrame:
    """The cube rolled up to years per cell, with yearly WP as a ratio of yearly sums."""
    return Inputs(spark, root).yearly(mask_classes)


# --- trends -------------------------------------------------------------------

def pixel_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per-cell least-squares trend of yearly biomass, ET and WP, with relative trend, Pearson r and
    p-value."""
    return Inputs(spark, root).trends()


def significant_trends(spark: SparkSession, root: str, alpha: float = trend.ALPHA) -> DataFrame:
    """Cells of whole grids whose yearly biomass, ET or WP changed significantly (p <= alpha), with
    the direction."""
    return trend.significant_trends(Inputs(spark, root).trends(), alpha)


def _trend_map(inp: Inputs, classes=None, alpha: float = trend.ALPHA, drop_zero: bool = True) -> DataFrame:
    return trend.trend_map(inp.trends(classes), inp.zone_cells, alpha, drop_zero)


def trend_map(spark: SparkSession, root: str, alpha: float = trend.ALPHA, drop_zero: bool = True) -> DataFrame:
    """Per AOI cell: significant non-zero relative trends, and a flag where the trend is not
    significant."""
    return _trend_map(Inputs(spark, root).for_zones(), None, alpha, drop_zero)


def cropland_trend_map(spark: SparkSession, root: str, alpha: float = trend.ALPHA, drop_zero: bool = True) -> DataFrame:
    """Trend maps with every input restricted to 2013 cropland (classes 41 and 42)."""
    return _trend_map(Inputs(spark, root).for_zones(), CROPLAND, alpha, drop_zero)


def _trend_histogram(inp: Inputs) -> DataFrame:
    areas = zones.zone_pixel_area(inp.zone_cells, inp.tables.grids)
    return trend.trend_histogram(_trend_map(inp), areas)


def trend_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of significant relative trends per AOI and variable, in hectares, split into
    falling and rising."""
    return _trend_histogram(Inputs(spark, root).for_zones())


def _zonal_yearly_means(inp: Inputs) -> DataFrame:
    """Yearly AOI means of biomass, ET and WP (all a regression needs; no percentile passes)."""
    joined = zonal.zone_join(inp.yearly(with_daily=False), inp.zone_cells, "aoi_id")
    return zonal.reduce_by(joined, ["aoi_id", "year"], {"agbp": ["mean"], "et": ["mean"], "wp": ["mean"]})


def series_regression(spark: SparkSession, root: str) -> DataFrame:
    """Regression of each AOI's yearly mean biomass, ET and WP on year, with fits one year beyond
    each end."""
    inp = Inputs(spark, root).for_zones()
    return trend.series_regression(_zonal_yearly_means(inp))


def trend_summary(spark: SparkSession, root: str, mask_classes: Sequence[int] | None = None) -> DataFrame:
    """The whole trend analysis per AOI: writes trend maps, histograms, the report and regressions,
    and returns one summary line per AOI and variable."""
    from cropwater.plans.summary import trend_summary as summary
    return summary(spark, Inputs(spark, root).for_zones(), work_path(spark, "trend_summary"), mask_classes)


# --- zonal statistics and reports ---------------------------------------------

def zonal_series(spark: SparkSession, root: str, mask_classes: Sequence[int] | None = None) -> DataFrame:
    """Seasonal AOI statistics: valid area, mean and exact 95th percentile of biomass and WP, mean
    ET, P and ET0."""
    inp = Inputs(spark, root).for_zones()
    return zonal.zonal_series(inp.stored_cube(mask_classes), inp.zone_cells)


def approx_zonal_p95(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal AOI statistics with one-pass approximate 95th percentiles (rank error well under
    1%)."""
    inp = Inputs(spark, root).for_zones()
    return zonal.zonal_series(inp.stored_cube(), inp.zone_cells, approx=True)


def zonal_series_yearly(spark: SparkSession, root: str, mask_classes: Sequence[int] | None = None) -> DataFrame:
    """Yearly AOI statistics computed from the per-cell yearly cube."""
    inp = Inputs(spark, root).for_zones()
    return zonal.zonal_series_yearly(yearly_cube_op(inp.stored_cube(mask_classes), inp.year_range), inp.zone_cells)


def _report(inp: Inputs, classes=None, years_only: bool = False, zone_cells: DataFrame | None = None,
            zone_key: str = "aoi_id", ordered: bool = True) -> DataFrame:
    cells = inp.zone_cells if zone_cells is None else zone_cells
    cube = inp.stored_cube(classes)
    seasonal = zonal.zonal_series(cube, cells, zone_key)
    yearly = zonal.zonal_series_yearly(yearly_cube_op(cube, inp.year_range), cells, zone_key)
    return report_op(seasonal, yearly, zone_key, years_only, ordered)


def productivity_report(spark: SparkSession, root: str, mask_classes: Sequence[int] | None = None,
                        years_only: bool = False) -> DataFrame:
    """The report for every AOI, written per AOI and returned ordered."""
    rep = _report(Inputs(spark, root).for_zones(), mask_classes, years_only, ordered=False)
    out = work_path(spark, "productivity_report")
    ordered = rep.repartition("aoi_id").sortWithinPartitions("aoi_id", "year", "season")
    return write_and_read(spark, ordered, out, ["aoi_id"]).orderBy("aoi_id", "year", "season")


def yearly_report(spark: SparkSession, root: str) -> DataFrame:
    """The productivity report's yearly rows only (season 0)."""
    return _report(Inputs(spark, root).for_zones(), years_only=True)


def cropland_report(spark: SparkSession, root: str) -> DataFrame:
    """The productivity report over 2013 cropland only (classes 41 and 42), every input masked."""
    return _report(Inputs(spark, root).for_zones(), CROPLAND)


def feature_productivity_report(spark: SparkSession, root: str) -> DataFrame:
    """The productivity report with every feature (for example each irrigated pivot) as its own
    zone."""
    inp = Inputs(spark, root).for_zones()
    return _report(inp, zone_cells=inp.feature_cells, zone_key="feature_id")


# --- comparisons and water balance ----------------------------------------------

def yearly_wp_by_base(spark: SparkSession, root: str, bases: Sequence[str] = tuple(insight.BASES)) -> DataFrame:
    """Yearly productivity of consumed water per cell, with biomass, precipitation or reference ET
    as the numerator."""
    return insight.yearly_wp_by_base(Inputs(spark, root).yearly(), bases)


def productivity_by_land_cover(spark: SparkSession, root: str) -> DataFrame:
    """Yearly production, water use and water productivity per land-cover class over whole grids."""
    inp = Inputs(spark, root)
    return insight.productivity_by_land_cover(inp.yearly(), clean_land_cover(inp.tables.land_cover))


def season_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """How far each AOI's season or year departs from its own long-term mean, to spot droughts and
    crop failures."""
    return insight.season_anomalies(_report(Inputs(spark, root).for_zones(), ordered=False))


def field_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Each field's yearly water productivity ranked within its AOI, with its gap to the attainable
    level and how often it stays below the AOI."""
    inp = Inputs(spark, root).for_zones()
    yearly = write_and_read(spark, inp.yearly(with_daily=False), work_path(spark, "yearly"))
    fields = zonal.reduce_by(zonal.zone_join(yearly, inp.feature_cells, "feature_id"), ["feature_id", "year"],
                             {"area_m2": ["sum"], "wp": ["mean"]}).join(inp.features.select("feature_id", "aoi_id"), "feature_id")
    aois = zonal.reduce_by(zonal.zone_join(yearly, inp.zone_cells, "aoi_id"), ["aoi_id", "year"], {"wp": ["mean", "p95"]})
    return insight.field_benchmark(
        fields.withColumns({"area_ha": F.col("area_m2_sum") / 1e4, "wp_kg_m3": F.col("wp_mean")}),
        aois.withColumnsRenamed({"wp_mean": "wp_kg_m3", "wp_p95": "wp_attainable_kg_m3"}))


def report_revisions(spark: SparkSession, root: str, cut: str = "2016-01-01T00:00:00Z") -> DataFrame:
    """Report figures that changed, appeared or vanished through deliveries loaded at or after ``cut``."""
    from cropwater.functions.calendar import utc_timestamp
    from cropwater.operators import revisions
    old, new, touched = revisions.before_and_after(Inputs(spark, root).for_zones(), utc_timestamp(cut))
    reports = [_report(state, ordered=False).join(touched, ["aoi_id", "year"], "left_semi") for state in (old, new)]
    return revisions.report_differences(*reports)


def monthly_water_balance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly precipitation minus actual ET per AOI, to see water stress within the season."""
    inp = Inputs(spark, root).for_zones()
    return insight.monthly_water_balance(inp.zone_cells, inp.pairs, inp.tables.daily_rasters, inp.tables.daily_et)


def fill_daily_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Complete daily series of rain, reference ET and actual ET per coarse cell, written by month, with
    the source of every value."""
    from cropwater.operators.gaps import SERIES
    from cropwater.operators.gaps import fill_daily_gaps as fill
    tables = Inputs(spark, root).tables
    valid = validate_daily(tables.daily_rasters, tables.grids)[0]
    valid = valid.unionByName(valid_daily_et(tables.daily_et, tables.grids).select(*valid.columns))
    # Dealt out by cell, the deliveries are deduplicated and sorted into series where they are.
    size = tables.daily_rasters.count() + tables.daily_et.count()
    dealt = deal_out(valid, size, SERIES)
    filled = fill(latest_daily_mm(dealt), tables.grids, lambda df: write_and_read(spark, df, work_path(spark, "daily_series")))
    layout = ["month", "grid_id", "variable", "y", "x"]
    filled = deal_out(filled.withColumn("month", F.date_format("day", "yyyy-MM")), size, layout, ordered=True)
    out = _write_and_read(spark, filled.sortWithinPartitions(*layout), "complete_daily", ["month"])
    return out.select("grid_id", "variable", "x", "y", "day", "mm", "source")


def et_cross_check(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal ET derived from biomass and WP against observed daily ET, per AOI and season."""
    inp = Inputs(spark, root).for_zones()
    windows = seasons.known_seasons(inp.windows)
    daily = clean_daily_et(inp.tables.daily_et, inp.tables.grids)
    observed = seasons.season_totals(windows, daily, inp.pairs, mask_before_sum=True, variables=["ET"],
                                     size=inp.tables.daily_et.count())
    return insight.et_cross_check(inp.zone_cells, derive_et_op(inp.season_clean), windows, observed)


def rainfall_adjusted_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per cell and season: the trend of biomass, and the trend left at equal rainfall."""
    from cropwater.operators.rain_trend import rainfall_adjusted_trend as adjusted
    inp = Inputs(spark, root)
    rain = seasons.season_totals(seasons.known_seasons(inp.windows), inp.daily_delivered, inp.pairs, variables=["P"],
                                 size=inp.totals_size)
    biomass = inp.season_clean.where(F.col("variable") == "AGBP")
    return adjusted(seasonal_cube_op(biomass, rain, inp.tables.grids))


def trend_hotspots(spark: SparkSession, root: str, alpha: float = trend.ALPHA) -> DataFrame:
    """Patches of neighbouring cells with the same significant trend, ranked by size."""
    from cropwater.operators.patches import trend_hotspots as hotspots
    store = lambda df, name: write_and_read(spark, df, work_path(spark, f"hotspots-{name}"))
    return hotspots(significant_trends(spark, root, alpha), Inputs(spark, root).tables.grids, store)


def per_feature_trend_summary(spark: SparkSession, root: str) -> DataFrame:
    """The trend summary with every feature (for example each irrigated pivot) as its own zone."""
    from cropwater.plans.summary import summarize
    inp, key = Inputs(spark, root).for_zones(), "feature_id"
    cells = inp.feature_cells
    yearly = write_and_read(spark, inp.yearly(with_daily=False), work_path(spark, "yearly"))
    tmap = write_and_read(spark, trend.trend_map(trend.pixel_trend(yearly, inp.year_range), cells, zone_key=key),
                          work_path(spark, "feature_trend_map"))
    hist = trend.trend_histogram(tmap, zones.zone_pixel_area(cells, inp.tables.grids, key), zone_key=key)
    means = zonal.reduce_by(zonal.zone_join(yearly, cells, key), [key, "year"],
                            {"agbp": ["mean"], "et": ["mean"], "wp": ["mean"]})
    return summarize(tmap, hist, trend.series_regression(means, key), key)


# --- stores, incremental jobs and exports ---------------------------------------

def _state(spark: SparkSession, root: str, name: str) -> str:
    """A job's state folder for one input folder: the same after a restart."""
    return work_path(spark, f"{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}", unique=False)


def upsert_season_rasters(spark: SparkSession, root: str) -> DataFrame:
    """Merge seasonal deliveries year of load by year of load into a clean table.  A restarted job
    goes on where it stopped, and rows that have arrived since are merged."""
    from cropwater.plans.upsert import upsert_season_batches
    inp = Inputs(spark, root)
    return upsert_season_batches(spark, inp.tables.season_rasters, inp.tables.grids, inp.catalog,
                                 _state(spark, root, "upsert_season_rasters"))


def upsert_daily_rasters(spark: SparkSession, root: str) -> DataFrame:
    """Merge daily deliveries month of load by month of load into a clean table.  A restarted job
    goes on where it stopped, and rows that have arrived since are merged."""
    from cropwater.plans.upsert import upsert_daily_batches
    inp = Inputs(spark, root)
    return upsert_daily_batches(spark, inp.tables.daily_rasters, inp.tables.grids,
                                _state(spark, root, "upsert_daily_rasters"))


def refresh_seasonal_cube(spark: SparkSession, root: str, cut: str = "2016-01-01T00:00:00Z") -> DataFrame:
    """Build the cube from deliveries before ``cut`` and bring it current with the later ones."""
    from cropwater.functions.calendar import utc_timestamp
    from cropwater.plans.refresh import CubeStore
    from cropwater.plans.refresh import refresh_seasonal_cube as refresh
    inp = Inputs(spark, root)
    store = CubeStore(spark, _state(spark, root, "refresh_seasonal_cube"), inp.tables.grids, inp.catalog,
                      inp.windows, inp.pairs)
    cube = refresh(spark, store, inp.tables.season_rasters, inp.tables.daily_rasters, utc_timestamp(cut))
    return cube.select("grid_id", "x", "y", "year", "season", "agbp", "wp", "et", "p", "et0", "area_m2")


def run_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Run every valid current request once; reports go below the shared folder."""
    from cropwater.plans.requests import run_report_requests as run
    state = _state(spark, root, "run_report_requests")
    return run(spark, Inputs(spark, root), state, output_root=f"{state}/outputs")


def request_trend_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Run the trend analysis for every current request over its own features and land-cover mask;
    write its sheet below its output folder once."""
    from cropwater.plans.trend_sheets import request_trend_sheets as run
    state = _state(spark, root, "request_trend_sheets")
    return run(spark, Inputs(spark, root), state, f"{state}/outputs")


def export_tiles(spark: SparkSession, root: str, tile: int = 256) -> DataFrame:
    """Trend maps as dense 256 x 256 tiles, written per AOI."""
    from cropwater.plans.export import trend_tiles
    inp = Inputs(spark, root).for_zones()
    extent = zones.raster_extent(inp.zone_cells, inp.tables.grids)
    tiles = trend_tiles(_trend_map(inp), extent, tile)
    out = work_path(spark, "export_tiles")
    tiles = tiles.select("aoi_id", "variable", "band", "x0", "y0", "width", "height", "values")
    return write_and_read(spark, tiles.hint("rebalance", F.col("aoi_id")), out, ["aoi_id"])


def resample_trend_map(spark: SparkSession, root: str) -> DataFrame:
    """Trend maps re-evaluated at each AOI's adaptive export resolution."""
    from cropwater.plans.export import resample_trend_map as resample
    inp = Inputs(spark, root).for_zones()
    extent = zones.raster_extent(inp.zone_cells, inp.tables.grids)
    scale = zones.adaptive_scale(union_area(inp.features), inp.features, inp.tables.grids)
    return resample(_trend_map(inp), extent, scale, inp.tables.grids)


# --- streaming ----------------------------------------------------------------

def stream_season_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal deliveries ingested as a stream into the clean seasonal table (latest delivery wins,
    restartable)."""
    from cropwater.streaming.ingest import stream_season_ingest as run
    inp = Inputs(spark, root)
    return run(spark, root, inp.tables.grids, inp.catalog, _state(spark, root, "stream_season_ingest"))


def stream_daily_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Daily deliveries ingested as a stream into the clean daily table (latest delivery wins,
    restartable)."""
    from cropwater.streaming.ingest import stream_daily_ingest as run
    inp = Inputs(spark, root)
    return run(spark, root, inp.tables.grids, _state(spark, root, "stream_daily_ingest"))


def stream_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Season totals of P and ET0 kept current while daily deliveries stream in."""
    from cropwater.streaming.totals import stream_season_totals as run
    inp = Inputs(spark, root)
    return run(spark, root, inp.tables.grids, inp.windows, inp.pairs, _state(spark, root, "stream_season_totals"))


def stream_productivity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every AOI's productivity report kept current while seasonal and daily deliveries stream in."""
    from cropwater.streaming.report import stream_productivity_report as run
    inp = Inputs(spark, root)
    return run(spark, root, inp, _state(spark, root, "stream_productivity_report"))
