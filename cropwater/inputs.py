"""Shared derived inputs of one extract folder.

``Inputs`` builds each cleaned or derived DataFrame once per job (as a lazy
plan) so that a job combining several operators reuses the same sub-plans;
Spark's exchange reuse then computes a shared sub-plan's shuffle once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cropwater.operators.clip import ZoneTables
from cropwater.operators.cube import seasonal_cube, yearly_cube
from cropwater.operators.grid import grid_pairs
from cropwater.operators.landcover import landcover_mask
from cropwater.operators.seasons import season_totals, season_windows
from cropwater.operators.trend import pixel_trend
from cropwater.operators.zones import rasterize_features, rasterize_zones
from cropwater.sources.ingest import (clean_aoi_shapes, clean_phenology,
                                      clean_season_rasters, current_catalog, latest_daily_rows,
                                      parse_phenology, validate_daily, wp_year_range)
from cropwater.session import work_path
from cropwater.sources.store import write_and_read
from cropwater.sources.tables import Tables


class Inputs:
    def __init__(self, spark: SparkSession, root: str, tables: Tables | None = None):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root) if tables is None else tables
        self._stored: dict = {}

    def for_zones(self, features: DataFrame | None = None) -> Inputs:
        """The same inputs, with rasters pruned to the blocks of cells that AOIs touch.

        ``features`` chooses the features whose cells count; by default all do.
        Feature cells are stored, since all that follows reads them.
        """
        cells = rasterize_features(self.features if features is None else features, self.tables.grids)
        cells = write_and_read(self.spark, cells, work_path(self.spark, "feature_cells"))
        pruned = self.pruned_to(cells)
        pruned.feature_cells = cells.select("feature_id", "grid_id", "x", "y")
        pruned.zone_cells = cells.select("aoi_id", "grid_id", "x", "y").distinct()
        return pruned

    def pruned_to(self, cells: DataFrame) -> Inputs:
        """The same inputs, with rasters pruned to the blocks that ``cells`` (a stored table) touch."""
        return Inputs(self.spark, self.root, ZoneTables(self.tables, cells))

    # --- cleaned tables ---------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return current_catalog(self.tables.images)

    @cached_property
    def season(self) -> tuple[DataFrame, DataFrame]:
        return clean_season_rasters(self.tables.season_rasters, self.tables.grids, self.catalog)

    @property
    def season_clean(self) -> DataFrame:
        return self.season[0]

    @cached_property
    def daily_latest(self) -> DataFrame:
        """Latest raw value per coarse cell, variable and day (validated rows only)."""
        return latest_daily_rows(validate_daily(self.tables.daily_rasters, self.tables.grids)[0])

    @cached_property
    def daily_delivered(self) -> DataFrame:
        """Every valid delivery of a raw value, for season totals, which pick the latest themselves."""
        return validate_daily(self.tables.daily_rasters, self.tables.grids)[0].withColumnRenamed("value", "raw")

    @cached_property
    def phenology(self) -> tuple[DataFrame, DataFrame]:
        return clean_phenology(self.tables.phenology)

    @cached_property
    def features(self) -> DataFrame:
        return clean_aoi_shapes(self.tables.aoi_shapes)[0]

    # --- derived ----------------------------------------------------------
    @cached_property
    def year_range(self) -> DataFrame:
        """Each grid's analysis period, with the grid's height."""
        return wp_year_range(self.tables.images).join(self.tables.grids.select("grid_id", "n_rows"), "grid_id")

    @cached_property
    def pairs(self) -> DataFrame:
        return grid_pairs(self.tables.grids)

    @cached_property
    def windows(self) -> DataFrame:
        # Windows take the largest value of each edge, so repeats need no pass of their own.
        return season_windows(parse_phenology(self.tables.phenology))

    @cached_property
    def totals_size(self) -> int:
        """An upper bound for the number of rows that season totals are summed from.

        Whole tables are counted from their files' footers; counting pruned ones would read them.
        """
        whole = Tables(self.spark, self.root)
        return whole.daily_rasters.count() + whole.phenology.count()

    @cached_property
    def totals(self) -> DataFrame:
        return season_totals(self.windows, self.daily_delivered, self.pairs, size=self.totals_size)

    @cached_property
    def zone_cells(self) -> DataFrame:
        return rasterize_zones(self.features, self.tables.grids)

    @cached_property
    def feature_cells(self) -> DataFrame:
        return rasterize_features(self.features, self.tables.grids).select("feature_id", "grid_id", "x", "y")

    def mask(self, classes: Sequence[int] | None) -> DataFrame | None:
        if classes is None:
            return None
        return landcover_mask(self.tables.land_cover, classes)

    def cube(self, classes: Sequence[int] | None = None) -> DataFrame:
        return seasonal_cube(self.season_clean, self.totals, self.tables.grids, self.mask(classes))

    def stored_cube(self, classes: Sequence[int] | None = None) -> DataFrame:
        """The seasonal cube written once below the shared folder and read back.

        Report jobs read the cube in several aggregations (seasonal and
        yearly statistics, each in two passes); storing it computes the
        daily-to-season totals once, and a lost executor re-reads the
        stored cube instead of recomputing its lineage.
        """
        key = tuple(classes) if classes is not None else None
        if key not in self._stored:
            name = "cube" if key is None else "cube-masked"
            self._stored[key] = write_and_read(self.spark, self.cube(classes), work_path(self.spark, name))
        return self._stored[key]

    def season_cube_only(self, classes: Sequence[int] | None = None) -> DataFrame:
        """Cube restricted to AGBP/WP-derived measures (no daily inputs needed)."""
        return seasonal_cube(self.season_clean, None, self.tables.grids, self.mask(classes))

    def yearly(self, classes: Sequence[int] | None = None, with_daily: bool = True) -> DataFrame:
        cube = self.cube(classes) if with_daily else self.season_cube_only(classes)
        return yearly_cube(cube, self.year_range)

    def trends(self, classes: Sequence[int] | None = None) -> DataFrame:
        # Trends use agbp, et and wp only, which do not depend on the daily tables.
        return pixel_trend(self.yearly(classes, with_daily=False), self.year_range)
