"""Prune cell tables to the blocks of cells that zones touch.

Zones usually cover a small part of an archive.  Before season totals are
summed or cubes built, rasters are reduced to blocks of neighbouring cells that
hold a zone's cell.  The block index is stored first: Spark then knows its size
and can send a small one to every task instead of shuffling the rasters.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwater.operators.grid import coarse_cell, grid_pairs
from cropwater.session import work_path
from cropwater.sources.store import write_and_read
from cropwater.sources.tables import Tables

# Rows and columns of a block of fine cells, and of the coarse cells above them.
FINE_BLOCK, COARSE_BLOCK = 64, 16
# Parquet skips row groups by a list of up to ten values.
LISTED_GRIDS = 10


def with_block(cells: DataFrame, size: int) -> DataFrame:
    return cells.withColumn("_row", F.floor(F.col("y") / size)).withColumn("_column", F.floor(F.col("x") / size))


def cell_blocks(cells: DataFrame, size: int) -> DataFrame:
    """The distinct blocks of ``size`` x ``size`` cells that hold one of ``cells``."""
    return with_block(cells, size).select("grid_id", "_row", "_column").distinct()


class ZoneTables(Tables):
    """The delivered tables, with rasters pruned to the blocks that ``cells`` touch.

    The rows of every cell of ``cells`` are complete, so what is computed per
    cell doesn't change; cells beside a zone may be there or not.
    """

    def __init__(self, whole: Tables, cells: DataFrame):
        super().__init__(whole.spark, whole.root)
        self.cells = cells

    @cached_property
    def _fine(self) -> DataFrame:
        return write_and_read(self.spark, cell_blocks(self.cells, FINE_BLOCK), work_path(self.spark, "blocks"))

    @cached_property
    def _coarse(self) -> DataFrame:
        above = coarse_cell(self.cells.select("grid_id", "x", "y"), grid_pairs(self.grids)).where(F.col("x1").isNotNull())
        blocks = cell_blocks(above.select(F.col("l1_grid_id").alias("grid_id"), F.col("x1").alias("x"), F.col("y1").alias("y")),
                             COARSE_BLOCK)
        return write_and_read(self.spark, blocks, work_path(self.spark, "coarse_blocks"))

    def _pruned(self, name: str, blocks: DataFrame, size: int) -> DataFrame:
        raster = self._read(name)
        grids = [row[0] for row in blocks.select("grid_id").distinct().limit(LISTED_GRIDS + 1).collect()]
        if len(grids) <= LISTED_GRIDS:
            raster = raster.where(F.col("grid_id").isin(grids))
        return with_block(raster, size).join(blocks, ["grid_id", "_row", "_column"], "left_semi").select(*raster.columns)

    @cached_property
    def season_rasters(self) -> DataFrame:
        return self._pruned("season_rasters", self._fine, FINE_BLOCK)

    @cached_property
    def phenology(self) -> DataFrame:
        return self._pruned("phenology", self._fine, FINE_BLOCK)

    @cached_property
    def land_cover(self) -> DataFrame:
        return self._pruned("land_cover", self._fine, FINE_BLOCK)

    @cached_property
    def daily_rasters(self) -> DataFrame:
        return self._pruned("daily_rasters", self._coarse, COARSE_BLOCK)

    @cached_property
    def daily_et(self) -> DataFrame:
        return self._pruned("daily_et", self._coarse, COARSE_BLOCK)
