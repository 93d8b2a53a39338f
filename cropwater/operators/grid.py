"""Grid operators: cell enumeration, cell geometry and fine-to-coarse alignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwater.functions.geo import cell_area_m2, cell_centre_lat, cell_centre_lon


# Rows of cells that a grid's geometry is repeated for.
BAND_ROWS = 64


def join_grids(cells: DataFrame, per_grid: DataFrame, on: Sequence[str] = ("grid_id",), how: str = "left") -> DataFrame:
    """Join rows of cells to a table about their grids without gathering a large grid in one task.

    ``per_grid`` has the columns ``on`` and ``n_rows``, the grid's height.  It
    gets one copy for each band of rows, and the join is by grid and band, so a
    grid's cells spread over as many tasks as it has bands.  ``n_rows`` itself is
    not joined.  Cells above the grid count as its first band; cells in no band
    match nothing.
    """
    last = F.floor((F.greatest(F.col("n_rows"), F.lit(1)) - 1) / BAND_ROWS)
    bands = per_grid.withColumn("_band", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("n_rows")
    band = F.coalesce(F.greatest(F.floor(F.col("y") / BAND_ROWS), F.lit(0)), F.lit(0)).cast("long")
    return cells.withColumn("_band", band).join(bands, [*on, "_band"], how).drop("_band")


def grid_rows(grids: DataFrame) -> DataFrame:
    """One row per (grid, y); spread over the cluster before cells are generated.

    Generating a large grid's cells inside the single task that holds its
    ``grids`` row would pass the whole grid through one task, so rows are
    exploded first and redistributed by ``(grid_id, y)``.
    """
    rows = grids.select("*", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)).alias("y")) \
        .where(F.col("n_rows") > 0)
    return rows.repartition("grid_id", "y")


def grid_cells(grids: DataFrame) -> DataFrame:
    """Every cell (grid_id, x, y) of every grid with the grid's columns attached."""
    rows = grid_rows(grids).where(F.col("n_cols") > 0)
    return rows.select("*", F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("x"))


def cell_geometry(grids: DataFrame) -> DataFrame:
    """Centre coordinates and spherical ground area of every cell."""
    cells = grid_cells(grids)
    return cells.select(
        "grid_id", "x", "y",
        cell_centre_lon(F.col("lon0"), F.col("dx"), F.col("x")).alias("lon"),
        cell_centre_lat(F.col("lat0"), F.col("dy"), F.col("y")).alias("lat"),
        cell_area_m2(F.col("lat0"), F.col("dx"), F.col("dy"), F.col("y")).alias("area_m2"))


def with_cell_area(df: DataFrame, grids: DataFrame, name: str = "cell_area_m2") -> DataFrame:
    """Attach each row's cell area, computed from its grid's geometry."""
    g = grids.select("grid_id", "n_rows", F.col("lat0").alias("_lat0"), F.col("dx").alias("_dx"),
                     F.col("dy").alias("_dy"))
    return (join_grids(df, g)
            .withColumn(name, cell_area_m2(F.col("_lat0"), F.col("_dx"), F.col("_dy"), F.col("y")))
            .drop("_lat0", "_dx", "_dy"))


def coarse_grid_id(grid_id):
    """The coarse (L1) grid of the same extract: L2-X0000042 pairs with L1-X0000042."""
    return F.regexp_replace(grid_id, r"^L2-", "L1-")


def grid_pairs(grids: DataFrame) -> DataFrame:
    """Each fine grid with its coarse grid's geometry (NULLs when absent)."""
    fine = grids.where(F.col("level") == "L2")
    coarse = grids.where(F.col("level") == "L1").select(
        F.col("grid_id").alias("l1_grid_id"), F.col("lon0").alias("l1_lon0"),
        F.col("lat0").alias("l1_lat0"), F.col("dx").alias("l1_dx"), F.col("dy").alias("l1_dy"),
        F.col("n_cols").alias("l1_n_cols"), F.col("n_rows").alias("l1_n_rows"))
    return fine.join(coarse, coarse_grid_id(fine["grid_id"]) == coarse["l1_grid_id"], "left")


def coarse_cell(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``l1_grid_id, x1, y1``: the coarse cell containing each fine cell's centre.

    ``df`` must carry ``grid_id, x, y`` of a fine grid.  x1, y1 are NULL when
    the extract has no coarse grid or the centre falls outside it.
    """
    p = pairs.select("grid_id", "n_rows", "lon0", "lat0", "dx", "dy", "l1_grid_id", "l1_lon0", "l1_lat0",
                     "l1_dx", "l1_dy", "l1_n_cols", "l1_n_rows")
    j = join_grids(df, p)
    lon = cell_centre_lon(F.col("lon0"), F.col("dx"), F.col("x"))
    lat = cell_centre_lat(F.col("lat0"), F.col("dy"), F.col("y"))
    x1 = F.floor((lon - F.col("l1_lon0")) / F.col("l1_dx")).cast("int")
    y1 = F.floor((lat - F.col("l1_lat0")) / F.col("l1_dy")).cast("int")
    inside = (x1 >= 0) & (x1 < F.col("l1_n_cols")) & (y1 >= 0) & (y1 < F.col("l1_n_rows"))
    return (j.withColumn("x1", F.when(inside, x1)).withColumn("y1", F.when(inside, y1))
            .drop("lon0", "lat0", "dx", "dy", "l1_lon0", "l1_lat0", "l1_dx", "l1_dy",
                  "l1_n_cols", "l1_n_rows"))


def align_grids(grids: DataFrame) -> DataFrame:
    """Every fine-grid cell with the coarse cell of its extract containing its centre."""
    fine_cells = grid_cells(grids.where(F.col("level") == "L2")).select("grid_id", "x", "y")
    return coarse_cell(fine_cells, grid_pairs(grids)).select("grid_id", "x", "y", "l1_grid_id", "x1", "y1")
