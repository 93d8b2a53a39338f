"""Land-cover masks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASK_YEAR = 2013


def mask_classes_of(land_cover: DataFrame, year: int = MASK_YEAR) -> DataFrame:
    """Each cell's class in the earliest land-cover image of the mask year; 0 is no data."""
    in_year = F.col("day").between(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    return (land_cover.where(in_year).groupBy("grid_id", "x", "y").agg(F.min_by("value", "day").alias("value"))
            .select("grid_id", "x", "y", F.nullif("value", F.lit(0)).alias("class")))


def landcover_mask(land_cover: DataFrame, classes: Sequence[int], year: int = MASK_YEAR) -> DataFrame:
    """Cells (grid_id, x, y, class) whose class in the mask year is one of ``classes``.

    Cells without data never pass, even if 0 is listed; an empty list is an error.
    """
    if not classes:
        raise ValueError("a land-cover mask needs at least one class")
    return mask_classes_of(land_cover, year).where(F.col("class").isin(*map(int, classes)))


def apply_mask(df: DataFrame, mask: DataFrame | None) -> DataFrame:
    """Keep rows whose cell is in ``mask`` (a left-semi join on the cell key)."""
    if mask is None:
        return df
    return df.join(mask.select("grid_id", "x", "y"), ["grid_id", "x", "y"], "left_semi")
