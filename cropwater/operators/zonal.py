"""Zonal statistics of the seasonal and yearly cubes over AOI cells.

Sums and means of a period come from one aggregation, each over the cells
where its own measure is valid.  Exact 95th percentiles (linear
interpolation) come from :func:`cropwater.functions.quantile.exact_quantiles`,
which never gathers a whole zone in one task, so one very large AOI does
not have to fit in an executor; ``approx=True`` uses ``percentile_approx``
alone (one pass, rank error far below 1%).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwater.functions.quantile import bound_aggregates, exact_quantiles

# percentile_approx accuracy: relative rank error is 1 / accuracy.
APPROX_ACCURACY = 10_000

ZONAL_COLUMNS = ["area_m2_sum", "agbp_mean", "agbp_p95", "wp_mean", "wp_p95", "et_mean", "p_mean",
                 "et0_mean"]


# Reducers selectable by name; "pNN" (for example "p95") and "median" are
# exact linearly interpolated quantiles.
SIMPLE_REDUCERS = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max, "count": F.count}


def _quantile_of(stat: str) -> float | None:
    if stat == "median":
        return 0.5
    if stat.startswith("p") and stat[1:].isdigit():
        return int(stat[1:]) / 100.0
    return None


def reduce_by(df: DataFrame, keys: list[str], spec: dict[str, list[str]], approx: bool = False) -> DataFrame:
    """Group ``df`` by ``keys`` and apply named reducers per column; outputs are ``<column>_<reducer>``.

    ``spec`` maps a column to reducer names: ``sum``, ``mean``, ``min``,
    ``max``, ``count``, ``median`` or ``pNN``.  Each reducer skips NULLs.
    Quantiles are exact (two bounded passes, no group buffered in one task);
    with ``approx`` they come from ``percentile_approx`` in the same pass.
    """
    simple, quantiles = [], {}
    for col, stats in spec.items():
        for stat in stats:
            q = _quantile_of(stat)
            if q is None:
                simple.append(SIMPLE_REDUCERS[stat](F.col(col)).alias(f"{col}_{stat}"))
            elif approx:
                simple.append(F.percentile_approx(F.col(col), q, APPROX_ACCURACY).cast("double")
                              .alias(f"{col}_{stat}"))
            else:
                quantiles.setdefault((q, stat), []).append(col)
    bounds = [agg for i, ((q, _), cols) in enumerate(sorted(quantiles.items()))
              for agg in bound_aggregates(cols, q, tag=str(i))]
    first = df.groupBy(*keys).agg(*simple, *bounds)
    out = first
    for i, ((q, stat), cols) in enumerate(sorted(quantiles.items())):
        exact = exact_quantiles(df, keys, cols, q, suffix=f"_{stat}", bounds=first, tag=str(i))
        out = out.join(exact, keys, "left")
    names = [f"{c}_{s}" for c, stats in spec.items() for s in stats]
    return out.select(*keys, *names)


ZONAL_SPEC = {"area_m2": ["sum"], "agbp": ["mean", "p95"], "wp": ["mean", "p95"], "et": ["mean"],
              "p": ["mean"], "et0": ["mean"]}


def _zone_stats(joined: DataFrame, keys: list[str], approx: bool) -> DataFrame:
    return reduce_by(joined, keys, ZONAL_SPEC, approx).select(*keys, *ZONAL_COLUMNS)


def zone_join(cube: DataFrame, zone_cells: DataFrame, zone_key: str) -> DataFrame:
    cells = zone_cells.select(zone_key, "grid_id", "x", "y")
    return cube.join(cells, ["grid_id", "x", "y"])


def zonal_series(cube: DataFrame, zone_cells: DataFrame, zone_key: str = "aoi_id",
                 approx: bool = False) -> DataFrame:
    """Seasonal zone statistics, one row per (zone, year, season) with a cube row."""
    return _zone_stats(zone_join(cube, zone_cells, zone_key), [zone_key, "year", "season"], approx)


def zonal_series_yearly(yearly: DataFrame, zone_cells: DataFrame, zone_key: str = "aoi_id",
                        approx: bool = False) -> DataFrame:
    """Yearly zone statistics from the per-cell yearly cube."""
    return _zone_stats(zone_join(yearly, zone_cells, zone_key), [zone_key, "year"], approx)
