"""Crop-water productivity analytics on Spark.

Raster time series (seasonal biomass and water productivity, daily rainfall
and reference evapotranspiration, phenology, land cover) are handled as cell
tables keyed by ``(grid_id, x, y)``.  The package turns raw deliveries into
clean tables, builds per-cell seasonal and yearly cubes, fits per-cell trends
with significance tests, aggregates statistics over areas of interest (AOIs)
and produces water-productivity reports, all as Spark DataFrame plans.

Layout:

* ``sources``   – declared schemas, table readers, ingest/cleaning jobs,
  keyed stores for incremental merges, raster tiles.
* ``functions`` – column expressions (calendar, geometry, statistics).
* ``operators`` – DataFrame -> DataFrame building blocks.
* ``plans``     – multi-step jobs with side effects (upserts, refresh,
  request runner, exports).
* ``streaming`` – Structured Streaming versions of the ingest and report jobs.
* ``jobs``      – one ``(spark, root)`` function per named query.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
