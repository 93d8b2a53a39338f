-- uses: ingest_season_rasters
-- Non-NULL clean seasonal values as one row per cell value.
SELECT grid_id, variable, year, season, x, y, value FROM ingest_season_rasters WHERE value IS NOT NULL
