-- Delivered rows and defect counts per raster table, grid and variable.
WITH img AS (SELECT grid_id, variable, code, year, season,
                    CAST(time_start AT TIME ZONE 'UTC' AS DATE) AS day FROM images),
s AS (SELECT *, max(loaded_at) OVER (PARTITION BY grid_id, variable, x, y, year, season) AS latest
      FROM (SELECT grid_id, variable, x, y, value, loaded_at, year, season, count(*) AS copies
            FROM season_rasters GROUP BY ALL)),
d AS (SELECT *, max(loaded_at) OVER (PARTITION BY grid_id, variable, x, y, day) AS latest
      FROM (SELECT grid_id, variable, x, y, value, loaded_at, day, count(*) AS copies
            FROM daily_rasters GROUP BY ALL)),
ph AS (SELECT grid_id, 'PHEN' AS variable, x, y, value, code, count(*) AS copies FROM phenology GROUP BY ALL),
lc AS (SELECT grid_id, 'LCC' AS variable, x, y, value, day, count(*) AS copies FROM land_cover GROUP BY ALL),
flagged AS (
  SELECT 'season_rasters' AS source, s.grid_id, s.variable, s.x, s.y, s.copies,
         s.loaded_at < s.latest AS superseded,
         s.value IS NULL OR isnan(s.value) OR s.value < 0 AS nodata,
         NOT EXISTS (SELECT 1 FROM img i WHERE i.grid_id = s.grid_id AND i.variable = s.variable
                     AND i.year = s.year AND i.season = s.season) AS no_image
  FROM s
  UNION ALL
  SELECT 'daily_rasters', d.grid_id, d.variable, d.x, d.y, d.copies, d.loaded_at < d.latest,
         d.value IS NULL OR isnan(d.value) OR d.value < 0,
         NOT EXISTS (SELECT 1 FROM img i WHERE i.grid_id = d.grid_id AND i.variable = d.variable AND i.day = d.day)
  FROM d
  UNION ALL
  SELECT 'phenology', ph.grid_id, ph.variable, ph.x, ph.y, ph.copies, false,
         ph.value IS NULL OR ph.value < 0 OR ph.value = 255,
         NOT EXISTS (SELECT 1 FROM img i WHERE i.grid_id = ph.grid_id AND i.variable = 'PHEN' AND i.code = ph.code)
  FROM ph
  UNION ALL
  SELECT 'land_cover', lc.grid_id, lc.variable, lc.x, lc.y, lc.copies, false, lc.value IS NULL OR lc.value <= 0,
         NOT EXISTS (SELECT 1 FROM img i WHERE i.grid_id = lc.grid_id AND i.variable = 'LCC'
                     AND i.year = year(lc.day))
  FROM lc)
SELECT f.source, f.grid_id, f.variable, sum(f.copies) AS rows, sum(f.copies - 1) AS repeated,
       sum(CASE WHEN f.superseded THEN 1 ELSE 0 END) AS superseded,
       sum(CASE WHEN f.nodata THEN f.copies ELSE 0 END) AS nodata,
       sum(CASE WHEN g.grid_id IS NULL OR f.x < 0 OR f.y < 0 OR f.x >= g.n_cols OR f.y >= g.n_rows
                THEN f.copies ELSE 0 END) AS outside,
       sum(CASE WHEN f.no_image THEN f.copies ELSE 0 END) AS no_image
FROM flagged f LEFT JOIN grids g ON g.grid_id = f.grid_id
GROUP BY f.source, f.grid_id, f.variable
