-- uses: rasterize_zones, align_grids
-- Monthly precipitation minus actual ET per AOI over its cells' coarse cells.
WITH cells AS (
  SELECT z.aoi_id, z.grid_id, z.x, z.y, a.l1_grid_id, a.x1, a.y1
  FROM rasterize_zones z LEFT JOIN align_grids a ON a.grid_id = z.grid_id AND a.x = z.x AND a.y = z.y),
latest AS (
  SELECT what, grid_id, x, y, day, arg_max(coalesce(value, -1), loaded_at) AS raw
  FROM (SELECT 'p' AS what, grid_id, x, y, day, value, loaded_at FROM daily_rasters WHERE variable = 'P'
        UNION ALL SELECT 'et', grid_id, x, y, day, value, loaded_at FROM daily_et)
  GROUP BY ALL),
per_cell AS (
  SELECT c.aoi_id, c.grid_id, c.x, c.y, year(day) AS year, month(day) AS month, what, sum(raw) * 0.1 AS mm, count(*) AS days
  FROM cells c JOIN latest l ON l.grid_id = c.l1_grid_id AND l.x = c.x1 AND l.y = c.y1
  WHERE NOT isnan(raw) AND raw >= 0
  GROUP BY ALL),
sums AS (
  SELECT aoi_id, year, month, avg(mm) FILTER (WHERE what = 'p') AS p_mm, avg(mm) FILTER (WHERE what = 'et') AS et_mm,
         coalesce(sum(days) FILTER (WHERE what = 'p'), 0) AS p_days, coalesce(sum(days) FILTER (WHERE what = 'et'), 0) AS et_days
  FROM per_cell GROUP BY ALL)
SELECT s.aoi_id, CAST(year AS int) AS year, CAST(month AS int) AS month, p_mm, et_mm, p_mm - et_mm AS balance_mm,
       p_days / (n * day(last_day(make_date(year, month, 1)))) AS p_cover,
       et_days / (n * day(last_day(make_date(year, month, 1)))) AS et_cover
FROM sums s JOIN (SELECT aoi_id, count(*) AS n FROM cells GROUP BY aoi_id) USING (aoi_id)
