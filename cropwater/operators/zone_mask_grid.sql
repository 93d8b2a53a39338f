-- uses: grid_cells, rasterize_zones
-- 0/1 AOI mask over every cell of each grid the AOI's features name.
SELECT p.aoi_id, c.grid_id, c.x, c.y,
       CAST(CASE WHEN z.aoi_id IS NULL THEN 0 ELSE 1 END AS TINYINT) AS inside
FROM (SELECT DISTINCT aoi_id, grid_id FROM aoi_shapes) p
JOIN grid_cells c ON c.grid_id = p.grid_id
LEFT JOIN rasterize_zones z ON z.aoi_id = p.aoi_id AND z.grid_id = c.grid_id AND z.x = c.x AND z.y = c.y
