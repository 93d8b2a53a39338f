-- uses: rasterize_zones
-- Outer cell edges of each AOI's cell box per grid, in degrees.
SELECT b.aoi_id, b.grid_id,
       g.lon0 + xmin * g.dx AS west, g.lon0 + (xmax + 1) * g.dx AS east,
       g.lat0 + (ymax + 1) * g.dy AS south, g.lat0 + ymin * g.dy AS north,
       CAST(xmax - xmin + 1 AS INTEGER) AS n_cols, CAST(ymax - ymin + 1 AS INTEGER) AS n_rows
FROM (SELECT aoi_id, grid_id, min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax
      FROM rasterize_zones GROUP BY aoi_id, grid_id) b
JOIN grids g ON g.grid_id = b.grid_id
