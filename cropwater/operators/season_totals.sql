-- uses: season_windows, ingest_daily_rasters
-- Raw daily sums strictly inside each window on the coarse cell, masked after summing.
SELECT w.grid_id, w.x, w.y, w.year, w.season, v.variable,
       CASE WHEN count(d.raw) > 0 AND NOT isnan(sum(d.raw)) AND sum(d.raw) >= 0
            THEN 0.1 * sum(d.raw) END AS total_mm,
       CAST(count(d.raw) AS INTEGER) AS n_days
FROM (SELECT w.*, c.grid_id AS l1_grid_id,
             CAST(floor((f.lon0 + (w.x + 0.5) * f.dx - c.lon0) / c.dx) AS INTEGER) AS x1,
             CAST(floor((f.lat0 + (w.y + 0.5) * f.dy - c.lat0) / c.dy) AS INTEGER) AS y1
      FROM season_windows w
      JOIN grids f ON f.grid_id = w.grid_id
      LEFT JOIN grids c ON c.level = 'L1' AND c.grid_id = replace(w.grid_id, 'L2-', 'L1-')
      WHERE w.start_date IS NOT NULL AND w.end_date IS NOT NULL) w
CROSS JOIN (VALUES ('P'), ('ET0')) v(variable)
LEFT JOIN ingest_daily_rasters d
  ON d.grid_id = w.l1_grid_id AND d.x = w.x1 AND d.y = w.y1 AND d.variable = v.variable
 AND d.day > w.start_date AND d.day < w.end_date
GROUP BY w.grid_id, w.x, w.y, w.year, w.season, v.variable
