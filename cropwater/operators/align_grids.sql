-- uses: grid_cells
-- Coarse cell of the same extract containing each fine cell's centre.
SELECT grid_id, x, y, l1_grid_id,
       CASE WHEN cx >= 0 AND cx < c_cols AND cy >= 0 AND cy < c_rows THEN CAST(cx AS INTEGER) END AS x1,
       CASE WHEN cx >= 0 AND cx < c_cols AND cy >= 0 AND cy < c_rows THEN CAST(cy AS INTEGER) END AS y1
FROM (SELECT f.grid_id, f.x, f.y, c.grid_id AS l1_grid_id, c.n_cols AS c_cols, c.n_rows AS c_rows,
             floor((f.lon0 + (f.x + 0.5) * f.dx - c.lon0) / c.dx) AS cx,
             floor((f.lat0 + (f.y + 0.5) * f.dy - c.lat0) / c.dy) AS cy
      FROM grid_cells f
      LEFT JOIN grids c ON c.level = 'L1' AND c.grid_id = replace(f.grid_id, 'L2-', 'L1-')
      WHERE f.level = 'L2')
