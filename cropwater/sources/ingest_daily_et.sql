-- Latest observed daily ET per coarse cell and day, in mm.
SELECT e.grid_id, 'ET' AS variable, e.x, e.y, e.day,
       CASE WHEN raw >= 0 AND NOT isnan(raw) THEN raw * 0.1 END AS mm
FROM (SELECT grid_id, x, y, day, arg_max(coalesce(value, -1), loaded_at) AS raw FROM daily_et GROUP BY ALL) e
JOIN grids g ON g.grid_id = e.grid_id AND e.x BETWEEN 0 AND g.n_cols - 1 AND e.y BETWEEN 0 AND g.n_rows - 1
