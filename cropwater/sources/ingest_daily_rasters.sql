-- Latest valid daily delivery per coarse cell-day; mm = raw x 0.1 for non-negative numbers.
SELECT grid_id, variable, x, y, day, value AS raw,
       CASE WHEN value IS NOT NULL AND NOT isnan(value) AND value >= 0 THEN value * 0.1 END AS mm,
       loaded_at
FROM (SELECT r.*,
             row_number() OVER (PARTITION BY r.grid_id, r.variable, r.x, r.y, r.day
                                ORDER BY r.loaded_at DESC) AS rn
      FROM daily_rasters r JOIN grids g ON g.grid_id = r.grid_id
      WHERE r.variable IN ('P', 'ET0')
        AND r.x >= 0 AND r.x < g.n_cols AND r.y >= 0 AND r.y < g.n_rows)
WHERE rn = 1
