-- One class per cell and year; 0 (no data) becomes NULL.
SELECT grid_id, x, y, CAST(year(day) AS INTEGER) AS year,
       CASE WHEN value = 0 THEN NULL ELSE value END AS class
FROM land_cover
