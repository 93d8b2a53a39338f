-- Cells whose class in the earliest 2013 land-cover image is irrigated or rainfed cropland.
SELECT grid_id, x, y, value AS class
FROM (SELECT *, row_number() OVER (PARTITION BY grid_id, x, y ORDER BY day) AS nth FROM land_cover WHERE year(day) = 2013)
WHERE nth = 1 AND value IN (41, 42)
