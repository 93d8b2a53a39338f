-- Distinct units and stored multipliers per variable, and the number of grids.
SELECT variable, list_sort(list_distinct(list(unit))) AS units,
       list_sort(list_distinct(list(multiplier))) AS multipliers, count(DISTINCT grid_id) AS grids
FROM images GROUP BY variable
