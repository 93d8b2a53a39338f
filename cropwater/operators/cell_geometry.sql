-- uses: grid_cells
-- Cell centre and spherical ground area (R = 6371007.181 m).
SELECT grid_id, x, y, lon0 + (x + 0.5) * dx AS lon, lat0 + (y + 0.5) * dy AS lat,
       pow(CAST(6371007.181 AS DOUBLE), 2) * abs(radians(dx))
         * abs(sin(radians(lat0 + y * dy)) - sin(radians(lat0 + (y + 1) * dy))) AS area_m2
FROM grid_cells
