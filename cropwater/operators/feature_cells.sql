-- uses: grid_cells
-- Cells whose centre lies inside each feature: inside the first ring and
-- outside the others, each by the even-odd rule (rings closed implicitly).
SELECT feature_id, aoi_id, grid_id, x, y
FROM (SELECT f.feature_id, f.aoi_id, c.grid_id, c.x, c.y, rg.ri,
             list_sum(list_transform(range(len(rg.ring)), lambda i:
               CASE WHEN (rg.ring[i + 1].lat > py) <> (rg.ring[(i + 1) % len(rg.ring) + 1].lat > py)
                     AND px < rg.ring[i + 1].lon + (py - rg.ring[i + 1].lat)
                            * (rg.ring[(i + 1) % len(rg.ring) + 1].lon - rg.ring[i + 1].lon)
                            / (rg.ring[(i + 1) % len(rg.ring) + 1].lat - rg.ring[i + 1].lat)
                    THEN 1 ELSE 0 END)) % 2 = 1 AS ins
      FROM aoi_shapes f
      JOIN (SELECT *, lon0 + (x + 0.5) * dx AS px, lat0 + (y + 0.5) * dy AS py FROM grid_cells) c
        ON c.grid_id = f.grid_id,
      LATERAL (SELECT f.rings[i] AS ring, i AS ri FROM range(1, len(f.rings) + 1) t(i)) rg)
GROUP BY feature_id, aoi_id, grid_id, x, y
HAVING bool_or(ri = 1 AND ins) AND NOT bool_or(ri > 1 AND ins)
