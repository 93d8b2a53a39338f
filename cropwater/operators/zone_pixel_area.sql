-- uses: rasterize_zones, cell_geometry
-- Cell count and mean and total cell area (ha) per AOI.
SELECT aoi_id, count(*) AS cells, avg(area_m2) / 1e4 AS mean_cell_ha, sum(area_m2) / 1e4 AS total_cell_ha
FROM rasterize_zones JOIN cell_geometry USING (grid_id, x, y)
GROUP BY aoi_id
