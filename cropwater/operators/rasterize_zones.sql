-- uses: feature_cells
-- Cells of each AOI: inside at least one of its features, each cell once.
SELECT DISTINCT aoi_id, grid_id, x, y FROM feature_cells
