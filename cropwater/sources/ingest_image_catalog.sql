-- The current image per (grid_id, variable, code): latest published_at,
-- ties to the larger image_id; AGBP's stored multiplier replaced by 1.0.
SELECT grid_id, variable, code, image_id, time_start, year, season,
       CASE WHEN variable = 'AGBP' THEN 1.0 ELSE multiplier END AS multiplier,
       unit, published_at, n_published
FROM (SELECT *,
             row_number() OVER (PARTITION BY grid_id, variable, code
                                ORDER BY published_at DESC, image_id DESC) AS rn,
             count(*) OVER (PARTITION BY grid_id, variable, code) AS n_published
      FROM images)
WHERE rn = 1
