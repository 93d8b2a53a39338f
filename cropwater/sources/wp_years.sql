-- First and last UTC year of each grid's WP images: the analysis period.
SELECT grid_id,
       CAST(min(year(time_start AT TIME ZONE 'UTC')) AS INTEGER) AS first_year,
       CAST(max(year(time_start AT TIME ZONE 'UTC')) AS INTEGER) AS last_year
FROM images
WHERE variable = 'WP'
GROUP BY grid_id
