-- First and last image time and UTC year per grid and variable; distinct codes.
SELECT grid_id, variable, min(time_start) AS first_time, max(time_start) AS last_time,
       CAST(year(min(time_start) AT TIME ZONE 'UTC') AS INTEGER) AS first_year,
       CAST(year(max(time_start) AT TIME ZONE 'UTC') AS INTEGER) AS last_year,
       count(DISTINCT code) AS images
FROM images GROUP BY grid_id, variable
