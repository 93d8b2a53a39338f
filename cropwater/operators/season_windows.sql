-- uses: ingest_phenology
-- Season start and end dates: 1 January of year - 1 plus (index - 1) x 10 days.
SELECT grid_id, x, y, year, season, start_index, end_index, start_date, end_date,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN NULL
            ELSE CAST(greatest(end_date - start_date - 1, 0) AS INTEGER) END AS n_days
FROM (SELECT *,
             CAST(make_date(year - 1, 1, 1) + CAST((start_index - 1) * 10 AS INTEGER) AS DATE) AS start_date,
             CAST(make_date(year - 1, 1, 1) + CAST((end_index - 1) * 10 AS INTEGER) AS DATE) AS end_date
      FROM (SELECT grid_id, x, y, year, season,
                   max(value) FILTER (WHERE edge = 's') AS start_index,
                   max(value) FILTER (WHERE edge = 'e') AS end_index
            FROM ingest_phenology
            GROUP BY grid_id, x, y, year, season))
