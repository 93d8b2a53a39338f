-- uses: wp_years
-- Every year of each fine grid's WP images times seasons 1 and 2, with lookup codes.
SELECT grid_id, year, season,
       'L2_PHE_' || lpad(CAST(year % 100 AS VARCHAR), 2, '0') || 's' || season || '_X' AS code,
       'L2_PHE_' || lpad(CAST(year % 100 AS VARCHAR), 2, '0') || 's' || season || '_s' AS start_code,
       'L2_PHE_' || lpad(CAST(year % 100 AS VARCHAR), 2, '0') || 's' || season || '_e' AS end_code
FROM (SELECT grid_id, CAST(t.year AS INTEGER) AS year FROM wp_years w, range(w.first_year, w.last_year + 1) t(year)),
     (VALUES (1), (2)) s(season)
